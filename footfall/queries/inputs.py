"""Input datasets shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.graph.edges import parse_edges
from footfall.operators.pageviews.records import clean_pageviews
from footfall.operators.pageviews.series import daily_series, filter_popular
from footfall.plans.scratch import scratch_path
from footfall.sources.tables import FOLLOW_LINES, PAGEVIEW_LINES
from footfall.sources.text import write_edge_lines, write_log_folder


def pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned pageview records for the report period."""
    return clean_pageviews(PAGEVIEW_LINES.read(spark, data_dir))


def all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily pageview time series for every article."""
    return daily_series(pageviews(spark, data_dir))


def popular_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily pageview time series for popular articles."""
    return filter_popular(all_series(spark, data_dir))


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed edges of the follower graph."""
    return parse_edges(FOLLOW_LINES.read(spark, data_dir))


def restore_log_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived log lines as text files and return the directory path."""
    path = scratch_path(spark, "logs")
    write_log_folder(PAGEVIEW_LINES.read(spark, data_dir), path)
    return path


def edge_list(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived edge lines as text files and return the directory path."""
    path = scratch_path(spark, "edge-list")
    write_edge_lines(FOLLOW_LINES.read(spark, data_dir), path)
    return path
