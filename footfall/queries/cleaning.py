"""Queries for each pageview log cleaning step, and audits of the rejected lines."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.pageview_tables import audit_filters
from footfall.operators.pageviews import audits, records
from footfall.plans.scratch import scratch_path
from footfall.queries import inputs
from footfall.sources.tables import PAGEVIEW_LINES
from footfall.sources.text import read_log_folder


def read_pageview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly log files, adding the date and hour parsed from each file name."""
    lines = read_log_folder(spark, inputs.restore_log_files(spark, data_dir))
    return records.with_date_and_hour(lines).select(
        "file_name", "view_date", "view_hour", "line"
    )


def decode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent-decode each log line and split it into fields."""
    return records.tokenize_lines(PAGEVIEW_LINES.read(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and fields of each log line."""
    return records.with_date_and_hour(decode_lines(spark, data_dir)).select(
        "view_date", "fields"
    )


def filter_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and fields of lines with exactly four fields."""
    return records.filter_field_count(tokenize_lines(spark, data_dir))


def project_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select date, domain, title and views from four-field lines, before further filtering."""
    return records.project_pageviews(filter_field_count(spark, data_dir)).drop("fields")


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep four-field lines from the English desktop and mobile sites."""
    return records.filter_domain(project_pageviews(spark, data_dir))


def filter_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep four-field lines whose title is not in an excluded namespace."""
    return records.filter_namespace(project_pageviews(spark, data_dir))


def filter_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep four-field lines whose title is not a file or a disambiguation page."""
    return records.filter_suffix(project_pageviews(spark, data_dir))


def filter_special_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep four-field lines whose title is not a special page such as ``Main_Page``."""
    return records.filter_special_pages(project_pageviews(spark, data_dir))


def filter_first_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep four-field lines whose title does not start with a lowercase ASCII letter."""
    return records.filter_first_letter(project_pageviews(spark, data_dir))


def with_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep lines in the report period and add their zero-based day index."""
    dated_lines = records.with_date_and_hour(PAGEVIEW_LINES.read(spark, data_dir))
    return records.with_day_index(dated_lines).select("view_date", "day_index", "line")


def clean_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed pageviews of English articles in the report period, one row per log line."""
    columns = ["view_date", "day_index", "domain", "title", "views"]
    return inputs.pageviews(spark, data_dir).select(*columns)


def title_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged title's total views and flags for the cleaning rules that reject it."""
    return audits.title_rule_flags(
        records.records(PAGEVIEW_LINES.read(spark, data_dir))
    )


def pageview_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines rejected by each cleaning rule and quarantine them."""
    return audit_filters(
        PAGEVIEW_LINES.read(spark, data_dir), scratch_path(spark, "rejected")
    )


def log_hour_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and a status (missing, flooded or ok) per hour of the report period."""
    return audits.log_hour_audit(PAGEVIEW_LINES.read(spark, data_dir))


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per day with escapes, stray percent signs, invalid UTF-8 or double encoding."""
    return audits.encoding_audit(PAGEVIEW_LINES.read(spark, data_dir))
