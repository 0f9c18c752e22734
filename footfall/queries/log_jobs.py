"""End-to-end batch jobs over the pageview logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import REPORT_PERIOD
from footfall.jobs import pageview_reports, pageview_tables
from footfall.jobs.backfill import PerFileViewsTable, backfill
from footfall.plans.scratch import scratch_path
from footfall.queries import inputs
from footfall.sources import text
from footfall.sources.stored import DatePartitionedTable
from footfall.sources.tables import FILTER_RULES, LATE_PAGEVIEW_LINES, PAGEVIEW_LINES

_FIRST_LOAD_THROUGH = date(2018, 3, 22)


def pageview_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the popular-article text report from a directory of hourly logs."""
    log_dir = inputs.restore_log_files(spark, data_dir)
    return pageview_reports.write_pageview_report(
        spark, log_dir, scratch_path(spark, "report")
    )


def write_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the time series of all articles as TSV and read them back."""
    series_df = inputs.all_series(spark, data_dir)
    path = scratch_path(spark, "series")
    text.write_tsv(series_df, path)
    return text.read_tsv(spark, path, series_df.schema)


def report_by_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write popular-article reports for several sites, each with its own filter rules."""
    return pageview_reports.write_rule_set_reports(
        PAGEVIEW_LINES.read(spark, data_dir),
        FILTER_RULES.read(spark, data_dir),
        scratch_path(spark, "reports"),
    )


def pageview_report_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the report period's time series, then roll the report forward by one day."""
    lines_df = PAGEVIEW_LINES.read(spark, data_dir)
    report = pageview_reports.RollingReport(spark, scratch_path(spark, "rolling"))
    report.start(lines_df, REPORT_PERIOD)
    report.add_day(lines_df, REPORT_PERIOD.shifted(1).end)
    return report.popular()


def pageview_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs of all sites into a typed hourly table, quarantining malformed lines."""
    return pageview_tables.load_hourly_table(
        PAGEVIEW_LINES.read(spark, data_dir),
        scratch_path(spark, "hourly"),
        scratch_path(spark, "rejected"),
    )


def pageview_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily article views in three runs: initial load, incremental load and no-op rerun."""
    lines_df = PAGEVIEW_LINES.read(spark, data_dir)
    path = scratch_path(spark, "daily")
    for end_date in (_FIRST_LOAD_THROUGH, date.max, date.max):
        pageview_tables.load_daily_views(lines_df, path, end_date)
    return DatePartitionedTable(spark, path).read()


def pageview_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late and redelivered files into stored pageviews and return the report diff."""
    views_table = PerFileViewsTable(spark, scratch_path(spark, "file-views"))
    views_table.load(PAGEVIEW_LINES.read(spark, data_dir))
    return backfill(
        views_table,
        LATE_PAGEVIEW_LINES.read(spark, data_dir),
        scratch_path(spark, "report"),
    )


def title_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log lines for a deterministic 10% sample of articles."""
    lines_df = PAGEVIEW_LINES.read(spark, data_dir)
    return pageview_tables.write_title_sample(lines_df, scratch_path(spark, "sample"))


def title_completion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 10 articles per title prefix from a directory of hourly logs."""
    log_dir = inputs.restore_log_files(spark, data_dir)
    return pageview_reports.write_title_completions(
        spark, log_dir, scratch_path(spark, "completions")
    )
