"""Jobs that load raw log lines into typed tables and write raw-line extracts."""

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from footfall.functions.dates import REPORT_PERIOD, Period, is_in_dates, log_date
from footfall.operators.pageviews.audits import (
    OUTCOME_KEPT,
    OUTCOMES,
    funnel_steps,
    line_outcomes,
    outcome_counts,
)
from footfall.operators.pageviews.records import (
    article_records,
    clean_pageviews,
    malformed_lines,
    records,
)
from footfall.operators.pageviews.sampling import sample_titles
from footfall.operators.pageviews.series import daily_totals
from footfall.sources.files import require_path_absent
from footfall.sources.stored import DatePartitionedTable, SnapshotTable
from footfall.sources.tables import PAGEVIEW_LINES, create_local_df


def load_hourly_table(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Aggregate records from all sites by hour, domain and title; store and return the table.

    Malformed lines are quarantined with their file name and rejection reason.
    """
    spark = lines.sparkSession
    hourly_df = (
        records(lines)
        .groupBy("view_date", "view_hour", "domain", "title")
        .agg(F.count("*").alias("line_count"), F.sum("views").alias("views"))
    )
    SnapshotTable(spark, quarantine_path).replace(malformed_lines(lines))
    table = DatePartitionedTable(spark, table_path)
    table.replace(hourly_df)
    return table.read()


def get_log_dates(lines: DataFrame) -> set[date]:
    """Return the dates that have log files, reading only the file names."""
    file_names = lines.select("file_name").distinct()
    dates_df = file_names.select(log_date(F.col("file_name")).alias("day")).distinct()
    # Drop nulls on the driver: a pushed-down filter would parse the file name of every line.
    return {row.day for row in dates_df.collect()} - {None}


def load_daily_views(
    lines: DataFrame, table_path: str, through: date = date.max
) -> list[date]:
    """Incrementally load article views for missing dates and return the dates loaded.

    Dates after ``through`` are deferred to a later run, as their logs may still be arriving.
    A date is marked complete only after the entire load has been written.
    """
    table = DatePartitionedTable(lines.sparkSession, table_path)
    missing_dates = get_log_dates(lines) - table.complete_dates()
    pending_dates = sorted(day for day in missing_dates if day <= through)
    if pending_dates:
        load_period = Period(
            pending_dates[0], (pending_dates[-1] - pending_dates[0]).days + 1
        )
        lines = lines.filter(load_period.may_hold_file(F.col("file_name")))
    if pending_dates or not table.exists():
        pageviews = article_records(lines).filter(
            is_in_dates(F.col("view_date"), pending_dates)
        )
        table.replace_dates(daily_totals(pageviews), pending_dates)
    return pending_dates


def audit_filters(
    lines: DataFrame, quarantine_path: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Quarantine all rejected lines and return the number removed by each cleaning step.

    Outcome counts are observed during the quarantine write, so the logs are scanned only once.
    """
    spark = lines.sparkSession
    observation = Observation()
    outcomes = line_outcomes(lines, period).observe(observation, *outcome_counts())
    SnapshotTable(spark, quarantine_path).replace(
        outcomes.filter(F.col("outcome") != OUTCOME_KEPT)
    )
    schema = ", ".join(f"{name} bigint" for name in OUTCOMES)
    totals = [observation.get[name] for name in OUTCOMES]
    return funnel_steps(create_local_df(spark, [totals], schema))


def write_title_sample(
    lines: DataFrame,
    output_path: str,
    fraction: float = 0.1,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Write the valid raw lines for a sample of articles, for use as input to test runs.

    Returns ``title, line_count, total_views`` for the written sample.
    """
    spark = lines.sparkSession
    require_path_absent(spark, output_path)
    sampled_df = sample_titles(clean_pageviews(lines, period), fraction)
    sampled_df.select("file_name", "line").write.parquet(output_path)
    return (
        clean_pageviews(PAGEVIEW_LINES.read_path(spark, output_path), period)
        .groupBy("title")
        .agg(F.count("*").alias("line_count"), F.sum("views").alias("total_views"))
    )
