"""Backfill stored pageviews from late-arriving or redelivered hourly files.

Rows with the same ``file_name`` and ``arrived_at`` form one complete **delivery** of that file.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import REPORT_PERIOD, Period, is_in_dates
from footfall.functions.numeric import sum_where
from footfall.jobs.pageview_tables import get_log_dates
from footfall.operators.pageviews.records import (
    is_article_record,
    parse_lines,
    with_day_index,
)
from footfall.operators.pageviews.series import (
    POPULARITY_THRESHOLD,
    daily_series,
    popular_report,
    report_changes,
)
from footfall.plans.barriers import computed_once
from footfall.plans.joins import skew_join
from footfall.plans.scratch import Checkpoint, materialize
from footfall.sources.stored import DatePartitionedTable, TextReport

_DELIVERY_KEY_COLUMNS = ["file_name", "arrived_at"]


def _aggregate_views_by_delivery(deliveries: DataFrame) -> DataFrame:
    # Non-article lines get a null title so that a delivery with no articles is still recorded.
    dated_records = parse_lines(deliveries).filter(F.col("view_date").isNotNull())
    return (
        computed_once(dated_records, title=F.when(is_article_record(), F.col("title")))
        .groupBy("view_date", *_DELIVERY_KEY_COLUMNS, "title")
        .agg(sum_where(F.col("title").isNotNull(), F.col("views")).alias("views"))
    )


class PerFileViewsTable:
    """Article views stored per log file, so each file's rows can be replaced independently."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DatePartitionedTable(spark, path)

    def load(self, lines: DataFrame) -> None:
        """Load the views from the original log files, which any delivery supersedes."""
        original_lines = lines.withColumn(
            "arrived_at", F.lit(None).cast("timestamp_ntz")
        )
        self.table.replace(_aggregate_views_by_delivery(original_lines))

    def merge(self, deliveries: DataFrame) -> list[date]:
        """Upsert each file's latest delivery if it is newer than the stored one.

        Returns the dates of the rewritten partitions; other partitions are untouched. The merge
        is idempotent and independent of delivery order.
        """
        incoming = materialize(_aggregate_views_by_delivery(deliveries))
        latest_incoming = incoming.groupBy("view_date", "file_name").agg(
            F.max("arrived_at").alias("arrived_at")
        )
        latest_stored = (
            self._stored_on(get_log_dates(incoming))
            .groupBy("file_name")
            .agg(F.max("arrived_at").alias("held_since"))
        )
        joined = latest_incoming.join(latest_stored, "file_name", "left")
        newer_deliveries = Checkpoint(
            joined.filter("held_since IS NULL OR arrived_at > held_since")
        )
        changed_dates = sorted(get_log_dates(newer_deliveries.rows))
        if changed_dates:
            update_keys = newer_deliveries.select(*_DELIVERY_KEY_COLUMNS)
            unchanged = skew_join(
                self._stored_on(changed_dates), update_keys, "file_name", "left_anti"
            )
            updates = skew_join(
                incoming, update_keys, _DELIVERY_KEY_COLUMNS, "left_semi"
            )
            self.table.replace_dates(unchanged.unionByName(updates), changed_dates)
        return changed_dates

    def series(self, period: Period = REPORT_PERIOD) -> DataFrame:
        """Return the daily series from the current snapshot, unaffected by later merges."""
        articles = self.table.read().filter(F.col("title").isNotNull())
        return daily_series(with_day_index(articles, period), period)

    def _stored_on(self, dates: Iterable[date]) -> DataFrame:
        return self.table.read().filter(is_in_dates(F.col("view_date"), dates))


def backfill(
    views_table: PerFileViewsTable,
    deliveries: DataFrame,
    report_path: str,
    period: Period = REPORT_PERIOD,
    threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Merge the deliveries, publish the corrected report, and return the report changes."""
    previous_series = views_table.series(period)
    views_table.merge(deliveries)
    changes = materialize(
        report_changes(previous_series, views_table.series(period), period, threshold)
    )
    TextReport(deliveries.sparkSession, report_path).replace(
        popular_report(changes, threshold)
    )
    return changes
