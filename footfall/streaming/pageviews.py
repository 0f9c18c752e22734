"""Streaming pageview aggregations over ``file_name, line`` rows.

Logs that arrive days late must still be counted, so these jobs use no watermark. Their state has
one row per result row. Each batch upserts only the rows it changed, with their full values, which
makes batch retries idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.dates import REPORT_PERIOD, Period
from footfall.functions.numeric import sum_where
from footfall.operators.pageviews.records import (
    clean_pageviews,
    is_article_record,
    parse_lines,
    records,
)
from footfall.operators.pageviews.series import POPULARITY_THRESHOLD, series_aggregates
from footfall.operators.pageviews.traffic import hourly_traffic
from footfall.plans.barriers import computed_once
from footfall.plans.joins import broadcast_if_small
from footfall.plans.scratch import temporary
from footfall.sources.stored import DELETED, KeyedTable
from footfall.streaming.job import StreamJob


class LivePageviewReport(StreamJob):
    """Maintain the popular-article report: ``total_views, title, daily_views``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Period = REPORT_PERIOD,
        threshold: int = POPULARITY_THRESHOLD,
    ) -> None:
        super().__init__(spark, path)
        self.table = KeyedTable(spark, f"{self.path}/report", ["title"])
        self._period = period
        self._threshold = threshold

    def read(self) -> DataFrame:
        return self.table.read()

    def _writers(self, source: DataFrame) -> list[DataStreamWriter]:
        # Negative counts can drop a title from the report. Positive views never decrease, so they
        # identify the titles that may have a stored row; the long tail is never written.
        positive_views = sum_where(F.col("views") > 0, F.col("views")).alias(
            "positive_views"
        )
        is_deleted = (F.col("total_views") <= self._threshold).alias(DELETED)
        updates = (
            clean_pageviews(source, self._period)
            .groupBy("title")
            .agg(*series_aggregates(self._period), positive_views)
            .filter(F.col("positive_views") > self._threshold)
            .select("total_views", "title", "daily_views", is_deleted)
        )
        return [
            self._on_updates(updates, lambda batch_df, _: self.table.upsert(batch_df))
        ]


class LiveHourlyTraffic(StreamJob):
    """Maintain traffic per site: ``view_date, view_hour, domain, line_count, views, max_views``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{self.path}/hours", ["view_date", "view_hour", "domain"]
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writers(self, source: DataFrame) -> list[DataStreamWriter]:
        updates = hourly_traffic(records(source))
        return [
            self._on_updates(updates, lambda batch_df, _: self.table.upsert(batch_df))
        ]


class LiveFileDeliveries(StreamJob):
    """Track each file's delivery count and the statistics of its latest delivery.

    Output columns: ``file_name, deliveries, arrived_at, line_count, article_views``.

    The source must also have ``arrived_at``. Deliveries may span batches and arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.deliveries = KeyedTable(
            spark, f"{self.path}/deliveries", ["file_name", "arrived_at"]
        )
        self.table = KeyedTable(spark, f"{self.path}/files", ["file_name"])

    def read(self) -> DataFrame:
        return self.table.read()

    def _writers(self, source: DataFrame) -> list[DataStreamWriter]:
        updates = (
            computed_once(parse_lines(source), is_article=is_article_record())
            .groupBy("file_name", "arrived_at")
            .agg(
                F.count("*").alias("line_count"),
                sum_where(F.col("is_article"), F.col("views")).alias("article_views"),
            )
        )
        return [self._on_updates(updates, self._store)]

    def _store(self, updates: DataFrame, _: int) -> None:
        with temporary(updates) as updated_deliveries:
            self.deliveries.upsert(updated_deliveries.rows)
            file_names = broadcast_if_small(updated_deliveries.select("file_name"))
            self.table.upsert(
                self.deliveries.read()
                .join(file_names, "file_name", "left_semi")
                .groupBy("file_name")
                .agg(
                    F.count("*").alias("deliveries"),
                    F.max("arrived_at").alias("arrived_at"),
                    F.max_by("line_count", "arrived_at").alias("line_count"),
                    F.max_by("article_views", "arrived_at").alias("article_views"),
                )
            )
