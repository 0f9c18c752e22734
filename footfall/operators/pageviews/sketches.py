"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import REPORT_PERIOD, Period
from footfall.operators.pageviews.series import DAYS_PER_WEEK, daily_totals
from footfall.plans.ordering import top_per_group

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error below 1%.
_DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error within 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_SUMMARY_SCHEMA = pa.schema(
    {"view_date": pa.date32(), "title": pa.string(), "views": pa.int64()}
)


def title_sketches(pageviews: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of titles per date, as ``view_date, sketch``."""
    sketch = F.hll_sketch_agg("title", _DISTINCT_PRECISION)
    return pageviews.groupBy("view_date").agg(sketch.alias("sketch"))


def _distinct_where(condition: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(F.when(condition, F.col("sketch"))))


def distinct_titles(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate a period's distinct ``titles`` from ``title_sketches`` output, as a single row."""
    return sketches.agg(
        _distinct_where(period.contains(F.col("view_date"))).alias("titles")
    )


def distinct_title_trend(
    sketches: DataFrame, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct title counts for every date."""
    # Replicate each sketch to its own and all later dates; the calendar fills in missing dates.
    exploded_df = (
        sketches.filter(period.contains(F.col("view_date")))
        .select("sketch", period.index_of(F.col("view_date")).alias("own_day"))
        .withColumn("day", F.explode(F.sequence("own_day", F.lit(period.days - 1))))
    )
    calendar_df = sketches.sparkSession.range(0, period.days, numPartitions=1).toDF(
        "day"
    )
    age_days = F.col("day") - F.col("own_day")
    return (
        exploded_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy(period.date_at(F.col("day")).alias("view_date"))
        .agg(
            _distinct_where(age_days == 0).alias("day_titles"),
            _distinct_where(age_days < DAYS_PER_WEEK).alias("week_titles"),
            _distinct_where(age_days >= 0).alias("titles_so_far"),
        )
    )


def view_quantiles(pageviews: DataFrame) -> DataFrame:
    """Return each date's title count and approximate p50, p90 and p99 of views per title."""
    sketches = (
        daily_totals(pageviews)
        .groupBy("view_date")
        .agg(
            F.count("*").alias("titles"),
            F.kll_sketch_agg_bigint("views", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(probability)).alias(name)
        for name, probability in _QUANTILES.items()
    ]
    return sketches.select("view_date", "titles", *quantiles)


def heavy_titles(
    pageviews: DataFrame, share: float = 0.01, error: float = 0.002
) -> DataFrame:
    """Find heavy hitters in one pass: titles with at least ``share`` of a date's positive views.

    Each task keeps a weighted Misra-Gries summary of ``1 / error`` titles per date, so the
    shuffle does not grow with the number of titles. ``estimated_views`` never overestimates, and
    underestimates by at most ``error * day_views``. Titles within that margin of the threshold
    may also be returned.
    """
    if not 0 < error < share:
        raise ValueError(
            f"the error must lie between 0 and the share {share}, not at {error}"
        )
    capacity = ceil(1 / error)

    def update_counters(counters: pa.Table, new_rows: pa.Table) -> pa.Table:
        combined = pa.concat_tables([counters, new_rows])
        groups = combined.group_by(["view_date", "title"], use_threads=False)
        summed = groups.aggregate([("views", "sum")])
        views = summed["views_sum"].to_numpy()
        cutoff = (
            np.partition(views, -capacity - 1)[-capacity - 1]
            if len(views) > capacity
            else 0
        )
        decremented = [summed["view_date"], summed["title"], views - cutoff]
        return pa.table(decremented, schema=new_rows.schema).filter(views > cutoff)

    def build_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, totals = {}, Counter()
        for batch in map(pa.table, batches):
            for day in batch["view_date"].unique().to_pylist():
                day_rows = batch.filter(pc.equal(batch["view_date"], day))
                counters[day] = update_counters(
                    counters.get(day, day_rows[:0]), day_rows
                )
                totals[day] += pc.sum(day_rows["views"]).as_py()
        for day, summary in counters.items():
            # Emit the decremented views under a null title to keep the daily total exact.
            residual = {
                "view_date": day,
                "views": totals[day] - summary["views"].to_numpy().sum(),
            }
            yield pa.RecordBatch.from_pylist(
                [*summary.to_pylist(), residual], _SUMMARY_SCHEMA
            )

    positive_df = pageviews.filter(F.col("views") > 0).select(
        "view_date", "title", "views"
    )
    summary_df = positive_df.mapInArrow(
        build_summaries, "view_date date, title string, views bigint"
    )
    merged_df = summary_df.groupBy("view_date", "title").agg(
        F.sum("views").alias("estimated_views")
    )
    # Upper bound on the titles per date that can reach the threshold, plus one for the null title.
    max_titles = ceil(1 / (share - error)) + 1
    top_df = top_per_group(
        merged_df, max_titles, "view_date", F.desc("estimated_views")
    )
    totals_df = merged_df.groupBy("view_date").agg(
        F.sum("estimated_views").alias("day_views")
    )
    is_heavy_hitter = F.col("estimated_views") >= (share - error) * F.col("day_views")
    candidates_df = top_df.filter(F.col("title").isNotNull()).drop("position")
    return candidates_df.join(totals_df, "view_date").filter(is_heavy_hitter)
