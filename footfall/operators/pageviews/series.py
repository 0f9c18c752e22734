"""Build and analyze daily time series of views per article.

A **series** row is ``title, total_views, daily_views``, with one sum for each day of the period.
Building it takes a single shuffle, and map-side partial aggregation prevents skew from hot titles.
Per-series analysis then works within the row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import REPORT_PERIOD, Period
from footfall.functions.numeric import array_sum, longest_run
from footfall.plans.barriers import computed_once

POPULARITY_THRESHOLD = 100_000
DAYS_PER_WEEK = 7


def total_views(pageviews: DataFrame) -> DataFrame:
    """Sum views per title, returning ``title, total_views``."""
    return pageviews.groupBy("title").agg(F.sum("views").alias("total_views"))


def daily_totals(pageviews: DataFrame) -> DataFrame:
    """Return ``view_date, title, views, line_count`` for each date on which a title has records."""
    return pageviews.groupBy("view_date", "title").agg(
        F.sum("views").alias("views"), F.count("*").alias("line_count")
    )


def series_aggregates(period: Period = REPORT_PERIOD) -> list[Column]:
    """Return the ``total_views`` and ``daily_views`` aggregates over ``day_index, views``."""
    daily_sums_sql = ", ".join(
        f"sum(if(day_index = {day}, views, 0))" for day in range(period.days)
    )
    return [
        F.sum("views").alias("total_views"),
        F.expr(f"array({daily_sums_sql})").alias("daily_views"),
    ]


def daily_series(
    pageviews: DataFrame, period: Period = REPORT_PERIOD, by: Sequence[str] = ("title",)
) -> DataFrame:
    """Aggregate clean records into one series per title, with 0 on days without records."""
    return pageviews.groupBy(*by).agg(*series_aggregates(period))


def filter_popular(
    series: DataFrame, threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Keep the articles whose total is strictly above ``threshold``."""
    return series.filter(F.col("total_views") > threshold)


def popular_report(
    series: DataFrame, threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return popular articles in report column order: ``total_views, title, daily_views``."""
    return filter_popular(series, threshold).select(
        "total_views", "title", "daily_views"
    )


def shift_series(
    series: DataFrame, new_pageviews: DataFrame, period: Period
) -> DataFrame:
    """Drop the oldest day of each series and append the pageviews of the day after ``period``.

    Adds ``previous_total``. Titles whose new series is all zeros are dropped to prevent unbounded
    growth of the stored series.
    """
    new_totals = new_pageviews.groupBy("title").agg(F.sum("views").alias("added"))
    zero = F.lit(0).cast("long")
    previous_views = F.coalesce("daily_views", F.array_repeat(zero, period.days))
    shifted = series.join(new_totals, "title", "full").select(
        "title",
        F.slice(
            F.array_append(previous_views, F.coalesce("added", zero)), 2, period.days
        ).alias("days"),
        F.coalesce("total_views", zero).alias("previous_total"),
    )
    return shifted.filter(F.exists("days", lambda views: views != 0)).select(
        "title",
        array_sum(F.col("days")).alias("total_views"),
        F.col("days").alias("daily_views"),
        "previous_total",
    )


def _explode_days(series: DataFrame, period: Period) -> DataFrame:
    exploded = series.select(
        "title", "daily_views", F.posexplode("daily_views").alias("day", "views")
    )
    return exploded.withColumn("view_date", period.date_at(F.col("day")))


def rolling_views(series: DataFrame, period: Period = REPORT_PERIOD) -> DataFrame:
    """Return the day-over-day change, 7-day moving average and running total per title and date."""
    day = F.col("day")
    trailing_week = F.slice("daily_views", day - DAYS_PER_WEEK + 2, DAYS_PER_WEEK)
    return _explode_days(series, period).select(
        "title",
        "view_date",
        "views",
        (F.col("views") - F.get("daily_views", day - 1)).alias("day_change"),
        F.when(
            day >= DAYS_PER_WEEK - 1, array_sum(trailing_week) / DAYS_PER_WEEK
        ).alias("week_mean"),
        array_sum(F.slice("daily_views", 1, day + 1)).alias("running_views"),
    )


def detect_spikes(
    series: DataFrame,
    period: Period = REPORT_PERIOD,
    min_views: int = 1000,
    factor: int = 5,
) -> DataFrame:
    """Return days with at least ``min_views`` views and more than ``factor`` times the baseline.

    ``baseline`` is the median of the previous seven days.
    """
    candidates = _explode_days(series, period).filter(
        (F.col("day") >= DAYS_PER_WEEK) & (F.col("views") >= min_views)
    )
    previous_week = F.slice(
        "daily_views", F.col("day") - DAYS_PER_WEEK + 1, DAYS_PER_WEEK
    )
    return (
        computed_once(
            candidates, baseline=F.sort_array(previous_week)[DAYS_PER_WEEK // 2]
        )
        .filter(F.col("views") > F.col("baseline").cast("decimal(20,0)") * factor)
        .select("title", "view_date", "views", "baseline")
    )


def series_stats(series: DataFrame, period: Period = REPORT_PERIOD) -> DataFrame:
    """Summarize each series: active days, earliest peak, median, longest rise and fall."""
    daily_views = F.col("daily_views")
    sorted_views = F.sort_array(daily_views)
    median = (
        sorted_views[(period.days - 1) // 2] / 2 + sorted_views[period.days // 2] / 2
    )
    prev_views = F.slice(daily_views, 1, period.days - 1)
    curr_views = F.slice(daily_views, 2, period.days - 1)
    return series.select(
        "title",
        "total_views",
        F.size(F.filter(daily_views, lambda views: views > 0)).alias("active_days"),
        period.date_at(
            F.array_position(daily_views, F.array_max(daily_views)) - 1
        ).alias("peak_date"),
        F.array_max(daily_views).alias("peak_views"),
        median.alias("median_views"),
        longest_run(
            F.zip_with(prev_views, curr_views, lambda prev, curr: curr > prev)
        ).alias("longest_rise"),
        longest_run(
            F.zip_with(prev_views, curr_views, lambda prev, curr: curr < prev)
        ).alias("longest_fall"),
    )


def report_changes(
    old_series: DataFrame,
    new_series: DataFrame,
    period: Period = REPORT_PERIOD,
    threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Compare two snapshots and return the titles popular in either, with their new series.

    ``status`` is ``entered`` or ``left`` if popular in only one, otherwise ``changed`` or ``same``.
    """
    zeros = F.array_repeat(F.lit(0).cast("long"), period.days)
    old_renamed = old_series.select("title", "total_views", "daily_views").toDF(
        "title", "old_total", "old"
    )
    joined = old_renamed.join(new_series, "title", "full").fillna(0)
    was_popular = F.col("old_total") > threshold
    is_popular = F.col("total_views") > threshold
    status = (
        F.when(~was_popular, "entered")
        .when(~is_popular, "left")
        .when(F.col("old") != F.col("daily_views"), "changed")
        .otherwise("same")
    )
    return joined.filter(was_popular | is_popular).select(
        "title",
        "old_total",
        "total_views",
        F.coalesce("daily_views", zeros).alias("daily_views"),
        status.alias("status"),
    )
