"""Separate crawler traffic and counter errors from organic views.

Logs carry no client information, so detection relies on patterns in the view counts:

* A **crawler** requests many pages about equally often. It appears as a flooded hour in which one
  magnitude bucket has far more lines than usual. Other lines in that hour are kept.
* A **negative count** is always a counter error.
* A **burst** far exceeds the article's baseline for one or more hours and then ends abruptly,
  whereas event-driven organic traffic decays gradually. Bursts are capped at the baseline, which
  is a median, so recurring anomalies cannot mask each other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numeric import sum_where
from footfall.operators.pageviews.audits import FLOOD_FACTOR, is_flooded
from footfall.operators.pageviews.series import POPULARITY_THRESHOLD
from footfall.plans.barriers import computed_once
from footfall.plans.scratch import materialize

_HOUR_KEYS = ["view_date", "view_hour"]
# Shorter hourly series are zero-padded to this length, since unlogged hours had no views.
_MIN_HOURS = 24
# Decay is gradual if traffic persists for this many logged hours after dropping below half,
# each within a day of the previous one.
_DECAY_HOURS = 2
_NON_POSITIVE_BUCKET = -1


def _detect_crawler_buckets(title_buckets: DataFrame, flood_factor: int) -> DataFrame:
    """Return the (hour, magnitude) buckets dominated by crawlers, at most 63 rows per hour."""
    line_count = F.col("lines")
    bucket_counts = title_buckets.groupBy(*_HOUR_KEYS, "magnitude").agg(
        F.sum(line_count).alias("lines")
    )
    hourly_counts = bucket_counts.groupBy(*_HOUR_KEYS).agg(
        F.sum(line_count).alias("lines")
    )
    flood_flags = hourly_counts.select(
        *_HOUR_KEYS, is_flooded(line_count, flood_factor).alias("flooded")
    )
    flagged = bucket_counts.join(flood_flags, _HOUR_KEYS)
    baseline = F.median(F.when(~F.col("flooded"), line_count)).over(
        Window.partitionBy("magnitude")
    )
    is_crawler = F.col("flooded") & (
        line_count > flood_factor * F.coalesce(baseline, F.lit(1))
    )
    return (
        flagged.select(*_HOUR_KEYS, "magnitude", is_crawler.alias("crawled"))
        .filter("crawled")
        .filter(F.col("magnitude") != _NON_POSITIVE_BUCKET)
    )


def _median(values: Column) -> Column:
    return F.get(F.sort_array(values), (F.size(values) / 2).cast("int"))


def _decays_gradually(hours: Column, index: Column, burst_factor: int) -> Column:
    """Return whether views decay gradually after the hour at ``index``."""
    views = F.get(hours, index)["views"]
    later_hours = F.slice(hours, index + 2, F.size(hours))
    drop_position = F.array_position(
        F.transform(later_hours, lambda hour: hour["views"] < views / 2), True
    )
    decay_window = F.slice(
        later_hours, F.greatest(drop_position, F.lit(1)).cast("int"), _DECAY_HOURS
    )
    sustained_hours = F.filter(
        decay_window,
        lambda hour: (hour["views"] >= views / burst_factor) & hour["soon"],
    )
    return (drop_position > 0) & (F.size(sustained_hours) == _DECAY_HOURS)


def _with_burst_views(
    titles: DataFrame, burst_factor: int, min_burst: int
) -> DataFrame:
    """Add ``burst_views`` to each title. The ``hours`` array must be sorted chronologically."""
    zero_padding = F.array_repeat(F.lit(0).cast("long"), _MIN_HOURS - F.size("hours"))
    padded_views = F.concat("hours.views", zero_padding)
    median_views = F.col("level")
    median_abs_deviation = _median(
        F.transform(padded_views, lambda views: F.abs(views - median_views))
    )
    burst_threshold = F.greatest(
        (median_views.cast("double") + median_abs_deviation) * burst_factor,
        F.lit(min_burst - 1),
    )

    def get_excess_views(hour: Column, index: Column) -> Column:
        exceeds_threshold = hour["views"] > F.col("ceiling")
        is_burst = exceeds_threshold & ~_decays_gradually(
            F.col("hours"), index, burst_factor
        )
        return F.when(is_burst, hour["views"] - F.col("usual")).otherwise(0)

    title_stats = computed_once(
        computed_once(titles, level=_median(padded_views)), ceiling=burst_threshold
    )
    inlier_views = F.filter("hours.views", lambda views: views <= F.col("ceiling"))
    title_stats = computed_once(
        title_stats, usual=F.coalesce(_median(inlier_views), F.lit(0))
    )
    burst_views = F.aggregate(
        F.transform("hours", get_excess_views),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    return title_stats.withColumn("burst_views", burst_views)


def automated_traffic(
    pageviews: DataFrame,
    threshold: int = POPULARITY_THRESHOLD,
    flood_factor: int = FLOOD_FACTOR,
    burst_factor: int = 20,
    min_burst: int = 10_000,
) -> DataFrame:
    """Split each title's ``total_views`` into crawler, negative, burst and organic views.

    A burst has at least ``min_burst`` views per hour, exceeds ``burst_factor`` times the sum of the
    median and the median absolute deviation, and then drops abruptly by that factor. A spike that
    lasts to the end of the logs counts as a burst until its decay is observed. ``verdict`` is
    ``popular`` if organic views exceed ``threshold``, ``inflated`` if only the total does, and
    ``ordinary`` otherwise.
    """
    views = F.col("views")
    magnitude = F.when(views > 0, F.floor(F.log2(views))).otherwise(
        _NON_POSITIVE_BUCKET
    )
    title_buckets = materialize(
        pageviews.groupBy("title", *_HOUR_KEYS, magnitude.alias("magnitude")).agg(
            F.count("*").alias("lines"), F.sum(views).alias("views")
        )
    )
    crawler_buckets = F.broadcast(_detect_crawler_buckets(title_buckets, flood_factor))
    is_crawler = F.col("crawled").isNotNull()
    hourly_views = (
        title_buckets.join(crawler_buckets, [*_HOUR_KEYS, "magnitude"], "left")
        .groupBy("title", *_HOUR_KEYS)
        .agg(
            sum_where(is_crawler, views).alias("crawler"),
            sum_where(views < 0, views).alias("negative"),
            sum_where(~is_crawler & (views > 0), views).alias("views"),
        )
    )
    # At this point each title has at most one row per hour of the period.
    epoch_hour = F.unix_date("view_date") * 24 + F.col("view_hour")
    is_within_day = (
        epoch_hour
        - F.lag(epoch_hour).over(Window.partitionBy("title").orderBy(epoch_hour))
        <= 24
    )
    title_totals = (
        hourly_views.withColumns({"number": epoch_hour, "soon": is_within_day})
        .groupBy("title")
        .agg(
            F.sum(views).alias("views"),
            F.sum("crawler").alias("crawler_views"),
            F.sum("negative").alias("negative_views"),
            F.sort_array(F.collect_list(F.struct("number", "views", "soon"))).alias(
                "hours"
            ),
        )
    )
    breakdown = _with_burst_views(title_totals, burst_factor, min_burst).selectExpr(
        "title",
        "views + crawler_views + negative_views AS total_views",
        "crawler_views",
        "negative_views",
        "burst_views",
        "views - burst_views AS organic_views",
    )
    verdict = (
        F.when(F.col("organic_views") > threshold, "popular")
        .when(F.col("total_views") > threshold, "inflated")
        .otherwise("ordinary")
    )
    return breakdown.withColumn("verdict", verdict)
