"""Article rankings and view distributions. Ties are broken by title in ascending order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import REPORT_PERIOD, Period
from footfall.functions.numeric import safe_divide, sum_where
from footfall.operators.pageviews.series import DAYS_PER_WEEK, daily_totals, total_views
from footfall.plans.joins import skew_join
from footfall.plans.ordering import (
    with_range_slices,
    top_per_group,
    top_rows,
    with_running_totals,
)
from footfall.plans.scratch import Checkpoint, materialize


def daily_top_articles(pageviews: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most-viewed articles per date, with their previous day's rank, if any."""
    rankings = top_per_group(
        daily_totals(pageviews), k, "view_date", F.desc("views"), "title"
    )
    title_window = Window.partitionBy("title").orderBy("view_date")
    ranked_previous_day = F.lag("view_date").over(title_window) == F.date_sub(
        "view_date", 1
    )
    previous_position = F.when(
        ranked_previous_day, F.lag("position").over(title_window)
    )
    return rankings.select(
        "view_date",
        "position",
        "title",
        "views",
        previous_position.alias("previous_position"),
    )


def last_two_weeks(period: Period = REPORT_PERIOD) -> Period:
    """Return the last two weeks of ``period``, the only dates ``trending_articles`` needs."""
    return Period(
        period.shifted(period.days - 2 * DAYS_PER_WEEK).start, 2 * DAYS_PER_WEEK
    )


def trending_articles(
    pageviews: DataFrame, period: Period = REPORT_PERIOD, k: int = 100
) -> DataFrame:
    """Return the top ``k`` articles by week-over-week view gain in the period's last week."""
    previous_week = Period(last_two_weeks(period).start, DAYS_PER_WEEK)
    view_date = F.col("view_date")
    views = F.col("views")
    weekly_views = pageviews.groupBy("title").agg(
        sum_where(previous_week.contains(view_date), views).alias("earlier_views"),
        sum_where(
            previous_week.shifted(DAYS_PER_WEEK).contains(view_date), views
        ).alias("recent_views"),
    )
    gains = weekly_views.withColumn(
        "gain", F.col("recent_views") - F.col("earlier_views")
    )
    top_gainers = top_rows(gains.filter("gain > 0"), k, F.desc("gain"), "title")
    return top_gainers.withColumn(
        "growth", safe_divide(F.col("gain"), F.col("earlier_views"))
    )


def traffic_concentration(pageviews: DataFrame) -> DataFrame:
    """Return the cumulative views and view share of the top N% of articles, for N from 1 to 100.

    Articles with equal totals are grouped into one tier, which reduces the long tail to a few
    rows. Each tier is then exploded into the percentiles that fall within it.
    """
    tiers = (
        total_views(pageviews).groupBy("total_views").agg(F.count("*").alias("size"))
    )
    views_per_title = F.col("total_views")
    tier_size = F.col("size")
    sliced_tiers = with_range_slices(tiers, views_per_title.desc())
    all_titles, all_views = sliced_tiers.agg(
        F.sum(tier_size), F.sum(views_per_title * tier_size)
    ).first()
    running_totals = with_running_totals(
        sliced_tiers,
        [],
        [views_per_title.desc()],
        titles_so_far=tier_size,
        views_so_far=views_per_title * tier_size,
    ).withColumn("all_titles", F.lit(all_titles).cast("long"))
    first_percentile = F.expr("(titles_so_far - size) * 100 div all_titles + 1")
    last_percentile = F.expr("titles_so_far * 100 div all_titles")
    percentiles = F.when(
        first_percentile <= last_percentile,
        F.sequence(first_percentile, last_percentile),
    )
    by_percentile = running_totals.withColumn(
        "top_percent", F.explode(percentiles)
    ).withColumn("titles", F.expr("(all_titles * top_percent + 99) div 100"))
    cumulative_views = (
        F.col("views_so_far")
        - (F.col("titles_so_far") - F.col("titles")) * views_per_title
    )
    return by_percentile.select(
        F.col("top_percent").cast("int"),
        "titles",
        cumulative_views.alias("views"),
        views_per_title.alias("lowest_total"),
        safe_divide(cumulative_views, F.lit(all_views).cast("long")).alias(
            "view_share"
        ),
    )


def title_case_variants(pageviews: DataFrame) -> DataFrame:
    """Return titles that differ from another title only by case.

    ``main_title`` is the most-viewed variant in each group.
    """
    totals = materialize(total_views(pageviews)).withColumn("lowered", F.lower("title"))
    # Bitwise NOT reverses the sort order of 64-bit integers without overflowing.
    sort_key = F.struct(F.bitwise_not("total_views"), "title")
    groups = totals.groupBy("lowered").agg(
        F.min(sort_key)["title"].alias("main_title"),
        F.count("*").alias("variants"),
        F.sum("total_views").alias("group_views"),
    )
    return skew_join(totals, Checkpoint(groups.filter("variants > 1")), "lowered").drop(
        "lowered"
    )
