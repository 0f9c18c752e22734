"""Traffic by site, device and time of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numeric import safe_divide, sum_where


def with_site(pageviews: DataFrame) -> DataFrame:
    """Add ``language`` and ``access`` (mobile or desktop) from a domain such as ``en.m.d``."""
    domain = F.col("domain")
    is_mobile = domain.endswith(".m") | domain.contains(".m.")
    return pageviews.withColumns(
        {
            "language": F.substring_index(domain, ".", 1),
            "access": F.when(is_mobile, "mobile").otherwise("desktop"),
        }
    )


def mobile_share(pageviews: DataFrame) -> DataFrame:
    """Return desktop views, mobile views and the mobile share for each title."""
    is_mobile = F.col("access") == "mobile"
    views = F.col("views")
    return (
        with_site(pageviews)
        .groupBy("title")
        .agg(
            sum_where(~is_mobile, views).alias("desktop_views"),
            sum_where(is_mobile, views).alias("mobile_views"),
            safe_divide(sum_where(is_mobile, views), F.sum(views)).alias(
                "mobile_share"
            ),
        )
    )


def domain_traffic_rollup(pageviews: DataFrame) -> DataFrame:
    """Roll up lines, views and distinct titles by language, access and date, with all subtotals.

    ``level`` is the number of columns that a row is grouped by.
    """
    group_cols = ["language", "access", "view_date"]
    # The rollup copies each row once per level, so pre-aggregate the hourly rows first.
    per_title_df = (
        with_site(pageviews)
        .groupBy(*group_cols, "title")
        .agg(F.count("*").alias("line_count"), F.sum("views").alias("views"))
    )
    # Count only a title's first row in each group, so no task has to hold a set of titles.
    window = Window.partitionBy("title").orderBy(*group_cols)
    level_keys = [
        F.struct("title", *group_cols[:level]) for level in range(len(group_cols) + 1)
    ]
    first_row_flags = {
        f"first_{level}": F.col("title").isNotNull()
        & ~key.eqNullSafe(F.lag(key).over(window))
        for level, key in enumerate(level_keys)
    }
    grouped = per_title_df.withColumns(first_row_flags).rollup(*group_cols)
    totals_df = grouped.agg(
        (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("line_count").alias("line_count"),
        F.sum("views").alias("views"),
        F.array(*map(F.count_if, first_row_flags)).alias("titles"),
    )
    title_count = F.get("titles", "level").alias("titles")
    return totals_df.select("level", *group_cols, "line_count", "views", title_count)


def hourly_traffic(pageviews: DataFrame) -> DataFrame:
    """Return the line count, total views and maximum views per date, hour and domain."""
    return pageviews.groupBy("view_date", "view_hour", "domain").agg(
        F.count("*").alias("line_count"),
        F.sum("views").alias("views"),
        F.max("views").alias("max_views"),
    )


def hourly_traffic_profile(pageviews: DataFrame) -> DataFrame:
    """Return total and mean views per domain, weekday (1 is Monday) and hour.

    The mean is over the hours that were logged for any domain, so a missing file does not
    lower it.
    """
    hourly_df = hourly_traffic(pageviews).withColumn(
        "weekday", F.weekday("view_date") + 1
    )
    window = Window.partitionBy("weekday", "view_hour")
    logged_df = hourly_df.withColumn(
        "logged_hours", F.size(F.collect_set("view_date").over(window))
    )
    profile_df = logged_df.groupBy("domain", "weekday", "view_hour").agg(
        F.sum("views").alias("views"), F.max("logged_hours").alias("logged_hours")
    )
    return profile_df.withColumn("mean_views", F.col("views") / F.col("logged_hours"))
