"""Time series, ranking, traffic and approximate queries over the pageview logs."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.pageviews import (
    automation,
    charts,
    records,
    redirects,
    series,
    similarity,
    sketches,
    traffic,
)
from footfall.plans.scratch import scratch_path
from footfall.queries import inputs
from footfall.sources.tables import PAGEVIEW_LINES, write_parquet


def total_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's total views over the period."""
    return series.total_views(inputs.pageviews(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's 30-day time series and total views."""
    return inputs.all_series(spark, data_dir)


def filter_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series of articles with more than 100,000 views."""
    return inputs.popular_series(spark, data_dir)


def rolling_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each popular article's daily views with a 7-day moving average and running total."""
    return series.rolling_views(inputs.popular_series(spark, data_dir))


def pageview_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which an article's views spike far above its recent baseline."""
    return series.detect_spikes(inputs.all_series(spark, data_dir))


def article_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's active days, peak, median, and longest rising and falling streaks."""
    return series.series_stats(inputs.all_series(spark, data_dir))


def daily_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 100 most-viewed articles with their previous-day rank."""
    return charts.daily_top_articles(inputs.pageviews(spark, data_dir))


def trending_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 articles with the largest week-over-week view gain in the last week."""
    lines_df = PAGEVIEW_LINES.read(spark, data_dir)
    return charts.trending_articles(
        records.clean_pageviews(lines_df, charts.last_two_weeks())
    )


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of views for the top 1 to 100 percent of articles."""
    return charts.traffic_concentration(inputs.pageviews(spark, data_dir))


def title_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles whose views are split across titles that differ only in case."""
    return charts.title_case_variants(inputs.pageviews(spark, data_dir))


def mobile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's desktop views, mobile views and mobile share."""
    return traffic.mobile_share(inputs.pageviews(spark, data_dir))


def domain_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic for all sites by language, access type and day, with subtotals."""
    all_sites_df = records.records(PAGEVIEW_LINES.read(spark, data_dir))
    return traffic.domain_traffic_rollup(records.with_day_index(all_sites_df))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article traffic by site, weekday and hour of the day."""
    return traffic.hourly_traffic_profile(inputs.pageviews(spark, data_dir))


def co_trending_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find popular articles whose views correlate with those of the 100 most-viewed."""
    return similarity.co_trending(inputs.popular_series(spark, data_dir))


def approx_similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each popular article by daily view pattern."""
    return similarity.similar_series(inputs.popular_series(spark, data_dir))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct articles from stored daily sketches."""
    sketches_df = sketches.title_sketches(inputs.pageviews(spark, data_dir))
    return sketches.distinct_title_trend(
        write_parquet(sketches_df, scratch_path(spark, "sketches"))
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's p50, p90 and p99 of views per article."""
    return sketches.view_quantiles(inputs.pageviews(spark, data_dir))


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles with at least 1% of a day's views, using fixed-size heavy hitter sketches."""
    return sketches.heavy_titles(inputs.pageviews(spark, data_dir))


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article's views into crawler bursts, counter glitches and organic traffic."""
    return automation.automated_traffic(inputs.pageviews(spark, data_dir))


def redirect_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles within edit distance 2 of a popular article, each with its likely target."""
    return redirects.redirect_candidates(total_views(spark, data_dir))
