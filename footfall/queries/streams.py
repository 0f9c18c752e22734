"""Streaming jobs, each replayed from an archived table with intermediate restarts."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.scratch import scratch_path
from footfall.queries import inputs
from footfall.sources.tables import (
    FOLLOW_CHANGES,
    FOLLOW_LINES,
    LATE_PAGEVIEW_LINES,
    PAGEVIEW_LINES,
)
from footfall.streaming import activity, followers, pageviews
from footfall.streaming.replay import replay


def stream_pageview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the popular-article report as logs arrive."""
    job = pageviews.LivePageviewReport(spark, scratch_path(spark, "stream"))
    return replay(job, PAGEVIEW_LINES.read(spark, data_dir))


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic per site as logs arrive."""
    job = pageviews.LiveHourlyTraffic(spark, scratch_path(spark, "stream"))
    return replay(job, PAGEVIEW_LINES.read(spark, data_dir))


def stream_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track metrics for the latest version of each late or redelivered log file."""
    job = pageviews.LiveFileDeliveries(spark, scratch_path(spark, "stream"))
    return replay(job, LATE_PAGEVIEW_LINES.read(spark, data_dir))


def stream_top_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 100 most-followed users as edge lines arrive."""
    job = followers.LiveTopFollowed(spark, scratch_path(spark, "stream"))
    return replay(job, FOLLOW_LINES.read(spark, data_dir))


def stream_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-user follower counts from change events that may arrive out of order."""
    job = followers.LiveFollowerCounts(spark, scratch_path(spark, "stream"))
    job.create(inputs.edges(spark, data_dir))
    return replay(job, FOLLOW_CHANGES.read(spark, data_dir))


def stream_follow_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for accounts followed by 10 or more users within an hour."""
    job = activity.LiveFollowBursts(spark, scratch_path(spark, "stream"))
    return replay(job, FOLLOW_CHANGES.read(spark, data_dir))


def stream_follow_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's follow and unfollow events as they arrive."""
    job = activity.LiveFollowSessions(spark, scratch_path(spark, "stream"))
    return replay(job, FOLLOW_CHANGES.read(spark, data_dir))


def stream_follow_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find follows that are reciprocated within 24 hours."""
    job = activity.LiveFollowBacks(spark, scratch_path(spark, "stream"))
    return replay(job, FOLLOW_CHANGES.read(spark, data_dir))
