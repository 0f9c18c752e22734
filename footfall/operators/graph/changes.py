"""Apply a change feed of follows and unfollows to the graph.

A change is **valid** if its kind is follow or unfollow and it has a timestamp and both user ids.
Rows with the same ``change_id`` are duplicates. Changes are applied on top of the initial pairs,
ordered by ``changed_at``, then ``change_id``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import epoch_micros, timedelta_to_micros, interval_literal
from footfall.operators.graph.edges import PAIR_COLUMNS
from footfall.plans.ordering import (
    with_range_slices,
    with_previous,
    with_running_totals,
)
from footfall.plans.scratch import materialize

CHANGE_ORDER = ["changed_at", "change_id"]


def _rejection_reason(max_delay: timedelta | None) -> Column:
    is_known_kind = F.coalesce(
        F.col("change_kind").isin("follow", "unfollow"), F.lit(False)
    )
    reason = (
        F.when(~is_known_kind, "unknown_kind")
        .when(F.col("changed_at").isNull(), "no_time")
        .when(F.col("follower").isNull() | F.col("followee").isNull(), "no_user")
    )
    if max_delay is None:
        return reason
    return reason.when(
        F.col("received_at") > F.col("changed_at") + interval_literal(max_delay),
        "too_late",
    )


def valid_changes(feed: DataFrame, max_delay: timedelta | None = None) -> DataFrame:
    """Return valid changes, including duplicates, with ``is_follow`` replacing ``change_kind``.

    If ``max_delay`` is set, drop changes received more than that long after their event time.
    """
    is_follow = (F.col("change_kind") == "follow").alias("is_follow")
    valid = feed.filter(_rejection_reason(max_delay).isNull())
    return valid.select(*PAIR_COLUMNS, *CHANGE_ORDER, is_follow, "received_at")


def rejected_changes(feed: DataFrame, max_delay: timedelta | None = None) -> DataFrame:
    """Return the rows that ``valid_changes`` filters out, each with its rejection ``reason``."""
    return feed.withColumn("reason", _rejection_reason(max_delay)).filter(
        F.col("reason").isNotNull()
    )


def as_initial_follows(pairs: DataFrame) -> DataFrame:
    """Convert initial pairs to follow events whose null time and id sort before real changes."""
    return pairs.select(
        *PAIR_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit(True).alias("is_follow"),
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each pair, which determines whether the pair is active."""
    latest = changes.groupBy(*PAIR_COLUMNS).agg(
        F.max(F.struct(*CHANGE_ORDER, "is_follow")).alias("last")
    )
    return latest.select(*PAIR_COLUMNS, "last.*")


def apply_changes(weighted_edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``follower, followee, weight`` after applying the changes. New pairs get weight 1."""
    joined = weighted_edges.join(last_changes(changes), PAIR_COLUMNS, "full")
    active = joined.filter(F.coalesce("is_follow", F.lit(True)))
    return active.select(*PAIR_COLUMNS, F.coalesce("weight", F.lit(1)).alias("weight"))


def _effective_changes(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changes that alter a pair's state, plus the initial follows of affected pairs.

    The result keeps its ordered range slices, so that a frequently toggled pair does not skew
    a single task.
    """
    deduped = changes.select(*PAIR_COLUMNS, *CHANGE_ORDER, "is_follow").distinct()
    affected = pairs.join(
        changes.select(*PAIR_COLUMNS).distinct(), PAIR_COLUMNS, "left_semi"
    )
    events = with_range_slices(
        deduped.unionByName(as_initial_follows(affected)), *PAIR_COLUMNS, *CHANGE_ORDER
    )
    lagged = with_previous(events, PAIR_COLUMNS, CHANGE_ORDER, "is_follow", "held")
    return lagged.filter(F.col("is_follow") != F.coalesce("held", F.lit(False)))


def follow_intervals(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each pair's active intervals as ``follower, followee, spell, opened, closed``.

    ``opened`` and ``closed`` identify the bounding changes as ``changed_at, change_id`` structs.
    An initial pair has nulls for its opening change.
    """
    changed_pairs = (
        changes.select(*PAIR_COLUMNS).distinct().withColumn("touched", F.lit(True))
    )
    flagged = materialize(pairs.join(changed_pairs, PAIR_COLUMNS, "left"))
    affected = flagged.filter("touched").drop("touched")
    is_follow = F.col("is_follow")
    change_key = F.struct(*CHANGE_ORDER)
    numbered = with_running_totals(
        _effective_changes(affected, changes),
        PAIR_COLUMNS,
        CHANGE_ORDER,
        spell=is_follow.cast("int"),
    )
    intervals = numbered.groupBy(
        *PAIR_COLUMNS, F.col("spell").cast("int").alias("spell")
    ).agg(
        F.max(F.when(is_follow, change_key)).alias("opened"),
        F.max(F.when(~is_follow, change_key)).alias("closed"),
    )
    unaffected = flagged.filter("touched IS NULL").drop("touched")
    return intervals.unionByName(
        unaffected.withColumn("spell", F.lit(1)), allowMissingColumns=True
    )


def follow_history(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each pair's SCD type 2 history: ``follower, followee, spell, valid_from, valid_to``.

    ``valid_from`` is null for an initial pair, and ``valid_to`` is null while the interval is open.
    """
    validity_exprs = "opened.changed_at AS valid_from", "closed.changed_at AS valid_to"
    return follow_intervals(pairs, changes).selectExpr(
        *PAIR_COLUMNS, "spell", *validity_exprs
    )


def pairs_as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the pairs active at ``timestamp``, including changes made at exactly that time."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
    not_ended = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return history.filter(has_started & not_ended).select(*PAIR_COLUMNS)


def follow_retention(history: DataFrame) -> DataFrame:
    """Count follows by start date, and how many ended within a day, within a week and overall.

    High early churn indicates accounts that follow only to be followed back.
    """

    def count_ended_within(days: int) -> Column:
        return F.count_if(
            F.col("valid_to") <= F.col("valid_from") + interval_literal(timedelta(days))
        )

    return (
        history.filter(F.col("valid_from").isNotNull())
        .groupBy(F.col("valid_from").cast("date").alias("start_date"))
        .agg(
            F.count("*").alias("follows"),
            count_ended_within(1).alias("ended_in_a_day"),
            count_ended_within(7).alias("ended_in_a_week"),
            F.count("valid_to").alias("ended"),
        )
    )


def follower_growth_daily(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``gained``, ``lost`` and end-of-day ``followers`` counts per user and date."""
    pairs = materialize(pairs)
    daily_counts = (
        _effective_changes(pairs, changes)
        .filter(F.col("changed_at").isNotNull())
        .groupBy("followee", F.col("changed_at").cast("date").alias("change_date"))
        .agg(
            F.count_if("is_follow").alias("gained"),
            F.count_if(~F.col("is_follow")).alias("lost"),
        )
    )
    window = Window.partitionBy("followee").orderBy("change_date")
    cumulative_change = F.sum(F.col("gained") - F.col("lost")).over(window)
    return (
        daily_counts.join(pairs.groupBy("followee").count(), "followee", "left")
        .withColumn("followers", F.coalesce("count", F.lit(0)) + cumulative_change)
        .drop("count")
    )


def partial_sessions(changes: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate deduplicated changes into one partial session per follower and time bucket.

    Buckets are ``gap`` long, so none can contain a session break. Even a very active bot produces
    few rows for ``merge_sessions``.
    """
    bucket = F.floor(
        epoch_micros(F.col("changed_at")) / timedelta_to_micros(gap)
    ).alias("stretch")
    partials = changes.groupBy("follower", bucket).agg(
        F.min("changed_at").alias("session_start"),
        F.max("changed_at").alias("session_end"),
        F.count_if("is_follow").alias("follows"),
        F.count_if(~F.col("is_follow")).alias("unfollows"),
    )
    return partials.drop("stretch")


def merge_sessions(partials: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each follower's full or partial sessions that are at most ``gap`` apart."""
    window = Window.partitionBy("follower").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partials.withColumn(
        "opens", F.col("session_start") > prev_end + interval_literal(gap)
    )
    numbered = flagged.withColumn("session", F.count_if("opens").over(window))
    sessions = numbered.groupBy("follower", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("follows").alias("follows"),
        F.sum("unfollows").alias("unfollows"),
    )
    return sessions.drop("session")
