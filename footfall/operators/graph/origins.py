"""Classify the origin of each new follow using the point-in-time state of the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph.changes import follow_intervals
from footfall.operators.graph.degrees import degrees
from footfall.operators.graph.edges import PAIR_COLUMNS, is_self_loop
from footfall.plans.joins import prefilter_by_keys, pairing_join, skew_join
from footfall.plans.scratch import Checkpoint, materialize

_HELD_THEN = (
    "(opened IS NULL OR opened < moment) AND (closed IS NULL OR closed > moment)"
)


def _two_hop_candidates(intervals: DataFrame, new_follows: DataFrame) -> DataFrame:
    """Expand each new follow by one hop and return the pairs that would complete a two-hop path.

    Expansion starts from the lower-degree endpoint, so a popular account's followers are not
    scanned for each new follower. Most edges are not incident to such an endpoint and are filtered
    out before the shuffle.
    """
    degree_counts = Checkpoint(degrees(intervals))
    with_degrees = skew_join(
        new_follows, degree_counts.select("out_degree", follower="user_id"), "follower"
    )
    with_degrees = skew_join(
        with_degrees, degree_counts.select("in_degree", followee="user_id"), "followee"
    )
    endpoints = with_degrees.selectExpr(
        "*", "out_degree <= in_degree AS forward"
    ).selectExpr(
        "moment",
        "forward",
        "if(forward, follower, followee) AS near",
        "if(forward, followee, follower) AS far",
    )
    hops = intervals.selectExpr(
        "stack(2, true, follower, followee, false, followee, follower) AS (forward, near, via)",
        "opened",
        "closed",
    )
    key_counts = degree_counts.rows.selectExpr(
        "stack(2, true, user_id, out_degree, false, user_id, in_degree)"
    )
    endpoints = materialize(endpoints)
    join_keys = ["forward", "near"]
    active_hops = pairing_join(
        endpoints, prefilter_by_keys(hops, endpoints, join_keys), join_keys, key_counts
    ).filter(_HELD_THEN)
    return active_hops.selectExpr(
        "moment",
        "if(forward, via, far) AS follower",
        "if(forward, far, via) AS followee",
    )


def follow_origins(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``change_id, follower, followee, changed_at, via_count, origin`` for each added link.

    ``via_count`` is the number of two-hop paths from the follower to the followee just before the
    change. ``origin`` is ``follow_back`` if the reverse link existed at that time, otherwise
    ``two_step`` if a two-hop path existed, and ``stranger`` if neither did.
    """
    numbered_intervals = materialize(
        follow_intervals(pairs, changes).filter(~is_self_loop())
    )
    intervals = numbered_intervals.drop("spell")
    repeated_pair_counts = (
        numbered_intervals.filter("spell > 1").groupBy(*PAIR_COLUMNS).max("spell")
    )
    new_follows = intervals.filter("opened.change_id IS NOT NULL").selectExpr(
        "opened AS moment", *PAIR_COLUMNS
    )
    reversed_follows = new_follows.selectExpr(
        "moment", "followee AS follower", "follower AS followee"
    )
    candidates = materialize(
        _two_hop_candidates(intervals, new_follows)
        .withColumn("is_back", F.lit(False))
        .union(reversed_follows.withColumn("is_back", F.lit(True)))
    )
    match_stats = (
        pairing_join(candidates, intervals, PAIR_COLUMNS, repeated_pair_counts)
        .filter(_HELD_THEN)
        .groupBy("moment")
        .agg(
            F.count_if(~F.col("is_back")).alias("via_count"),
            F.max("is_back").alias("is_back"),
        )
    )
    origin = F.when(F.col("is_back"), "follow_back").when(
        F.col("via_count") > 0, "two_step"
    )
    return new_follows.join(match_stats, "moment", "left").select(
        "moment.change_id",
        *PAIR_COLUMNS,
        "moment.changed_at",
        F.coalesce("via_count", F.lit(0)).alias("via_count"),
        origin.otherwise("stranger").alias("origin"),
    )
