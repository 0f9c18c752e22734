"""Whom to follow: the accounts most followed by the accounts that a user follows.

Counting walks every two-step path, except those through **junctions**: the few accounts with so
many followers times followees that their paths would swamp the job. Those are counted without
being walked. Users who follow the same junctions share one ranking of the junctions' followees,
and each user needs only its head. The result is exact either way.

Most users follow no junction, and neither they nor their followees follow very many. Such a user
is sent each followee's list as one row, and is counted and ranked where the lists arrive.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph.degrees import degrees
from footfall.operators.graph.edges import PAIR_COLUMNS
from footfall.operators.graph.numbering import NumberedGraph
from footfall.plans.joins import (
    hot_key_threshold,
    prefilter_by_keys,
    pairing_join,
    shuffle_partitions,
    skew_join,
)
from footfall.plans.ordering import explode_positions, top_per_group, with_position
from footfall.plans.scratch import Checkpoint, materialize

# The most followees that travel as one list. Its square bounds the paths of a user who gets lists.
MAX_LISTED = 2000
_PATHS_PER_TASK = 2_000_000


def _two_hop_path_count() -> Column:
    return F.col("in_degree").cast("double") * F.col("out_degree")


class _Supernodes:
    """The junctions of a graph, and the part of the counts that runs through them."""

    def __init__(self, links: Checkpoint, counts: Checkpoint, k: int) -> None:
        self._second_steps = links.rows.toDF("via", "peer")
        self._k = k
        self._degrees = counts
        limit = hot_key_threshold(
            links.rows.sparkSession, F.lit(counts.metrics["paths"])
        )
        busy = counts.rows.filter(
            (_two_hop_path_count() > limit) & (F.col("out_degree") > k)
        )
        # There are fewer junctions than shuffle partitions.
        junctions = Checkpoint(busy.select(F.col("node").alias("via")))
        self.count = junctions.count
        self.nodes = F.broadcast(junctions.rows)

    def _sets(self, steps: DataFrame, user: str, name: str) -> Checkpoint:
        """For each user, the sorted junctions at the other end of their steps."""
        junctions = F.sort_array(F.collect_list("via")).alias(name)
        return Checkpoint(steps.join(self.nodes, "via").groupBy(user).agg(junctions))

    def add_to(self, walked: DataFrame, first_steps: DataFrame) -> DataFrame:
        """Complete ``node, peer, via_count``, adding the peers that only junctions lead to."""
        followed = self._sets(first_steps, "node", "followed")
        following = self._sets(self._second_steps, "peer", "following")
        heads = self._heads(followed).withColumn("via_count", F.lit(0))
        counts = materialize(_sum_counts(walked.unionByName(heads)))
        marked = skew_join(counts, followed, "node", "left")
        marked = skew_join(marked, following, "peer", "left", skewed_like=counts)
        through = F.coalesce(
            F.array_size(F.array_intersect("followed", "following")), F.lit(0)
        )
        return marked.select(
            "node", "peer", (F.col("via_count") + through).alias("via_count")
        )

    def _heads(self, followed: Checkpoint) -> DataFrame:
        """For each user, enough of the shared ranking to leave k after all exclusions."""
        sets = (
            followed.rows.select("followed")
            .distinct()
            .withColumn("via", F.explode("followed"))
        )
        onward = self._second_steps.join(self.nodes, "via")
        tally = pairing_join(onward, sets, "via").groupBy("followed", "peer").count()
        ranking = Checkpoint(
            with_position(tally, ["followed"], [F.desc("count"), "peer"])
        )
        users = followed.rows.join(self._degrees.rows, "node")
        wanted = explode_positions(users, F.col("out_degree") + 1 + self._k)
        return skew_join(wanted, ranking, ["followed", "position"]).select(
            "node", "peer"
        )


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node", "peer").agg(F.sum("via_count").alias("via_count"))


def _count_by_path(
    links: Checkpoint, own: DataFrame, junctions: _Supernodes, out_sizes: DataFrame
) -> DataFrame:
    """The candidates of the users with the links ``own``, spread over all tasks."""
    first_steps = own.toDF("node", "via")
    to_walk = first_steps.join(junctions.nodes, "via", "left_anti")
    second_steps = prefilter_by_keys(links.rows.toDF("via", "peer"), to_walk, "via")
    paths = pairing_join(
        to_walk, second_steps, "via", out_sizes.filter("out_degree > 1")
    )
    walked = paths.select("node", "peer", F.lit(1).alias("via_count"))
    counts = (
        junctions.add_to(walked, first_steps)
        if junctions.count
        else _sum_counts(walked)
    )
    return counts.filter("node != peer").join(own, ["node", "peer"], "left_anti")


def _count_by_list(
    links: Checkpoint, own: DataFrame, counts: Checkpoint, wide: Checkpoint
) -> DataFrame:
    """The candidates of the users with the links ``own``, each user's in one task."""
    out_sizes, in_sizes = (
        counts.rows.select("node", name) for name in ("out_degree", "in_degree")
    )
    kind = "int" if (counts.metrics["last"] or 0) < 2**31 else "long"
    narrow = skew_join(
        links.rows, wide, "node", "left_anti", sizes=out_sizes
    ).repartition("node")
    peers = F.collect_list(F.col("peer").cast(kind)).alias("peers")
    lists = Checkpoint(narrow.groupBy("node").agg(peers))
    sent = skew_join(
        own, lists.select("peers", peer="node"), "peer", "left", sizes=in_sizes
    )
    needed = ceil((counts.metrics["listed_paths"] or 0) / _PATHS_PER_TASK)
    arrived = sent.repartition(
        max(needed, shuffle_partitions(own.sparkSession)), "node"
    )
    # Each list is led by the followee who sends it, and who is therefore no candidate.
    led = F.concat(F.array("peer"), F.coalesce("peers", F.array()))
    tally = arrived.select("node", F.posexplode(led).alias("at", "peer")).groupBy(
        "node", "peer"
    )
    counted = tally.agg(F.count("*").alias("via_count"), F.min("at").alias("at"))
    return counted.filter("at > 0 AND node != peer").drop("at")


def suggest_nodes(
    links: Checkpoint, k: int = 10, only: Checkpoint | None = None
) -> DataFrame:
    """``node, position, peer, via_count``: ``follow_suggestions`` on numbered links.

    With ``only``, a table of ``node``, no other user's paths are walked.
    """

    def best(candidates: DataFrame) -> DataFrame:
        top = top_per_group(candidates, k, "node", F.desc("via_count"), "peer")
        return top.select("node", "position", "peer", "via_count")

    is_long = F.col("out_degree") > MAX_LISTED
    counts = Checkpoint(
        degrees(links.rows.toDF(*PAIR_COLUMNS)).withColumnRenamed("user_id", "node"),
        paths=F.sum(_two_hop_path_count()),
        listed_paths=F.sum(
            F.when(~is_long, _two_hop_path_count() + F.col("in_degree"))
        ),
        last=F.max("node"),
    )
    junctions = _Supernodes(links, counts, k)
    out_sizes, in_sizes = (
        counts.rows.select("node", name) for name in ("out_degree", "in_degree")
    )
    own = links.rows
    if only is not None:
        own = materialize(skew_join(own, only, "node", "left_semi", sizes=out_sizes))
    wide = Checkpoint(
        counts.rows.filter(is_long).select("node").union(junctions.nodes).distinct()
    )
    if not wide.count:
        return best(_count_by_list(links, own, counts, wide))
    to_wide = skew_join(
        own, wide.select(peer="node"), "peer", "left_semi", sizes=in_sizes
    )
    spread = Checkpoint(to_wide.select("node").union(wide.rows).distinct())
    by_list = skew_join(own, spread, "node", "left_anti", sizes=out_sizes)
    by_path = materialize(skew_join(own, spread, "node", "left_semi", sizes=out_sizes))
    return best(_count_by_list(links, by_list, counts, wide)).union(
        best(_count_by_path(links, by_path, junctions, out_sizes))
    )


def follow_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` rows ``user_id, position, suggested_id, via_count`` per user.

    ``via_count`` is the number of the user's followees who follow the suggested account. Ties go
    to the smaller id. Accounts that the user follows already are not suggested.
    """
    graph = NumberedGraph(edges)
    named = graph.with_ids(materialize(suggest_nodes(graph.links, k)), "node", "peer")
    return named.toDF("user_id", "position", "suggested_id", "via_count")
