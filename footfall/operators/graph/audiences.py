"""Audience metrics. An audience is an account's set of followers, excluding the account itself.

Ties are broken by the smaller id. No audience is ever collected in one place: queries about the
top accounts group by follower instead, building a short list of the top accounts each follows.
"""

from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph.degrees import follower_counts
from footfall.operators.graph.edges import PAIR_COLUMNS, links
from footfall.operators.graph.numbering import NumberedGraph
from footfall.operators.graph.reach import reach_on_blocks
from footfall.plans.joins import PartitionedRows, skew_join
from footfall.plans.ordering import top_rows
from footfall.plans.scratch import Checkpoint, materialize
from footfall.sources.tables import create_local_df

# Above this edge count, indexing the users and packing their sketches is worth the overhead.
MAX_UNPACKED_EDGES = 1_000_000

_WORD_BITS = 64
# 2^10 HyperLogLog registers: at most 1 KB per user, with a standard error of about 3%.
_REACH_PRECISION = 10


def _top_accounts(follows: DataFrame, k: int) -> DataFrame:
    """Return ``position, followee, count`` for the top ``k`` accounts, with a broadcast hint."""
    top = top_rows(follower_counts(follows), k, F.desc("count"), "followee")
    return F.broadcast(materialize(top))


def _count_by_followed_set(follows: DataFrame, top_accounts: DataFrame) -> DataFrame:
    """Count the users (``members``) who follow each exact set of top accounts (``positions``)."""
    positions = F.sort_array(F.collect_list("position")).alias("positions")
    per_follower = (
        follows.join(top_accounts, "followee").groupBy("follower").agg(positions)
    )
    return per_follower.groupBy("positions").agg(F.count("*").alias("members"))


def audience_overlap(edges: DataFrame, k: int = 100) -> DataFrame:
    """Return ``user_a < user_b, common_followers, jaccard`` among the ``k`` largest audiences."""
    follows = materialize(links(edges))
    top_accounts = _top_accounts(follows, k)

    def count_overlaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Accumulate one k-by-k matrix per task to avoid exploding every followed set into pairs.
        counts = np.zeros((k + 1, k + 1))
        for batch in batches:
            indicators = np.zeros((len(batch), k + 1))
            row_indices = np.arange(len(batch)).repeat(batch["positions"].map(len))
            indicators[row_indices, np.concatenate(batch["positions"].to_numpy())] = 1
            counts += (indicators.T * batch["members"].to_numpy()) @ indicators
        pos_a, pos_b = np.nonzero(np.triu(counts, 1))
        yield pd.DataFrame(
            {"a": pos_a, "b": pos_b, "common": counts[pos_a, pos_b].astype(int)}
        )

    overlaps = (
        _count_by_followed_set(follows, top_accounts)
        .mapInPandas(count_overlaps, "a bigint, b bigint, common bigint")
        .groupBy("a", "b")
        .agg(F.sum("common").alias("common_followers"))
    )
    joined = overlaps.join(top_accounts.toDF("a", "id_a", "size_a"), "a").join(
        top_accounts.toDF("b", "id_b", "size_b"), "b"
    )
    return joined.select(
        F.least("id_a", "id_b").alias("user_a"),
        F.greatest("id_a", "id_b").alias("user_b"),
        "common_followers",
        F.expr("common_followers / (size_a + size_b - common_followers)").alias(
            "jaccard"
        ),
    )


def two_step_reach(edges: DataFrame, k: int = 100) -> DataFrame:
    """Return exact ``user_id, followers, reach`` for the ``k`` most-followed users.

    ``reach`` counts the other users who follow the user or one of the user's followers. Each top
    account is one bit in a bitmask, so an edge carries a word or two however many it leads to.
    """
    follows = materialize(links(edges))
    top_accounts = _top_accounts(follows, k)
    account_masks = top_accounts.selectExpr(
        "followee",
        f"position div {_WORD_BITS} AS word",
        f"shiftleft(1L, position % {_WORD_BITS}) AS bits",
    )

    def merge_masks(masks: DataFrame) -> DataFrame:
        return masks.groupBy("follower", "word").agg(F.bit_or("bits").alias("bits"))

    direct = Checkpoint(merge_masks(follows.join(account_masks, "followee")))
    indirect = skew_join(
        follows, direct.select("word", "bits", followee="follower"), "followee"
    )
    mask_counts = (
        merge_masks(direct.rows.unionByName(indirect.drop("followee")))
        .join(
            account_masks.toDF("follower", "word", "own_bit"),
            ["follower", "word"],
            "left",
        )
        .groupBy("word", F.expr("bits & ~coalesce(own_bit, 0)").alias("bits"))
        .agg(F.count("*").alias("members"))
    )
    set_bits = f"filter(sequence(0, {_WORD_BITS - 1}), bit -> getbit(bits, bit) = 1)"
    reach = (
        mask_counts.withColumn("bit", F.explode(F.expr(set_bits)))
        .groupBy((F.col("word") * _WORD_BITS + F.col("bit")).alias("position"))
        .agg(F.sum("members").alias("reach"))
    )
    accounts = top_accounts.toDF("position", "user_id", "followers")
    return accounts.join(reach, "position").drop("position")


def audience_cover(
    edges: DataFrame, picks: int = 10, shortlist: int = 100
) -> DataFrame:
    """Select accounts by greedy maximum coverage, returning ``pick, user_id, new_followers``.

    ``covered`` is the running total. Marginal gains never increase, so accounts are selected from
    a ``shortlist`` while they beat the upper bound for any account outside it. Only then are the
    edges rescanned. The result matches the standard greedy algorithm.
    """
    uncovered = Checkpoint(links(edges))
    selected: dict[str, int] = {}
    while uncovered.count:
        selected.update(
            _verified_greedy_picks(uncovered.rows, picks - len(selected), shortlist)
        )
        if len(selected) == picks:
            break
        selected_edges = uncovered.rows.where(F.col("followee").isin(*selected))
        covered_followers = Checkpoint(selected_edges.select("follower").distinct())
        remaining = skew_join(
            uncovered.rows, covered_followers, "follower", "left_anti"
        )
        uncovered = Checkpoint(remaining, replacing=uncovered)
    return create_local_df(
        edges.sparkSession,
        zip(count(1), selected, selected.values(), accumulate(selected.values())),
        "pick int, user_id string, new_followers bigint, covered bigint",
    )


def _verified_greedy_picks(
    follows: DataFrame, max_picks: int, shortlist: int
) -> Iterator[tuple[str, int]]:
    """Yield greedy picks and their marginal gains while no unlisted account could beat them."""
    candidates = _top_accounts(follows, shortlist)
    cutoff = candidates.orderBy(F.desc("position")).first()
    followed_sets = materialize(_count_by_followed_set(follows, candidates))
    for _ in range(max_picks):
        best = (
            followed_sets.select(F.explode("positions").alias("position"), "members")
            .join(candidates, "position")
            .groupBy("position", "followee")
            .agg(F.sum("members").alias("added"))
            .orderBy(F.desc("added"), "followee")
            .first()
        )
        if best is None:
            return
        shortlist_full = cutoff["position"] == shortlist
        if shortlist_full and (-best.added, best.followee) > (
            -cutoff["count"],
            cutoff.followee,
        ):
            return
        yield best.followee, best.added
        followed_sets = followed_sets.where(
            ~F.array_contains("positions", best.position)
        )


def approx_reach(edges: DataFrame) -> DataFrame:
    """Return each user's exact ``followers`` count and estimated two-hop and three-hop reach.

    Uses HyperANF (Boldi, Rosa and Vigna, 2011): a user's sketch for the next hop is the union of
    their own sketch and their followers' sketches. Large graphs use packed sketches, which have
    the same number of registers but shuffle fewer bytes.
    """
    if edges.count() > MAX_UNPACKED_EDGES:
        return reach_on_blocks(NumberedGraph(edges), _REACH_PRECISION)
    # Add a self-loop for every user so that the union includes their own sketch.
    self_loops = [
        F.struct(F.col(c).alias("follower"), F.col(c).alias("followee"))
        for c in PAIR_COLUMNS
    ]
    arcs = edges.select(F.inline(F.array(F.struct(*PAIR_COLUMNS), *self_loops))).toDF(
        "user_id", "peer"
    )
    arcs = materialize(arcs.distinct())
    sketch_agg = F.hll_sketch_agg(F.xxhash64("user_id"), _REACH_PRECISION)
    metric_cols = ["followers"]
    state = (
        arcs.groupBy("peer")
        .agg(F.count("*") - 1, sketch_agg)
        .toDF("user_id", *metric_cols, "sketch")
    )
    with PartitionedRows(arcs, "user_id") as adjacency:
        for name in ("reach_2", "reach_3"):
            metrics = [
                F.expr(f"max(if(user_id = peer, {metric}, NULL))")
                for metric in metric_cols
            ]
            merged = (
                adjacency.join(state)
                .groupBy("peer")
                .agg(*metrics, F.hll_union_agg("sketch"))
            )
            # Exclude the user from the estimate, and never report less than the previous hop.
            reach = F.greatest(F.hll_sketch_estimate("sketch") - 1, metric_cols[-1])
            state = merged.toDF("user_id", *metric_cols, "sketch").withColumn(
                name, reach
            )
            metric_cols.append(name)
        return materialize(state.select("user_id", *metric_cols))
