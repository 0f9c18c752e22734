"""Diagnostics for the default PageRank: convergence, dropped users and rank contributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph.degrees import rank_by_followers
from footfall.operators.graph.edges import PAIR_COLUMNS
from footfall.operators.graph.pagerank import (
    ITERATIONS,
    PageRank,
    RankGraph,
    RankSummary,
    contributions,
)
from footfall.plans.joins import with_group_totals
from footfall.plans.scratch import Checkpoint, repeat
from footfall.sources.tables import create_local_df


def pagerank_trace(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return a ``RankSummary`` row for the initial ranks and for each iteration.

    An empty graph produces no rows.
    """
    graph = RankGraph.from_edges(edges)
    summaries: list[RankSummary] = []
    if graph.users.count:
        PageRank(graph).run(iterations, report=summaries.append)
    return create_local_df(
        edges.sparkSession,
        summaries,
        "round_number int, ranked_users bigint, total_rank double, dangling_mass double, "
        "rank_change double",
    )


def pagerank_dropouts(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return the users dropped by the default PageRank as ``user_id, lost_in``.

    ``lost_in`` is the iteration in which the user was dropped. That happens one iteration after
    their last follower is dropped, so no ranks need to be computed.
    """
    graph = RankGraph.from_edges(edges)
    initial_estimates = graph.users.rows.select("user_id", F.lit(1).alias("lost_in"))
    with graph.out_links() as out_links:

        def propagate_dropouts(estimates: DataFrame) -> DataFrame:
            propagated = out_links.join(estimates).selectExpr("followee", "lost_in + 1")
            return (
                initial_estimates.union(propagated)
                .groupBy("user_id")
                .agg(F.max("lost_in").alias("lost_in"))
            )

        return repeat(propagate_dropouts, initial_estimates, iterations).rows.filter(
            F.col("lost_in") <= iterations
        )


def rank_contributions(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return each pair's final-iteration contribution and its ``share`` of the followee's total."""
    graph = RankGraph.from_edges(edges)
    ranks = PageRank(graph).run(iterations - 1)
    with graph.out_links() as out_links:
        contribs = Checkpoint(contributions(out_links, ranks))
    with_totals = with_group_totals(
        contribs, "followee", F.sum("contribution").alias("received")
    )
    return with_totals.select(
        *PAIR_COLUMNS, "contribution", F.expr("contribution / received").alias("share")
    )


def rank_vs_followers(edges: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` users by PageRank, with follower count and position by that count."""
    graph = RankGraph.from_edges(edges)
    top_users = PageRank(graph).run().orderBy(F.desc("rank"), "user_id").limit(k)
    counts = graph.pairs.groupBy("followee").agg(F.sum("weight").alias("count"))
    follower_ranking = rank_by_followers(counts).toDF(
        "user_id", "follower_count", "follower_position"
    )
    return F.broadcast(top_users.select("user_id", "rank")).join(
        follower_ranking, "user_id"
    )
