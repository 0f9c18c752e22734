"""Queries for PageRank, its individual steps and variants, and HITS (hubs and authorities)."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.graph_reports import write_pagerank
from footfall.jobs.ranks import RankTable, ResumablePageRank
from footfall.operators.graph import converged_rank, hubs, rank_insights, topic_rank
from footfall.operators.graph import pagerank as ranks
from footfall.plans.scratch import scratch_path
from footfall.queries import inputs
from footfall.sources.tables import FOLLOW_CHANGES, TOPIC_ACCOUNTS

_FIRST_RUN_ITERATIONS = 4


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's out-degree and initial rank of 1/N."""
    return ranks.uniform_ranks(inputs.edges(spark, data_dir))


def join_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each weighted edge to its follower's out-degree and initial rank."""
    ranker = ranks.PageRank(ranks.RankGraph.from_edges(inputs.edges(spark, data_dir)))
    return ranks.join_ranks(ranker.graph.out_links(), ranker.initial_ranks())


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of initial rank held by users with no outgoing edges."""
    return ranks.dangling_mass(initial_ranks(spark, data_dir))


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one PageRank iteration."""
    return ranks.pagerank(inputs.edges(spark, data_dir), iterations=1)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations, dropping users who receive no contributions."""
    return ranks.pagerank(inputs.edges(spark, data_dir))


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a text edge list, run ten PageRank iterations and write the ranks as text."""
    return write_pagerank(
        spark, inputs.edge_list(spark, data_dir), scratch_path(spark, "ranks")
    )


def pagerank_all_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations, keeping all users and conserving the total rank."""
    return ranks.pagerank(inputs.edges(spark, data_dir), keep_all_vertices=True)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every user's rank to within 0.1% of its converged value."""
    return converged_rank.converged_pagerank(inputs.edges(spark, data_dir))


def pagerank_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranked user count, total rank, dangling mass and L1 change per iteration."""
    return rank_insights.pagerank_trace(inputs.edges(spark, data_dir))


def pagerank_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with no rank after ten iterations, and the iteration that dropped each."""
    return rank_insights.pagerank_dropouts(inputs.edges(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each follower's rank contribution to each followee in the final iteration."""
    return rank_insights.rank_contributions(inputs.edges(spark, data_dir))


def rank_vs_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by PageRank, with their position by follower count."""
    return rank_insights.rank_vs_followers(inputs.edges(spark, data_dir))


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four PageRank iterations, then finish in a second run resumed from the checkpoint."""
    edges = inputs.edges(spark, data_dir)
    state_path = scratch_path(spark, "state")
    ResumablePageRank(spark, state_path).advance(edges, through=_FIRST_RUN_ITERATIONS)
    return ResumablePageRank(spark, state_path).finish(
        edges, scratch_path(spark, "ranks")
    )


def pagerank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the ranks, then refresh them from the follow/unfollow change feed."""
    edges = inputs.edges(spark, data_dir)
    table = RankTable(spark, scratch_path(spark, "ranks"))
    table.compute(edges)
    return table.refresh(edges, FOLLOW_CHANGES.read(spark, data_dir))


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank per topic and user."""
    accounts = TOPIC_ACCOUNTS.read(spark, data_dir)
    return topic_rank.topic_pagerank(inputs.edges(spark, data_dir), accounts)


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's HITS hub and authority scores."""
    return hubs.hubs_and_authorities(inputs.edges(spark, data_dir))
