"""Structural queries on the follower graph: components, communities, paths and audiences."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.graph import (
    audiences,
    betweenness,
    communities,
    components,
    cores,
    lookalikes,
    paths,
    separation,
    suggestions,
    triangles,
)
from footfall.queries import inputs
from footfall.sources.tables import TOPIC_ACCOUNTS


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the follower graph."""
    return components.weak_components(inputs.edges(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag those that are rank sinks."""
    return components.strong_components(inputs.edges(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return triangles.triangle_counts(inputs.edges(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's core number in the k-core decomposition."""
    return cores.core_numbers(inputs.edges(spark, data_dir))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities by label propagation over mutual follows."""
    return communities.friend_communities(inputs.edges(spark, data_dir))


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all users into hierarchical communities by modularity, from fine to coarse."""
    return communities.modularity_communities(inputs.edges(spark, data_dir))


def topic_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from each topic's seed accounts to every reachable user."""
    return paths.topic_hops(
        inputs.edges(spark, data_dir), TOPIC_ACCOUNTS.read(spark, data_dir)
    )


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's betweenness centrality."""
    return betweenness.approx_betweenness(inputs.edges(spark, data_dir))


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 10 accounts most followed by each user's followees."""
    return suggestions.follow_suggestions(inputs.edges(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise audience overlap among the 100 most-followed users."""
    return audiences.audience_overlap(inputs.edges(spark, data_dir))


def two_step_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users that each of the 100 most-followed accounts reaches within two hops."""
    return audiences.two_step_reach(inputs.edges(spark, data_dir))


def audience_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10 accounts by greedy maximum coverage of distinct followers."""
    return audiences.audience_cover(inputs.edges(spark, data_dir))


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other users each user reaches within two and three hops."""
    return audiences.approx_reach(inputs.edges(spark, data_dir))


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all account pairs whose follower sets have high Jaccard similarity."""
    return lookalikes.similar_audiences(inputs.edges(spark, data_dir))


def link_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of three or more accounts in the audience similarity graph."""
    return lookalikes.link_farms(inputs.edges(spark, data_dir))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of user pairs within each hop distance."""
    return separation.degrees_of_separation(inputs.edges(spark, data_dir))
