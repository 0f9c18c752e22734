"""Queries for the follower graph's base tables, counts and change feed."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import graph_reports, graph_tables, spam_purge
from footfall.operators.graph import changes, degrees, edges, origins, summary
from footfall.plans.scratch import scratch_path
from footfall.queries import inputs
from footfall.sources import tables
from footfall.sources.tables import ACCOUNT_LABELS, FOLLOW_CHANGES, FOLLOW_LINES


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read edges from a text edge list."""
    return graph_reports.read_edges(spark, inputs.edge_list(spark, data_dir))


def parse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the follower and followee from each well-formed edge line."""
    return inputs.edges(spark, data_dir)


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the follower counts of all followed users as a Parquet table."""
    counts = degrees.follower_counts(inputs.edges(spark, data_dir))
    return tables.write_parquet(counts, scratch_path(spark, "counts"))


def edge_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge list into a weighted edge table, quarantining malformed lines."""
    return graph_tables.load_edge_table(
        FOLLOW_LINES.read(spark, data_dir),
        scratch_path(spark, "edges"),
        scratch_path(spark, "rejected"),
    )


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map user IDs to contiguous integer indices and write the indexed edge list."""
    path = scratch_path(spark, "numbered")
    return graph_tables.write_indexed_graph(inputs.edges(spark, data_dir), path)


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in the graph."""
    return summary.vertex_count(inputs.edges(spark, data_dir))


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct edges in the graph."""
    return summary.edge_count(inputs.edges(spark, data_dir))


def graph_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a text edge list and count its vertices and distinct lines."""
    return graph_reports.summarise_graph(spark, inputs.edge_list(spark, data_dir))


def graph_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact graph size and the data quality issues that distort counts and ranks."""
    return summary.quality_audit(FOLLOW_LINES.read(spark, data_dir))


def approx_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the graph size with low-cost approximate counts."""
    return summary.approx_summary(inputs.edges(spark, data_dir))


def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each followed user's followers and rank users by that count."""
    return degrees.rank_by_followers(
        degrees.follower_counts(inputs.edges(spark, data_dir))
    )


def top_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most-followed users."""
    return degrees.top_followed(inputs.edges(spark, data_dir))


def top_followed_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a text edge list and write the 100 most-followed users as text."""
    input_path = inputs.edge_list(spark, data_dir)
    return graph_reports.write_top_followed_text(
        spark, input_path, scratch_path(spark, "top")
    )


def top_followed_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a text edge list and write the 100 most-followed users as a Parquet table."""
    input_path = inputs.edge_list(spark, data_dir)
    return graph_reports.write_top_followed_parquet(
        spark, input_path, scratch_path(spark, "top")
    )


def dangling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who have followers but no outgoing edges."""
    return degrees.dangling_users(inputs.edges(spark, data_dir))


def links_with_dangling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges, plus a row with a null followee for each user with no outgoing edges."""
    return degrees.links_with_dangling(inputs.edges(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's followees as a sorted array."""
    return degrees.adjacency_lists(inputs.edges(spark, data_dir))


def adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sorted followees in pages of 100."""
    return degrees.adjacency_pages(inputs.edges(spark, data_dir))


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user in/out-degree, distinct follower and followee counts, and reciprocity."""
    return degrees.user_degrees(inputs.edges(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions."""
    return degrees.degree_distribution(inputs.edges(spark, data_dir))


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who follow each other."""
    return edges.mutual_follows(inputs.edges(spark, data_dir))


def follow_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial edge snapshot, then merge the follow/unfollow change feed into it."""
    table = graph_tables.FollowTable(spark, scratch_path(spark, "follows"))
    table.create(inputs.edges(spark, data_dir))
    table.merge(FOLLOW_CHANGES.read(spark, data_dir), scratch_path(spark, "rejected"))
    return table.read()


def follow_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the follow history, with one row per validity interval (SCD Type 2)."""
    return graph_tables.write_follow_history(
        inputs.edges(spark, data_dir),
        FOLLOW_CHANGES.read(spark, data_dir),
        scratch_path(spark, "history"),
    )


def follower_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily follower gains, losses and running total."""
    return changes.follower_growth_daily(
        edges.pairs(inputs.edges(spark, data_dir)),
        changes.valid_changes(FOLLOW_CHANGES.read(spark, data_dir)),
    )


def follow_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the follows in each daily cohort that ended within a day, a week, and to date."""
    return changes.follow_retention(follow_history(spark, data_dir))


def follow_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each new follow's target as a follower, a two-hop connection or a stranger."""
    return origins.follow_origins(
        edges.pairs(inputs.edges(spark, data_dir)),
        changes.valid_changes(FOLLOW_CHANGES.read(spark, data_dir)),
    )


def spam_purge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge list without spam accounts and report follower count and ranking changes."""
    input_path = inputs.edge_list(spark, data_dir)
    labels = ACCOUNT_LABELS.read(spark, data_dir)
    return spam_purge.purge_spam(
        spark, input_path, labels, scratch_path(spark, "purged")
    )
