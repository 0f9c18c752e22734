"""Degree statistics and adjacency lists.

All counts use map-side partial aggregation, so high-degree users do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numeric import safe_divide
from footfall.operators.graph.edges import PAIR_COLUMNS, relationships, weighted_pairs
from footfall.plans.counting import count_distinct_row_occurrences
from footfall.plans.joins import skew_join
from footfall.plans.ordering import with_position
from footfall.plans.scratch import Checkpoint, materialize

TOP_FOLLOWED = 100


def follower_counts(edges: DataFrame) -> DataFrame:
    """Return the number of incoming edges for each followed user as ``followee, count``."""
    return edges.groupBy("followee").count()


def top_followed(edges: DataFrame, k: int = TOP_FOLLOWED) -> DataFrame:
    """Return the top ``k`` ``follower_counts`` in descending order, breaking ties by smaller id."""
    return follower_counts(edges).orderBy(F.desc("count"), "followee").limit(k)


def rank_by_followers(counts: DataFrame) -> DataFrame:
    """Add ``position`` to ``follower_counts``: 1 plus the number of users with a higher count.

    Only the distinct counts are sorted. A graph with E edges has fewer than sqrt(2E) of them.
    """
    counts = materialize(counts)
    preceding_window = Window.orderBy(F.desc("count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = counts.groupBy("count").agg(F.count("*").alias("users"))
    rank = F.coalesce(F.sum("users").over(preceding_window), F.lit(0)) + 1
    rank_lookup = Checkpoint(histogram.select("count", rank.alias("position")))
    return skew_join(counts, rank_lookup, "count").select(
        "followee", "count", "position"
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Count each user's incoming and outgoing edges as ``user_id, in_degree, out_degree``."""
    endpoints = edges.select(
        F.posexplode(F.array(*PAIR_COLUMNS)).alias("at", "user_id")
    )
    return endpoints.groupBy("user_id").agg(
        F.count_if(F.col("at") == 1).alias("in_degree"),
        F.count_if(F.col("at") == 0).alias("out_degree"),
    )


def dangling_users(edges: DataFrame) -> DataFrame:
    """Return ``user_id, in_degree`` for users with incoming edges but no outgoing edges."""
    return degrees(edges).filter("out_degree = 0").select("user_id", "in_degree")


def user_degrees(edges: DataFrame) -> DataFrame:
    """Return each user's degrees, distinct follower, followee and mutual counts, and reciprocity.

    The distinct counts exclude self-loops.
    """

    def build_endpoint(user_col: str, edges_in: Column, edges_out: str) -> Column:
        return F.struct(
            F.col(user_col).alias("user_id"),
            edges_in.alias("in"),
            F.col(edges_out).alias("out"),
        )

    endpoints = relationships(edges).select(
        (F.col("user_a") != F.col("user_b")).alias("other"),
        F.inline(
            F.array(
                build_endpoint("user_a", F.col("backward"), "forward"),
                build_endpoint("user_b", F.col("forward"), "backward"),
            )
        ),
    )
    is_follower = F.col("other") & (F.col("in") > 0)
    is_followee = F.col("other") & (F.col("out") > 0)
    counts = endpoints.groupBy("user_id").agg(
        F.sum("in").alias("in_degree"),
        F.sum("out").alias("out_degree"),
        F.count_if(is_follower).alias("followers"),
        F.count_if(is_followee).alias("followees"),
        F.count_if(is_follower & is_followee).alias("mutuals"),
    )
    return counts.withColumn(
        "reciprocity", safe_divide(F.col("mutuals"), F.col("followees"))
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return in- and out-degree histograms, including the number of users at or above each degree.

    The windows run over distinct degrees only. A graph with E edges has at most about sqrt(2E).
    """
    degrees_df = degrees(edges).select(
        F.col("in_degree").alias("in"), F.col("out_degree").alias("out")
    )
    histogram = (
        degrees_df.unpivot([], ["in", "out"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("users"))
    )
    window = Window.partitionBy("direction")
    cumulative_users = F.sum("users").over(window.orderBy(F.desc("degree")))
    return histogram.withColumns(
        {
            "users_at_least": cumulative_users,
            "share_at_least": cumulative_users / F.sum("users").over(window),
        }
    )


def links_with_dangling(edges: DataFrame) -> DataFrame:
    """Return ``user_id, followee`` for every edge, plus a null followee for each dangling user."""
    out_edges = edges.select(F.col("follower").alias("user_id"), "followee")
    return out_edges.unionByName(
        dangling_users(edges).select("user_id"), allowMissingColumns=True
    )


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return each user's sorted ``followees`` and ``out_degree``, including duplicate edges.

    Each list is a single array value and must fit in a task's memory. Use ``adjacency_pages``
    if accounts follow many millions of users.
    """
    endpoints = edges.selectExpr(
        "stack(2, follower, followee, followee, NULL) AS (user_id, followee)"
    )
    entry = F.when(F.col("followee").isNotNull(), F.struct("followee", "count"))
    repeated_followees = F.transform(
        F.sort_array(F.collect_list(entry)),
        lambda x: F.array_repeat(x["followee"], x["count"].cast("int")),
    )
    edge_counts = count_distinct_row_occurrences(endpoints, "user_id")
    adjacency = edge_counts.groupBy("user_id").agg(
        F.flatten(repeated_followees).alias("followees")
    )
    return adjacency.withColumn("out_degree", F.size("followees").cast("long"))


def adjacency_pages(edges: DataFrame, page_size: int = 100) -> DataFrame:
    """Return each follower's sorted, distinct ``followees``, split into numbered pages.

    Row size and task memory stay bounded regardless of the length of the adjacency list.
    """
    numbered = with_position(weighted_pairs(edges), ["follower"], ["followee"])
    page = F.floor((F.col("position") - 1) / page_size) + 1
    return numbered.groupBy(F.col("follower").alias("user_id"), page.alias("page")).agg(
        F.sort_array(F.collect_list("followee")).alias("followees")
    )
