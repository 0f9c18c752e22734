"""Per-user triangle counts and local clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph.numbering import NumberedGraph
from footfall.plans.joins import skew_join
from footfall.plans.scratch import Checkpoint, materialize


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``user_id, neighbours, triangles, clustering`` for every user.

    Each undirected edge is oriented towards its higher-degree endpoint. This bounds out-degrees by
    sqrt(2E) and leaves the highest-degree nodes with almost no outgoing edges. Each triangle is
    found once, by intersecting the adjacency lists of its two lower-degree vertices, without
    enumerating pairs of neighbours.
    """
    graph = NumberedGraph(edges)
    degrees = graph.neighbour_counts
    undirected_edges = graph.ties.rows
    peer_degrees = degrees.select(peer="node", peer_neighbours="neighbours")
    with_degrees = skew_join(
        skew_join(undirected_edges, degrees, "node"),
        peer_degrees,
        "peer",
        skewed_like=undirected_edges,
    )
    is_ascending = F.col("neighbours") <= F.col("peer_neighbours")
    oriented_edges = materialize(
        with_degrees.select(
            F.when(is_ascending, F.col("node")).otherwise(F.col("peer")).alias("node"),
            F.when(is_ascending, F.col("peer")).otherwise(F.col("node")).alias("peer"),
        )
    )
    adjacency = Checkpoint(
        oriented_edges.groupBy("node").agg(F.collect_list("peer").alias("above"))
    )
    triangles = skew_join(
        adjacency.rows.withColumn("peer", F.explode("above")),
        adjacency.select(peer="node", above_peer="above"),
        "peer",
        skewed_like=oriented_edges,
    ).select(
        "node",
        "peer",
        F.explode(F.array_intersect("above", "above_peer")).alias("third"),
    )
    vertices = triangles.select(
        F.explode(F.array("node", "peer", "third")).alias("node")
    )
    triangles_per_node = vertices.groupBy("node").agg(F.count("*").alias("triangles"))

    neighbours = F.col("neighbours").cast("double")
    max_triangles = neighbours * (neighbours - 1) / 2
    clustering = F.when(
        max_triangles > 0, F.col("triangles") / max_triangles
    ).otherwise(0.0)
    per_user = graph.for_all_users(
        degrees.rows.join(triangles_per_node, "node", "left")
    ).fillna(0)
    return per_user.withColumn("clustering", clustering)
