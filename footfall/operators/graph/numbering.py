"""Map string ids to dense integer indices as compact input for graph algorithms.

Users are indexed from 0 in id order, so the smallest id and the smallest index refer to the same
user. An indexed user is called a **node**.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph.degrees import degrees
from footfall.operators.graph.edges import PAIR_COLUMNS, symmetrize, is_self_loop, users
from footfall.plans.joins import counting_join, skew_join
from footfall.plans.ordering import with_position
from footfall.plans.scratch import Checkpoint, materialize


def with_row_index(df: DataFrame, index_col: str, *order_by: str) -> DataFrame:
    """Add a zero-based row index as ``index_col``. The ``order_by`` ordering must have no ties."""
    return with_position(df, [], order_by).select(
        *df.columns, (F.col("position") - 1).alias(index_col)
    )


def user_index(edges: DataFrame) -> DataFrame:
    """Return ``user_id, user_number``. The numbering depends only on the set of users."""
    return with_row_index(users(edges), "user_number", "user_id")


def translate(
    df: DataFrame, mapping: Checkpoint, *columns: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Replace the values in ``columns`` using a two-column lookup table of old and new values.

    ``sizes``, if provided, holds the old values and their frequency in each of the ``columns``.
    """
    old_col, new_col = mapping.rows.columns
    result = df
    for i, col_name in enumerate(columns, 1):
        lookup = mapping.select(**{col_name: old_col, "_new": new_col})
        key_counts = None if sizes is None else sizes.select(sizes[0], sizes[i])
        joined = skew_join(result, lookup, col_name, skewed_like=df, sizes=key_counts)
        result = joined.withColumn(col_name, F.col("_new")).select(*df.columns)
    return result


def numbered_pairs(edges: DataFrame, index: Checkpoint, sizes: DataFrame) -> DataFrame:
    """Return the distinct pairs as ``node, peer, weight``, where ``weight`` is the edge count.

    ``index`` maps ``user_id`` to ``node``. ``sizes`` holds each user's id, out-degree and in-degree.
    """
    user_col, out_degree_col, in_degree_col = sizes.columns
    follower_index = index.select("node", follower="user_id")
    src_indexed = counting_join(
        edges.select(*PAIR_COLUMNS),
        follower_index,
        "follower",
        sizes.select(user_col, out_degree_col),
    )
    src_indexed = src_indexed.selectExpr("node", "followee AS peer", "count AS weight")
    return translate(
        src_indexed, index, "peer", sizes=sizes.select(user_col, in_degree_col)
    )


def undirected(links: DataFrame) -> DataFrame:
    """Convert ``node, peer`` rows to distinct undirected edges with ``node < peer``."""
    ordered_endpoints = ["least(node, peer) AS node", "greatest(node, peer) AS peer"]
    return links.filter("node != peer").selectExpr(*ordered_endpoints).distinct()


class NumberedGraph:
    """An integer-indexed graph with a mapping back to user ids.

    Computing the links reads the input edges again.

    Attributes:
        index: ``user_id, node`` for every user.
    """

    def __init__(self, edges: DataFrame) -> None:
        sizes = materialize(degrees(edges)).select("user_id", "out_degree", "in_degree")
        self.index = Checkpoint(
            with_row_index(sizes.select("user_id"), "node", "user_id")
        )
        self._links = numbered_pairs(
            edges.filter(~is_self_loop()), self.index, sizes
        ).drop("weight")

    @cached_property
    def links(self) -> Checkpoint:
        """Directed links as ``node, peer``, where ``node`` follows ``peer``."""
        return Checkpoint(self._links)

    @cached_property
    def ties(self) -> Checkpoint:
        """Distinct undirected edges, with ``node < peer``."""
        return Checkpoint(undirected(self._links))

    @property
    def neighbours(self) -> DataFrame:
        """Undirected edges as ``node, peer``, listed in both directions."""
        return symmetrize(self.ties.rows, "node", "peer")

    @cached_property
    def neighbour_counts(self) -> Checkpoint:
        """Undirected degrees as ``node, neighbours``, excluding isolated nodes."""
        return Checkpoint(
            self.neighbours.groupBy("node").agg(F.count("*").alias("neighbours"))
        )

    def with_ids(self, df: DataFrame, *columns: str) -> DataFrame:
        """Map the node indices in ``columns`` back to user ids."""
        return translate(df, self.index.select("node", "user_id"), *columns)

    def for_all_users(self, node_values: DataFrame) -> DataFrame:
        """Left-join ``node_values`` onto every ``user_id``, with nulls for missing nodes."""
        return self.index.rows.join(node_values, "node", "left").drop("node")
