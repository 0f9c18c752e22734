"""Parse raw ``follower<TAB>followee`` lines and build the base graph tables.

Terminology used throughout the package:

* an **edge** is a line with at least two fields, including duplicates and self-loops;
* a **user** is an id at either endpoint of an edge. Ids are strings and are compared exactly;
* a **pair** is a distinct ``follower, followee``, and a **link** is a pair that is not a self-loop;
* **neighbours** are linked in at least one direction, and **friends** are linked in both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import split_tabs
from footfall.plans.barriers import computed_once

PAIR_COLUMNS = ["follower", "followee"]


def split_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``follower`` and ``followee`` columns to every line. Both are null if it is malformed."""
    with_fields = computed_once(lines, fields=split_tabs(F.col("line")))
    follower = F.when(F.size("fields") >= 2, F.get("fields", 0))
    return with_fields.withColumns(
        {"follower": follower, "followee": F.get("fields", 1)}
    ).drop("fields")


def parse_edges(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse lines into ``follower, followee``. Extra fields are ignored and values are not trimmed.

    A line without a followee fails the job if ``strict`` is set, and is skipped otherwise.
    """
    parsed = split_edge_lines(lines.filter(F.col("line").isNotNull()))
    if not strict:
        return parsed.filter(F.col("followee").isNotNull()).select(*PAIR_COLUMNS)
    error_message = F.format_string("edge line without a followee: '%s'", "line")
    validated = computed_once(
        parsed, followee=F.coalesce("followee", F.raise_error(error_message))
    )
    return validated.select(*PAIR_COLUMNS)


def malformed_edge_lines(lines: DataFrame) -> DataFrame:
    """Return ``line, reason`` for lines that cannot be parsed as edges."""
    line = F.col("line")
    reason = (
        F.when(line.isNull(), "null").when(line == "", "empty").otherwise("no_followee")
    )
    rejected = split_edge_lines(lines).filter(F.col("followee").isNull())
    return rejected.select(line, reason.alias("reason"))


def is_self_loop() -> Column:
    """Return a predicate that is true when the follower and followee are the same user."""
    return F.col("follower") == F.col("followee")


def weighted_pairs(edges: DataFrame) -> DataFrame:
    """Return each distinct pair with its edge count as ``weight``."""
    return edges.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("weight"))


def pairs(edges: DataFrame) -> DataFrame:
    """Return the deduplicated edges."""
    return edges.select(*PAIR_COLUMNS).distinct()


def links(edges: DataFrame) -> DataFrame:
    """Return the deduplicated edges, excluding self-loops."""
    return pairs(edges.filter(~is_self_loop()))


def users(edges: DataFrame) -> DataFrame:
    """Return every distinct ``user_id``."""
    return edges.select(F.explode(F.array(*PAIR_COLUMNS)).alias("user_id")).distinct()


def relationships(edges: DataFrame) -> DataFrame:
    """Count the ``forward`` (a to b) and ``backward`` edges for each ``user_a <= user_b``.

    Aggregating both directions at once avoids a self-join. Self-loops count as forward.
    """
    is_forward = F.col("follower") <= F.col("followee")
    return edges.groupBy(
        F.least(*PAIR_COLUMNS).alias("user_a"),
        F.greatest(*PAIR_COLUMNS).alias("user_b"),
    ).agg(
        F.count_if(is_forward).alias("forward"),
        F.count_if(~is_forward).alias("backward"),
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Return one ``user_a < user_b`` row for each pair of users who follow each other."""
    return (
        relationships(edges)
        .filter("forward > 0 AND backward > 0")
        .select("user_a", "user_b")
    )


def symmetrize(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each row twice: once unchanged and once with ``src_col`` and ``dst_col`` swapped."""
    swapped = F.struct(F.col(dst_col).alias(src_col), F.col(src_col).alias(dst_col))
    other_cols = [name for name in df.columns if name not in (src_col, dst_col)]
    return df.select(
        F.inline(F.array(F.struct(src_col, dst_col), swapped)), *other_cols
    )


def neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the closed neighbourhoods of a two-column edge list as ``user_id, peer``.

    Each user is paired with itself and with each of its neighbours.
    """
    symmetric_edges = symmetrize(edges.toDF("user_id", "peer"), "user_id", "peer")
    return symmetric_edges.withColumn(
        "peer", F.explode(F.array("peer", "user_id"))
    ).distinct()
