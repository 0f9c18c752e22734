"""Single-row graph summaries. Each computes all of its metrics in one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numeric import sum_or_zero, sum_where
from footfall.functions.text import split_tabs
from footfall.operators.graph.edges import (
    PAIR_COLUMNS,
    is_self_loop,
    pairs,
    split_edge_lines,
    users,
)
from footfall.plans.counting import (
    count_distinct_row_occurrences,
    partial_sums,
    weighted_row_count,
)

# 2^15 HyperLogLog registers: at most 32 KB, with a standard error of about 0.6%.
_DISTINCT_PRECISION = 15
_MERGE_GROUPS = 1024


def vertex_count(edges: DataFrame) -> DataFrame:
    """Return the number of distinct users as ``num_vertices``."""
    return users(edges).agg(F.count("*").alias("num_vertices"))


def edge_count(edges: DataFrame) -> DataFrame:
    """Return the number of distinct pairs as ``num_edges``."""
    return pairs(edges).agg(F.count("*").alias("num_edges"))


def line_summary(lines: DataFrame) -> DataFrame:
    """Count the distinct fields (``num_vertices``) and lines (``num_edges``) of an edge list.

    The input is not validated, so malformed lines are included; ``quality_audit`` counts them
    separately.
    """
    distinct_lines = lines.filter(F.col("line").isNotNull()).select("line").distinct()
    fields = distinct_lines.select(
        F.posexplode_outer(split_tabs(F.col("line"))).alias("at", "field")
    )
    is_first_field = F.coalesce(F.col("at"), F.lit(0)) == 0
    return fields.agg(
        F.count_distinct("field").alias("num_vertices"),
        F.count_if(is_first_field).alias("num_edges"),
    )


def quality_audit(lines: DataFrame) -> DataFrame:
    """Return exact counts of graph size and of data quality issues that affect counts and ranks."""
    line_count = weighted_row_count(lines.select("line"))
    # Malformed lines are kept as the pair (null, null), then aggregated under the null user.
    pair_counts = count_distinct_row_occurrences(
        split_edge_lines(lines).select(*PAIR_COLUMNS),
        *PAIR_COLUMNS,
        row_count=line_count,
    )
    endpoints = pair_counts.withColumnRenamed("count", "weight").select(
        "weight",
        is_self_loop().alias("is_loop"),
        F.posexplode(F.array(*PAIR_COLUMNS)).alias("at", "user"),
    )
    is_outgoing = F.col("at") == 0
    weight = F.col("weight")
    metric_exprs = {
        "edges_out": F.when(is_outgoing, weight).otherwise(0),
        "pairs_out": is_outgoing,
        "pairs_in": ~is_outgoing,
        "repeated": is_outgoing & (weight > 1),
        "loops": is_outgoing & F.col("is_loop"),
    }
    per_endpoint = endpoints.select(
        "user", *(expr.cast("long").alias(name) for name, expr in metric_exprs.items())
    )
    partial_totals = partial_sums(per_endpoint, ["user"], ["user"], 2 * line_count)
    per_user = partial_totals.groupBy("user").agg(
        *(F.sum(name).alias(name) for name in metric_exprs)
    )
    is_valid = F.col("user").isNotNull()
    return per_user.agg(
        sum_or_zero(F.col("edges_out")).alias("line_count"),
        sum_where(~is_valid, F.col("edges_out")).alias("malformed_lines"),
        sum_where(is_valid, F.col("edges_out")).alias("edges"),
        sum_where(is_valid, F.col("pairs_out")).alias("pairs"),
        sum_where(is_valid, F.col("repeated")).alias("repeated_pairs"),
        sum_where(is_valid, F.col("loops")).alias("self_loops"),
        F.count_if(is_valid).alias("users"),
        F.count_if(F.col("pairs_out") == 0).alias("dangling_users"),
        F.count_if(F.col("pairs_in") == 0).alias("unfollowed_users"),
    )


def _sketch(*columns: str) -> Column:
    # Hash first so that empty ids are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(F.xxhash64(*columns), _DISTINCT_PRECISION)


def approx_summary(edges: DataFrame) -> DataFrame:
    """Return the exact edge count and approximate distinct counts, without shuffling edges."""
    # Merge in two stages so that the final task does not receive a sketch from every scan task.
    partial_aggs = edges.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("edges"),
        _sketch("follower").alias("followers"),
        _sketch("followee").alias("followees"),
        _sketch(*PAIR_COLUMNS).alias("pairs"),
    )
    merged = {
        name: F.hll_union_agg(name) for name in ("followers", "followees", "pairs")
    }
    users_sketch = F.hll_union(merged["followers"], merged["followees"])
    return partial_aggs.agg(
        sum_or_zero(F.col("edges")).alias("edges"),
        F.hll_sketch_estimate(users_sketch).alias("users"),
        *(F.hll_sketch_estimate(sketch).alias(name) for name, sketch in merged.items()),
    )
