"""Path compression for chains, so that graph algorithms do not need one iteration per hop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.plans.joins import skew_join
from footfall.plans.scratch import Checkpoint, materialize, temporary


def compress_chains(links: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Extend each ``node, peer`` edge backwards for as long as it has a unique predecessor.

    Returns one ``node, peer, length`` row per edge. A non-backtracking path that starts at a
    ``node`` in ``sources`` can end with that edge only by traversing all ``length`` hops from
    ``node``. This covers chains of one-way and mutual follows, and trees that fan out.
    Pointer doubling finds the chain heads in log n iterations, processing only chain edges.
    """
    predecessors = links.groupBy("peer").agg(F.count("*"), F.min("node"), F.max("node"))
    low_in_degree = predecessors.toDF("node", "ways", "one", "other").filter(
        "ways <= 2"
    )
    if sources is not None:
        low_in_degree = low_in_degree.join(sources, "node", "left_anti")
    predecessor_expr = (
        "CASE peer WHEN one THEN nullif(other, peer) WHEN other THEN one END"
    )
    with temporary(low_in_degree) as candidates:
        annotated = materialize(
            skew_join(links, candidates, "node", "left").selectExpr(
                "node",
                "peer",
                f"if(ways = 1, nullif(one, peer), {predecessor_expr}) AS before",
            )
        )
    # A segment is the path ``node`` -> ``second`` -> ... -> ``last`` -> ``peer``.
    segments = Checkpoint(
        annotated.filter("before IS NOT NULL").selectExpr(
            "before AS node", "node AS second", "node AS last", "peer", "2L AS length"
        )
    )
    active_count = segments.count
    prev_active_count = None
    # At least one segment reaches its chain head per iteration, until only those on cycles remain.
    while active_count and active_count != prev_active_count:
        prefixes = segments.select(
            node="last",
            second="peer",
            new_node="node",
            new_second="second",
            added="length",
        )
        doubled = skew_join(
            segments.rows, prefixes, ["node", "second"], "left"
        ).selectExpr(
            "coalesce(new_node, node) AS node",
            "coalesce(new_second, second) AS second",
            "last",
            "peer",
            "length + coalesce(added - 1, 0) AS length",
            "added IS NOT NULL AS grew",
        )
        segments = Checkpoint(doubled, replacing=segments, growing=F.count_if("grew"))
        active_count, prev_active_count = segments.metrics["growing"], active_count
    single_hops = annotated.filter("before IS NULL").selectExpr(
        "node", "peer", "1L AS length"
    )
    return single_hops.union(segments.rows.select(*single_hops.columns))
