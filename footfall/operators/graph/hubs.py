"""Hub and authority scores (Kleinberg's HITS algorithm)."""

from collections.abc import Iterable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph.blocks import (
    Arrays,
    BlockGraph,
    Tile,
    block_metric,
    aggregate_messages,
    message,
)
from footfall.operators.graph.numbering import NumberedGraph
from footfall.plans.scratch import Checkpoint

# Normalization commutes with summation, so it can be deferred to a checkpoint without overflow.
_ITERATIONS_PER_CHECKPOINT = 3


def _send_scores(total: float, own: Arrays, tile: Tile) -> Arrays | None:
    return message(tile.far, own["score"][tile.near] / total)


def _aggregate_scores(own: Arrays, inbox: Iterable[Arrays]) -> Arrays:
    score = aggregate_messages(own["score"], inbox)
    return {"score": score, "figures": np.array([score.sum()])}


def _propagate_scores(
    graph: BlockGraph, scores: DataFrame, total: float = 1.0
) -> DataFrame:
    return graph.step(
        scores, partial(_send_scores, total), graph.filled(score=0.0), _aggregate_scores
    )


def _checkpoint_with_total(scores: DataFrame) -> tuple[DataFrame, float]:
    checkpoint = Checkpoint(scores, total=F.sum(block_metric()))
    return checkpoint.rows, checkpoint.metrics["total"] or 1.0


def _normalize_scores(
    graph: BlockGraph, scores: DataFrame, total: float, output_col: str
) -> DataFrame:
    return graph.unpack(scores, "score double").select(
        "node", (F.col("score") / total).alias(output_col)
    )


def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``user_id, hub, authority``, with each score normalized to sum to 1 across users.

    Authorities are followed by good hubs, and hubs follow good authorities. Duplicate edges and
    self-loops are ignored.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    graph = NumberedGraph(edges)
    links = graph.links.rows
    sizes = (graph.index.count, graph.links.count)
    with (
        BlockGraph(links, *sizes) as forward_graph,
        BlockGraph(links.toDF("peer", "node"), *sizes) as reverse_graph,
    ):
        hubs = forward_graph.filled(score=1.0)
        for remaining in reversed(range(iterations)):
            authorities, total = _propagate_scores(forward_graph, hubs), 1.0
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                authorities, total = _checkpoint_with_total(authorities)
            hubs = _propagate_scores(reverse_graph, authorities, total)
        hubs = _normalize_scores(reverse_graph, *_checkpoint_with_total(hubs), "hub")
        authorities = _normalize_scores(forward_graph, authorities, total, "authority")
    return graph.for_all_users(hubs.join(authorities, "node"))
