"""Multi-source shortest paths from each topic's seed accounts, computed for all topics at once."""

from collections.abc import Iterable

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
from footfall.operators.graph.chains import compress_chains
from footfall.operators.graph.numbering import NumberedGraph
from footfall.operators.graph.topic_rank import TopicBatches, topic_sources
from footfall.plans.scratch import Checkpoint, IncrementalUnion, materialize

_UNREACHED = np.iinfo(np.int64).max


def _nearest_sources(
    blocks: BlockGraph, sources: DataFrame, width: int, num_nodes: int
) -> DataFrame:
    """Find each node's nearest source per topic column, as ``node, column, hops, source``.

    ``sources`` has ``node, column``. Each path is packed into one integer, with the hop count in
    the high bits and the source in the low bits, so the minimum is the best path. Each iteration
    propagates only the paths that improved in the previous one.
    """
    one_hop = 1 << num_nodes.bit_length()

    def init_block(size: int, rows: Arrays) -> Arrays:
        best = np.full((size, width), _UNREACHED)
        best[rows["slot"], rows["column"]] = rows["source"]
        return {"best": best, "improved": best != _UNREACHED}

    def send_distances(block: Arrays, tile: Tile) -> Arrays | None:
        improved = block["improved"][tile.near]
        active = np.flatnonzero(improved.any(axis=1))
        extended_paths = (
            block["best"][tile.near[active]] + one_hop * tile.weight[active, None]
        )
        candidates = np.where(improved[active], extended_paths, _UNREACHED)
        return message(tile.far[active], candidates, np.minimum)

    def relax(block: Arrays, inbox: Iterable[Arrays]) -> Arrays:
        best = aggregate_messages(block["best"].copy(), inbox, np.minimum)
        improved = best < block["best"]
        return {
            "best": best,
            "improved": improved,
            "figures": np.array([improved.sum()], float),
        }

    def decode_paths(block: Arrays) -> Arrays:
        slot, column = np.nonzero(block["best"] != _UNREACHED)
        hops, source = np.divmod(block["best"][slot, column], one_hop)
        return {"slot": slot, "column": column, "hops": hops, "source": source}

    initial_state = blocks.pack(
        sources.selectExpr("node", "column", "node AS source"), init_block
    )
    state = Checkpoint(initial_state, improved=F.count("*"))
    while state.metrics["improved"]:
        relaxed = blocks.step(state.rows, send_distances, state.rows, relax)
        state = Checkpoint(relaxed, replacing=state, improved=F.sum(block_metric()))
    return blocks.unpack(
        state.rows, "column long, hops long, source long", decode_paths
    )


def topic_hops(edges: DataFrame, topic_accounts: DataFrame) -> DataFrame:
    """Return ``topic, user_id, hops, nearest_source`` for users reachable from a topic's accounts.

    Ties between equidistant sources go to the smallest id. Chains of any length are traversed in
    one iteration, so a tentative distance may be reduced later (Bellman-Ford).
    """
    graph = NumberedGraph(edges)
    num_nodes = graph.index.count
    sources = materialize(
        topic_sources(topic_accounts, graph.index.rows).select("topic", "node")
    )
    batches = TopicBatches(sources)
    results = IncrementalUnion(
        sources.selectExpr("*", "0L AS hops", "node AS source").limit(0)
    )
    arcs = compress_chains(graph.links.rows, sources).withColumnRenamed(
        "length", "weight"
    )
    with BlockGraph(arcs, num_nodes, graph.links.count, 8 * batches.width) as blocks:
        for topics in batches:
            nearest = _nearest_sources(
                blocks, sources.join(topics, "topic"), batches.width, num_nodes
            )
            results.add(
                nearest.join(topics, "column").select("topic", "node", "hops", "source")
            )
    reachable = materialize(
        results.rows.select("topic", "node", F.col("hops").cast("int"), "source")
    )
    with_user_ids = graph.with_ids(reachable, "node", "source")
    return with_user_ids.toDF("topic", "user_id", "hops", "nearest_source")
