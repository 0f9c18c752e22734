"""K-core decomposition: compute the core number of each user.

Each node starts from its degree and repeatedly lowers its estimate to the h-index of its
neighbours' estimates. The estimates converge to the exact core numbers for all k at once
(Montresor, De Pellegrini and Miorandi, 2013).

Most nodes converge in a few iterations, but small cascades can continue for dozens. Each node
therefore keeps a histogram (``tally``) of its neighbours' estimates, and only nodes whose estimate
just decreased send updates. The histogram is truncated at the node's own estimate, which is
O(sqrt(E)) even for a high-degree node.

A node of degree 2 only forwards each neighbour's estimate to the other, capped at 2. Chains of
such nodes are compressed so that each node receives updates directly from the chain's two
endpoints, regardless of the chain's length.
"""

from collections.abc import Iterable
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph.blocks import Arrays, BlockGraph, Tile, block_metric
from footfall.operators.graph.chains import compress_chains
from footfall.operators.graph.numbering import NumberedGraph
from footfall.plans.scratch import Checkpoint


def _start(_: int, rows: Arrays) -> Arrays:
    """Initialize a block with empty histograms.

    Every node sends its initial estimate as an update from level 0, whose bin is ignored.
    """
    core = rows["core"][np.argsort(rows["slot"])]
    return {
        "core": core,
        "before": 0 * core,
        "tally": np.zeros((core + 1).sum(), np.int32),
    }


def _send_level_updates(own: Arrays, tile: Tile) -> Arrays | None:
    """Send the old and new estimates of changed nodes, clipped to each arc's cap."""
    changed_arcs = np.flatnonzero((own["core"] != own["before"])[tile.near])
    if not len(changed_arcs):
        return None
    source_slots = tile.near[changed_arcs]
    cap = tile.weight[changed_arcs]
    levels = {
        name: np.minimum(own[name][source_slots], cap) for name in ("before", "core")
    }
    return levels | {"gaps": np.diff(tile.far[changed_arcs], prepend=0)}


def _update_core_estimates(own: Arrays, inbox: Iterable[Arrays]) -> Arrays:
    """Update the histograms, stored in one flat array, and lower each estimate to its h-index."""
    core, histograms = own["core"], own["tally"]
    ends = np.cumsum(core + 1)
    starts = ends - core - 1
    for update in inbox:
        slots = np.cumsum(update["gaps"])
        for name, delta in (("before", np.int32(-1)), ("core", np.int32(1))):
            np.add.at(
                histograms, starts[slots] + np.minimum(update[name], core[slots]), delta
            )
    level = np.arange(len(histograms)) - np.repeat(starts, core + 1)
    prefix_sums = np.cumsum(histograms)
    suffix_sums = np.repeat(prefix_sums[ends - 1], core + 1) - prefix_sums + histograms
    new_core = np.add.reduceat(
        (suffix_sums >= level) & (level > 0), starts, dtype=np.int32
    )
    histograms[starts + new_core] = suffix_sums[starts + new_core]
    return {
        "core": new_core,
        "before": core,
        "tally": histograms[level <= np.repeat(new_core, core + 1)],
        "figures": np.array([np.count_nonzero(new_core < core)], float),
    }


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``user_id, neighbours, core_number`` for every user.

    The core number is the largest k for which the user belongs to the k-core.
    """
    graph = NumberedGraph(edges)
    arc_count = 2 * graph.ties.count
    # A k-core has at least k * (k + 1) arcs.
    max_core = F.lit(isqrt(arc_count))
    users = graph.index.rows.join(graph.neighbour_counts.rows, "node", "left").fillna(0)
    estimates = users.select(
        "node", F.least("neighbours", max_core).cast("int").alias("core")
    )
    cap = F.when(F.col("length") > 1, 2).otherwise(max_core).alias("weight")
    compressed_arcs = compress_chains(graph.neighbours).select("node", "peer", cap)
    with BlockGraph(
        compressed_arcs, graph.index.count, arc_count, value_bytes=16
    ) as blocks:
        state = Checkpoint(blocks.pack(estimates, _start), fallen=F.count("*"))
        while state.metrics["fallen"]:
            updated = blocks.step(
                state.rows, _send_level_updates, state.rows, _update_core_estimates
            )
            state = Checkpoint(updated, replacing=state, fallen=F.sum(block_metric()))
        user_cores = users.join(blocks.unpack(state.rows, "core int"), "node")
    return user_cores.select(
        "user_id", "neighbours", F.col("core").alias("core_number")
    )
