"""Connected components. Long chains and cycles take a logarithmic, not linear, number of iterations.

Each component is identified by its smallest user id.
"""

from collections.abc import Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph.blocks import (
    Arrays,
    BlockGraph,
    Tile,
    block_metric,
    aggregate_messages,
    message,
)
from footfall.operators.graph.degrees import degrees
from footfall.operators.graph.edges import PAIR_COLUMNS, symmetrize
from footfall.operators.graph.numbering import NumberedGraph, translate, undirected
from footfall.plans.joins import (
    PartitionedRows,
    fits_broadcast,
    skew_join,
    with_group_totals,
)
from footfall.plans.scratch import Checkpoint

# More iterations than label propagation needs on a typical social graph.
_PASSES_BEFORE_SHORTCUTS = 16
_FORWARD, _BACKWARD, _BOTH_WAYS = 1, 2, 3


def _priority(node: str, seed: int) -> Column:
    """Return a pseudorandom sort key. The hash is a bijection on 64-bit ids, so it has no ties."""
    return F.xxhash64(F.lit(seed), node)


def _label_users(graph: NumberedGraph, labels: list[DataFrame]) -> Checkpoint:
    """Return ``node, user_id, label`` for all users; nodes not in ``labels`` are singletons."""
    if not labels:
        return Checkpoint(graph.index.rows.withColumn("label", F.col("node")))
    labelled = graph.index.rows.join(
        reduce(DataFrame.unionByName, labels), "node", "left"
    )
    return Checkpoint(labelled.withColumn("label", F.coalesce("label", "node")))


def _component_aggregates() -> list[Column]:
    return [F.min("user_id").alias("component"), F.count("*").alias("component_size")]


def weak_components(edges: DataFrame) -> DataFrame:
    """Return weakly connected components as ``user_id, component, component_size``."""
    graph = NumberedGraph(edges)
    members = _label_users(graph, [connected_labels(graph.ties).rows])
    return with_group_totals(members, "label", *_component_aggregates()).drop(
        "label", "node"
    )


def connected_labels(undirected_edges: Checkpoint) -> Checkpoint:
    """Return ``node, label`` for all ``node, peer`` endpoints; connected nodes share a label.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the
    minimum of itself and its neighbours in a random order, and nodes with the same label merge.
    Each iteration shrinks the graph by a constant factor, so early iterations dominate the cost.
    The first uses the natural order, which immediately collapses a star around its smallest node.
    """
    label_maps: list[Checkpoint] = []
    remaining = undirected_edges
    while remaining.count:
        seed = len(label_maps)
        node_key, peer_key = (
            _priority(c, seed) if seed else F.col(c) for c in ("node", "peer")
        )
        min_peer = F.min_by("peer", peer_key).alias("peer")
        candidates = (
            symmetrize(remaining.rows, "node", "peer").groupBy("node").agg(min_peer)
        )
        label = F.when(peer_key < node_key, F.col("peer")).otherwise(F.col("node"))
        label_maps.append(Checkpoint(candidates.select("node", label.alias("label"))))
        contracted = translate(remaining.rows, label_maps[-1], "node", "peer")
        remaining = Checkpoint(
            undirected(contracted), replacing=remaining if seed else None
        )
    if not label_maps:
        return undirected_edges.select("node", label="peer")
    remaining.discard()
    return reduce(_resolve_labels, reversed(label_maps))


def _resolve_labels(later: Checkpoint, earlier: Checkpoint) -> Checkpoint:
    """Map the nodes of an earlier iteration to their final labels."""
    joined = skew_join(
        earlier.rows, later.select(label="node", final="label"), "label", "left"
    )
    final = Checkpoint(
        joined.select("node", F.coalesce("final", "label").alias("label")), earlier
    )
    later.discard()
    return final


def strong_components(edges: DataFrame) -> DataFrame:
    """Return strongly connected components as ``user_id, component, component_size, closed``.

    A ``closed`` component has no outgoing edges, so it is a rank sink.

    Each node finds its minimum ancestor and minimum descendant in a random order. If they are the
    same node, it labels the component. Every other component lies within a class of nodes sharing
    both values, so edges between classes are dropped and the search repeats.
    Most edges in a social graph lie within one giant component, which is contracted first.
    """
    graph = NumberedGraph(edges)
    users, contracted = _contract_hub(graph)
    links = contracted
    label_dfs: list[DataFrame] = []
    while links.count:
        classes = _first_relatives(links.rows, seed=len(label_dfs))
        resolved = F.col("ancestor") == F.col("descendant")
        label_dfs.append(
            classes.rows.filter(resolved).select(
                "node", F.col("ancestor").alias("label")
            )
        )
        unresolved_links = _filter_same_class_links(links.rows, classes).filter(
            ~resolved
        )
        links = Checkpoint(unresolved_links.select("node", "peer"))
    labels = _label_users(graph, label_dfs).select("node", "label")
    members = Checkpoint(skew_join(users, labels, "node"))
    condensed = translate(contracted.rows, labels, "node", "peer")
    outgoing = condensed.filter(F.col("node") != F.col("peer")).groupBy(
        F.col("node").alias("label")
    )
    components = members.rows.groupBy("label").agg(*_component_aggregates())
    component_stats = components.join(outgoing.count(), "label", "left").select(
        *components.columns, F.col("count").isNull().alias("closed")
    )
    return skew_join(members.rows, Checkpoint(component_stats), "label").drop(
        "label", "node"
    )


def _contract_hub(graph: NumberedGraph) -> tuple[DataFrame, Checkpoint]:
    """Contract much of the hub's component into one node; return ``user_id, node`` and the edges.

    The hub has the largest product of in-degree and out-degree. Nodes reachable from it in both
    directions are in its component, so the search can stop early and merging them preserves all
    components.
    """
    links = graph.links
    if not links.count or fits_broadcast(links):
        return graph.index.rows, links
    hub_score = F.col("in_degree").cast("double") * F.col("out_degree")
    hub = (
        degrees(links.rows.toDF(*PAIR_COLUMNS))
        .orderBy(hub_score.desc(), "user_id")
        .first()["user_id"]
    )

    def init_block(size: int, cols: Arrays) -> Arrays:
        flags = np.zeros(size, np.int8)
        flags[cols["slot"]] = _BOTH_WAYS
        return {"ways": flags, "new": flags}

    def send(block_state: Arrays, tile: Tile) -> Arrays | None:
        flags = block_state["new"][tile.near] & tile.weight
        return message(tile.far[flags > 0], flags[flags > 0], np.bitwise_or)

    def receive(block_state: Arrays, inbox: Iterable[Arrays]) -> Arrays:
        flags = aggregate_messages(block_state["ways"].copy(), inbox, np.bitwise_or)
        delta = flags ^ block_state["ways"]
        return {
            "ways": flags,
            "new": delta,
            "figures": np.array([np.count_nonzero(delta)], float),
        }

    arcs = links.rows.selectExpr(
        f"stack(2, node, peer, {_FORWARD}Y, peer, node, {_BACKWARD}Y) AS (node, peer, weight)"
    )
    with BlockGraph(arcs, graph.index.count, 2 * links.count, value_bytes=1) as blocks:
        hub_df = graph.index.rows.filter(F.col("node") == hub).select("node")
        state = Checkpoint(blocks.pack(hub_df, init_block))
        for _ in range(_PASSES_BEFORE_SHORTCUTS):
            next_state = blocks.step(state.rows, send, state.rows, receive)
            state = Checkpoint(next_state, replacing=state, new=F.sum(block_metric()))
            if not state.metrics["new"]:
                break
        target = (
            F.when(F.col("ways") == _BOTH_WAYS, hub)
            .otherwise(F.col("node"))
            .alias("into")
        )
        node_map = Checkpoint(
            blocks.unpack(state.rows, "ways byte").select("node", target), state
        )
    remaining = (
        translate(links.rows, node_map, "node", "peer")
        .filter("node != peer")
        .distinct()
    )
    return translate(graph.index.rows, node_map, "node"), Checkpoint(remaining)


def _filter_same_class_links(links: DataFrame, classes: Checkpoint) -> DataFrame:
    peers = classes.select(
        peer="node", peer_ancestor="ancestor", peer_descendant="descendant"
    )
    joined = skew_join(
        skew_join(links, classes, "node"), peers, "peer", skewed_like=links
    )
    return joined.filter("ancestor = peer_ancestor AND descendant = peer_descendant")


def _propagate_labels(
    adjacency: PartitionedRows, state: Checkpoint, seed: int
) -> Checkpoint:
    """Run one label propagation iteration over ``forward, node, label, changed``.

    Each node receives the labels that just changed on its predecessors. It also considers its
    label's label (pointer jumping), so labels can skip along a chain instead of moving hop by hop.
    """
    messages = adjacency.join(state.rows.filter("changed")).select(
        "forward", "peer", "label"
    )
    parent_labels = state.select("forward", label="node", further="label")
    next_state = (
        skew_join(state.rows, parent_labels, ["forward", "label"])
        .select("forward", "node", "further", "label")
        .union(messages.withColumn("before", F.lit(None)))
        .toDF("forward", "node", "label", "before")
        .groupBy("forward", "node")
        .agg(
            F.min_by("label", _priority("label", seed)).alias("label"),
            F.max("before").alias("before"),
        )
        .filter(F.col("before").isNotNull())
        .select("forward", "node", "label", F.expr("label != before").alias("changed"))
    )
    return Checkpoint(next_state, changes=F.count_if("changed"))


def _propagate_until_converged(
    arcs: DataFrame, state: Checkpoint, seed: int
) -> Checkpoint:
    """Propagate labels along ``forward, node, peer`` arcs until no label changes.

    If convergence is slow, add shortcut arcs to each node from all of its previous labels, so that
    a better label arriving later does not have to traverse the same path again.
    """
    augmented = None
    while state.metrics["changes"]:
        history: list[Checkpoint] = []
        with PartitionedRows(arcs, ["forward", "node"]) as adjacency:
            while state.metrics["changes"] and len(history) < _PASSES_BEFORE_SHORTCUTS:
                history.append(state)
                state = _propagate_labels(adjacency, state, seed)
        if state.metrics["changes"]:
            shortcuts = (
                snapshot.rows.select("forward", "label", "node") for snapshot in history
            )
            augmented = Checkpoint(
                reduce(DataFrame.union, shortcuts, arcs).distinct(), augmented
            )
            arcs = augmented.rows
        for snapshot in history:
            snapshot.discard()
    if augmented:
        augmented.discard()
    return state


def _first_relatives(links: DataFrame, seed: int) -> Checkpoint:
    """Return ``node, ancestor, descendant`` for nodes with both incoming and outgoing edges.

    Labels propagate ``forward`` along the edges and backward against them in the same iterations.
    """
    arcs = links.select(F.lit(True).alias("forward"), "node", "peer").union(
        links.select(F.lit(False), "peer", "node")
    )
    is_forward = F.col("forward")
    node_flags = arcs.groupBy("node").agg(
        (F.max(is_forward) & ~F.min(is_forward)).alias("changed")
    )
    initial_state = Checkpoint(
        node_flags.filter("changed")
        .withColumn("forward", F.explode(F.lit([True, False])))
        .withColumn("label", F.col("node")),
        changes=F.count("*"),
    )
    state = _propagate_until_converged(arcs, initial_state, seed)
    classes = state.rows.groupBy("node").agg(
        F.max(F.when(is_forward, F.col("label"))).alias("ancestor"),
        F.max(F.when(~is_forward, F.col("label"))).alias("descendant"),
    )
    return Checkpoint(classes, replacing=state)
