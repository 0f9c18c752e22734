"""Topic-sensitive PageRank: influence relative to each topic's seed accounts."""

from collections.abc import Iterable, Iterator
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
from footfall.operators.graph.pagerank import DAMPING, ITERATIONS, RankGraph
from footfall.plans.ordering import with_position
from footfall.plans.scratch import Checkpoint, IncrementalUnion

TOPICS_PER_PASS = 16


def topic_sources(topic_accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicate ``topic, user_id`` and join with ``users``, dropping unknown accounts."""
    return topic_accounts.select("topic", "user_id").distinct().join(users, "user_id")


class TopicBatches:
    """Splits the topics in ``sources`` into batches small enough for one column per topic.

    Attributes:
        width: the number of columns per batch.
    """

    def __init__(self, sources: DataFrame) -> None:
        self._topics = Checkpoint(
            with_position(sources.groupBy("topic").count(), [], ["topic"])
        )
        self.width = max(min(self._topics.count, TOPICS_PER_PASS), 1)

    def __iter__(self) -> Iterator[DataFrame]:
        """Yield each batch as ``topic, count, column``; ``count`` is the topic's source count."""
        for start in range(1, self._topics.count + 1, self.width):
            indexed = self._topics.rows.selectExpr(
                "topic", "count", f"position - {start} AS column"
            )
            yield F.broadcast(
                indexed.filter(F.col("column").between(0, self.width - 1))
            )


def _ranks_by_column(
    blocks: BlockGraph, users: DataFrame, width: int, iterations: int, damping: float
) -> DataFrame:
    """Compute ``node, column, rank`` for one batch of topics.

    ``users`` has ``node, out_degree, column, restart`` and must include every node.
    """

    def init_block(size: int, rows: Arrays) -> Arrays:
        (restart, received), out_degree = np.zeros((2, size, width)), np.zeros(
            size, np.int64
        )
        restart[rows["slot"], rows["column"]] = rows["restart"]
        out_degree[rows["slot"]] = rows["out_degree"]
        return {"restart": restart, "received": received, "out_degree": out_degree}

    def send_ranks(
        restart_mass: np.ndarray, block: Arrays, tile: Tile
    ) -> Arrays | None:
        ranks = (
            block["received"][tile.near] + block["restart"][tile.near] * restart_mass
        )
        transition_prob = tile.weight / block["out_degree"][tile.near]
        return message(tile.far, damping * ranks * transition_prob[:, None])

    def update_block(block: Arrays, inbox: Iterable[Arrays]) -> Arrays:
        received = aggregate_messages(block["received"], inbox)
        return block | {"received": received, "figures": received.sum(axis=0)}

    def extract_ranks(restart_mass: np.ndarray, block: Arrays) -> Arrays:
        ranks = block["received"] + block["restart"] * restart_mass
        slot, column = np.nonzero(ranks)
        return {"slot": slot, "column": column, "rank": ranks[slot, column]}

    initial_state = Checkpoint(blocks.pack(users, init_block)).rows
    metric_exprs = {
        f"passed_{column}": F.sum(block_metric(column)) for column in range(width)
    }
    state, checkpoint, restart_mass = initial_state, None, np.ones(width)
    for _ in range(iterations):
        next_state = blocks.step(
            state, partial(send_ranks, restart_mass), initial_state, update_block
        )
        checkpoint = Checkpoint(next_state, replacing=checkpoint, **metric_exprs)
        # Each topic's ranks sum to 1, so any mass not propagated along edges goes to its sources.
        state, restart_mass = checkpoint.rows, 1 - np.array(
            [checkpoint.metrics[name] for name in metric_exprs]
        )
    return blocks.unpack(
        state, "column long, rank double", partial(extract_ranks, restart_mass)
    )


def topic_pagerank(
    edges: DataFrame,
    topic_accounts: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute personalized PageRank seeded by each topic's accounts, as ``topic, user_id, rank``.

    Topics are batched to share passes over the edges. Users not reached from a topic are omitted.
    """
    graph = RankGraph.from_edges(edges)
    index = graph.index.rows
    sources = Checkpoint(
        topic_sources(topic_accounts, index.select("user_id", "node"))
    ).rows
    batches = TopicBatches(sources)
    ranks = IncrementalUnion(sources.selectExpr("topic", "node", "0D AS rank").limit(0))
    with graph.blocks(8 * batches.width) as blocks:
        for topics in batches:
            seeds = sources.join(topics, "topic").selectExpr(
                "node", "column", "1 / count restart"
            )
            users = index.drop("user_id").join(seeds, "node", "left").fillna(0)
            batch_ranks = _ranks_by_column(
                blocks, users, batches.width, iterations, damping
            )
            ranks.add(
                batch_ranks.join(topics, "column").select("topic", "node", "rank")
            )
    return ranks.rows.join(index, "node").select("topic", "user_id", "rank")
