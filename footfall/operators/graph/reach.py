"""Estimate how many users can reach each user of a large graph by merging sketches on ``blocks``.

Each user sets one bit in one register of a sketch (Flajolet and Martin, 1985). Sketches are sparse:
only non-zero registers are stored and shuffled. Most contain few users, at about one byte per user.
The estimate is the cardinality expected to produce the observed number of set bits (Lang, 2017).
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph.blocks import (
    Arrays,
    BlockGraph,
    Tile,
    aggregate_messages,
    message,
)
from footfall.operators.graph.numbering import NumberedGraph
from footfall.plans.scratch import Checkpoint

# Approximate maximum number of registers that a task sorts in one batch.
SORTED_REGISTERS = 1 << 18
_REGISTER_BITS = 32
_SKETCH_BYTES = 256
# Minimum links per user when sizing blocks, since a receiving task densifies all of its sketches.
_LINKS_PER_USER = 8


@dataclass(frozen=True)
class _Sketches:
    """Operations on a block's sparse sketches.

    Sketches use the message format (``gaps`` and ``values``), keyed by slot and register.
    """

    precision: int

    def first(self, size: int, rows: Arrays) -> Arrays:
        hashes = rows["hash"][np.argsort(rows["slot"])]
        keys = np.arange(size) << self.precision | hashes % (1 << self.precision)
        high_bits = hashes >> self.precision | 1 << (_REGISTER_BITS - 1)
        return {
            "gaps": np.diff(keys, prepend=0),
            "values": (high_bits & -high_bits).astype(np.uint32),
        }

    def send(self, block: Arrays, tile: Tile) -> Arrays | None:
        if "entries" not in block:
            slots, registers = np.divmod(np.cumsum(block["gaps"]), 1 << self.precision)
            block["entries"] = registers << _REGISTER_BITS | block["values"]
            block["sizes"] = np.bincount(slots)
            block["ends"] = np.cumsum(block["sizes"])
        batch_ids = np.cumsum(block["sizes"][tile.near]) // SORTED_REGISTERS
        boundaries = np.flatnonzero(np.diff(batch_ids)) + 1
        chunks, pending = [], np.empty(0, np.int64)
        shift = self.precision + _REGISTER_BITS
        for src, dst in zip(
            np.split(tile.near, boundaries), np.split(tile.far, boundaries)
        ):
            sizes = block["sizes"][src]
            indices = np.repeat(
                block["ends"][src] - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            keyed_entries = np.repeat(dst << shift, sizes) | block["entries"][indices]
            entries = np.sort(np.concatenate([pending, keyed_entries]))
            merged = message(entries >> _REGISTER_BITS, entries, np.bitwise_or)[
                "values"
            ]
            # Carry over the last destination's entries, as its arcs may continue in the next batch.
            complete, pending = np.split(
                merged, [np.searchsorted(merged, dst[-1] << shift)]
            )
            chunks.append(complete)
        entries = np.concatenate([*chunks, pending])
        gaps = np.diff(entries >> _REGISTER_BITS, prepend=0)
        return {"gaps": gaps.astype(np.int32), "values": entries.astype(np.uint32)}

    def receive(self, is_last: bool, block: Arrays, inbox: Iterable[Arrays]) -> Arrays:
        size = (block["gaps"].sum() >> self.precision) + 1 if len(block["gaps"]) else 0
        registers = aggregate_messages(
            np.zeros(size << self.precision, np.uint32), [block], np.bitwise_or
        )
        aggregate_messages(registers, inbox, np.bitwise_or)
        bits = (
            np.bitwise_count(registers).reshape(size, 1 << self.precision).sum(axis=1)
        )
        reach = {
            "before": block.get("reach", np.ones(size, np.int64)),
            "reach": self._users(bits),
        }
        if is_last:
            return reach
        keys = np.flatnonzero(registers)
        return reach | {"gaps": np.diff(keys, prepend=0), "values": registers[keys]}

    def _users(self, bits: np.ndarray) -> np.ndarray:
        cardinalities = np.exp2(np.arange(0, self.precision + _REGISTER_BITS, 1 / 32))
        levels = np.minimum(np.arange(1, _REGISTER_BITS + 1), _REGISTER_BITS - 1)
        log_miss_prob = np.log1p(-np.exp2(-levels - self.precision))
        expected_bits = -np.expm1(np.outer(cardinalities, log_miss_prob)).sum(
            axis=1
        ) * (1 << self.precision)
        return np.rint(np.interp(bits, expected_bits, cardinalities)).astype(np.int64)


def reach_on_blocks(graph: NumberedGraph, precision: int) -> DataFrame:
    """Estimate two- and three-hop reach, returning ``user_id, followers, reach_2, reach_3``.

    Each sketch has ``2 ** precision`` registers.
    """
    sketches = _Sketches(precision)
    links = graph.links
    users = graph.index
    arc_count = max(links.count, _LINKS_PER_USER * users.count)
    with BlockGraph(links.rows, users.count, arc_count, _SKETCH_BYTES) as blocks:
        hashed = users.rows.select("node", F.xxhash64("user_id").alias("hash"))
        state = Checkpoint(blocks.pack(hashed, sketches.first))
        for hop in (1, 2, 3):
            receive = partial(sketches.receive, hop == 3)
            state = Checkpoint(
                blocks.step(state.rows, sketches.send, state.rows, receive), state
            )
    followers = links.rows.groupBy("peer").count().toDF("node", "followers")
    estimates = blocks.unpack(state.rows, "before long, reach long").join(
        followers, "node", "left"
    )
    per_user = graph.for_all_users(estimates).fillna(0, "followers")
    # Subtract 1 because a sketch includes its own user. Extra hops cannot reduce reach, so the
    # follower count is a lower bound.
    return per_user.selectExpr(
        "user_id",
        "followers",
        "greatest(before - 1, followers) AS reach_2",
        "greatest(reach - 1, followers) AS reach_3",
    )
