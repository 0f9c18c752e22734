"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle.

Split the bits into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits,
there is a starting segment from which every chain of ``l`` consecutive segments differs in at most
``l * d / m`` bits (Qin and Xiao, 2018). With ``m = d + 1``, the first segment of that chain matches
exactly and the second differs in at most one bit, so all but one of its subsegments match too.
These matching bits form the shuffle key. Longer chains then prune the candidate pairs, and the
remaining pairs are verified against the full Hamming distance.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.plans.joins import skew_join
from footfall.plans.scratch import Checkpoint

_FINGERPRINT_BITS = 64
_NUM_SEGMENTS = 4


def _split_bits(low: int, high: int, n_parts: int) -> list[tuple[int, int]]:
    return list(pairwise(low + (high - low) * i // n_parts for i in range(n_parts + 1)))


def _bit_mask(low: int, high: int) -> int:
    return (1 << high) - (1 << low)


@dataclass(frozen=True)
class Ring:
    """Segment layout, chain masks and chain thresholds for a maximum Hamming distance."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < _FINGERPRINT_BITS:
            raise ValueError(
                f"the distance must be from 0 to {_FINGERPRINT_BITS - 1} bits"
            )

    def __len__(self) -> int:
        return self.max_distance + 1

    def _segment(self, index: int) -> tuple[int, int]:
        return _split_bits(0, _FINGERPRINT_BITS, len(self))[index % len(self)]

    def chain(self, start: int, length: int) -> int:
        """Return the bit mask covering ``length`` consecutive segments from ``start``."""
        return sum(
            _bit_mask(*self._segment(start + offset))
            for offset in range(min(length, len(self)))
        )

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed over a chain of ``length`` segments."""
        return length * self.max_distance // len(self)

    def keys(self) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` pairs that define the blocking keys.

        Fingerprints within ``max_distance`` match under at least one mask for their chain's start.
        """
        masks = {
            (
                start,
                self.chain(start, 1) | self.chain(start, 2) & ~_bit_mask(*subsegment),
            )
            for start in range(len(self))
            for subsegment in _split_bits(*self._segment(start + 1), _NUM_SEGMENTS)
        }
        return sorted(masks)


class _UnionFind:
    """Vectorized union-find over ``range(size)``. Each component's root is its smallest node."""

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parent[nodes]
        while ((parents := self._parent[roots]) != roots).any():
            self._parent[nodes] = roots = parents
        return roots

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )


def _compute_tile_spanning_edges(table: pa.Table, ring: Ring) -> pa.RecordBatch:
    """Link each fingerprint in a set of complete tiles to its connected component's minimum."""
    tiles, starts, signed_fingerprints = (
        table[name].to_numpy() for name in ("tile", "start", "fingerprint")
    )
    unique_fingerprints, nodes = np.unique(signed_fingerprints, return_inverse=True)
    fingerprints = signed_fingerprints.view(np.uint64)
    tile_ends = np.searchsorted(tiles, tiles, "right")
    chain_masks = {
        length: np.array(
            [ring.chain(start, length) for start in range(len(ring))], np.uint64
        )
        for length in range(2, len(ring))
    }
    union_find = _UnionFind(len(unique_fingerprints))
    active_rows = np.arange(len(tiles))
    for offset in count(1):
        active_rows = active_rows[active_rows + offset < tile_ends[active_rows]]
        if not len(active_rows):
            break
        left = active_rows
        diff_bits = fingerprints[active_rows] ^ fingerprints[active_rows + offset]
        for length, masks in chain_masks.items():
            is_candidate = np.bitwise_count(
                diff_bits & masks[starts[left]]
            ) <= ring.budget(length)
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        union_find.connect(nodes[left], nodes[left + offset])
    roots = unique_fingerprints[union_find.roots(np.arange(len(unique_fingerprints)))]
    is_non_root = roots != unique_fingerprints
    return pa.record_batch(
        {"node": roots[is_non_root], "peer": unique_fingerprints[is_non_root]}
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile so that no tile crosses a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        tiles = table["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield table.slice(0, last_tile_start)
        pending = table.slice(last_tile_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _tiles(fingerprints_df: DataFrame, ring: Ring, sub_bucket_size: int) -> DataFrame:
    """Return ``tile, start, fingerprint`` such that any two fingerprints in a bucket share a tile.

    A bucket normally maps to one tile. A skewed bucket is hashed into sub-buckets (``lane``), and
    each pair of sub-buckets forms a tile, spreading the work across tasks without losing candidates.
    """
    blocking_keys = []
    for key_index, (start, mask) in enumerate(ring.keys()):
        masked_bits = F.col("fingerprint").bitwiseAND(
            int(np.uint64(mask).view(np.int64))
        )
        bucket = F.xxhash64(F.lit(key_index), masked_bits)
        blocking_keys.append(
            F.struct(bucket.alias("tile"), F.lit(start).alias("start"))
        )
    buckets_df = fingerprints_df.select(
        F.inline(F.array(*blocking_keys)), "fingerprint"
    )
    sizes_df = buckets_df.groupBy("tile").agg(
        F.ceil(F.count("*") / sub_bucket_size).alias("lanes")
    )
    skewed_buckets = Checkpoint(sizes_df.filter("lanes > 2"))
    if not skewed_buckets.count:
        return buckets_df
    tile_id = F.xxhash64("tile", F.least("lane", "other"), F.greatest("lane", "other"))
    return (
        skew_join(buckets_df, skewed_buckets, "tile", "left")
        .fillna(1, "lanes")
        .withColumn("lane", F.pmod(F.xxhash64("fingerprint"), "lanes"))
        .withColumn("other", F.expr("explode(sequence(0, lanes - 1))"))
        .filter("other != lane OR lanes = 1")
        .select(tile_id.alias("tile"), "start", "fingerprint")
    )


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, sub_bucket_size: int = 2048
) -> DataFrame:
    """Return ``node < peer`` edges spanning each connected component of distinct fingerprints.

    Two ``fingerprint`` values are adjacent if their Hamming distance is at most ``max_distance``.
    Components are merged locally, so a task emits fewer rows than it reads instead of all pairs.
    """
    ring = Ring(max_distance)

    def compute_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_tile_spanning_edges(table, ring)
            for table in _rebatch_by_tile(batches)
        )

    tiles_df = (
        _tiles(fingerprints_df, ring, sub_bucket_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles_df.mapInArrow(compute_edges, "node long, peer long").distinct()
