"""Count n-grams across a corpus and join the counts back, using hash partitioning.

With one row per n-gram, row overhead would exceed the payload. Each row therefore stores a **run**:
the distinct 64-bit n-gram keys of a few megabytes of text, sorted and packed, with their counts.
Runs are partitioned into slices by the leading bits of their keys. Slices of the same key range are
shuffled to one task, which aggregates them into a partition of the count table and joins the totals
back to each slice.

When there are too many runs for a task to merge, they are first combined in groups and the process
recurses on the combined runs. Each task thus holds about one run's worth of keys, regardless of
corpus size or n-gram skew, and slices never shrink to just a few keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import sizes_to_offsets

_SLICE_SCHEMA = "part long, run long, keys binary, counts binary"
_TOTALS_SCHEMA = "part long, run long, totals binary"
_KEY_BITS = 64


def pack(values: np.ndarray) -> bytes:
    """Split unsigned integers into byte planes and compress them with Zstandard."""
    byte_width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([byte_width]), *blocks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Delta-encode and compress keys sorted in ascending order."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_sorted`` into the original keys."""
    return np.cumsum(unpack(packed))


def _iter_column_values(table: pa.Table | pa.RecordBatch, column: str) -> Iterator:
    return (value.as_py() for value in table[column])


def _unpack_run(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return unpack_sorted(row["keys"][0].as_py()), unpack(row["counts"][0].as_py())


@dataclass(frozen=True)
class SortedRuns:
    """A table with one row per sorted run, identified by the ``run`` column.

    Attributes:
        count: the number of runs.
        read: returns a row's keys in ascending order and their counts, by default from the packed
            ``keys, counts`` columns. It is called in the task that partitions the run, so a run
            derived from other columns is never packed in full and needs no separate Python worker.
    """

    rows: DataFrame
    count: int
    read: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]] = _unpack_run


def _partition_runs(
    runs: SortedRuns, prefix_bits: int, partition_bits: int
) -> DataFrame:
    """Split each partition's runs into slices by the next ``partition_bits`` bits of their keys."""
    read_run = runs.read

    def split_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            keys, counts = read_run(row)
            parent_id = row["part"][0].as_py() if prefix_bits else 0
            partition_ids = (parent_id << partition_bits) + np.arange(
                1 << partition_bits
            )
            lower_bounds = partition_ids[1:].astype(np.uint64) << np.uint64(
                _KEY_BITS - prefix_bits - partition_bits
            )
            split_offsets = np.searchsorted(keys, lower_bounds)
            yield pa.record_batch(
                {
                    "part": partition_ids,
                    "run": np.full(len(partition_ids), row["run"][0].as_py()),
                    "keys": list(map(pack_sorted, np.split(keys, split_offsets))),
                    "counts": list(map(pack, np.split(counts, split_offsets))),
                }
            )

    return runs.rows.mapInArrow(split_runs, _SLICE_SCHEMA)


class _CountTable:
    """Aggregated counts for slices of one key range, with an index from slice keys to entries."""

    def __init__(self, slices: pa.Table) -> None:
        keys = list(map(unpack_sorted, _iter_column_values(slices, "keys")))
        self._slices = slices.select(["part", "run"])
        self._bounds = sizes_to_offsets(list(map(len, keys)))[1:-1]
        self.keys, self._places = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate(
            list(map(unpack, _iter_column_values(slices, "counts")))
        )
        self.counts = np.zeros(len(self.keys), np.uint64)
        np.add.at(self.counts, self._places, counts)

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Join ``totals``, one per key in this table, back to the keys of each slice."""
        slice_totals = np.split(totals[self._places], self._bounds)
        return self._slices.append_column(
            "totals", pa.array(map(pack, slice_totals), pa.binary())
        )


def assemble_run_totals(answers: pa.Table) -> np.ndarray:
    """Concatenate a run's per-slice totals into one total per key, in key order."""
    return np.concatenate(
        list(map(unpack, _iter_column_values(answers.sort_by("part"), "totals")))
    )


def _count_and_join(slices: pa.Table) -> pa.Table:
    table = _CountTable(slices)
    return table.answers(table.counts)


def _combine_slices(slices: pa.Table) -> pa.Table:
    table = _CountTable(slices)
    packed = {"keys": [pack_sorted(table.keys)], "counts": [pack(table.counts)]}
    return pa.table({"part": slices["part"][:1], "run": slices["group"][:1], **packed})


def _propagate_totals(slices: pa.Table, answers: pa.Table) -> pa.Table:
    return _CountTable(slices).answers(assemble_run_totals(answers))


def _plan_merge_level(
    tables: Sequence[SortedRuns], fan_out_bits: int, prefix_bits: int
) -> tuple:
    """Return the grouped slices, number of run groups and partition bits for one merge level."""
    n_runs = sum(runs.count for runs in tables)
    partition_bits = min(max((n_runs - 1).bit_length(), 1), fan_out_bits)
    n_groups = max(math.ceil(n_runs / (1 << partition_bits)), 1)
    slices_df = reduce(
        DataFrame.union,
        (_partition_runs(runs, prefix_bits, partition_bits) for runs in tables),
    )
    bucketed_df = slices_df.withColumn("group", F.pmod(F.xxhash64("run"), n_groups))
    return bucketed_df.groupBy("part", "group"), n_groups, partition_bits


def _compute_slice_totals(
    tables: Sequence[SortedRuns], fan_out_bits: int, prefix_bits: int
) -> DataFrame:
    """Compute global totals for each slice's keys, with its parent partition ID in ``whole``."""
    grouped_slices, n_groups, partition_bits = _plan_merge_level(
        tables, fan_out_bits, prefix_bits
    )
    if n_groups == 1:
        totals_df = grouped_slices.applyInArrow(_count_and_join, _TOTALS_SCHEMA)
    else:
        combined_df = grouped_slices.applyInArrow(_combine_slices, _SLICE_SCHEMA)
        group_totals_df = _compute_slice_totals(
            [SortedRuns(combined_df, n_groups)],
            fan_out_bits,
            prefix_bits + partition_bits,
        )
        cogrouped = grouped_slices.cogroup(group_totals_df.groupBy("whole", "run"))
        totals_df = cogrouped.applyInArrow(_propagate_totals, _TOTALS_SCHEMA)
    return totals_df.withColumn("whole", F.shiftright("part", partition_bits))


def join_totals(tables: Sequence[SortedRuns], fan_out_bits: int = 10) -> DataFrame:
    """Return ``part, run, totals``, giving each key in each run its total count across all runs.

    Use ``assemble_run_totals`` to decode the rows of one run. A task merges slices from at most
    about ``2 ** fan_out_bits`` runs; each such factor in the run count adds one merge level.
    """
    return _compute_slice_totals(tables, fan_out_bits, 0).drop("whole")


def build_count_table(runs: SortedRuns, fan_out_bits: int = 10) -> DataFrame:
    """Aggregate all runs into ``part, keys, counts``, with one row per key range."""
    prefix_bits = 0
    while runs.count > 1 or not prefix_bits:
        grouped_slices, n_groups, partition_bits = _plan_merge_level(
            [runs], fan_out_bits, prefix_bits
        )
        runs = SortedRuns(
            grouped_slices.applyInArrow(_combine_slices, _SLICE_SCHEMA), n_groups
        )
        prefix_bits = prefix_bits + partition_bits
    return runs.rows.select("part", "keys", "counts")


def explode_count_table(counts_df: DataFrame) -> DataFrame:
    """Unpack a count table into one ``key, count`` row per n-gram so it can be queried directly."""

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(
                _iter_column_values(batch, "keys"),
                _iter_column_values(batch, "counts"),
                strict=True,
            ):
                columns = [
                    unpack_sorted(keys).view(np.int64),
                    unpack(counts).view(np.int64),
                ]
                yield pa.record_batch(columns, ["key", "count"])

    return counts_df.select("keys", "counts").mapInArrow(
        unpack_batches, "key long, count long"
    )
