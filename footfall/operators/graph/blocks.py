"""Sparse block matrix representation of a numbered graph, for iterative message passing.

A join plus aggregation shuffles one keyed row per arc in every iteration. Here, nodes are instead
partitioned into **blocks** of bounded size, each stored as one row of arrays indexed by **slot**.
The arcs from one block to another form a **tile**. Tiles are partitioned once; each iteration joins
blocks to their tiles and shuffles one message per tile, pre-aggregated by destination node.
"""

import io
import json
from collections.abc import Callable, Iterable, Iterator
from math import ceil, prod
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.plans.scratch import Checkpoint, materialize

# Upper bound on the average bytes a task sends or receives per iteration.
BLOCK_BYTES = 128 << 20
# Minimum number of arcs that justifies the overhead of a separate task.
MIN_BLOCK_ARCS = 40_000
_ARC_BYTES = 16
_PACKED = "block long, data binary, figures array<double>"

Arrays = dict[str, np.ndarray]


class Tile(NamedTuple):
    """Arcs from source block slots (``near``) to destination block slots (``far``, ascending)."""

    near: np.ndarray
    far: np.ndarray
    weight: np.ndarray | None = None


def _encode(arrays: Arrays) -> bytes:
    """Serialize arrays with byte shuffling and zstd, so that unused high bytes compress away."""

    def compress(values: np.ndarray) -> bytes:
        byte_planes = (
            values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
        )
        return pa.compress(byte_planes, "zstd", True)

    chunks = {name: compress(values) for name, values in arrays.items()}
    header = {
        name: (arr.dtype.str, arr.shape, len(chunks[name]))
        for name, arr in arrays.items()
    }
    return b"".join([json.dumps(header).encode(), b"\n", *chunks.values()])


def _decode(data: pa.Scalar) -> Arrays:
    stream = io.BytesIO(data.as_py())

    def read_array(dtype: str, shape: list[int], num_bytes: int) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        decompressed = pa.decompress(
            stream.read(num_bytes), itemsize * prod(shape), "zstd"
        )
        byte_planes = np.frombuffer(decompressed, np.uint8).reshape(itemsize, -1)
        return np.stack(byte_planes, 1).view(dtype).reshape(shape)

    return {
        name: read_array(*metadata)
        for name, metadata in json.loads(stream.readline()).items()
    }


def _to_arrow_table(blocks: Iterable[tuple[int, Arrays]]) -> pa.Table:
    rows = [
        {
            "block": block,
            "data": _encode(arrays),
            "figures": list(arrays.get("figures", [])),
        }
        for block, arrays in blocks
    ]
    fields = {
        "block": pa.int64(),
        "data": pa.binary(),
        "figures": pa.list_(pa.float64()),
    }
    return pa.Table.from_pylist(rows, pa.schema(fields))


def block_metric(index: int = 0) -> Column:
    """Return an element of a block's ``figures`` array, which holds per-iteration metrics."""
    return F.get("figures", index)


def message(
    keys: np.ndarray, values: np.ndarray, combine: np.ufunc = np.add
) -> Arrays | None:
    """Reduce ``values`` by key into a message, or None if empty. ``keys`` must be ascending."""
    if not len(keys):
        return None
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return {
        "gaps": np.diff(keys[starts], prepend=0),
        "values": combine.reduceat(values, starts),
    }


def aggregate_messages(
    acc: np.ndarray, inbox: Iterable[Arrays], combine: np.ufunc = np.add
) -> np.ndarray:
    """Merge each message's values into ``acc`` by key, in place, and return ``acc``."""
    for msg in inbox:
        keys = np.cumsum(msg["gaps"])
        acc[keys] = combine(acc[keys], msg["values"])
    return acc


class BlockGraph:
    """Context manager that caches arcs (``node, peer`` and optional ``weight``) as tiles.

    Node ids are in ``[0, nodes)``. Blocks are sized for ``arc_count`` arcs carrying ``value_bytes``
    each. To limit skew, the tiles of a block with many arcs are split into groups called lanes.
    """

    def __init__(
        self, arcs: DataFrame, nodes: int, arc_count: int, value_bytes: int = 8
    ) -> None:
        parallelism = arcs.sparkSession.sparkContext.defaultParallelism
        size = max(arc_count + nodes, 1)
        min_blocks = ceil(size * (_ARC_BYTES + value_bytes) / BLOCK_BYTES)
        self._blocks = max(min_blocks, min(parallelism, ceil(size / MIN_BLOCK_ARCS)))
        self._arcs = arcs
        self._nodes = nodes
        self._size = size
        self._is_tiled = False

    @classmethod
    def from_tiles(
        cls, tiles: DataFrame, nodes: int, arc_count: int, block_count: int
    ) -> Self:
        """Restore a graph from ``tiles`` and ``block_count``, possibly saved by another cluster."""
        graph = cls(tiles, nodes, arc_count)
        graph._blocks, graph._is_tiled = block_count, True
        return graph

    @property
    def block_count(self) -> int:
        """The number of blocks."""
        return self._blocks

    def tiles(self) -> DataFrame:
        """Return ``block, target, arcs, data`` for every non-empty tile."""
        if self._is_tiled:
            return self._arcs

        def build_tile(key: tuple, arcs: pa.Table) -> pa.Table:
            arrays = {name: arcs[name].to_numpy() for name in arcs.column_names[2:]}
            order = np.argsort(arrays["far"].astype(np.int64) << 32 | arrays["near"])
            arrays = {name: values[order] for name, values in arrays.items()}
            arrays["far"] = np.diff(arrays["far"], prepend=np.int32(0))
            row = {
                "block": key[0].as_py(),
                "target": key[1].as_py(),
                "arcs": len(order),
            }
            return pa.Table.from_pylist([row | {"data": _encode(arrays)}])

        num_blocks = self._blocks
        keyed = self._arcs.selectExpr(
            f"node % {num_blocks} AS block",
            f"peer % {num_blocks} AS target",
            f"int(node div {num_blocks}) AS near",
            f"int(peer div {num_blocks}) AS far",
            *self._arcs.drop("node", "peer").columns,
        )
        grouped = keyed.repartition(2 * num_blocks, "block", "target").groupBy(
            "block", "target"
        )
        return grouped.applyInArrow(
            build_tile, "block long, target long, arcs long, data binary"
        )

    def __enter__(self) -> Self:
        tiles = self.tiles()
        if not self._is_tiled:
            self._written = Checkpoint(tiles)
            tiles = self._written.rows
        arcs_per_lane = ceil(2 * self._size / self._blocks)
        offset = F.sum("arcs").over(
            Window.partitionBy("block").orderBy("target")
        ) - F.col("arcs")
        lane = F.col("block") + F.floor(offset / arcs_per_lane) * (self._blocks + 1)
        lanes = tiles.select("block", "target", lane.alias("lane"))
        ranges = lanes.groupBy("block", "lane").agg(F.min("target"), F.max("target"))
        self._lanes = F.broadcast(
            materialize(ranges.toDF("block", "lane", "first", "last"))
        )
        assigned_tiles = tiles.join(self._lanes, "block").filter(
            "target BETWEEN first AND last"
        )
        self._tiles = self._spread(
            assigned_tiles.select("lane", "target", "data"), "lane"
        )
        self._tiles = self._tiles.sortWithinPartitions("lane")
        # The planner only uses a cache's partitioning and sort order once it is materialized.
        self._tiles.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self._tiles.unpersist()
        if not self._is_tiled:
            self._written.discard()

    def _spread(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition by id, one task per block. Hashing so few keys would leave a third idle."""
        return df.withColumn(key, F.col(key).cast("int")).repartitionById(
            self._blocks, key
        )

    def pack(self, df: DataFrame, build: Callable[[int, Arrays], Arrays]) -> DataFrame:
        """Pack ``df`` into one row per block, calling ``build`` with its slot count and columns.

        ``build`` receives the ``node`` column converted to ``slot``.
        """
        num_blocks, num_nodes = self._blocks, self._nodes

        def build_block(key: tuple, _: pa.Table, table: pa.Table) -> pa.Table:
            block = key[0].as_py()
            cols = {name: table[name].to_numpy() for name in table.column_names}
            return _to_arrow_table(
                [(block, build(len(range(block, num_nodes, num_blocks)), cols))]
            )

        ids = self._spread(
            df.sparkSession.range(0, num_blocks, 1, 1).toDF("block"), "block"
        )
        keyed = df.selectExpr(
            f"node % {num_blocks} AS block", f"node div {num_blocks} AS slot", "*"
        )
        keyed = self._spread(keyed.drop("node"), "block")
        return (
            ids.groupBy("block")
            .cogroup(keyed.groupBy("block"))
            .applyInArrow(build_block, _PACKED)
        )

    def filled(self, **values: float) -> DataFrame:
        """Return blocks with every node initialized to the same ``values``."""
        num_blocks, num_nodes = self._blocks, self._nodes

        def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                block for batch in batches for block in batch["id"].to_pylist()
            ):
                size = len(range(block, num_nodes, num_blocks))
                arrays = {name: np.full(size, value) for name, value in values.items()}
                yield from _to_arrow_table([(block, arrays)]).to_batches()

        return self._arcs.sparkSession.range(0, num_blocks, 1, num_blocks).mapInArrow(
            fill, _PACKED
        )

    def unpack(
        self, state: DataFrame, schema: str, extract: Callable[[Arrays], Arrays] = dict
    ) -> DataFrame:
        """Unpack blocks into one row per slot, with ``node`` and the columns of ``schema``.

        If ``extract`` returns a ``slot`` array, only those slots are included.
        """
        num_blocks = self._blocks
        names = StructType.fromDDL(schema).names

        def to_arrow(values: np.ndarray) -> pa.Array:
            if values.ndim == 1:
                return pa.array(values)
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            return pa.ListArray.from_arrays(offsets, values.ravel())

        def unpack_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, data in zip(batch["block"].to_pylist(), batch["data"]):
                    cols = extract(_decode(data))
                    nodes = (
                        cols.get("slot", np.arange(len(cols[names[0]]))) * num_blocks
                        + block
                    )
                    yield pa.record_batch(
                        {"node": nodes} | {n: to_arrow(cols[n]) for n in names}
                    )

        return state.select("block", "data").mapInArrow(
            unpack_batches, f"node long, {schema}"
        )

    def step(
        self,
        senders: DataFrame,
        send: Callable[[Arrays, Tile], Arrays | None],
        receivers: DataFrame,
        receive: Callable[[Arrays, Iterable[Arrays]], Arrays],
    ) -> DataFrame:
        """Send messages from ``senders`` along their tiles and return the updated ``receivers``.

        Messages are delivered in sender block order, so that sums are deterministic.
        """

        def send_messages(tiles: pa.Table, state: pa.Table) -> pa.Table:
            arrays = _decode(state["data"][0])

            def generate_messages() -> Iterator[tuple[int, Arrays]]:
                for target, data in zip(tiles["target"].to_pylist(), tiles["data"]):
                    arcs = _decode(data)
                    if outgoing := send(
                        arrays, Tile(**arcs | {"far": np.cumsum(arcs["far"])})
                    ):
                        yield target, outgoing

            packed = _to_arrow_table(generate_messages()).drop_columns("figures")
            return packed.append_column(
                "sender", pa.repeat(state["block"][0], len(packed))
            )

        def update_block(key: tuple, table: pa.Table) -> pa.Table:
            inbox = (
                _decode(table["data"][i])
                for i in np.argsort(table["sender"].to_numpy())
            )
            return _to_arrow_table([(key[0].as_py(), receive(next(inbox), inbox))])

        lanes = self._lanes.selectExpr("block", "lane AS copy")
        replicas = self._spread(
            senders.select("block", "data").join(lanes, "block"), "copy"
        )
        cogrouped = self._tiles.groupBy("lane").cogroup(replicas.groupBy("copy"))
        outgoing = cogrouped.applyInArrow(
            send_messages, "block long, data binary, sender long"
        )
        incoming = receivers.selectExpr("block", "data", "-1L AS sender").union(
            outgoing
        )
        return (
            self._spread(incoming, "block")
            .groupBy("block")
            .applyInArrow(update_block, _PACKED)
        )
