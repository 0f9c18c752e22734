"""Store a corpus as one stream of token ids, in compressed shards that support random access.

A shard is a sequence of patched frame-of-reference (PFOR) blocks followed by a footer of
little-endian 64-bit integers: each block's start offset and the last block's end offset; each
document's has-id flag, id and token count; the block and document counts; and a magic number. The
Parquet table ``manifest`` is written last. It lists the shards and their offsets in the stream.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import (
    split_by_size,
    sizes_to_offsets,
    slice_batches,
    share,
    encode_utf8,
)
from footfall.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from footfall.llm.task_files import (
    create,
    resolve_new_output_dir,
    open_file,
    task_file_name,
)
from footfall.llm.tokenizing import TextEncoder
from footfall.plans.joins import shuffle_partitions
from footfall.plans.ordering import with_range_slices, with_running_totals
from footfall.plans.scratch import temporary
from footfall.sources.files import HadoopPath
from footfall.sources.tables import write_parquet

_MAGIC = b"PFORTOK1"
_INT64_DTYPE = np.dtype("<i8")
_TRAILER_BYTES = 2 * _INT64_DTYPE.itemsize + len(_MAGIC)
_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, n_bytes long"
_ENCODE_BATCH_BYTES = 2 << 20
_DECODE_BATCH_TOKENS = 1 << 18


class _ShardWriter:
    """Appends documents to one shard, buffering only the last partial block and the index."""

    def __init__(self, stream: pa.NativeFile, percentile: float) -> None:
        self._stream = stream
        self._percentile = percentile
        self._pending = np.empty(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []
        self.n_docs = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self._documents.append(
            np.stack([has_id, doc_ids.fill_null(0).to_numpy(), token_counts], 1)
        )
        self.n_docs += len(token_counts)
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._pending, token_ids])
        full_blocks, self._pending = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._pending)
        offsets = sizes_to_offsets(np.concatenate(self._block_sizes))
        index = [
            offsets,
            np.concatenate(self._documents).ravel(),
            [len(offsets) - 1, self.n_docs],
        ]
        self._stream.write(
            np.concatenate(index).astype(_INT64_DTYPE).tobytes() + _MAGIC
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        encoded, sizes = encode_blocks(token_ids, self._percentile)
        self._stream.write(encoded.tobytes())
        self._block_sizes.append(sizes)


class ShardReader:
    """Random-access reader for an open shard. A data loader can use it without Spark.

    Attributes:
        doc_ids: the ids of the shard's documents, in order.
        bounds: each document's start token offset in the shard, plus the last one's end offset.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        index_end = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        n_blocks, n_docs = np.frombuffer(trailer, _INT64_DTYPE, 2).tolist()
        index_bytes = (n_blocks + 1 + 3 * n_docs) * _INT64_DTYPE.itemsize
        index = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), _INT64_DTYPE
        )
        has_id, doc_ids, token_counts = index[n_blocks + 1 :].reshape(-1, 3).T
        self._file = file
        self._block_starts = index[: n_blocks + 1]
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.bounds = sizes_to_offsets(token_counts)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"the shard has no tokens from {start} to {stop}")
        offsets = self._block_starts[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        encoded = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(encoded, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : stop - start
        ]


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    percentile: float = 95,
    shard_tokens: int = 1 << 26,
) -> DataFrame:
    """Write the token ids of all texts in ascending ``doc_id`` order and return the manifest.

    ``path`` must not exist. The texts are range-partitioned by id in a single shuffle. Each task
    encodes and writes its partition, starting a new shard after about ``shard_tokens`` tokens.

    A null or empty text encodes to just the EOS token. Every row is written, including duplicates.
    Rows with the same id are ordered deterministically by text hash, and null ids come last.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("the percentile must be from 0 to 100")
    folder = resolve_new_output_dir(docs.sparkSession, path)
    # Workers reuse the encoder across tasks, which preserves its word cache.
    shared_encoder = share(docs.sparkSession, encoder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = slice_batches(batches, min(_ENCODE_BATCH_BYTES, shard_tokens))
        for shard_number, first_chunk in enumerate(chunks):
            file_name = task_file_name(shard_number, ".tokens")
            with create(folder, file_name) as stream:
                writer = _ShardWriter(stream, percentile)
                for batch, texts in chain([first_chunk], chunks):
                    writer.add(batch["doc_id"], *shared_encoder.value.encode(texts))
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
                entry = [file_name], [writer.n_docs], [writer.n_tokens], [stream.tell()]
            yield pa.record_batch(
                list(entry), ["file", "n_docs", "n_tokens", "n_bytes"]
            )

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts_df = docs.select(F.col("doc_id").cast("long"), encode_utf8())
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with temporary(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)) as shards:
        sliced_df = with_range_slices(shards.rows, "file")
    offsets_df = with_running_totals(sliced_df, [], ["file"], end=F.col("n_tokens"))
    manifest_df = offsets_df.select(
        *shards.rows.columns, F.expr("end - n_tokens AS start")
    )
    return write_parquet(manifest_df, f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document; ``start`` is its global token offset.

    ``ids`` is an array or, with ``as_bytes``, packed little-endian unsigned 32-bit integers.
    """
    folder = HadoopPath(spark, path).address()

    def read_shard(reader: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
        for start, stop in split_by_size(np.diff(reader.bounds), _DECODE_BATCH_TOKENS):
            bounds = reader.bounds[start : stop + 1]
            token_ids = reader.tokens(bounds[0], bounds[-1]).astype("<u4", copy=False)
            offsets = (bounds - bounds[0]).astype(np.int32)
            if as_bytes:
                buffers = [
                    None,
                    pa.py_buffer(offsets * token_ids.itemsize),
                    pa.py_buffer(token_ids),
                ]
                values = pa.Array.from_buffers(pa.binary(), stop - start, buffers)
            else:
                values = pa.ListArray.from_arrays(offsets, token_ids.astype(np.int64))
            yield pa.record_batch(
                [
                    reader.doc_ids[start:stop],
                    shard_start + bounds[:-1],
                    np.diff(bounds),
                    values,
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                yield from read_shard(ShardReader(file), entry["start"])

    manifest_df = spark.read.schema("file string, start long").parquet(
        f"{folder}/manifest"
    )
    ids_type = "binary" if as_bytes else "array<long>"
    schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
    return manifest_df.repartitionByRange(
        shuffle_partitions(spark), "start"
    ).mapInArrow(read_partition, schema)
