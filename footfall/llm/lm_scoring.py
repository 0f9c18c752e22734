"""Score documents with a word n-gram language model using stupid backoff.

A word's score is the count of the n-gram ending at it, divided by the count of that n-gram's
context. An unseen n-gram backs off to a fixed fraction of the score under a shorter context (Brants
et al., 2007). The model is just the corpus's unpruned n-gram counts, so scoring is a join: explode
the documents into n-grams, count them in hash-partitioned tables, join the counts back, and sum the
log scores per document.

Texts are read once and stored as **chunks**: a few megabytes of dictionary-encoded documents. Both
sides of the join are exploded from these chunks. N-gram orders are counted sequentially, so the
cluster holds shuffle data for only one order at a time. N-grams are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import sizes_to_offsets, slice_batches, encode_utf8
from footfall.llm.ngram_counts import (
    SortedRuns,
    explode_count_table,
    build_count_table,
    join_totals,
    pack,
    pack_sorted,
    assemble_run_totals,
    unpack,
    unpack_sorted,
)
from footfall.llm.words import (
    LOWER_ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    hash_words,
    ngram_keys,
)
from footfall.plans.scratch import Checkpoint, dropping_finished_shuffles, materialize

_CHUNK_BYTES = 4 << 20
_CHUNK_SCHEMA = (
    "doc_ids array<long>, n_words long, lengths binary, vocabulary binary, codes binary"
)
_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unseen long, log10_score double"
)


@dataclass(frozen=True)
class StupidBackoff:
    """Model parameters: the maximum n-gram order and the penalty factor per backoff step."""

    order: int = 3
    penalty: float = 0.4

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 < self.penalty <= 1:
            raise ValueError(
                "the order must be at least 1, and the penalty above 0 and up to 1"
            )


def _build_chunks(docs: DataFrame, chunk_bytes: int) -> Checkpoint:
    """Checkpoint the documents as chunks, with ``run`` ids assigned on write and a ``words`` metric."""

    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slice_batches(batches, chunk_bytes):
            words = TokenizedTexts(texts, LOWER_ALPHANUMERIC_TRANSLATION)
            codes, vocabulary = words.coded()
            hashes, hash_indices = np.unique(
                hash_words(vocabulary), return_inverse=True
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(texts)], batch["doc_id"]
                    ),
                    "n_words": [len(words)],
                    "lengths": [pack(words.counts)],
                    "vocabulary": [pack_sorted(hashes)],
                    "codes": [pack(hash_indices[codes])],
                }
            )

    chunks = docs.select(F.col("doc_id").cast("long"), encode_utf8()).mapInArrow(
        encode_chunks, _CHUNK_SCHEMA
    )
    chunks_with_ids = chunks.withColumn("run", F.monotonically_increasing_id())
    return Checkpoint(chunks_with_ids, words=F.sum("n_words"))


class _Chunk:
    """A decoded chunk of documents, ready to be exploded into n-grams.

    Attributes:
        lengths: the word count of each document.
        owners: the document index of each word.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        lengths, vocabulary, codes = (
            row[name][0].as_py() for name in ("lengths", "vocabulary", "codes")
        )
        self.lengths = unpack(lengths).astype(np.int64)
        self.owners = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self._positions = (
            np.arange(len(self.owners)) - sizes_to_offsets(self.lengths)[self.owners]
        )
        self._hashes = unpack_sorted(vocabulary)[unpack(codes)]

    def ends(self, n: int) -> np.ndarray:
        """Return the index of the last word of each n-gram."""
        return np.flatnonzero(self._positions >= n - 1)

    def keys(self, n: int) -> np.ndarray:
        """Return the n-gram keys, ordered by end position."""
        return ngram_keys(self._hashes, n)[-1][self.ends(n) - (n - 1)]

    def counts(self, n: int, ngram_totals: pa.Table, leave_own_out: bool) -> np.ndarray:
        """Return the count of the n-gram ending at each word, or 0 if there is none."""
        totals = assemble_run_totals(
            ngram_totals.filter(pc.equal(ngram_totals["n"], n))
        )
        ends = self.ends(n)
        key_indices = np.unique(self.keys(n), return_inverse=True)[1]
        counts = np.zeros(len(self.owners), np.int64)
        counts[ends] = totals[key_indices]
        if leave_own_out:
            doc_ngram_keys = self.owners[ends] * len(totals) + key_indices
            _, inverse, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts[ends] -= in_doc_counts[inverse]
        return counts


def _build_ngram_runs(chunks: Checkpoint, n: int, counted: bool) -> SortedRuns:
    """Return each chunk's distinct n-grams with their counts, or with 0 for lookup-only runs."""

    def count_chunk_ngrams(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(_Chunk(row).keys(n), return_counts=True)
        return keys, counts * counted

    return SortedRuns(
        chunks.rows.select("run", "lengths", "vocabulary", "codes"),
        chunks.count,
        count_chunk_ngrams,
    )


def _score_chunk(
    chunk: _Chunk,
    ngram_totals: pa.Table,
    model: StupidBackoff,
    corpus_words: int,
    leave_own_out: bool,
) -> dict[str, np.ndarray]:
    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(chunk.owners, values, len(chunk.lengths)).astype(np.float64)

    lower_order_counts = chunk.counts(1, ngram_totals, leave_own_out=leave_own_out)
    unseen = lower_order_counts == 0
    total_words = np.maximum(corpus_words - leave_own_out * chunk.lengths, 1)[
        chunk.owners
    ]
    scores = np.log10(np.where(unseen, model.penalty, lower_order_counts) / total_words)
    backed_off = unseen.copy()
    for n in range(2, model.order + 1):
        ends = chunk.ends(n)
        counts = chunk.counts(n, ngram_totals, leave_own_out=leave_own_out)
        seen = ends[counts[ends] > 0]
        missing = ends[counts[ends] == 0]
        scores[seen] = np.log10(
            counts[seen] / np.maximum(lower_order_counts[seen - 1], counts[seen])
        )
        scores[missing] += math.log10(model.penalty)
        backed_off[missing] = True
        lower_order_counts = counts
    return {
        "n_words": chunk.lengths,
        "n_backed_off": sum_by_document(backed_off).astype(np.int64),
        "n_unseen": sum_by_document(unseen).astype(np.int64),
        "log10_score": sum_by_document(scores),
    }


def count_ngrams(
    docs: DataFrame,
    order: int = 3,
    chunk_bytes: int = _CHUNK_BYTES,
    fan_out_bits: int = 10,
) -> DataFrame:
    """Return a corpus's count tables as ``n, part, keys, counts``, to be stored as a model.

    Counts all n-grams in all rows, up to ``order``. Unpack with ``ngram_counts.explode_count_table``.
    """
    chunks = _build_chunks(docs, chunk_bytes)

    def build_table_for_order(n: int) -> DataFrame:
        count_table = build_count_table(
            _build_ngram_runs(chunks, n, counted=True), fan_out_bits
        )
        return count_table.select(F.lit(n).alias("n"), "*")

    return reduce(DataFrame.union, map(build_table_for_order, range(1, order + 1)))


def score_documents(
    docs: DataFrame,
    model: StupidBackoff = StupidBackoff(),
    counts: DataFrame | None = None,
    chunk_bytes: int = _CHUNK_BYTES,
    fan_out_bits: int = 10,
) -> DataFrame:
    """Return ``doc_id, n_words, n_backed_off, n_unseen, log10_score, perplexity`` for every row.

    ``counts`` is the output of ``count_ngrams``, up to the model's order. If omitted, scoring is
    leave-one-out: each row is scored with the counts of all other rows in ``docs``. Duplicate texts
    and rows still leak into each other's scores, so deduplicate first.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased.
    The first words of a text use shorter contexts without a penalty. An out-of-vocabulary word is
    scored as if seen once, with one extra penalty. ``n_backed_off`` counts the words that incurred
    any penalty. Null and empty texts have no words, a score of 0 and a null ``perplexity``.
    ``chunk_bytes`` and ``fan_out_bits`` tune the execution plan and do not affect the result.
    """
    leave_own_out = counts is None
    chunks = _build_chunks(docs, chunk_bytes)
    corpus_words = chunks.metrics["words"]
    if not leave_own_out:
        corpus_words = (
            explode_count_table(counts.filter("n = 1")).agg(F.sum("count")).first()[0]
        )

    def compute_totals_for_order(n: int) -> DataFrame:
        runs = [_build_ngram_runs(chunks, n, counted=leave_own_out)]
        if not leave_own_out:
            model_counts = counts.filter(F.col("n") == n).selectExpr(
                "-1 - part AS run", "keys", "counts"
            )
            runs.append(SortedRuns(model_counts, model_counts.count()))
        joined = join_totals(runs, fan_out_bits).filter("run >= 0")
        return materialize(joined.withColumn("n", F.lit(n)))

    def score_group(row: pa.Table, ngram_totals: pa.Table) -> pa.Table:
        doc_metrics = _score_chunk(
            _Chunk(row), ngram_totals, model, corpus_words or 0, leave_own_out
        )
        return pa.table({"doc_id": row["doc_ids"][0].values, **doc_metrics})

    with dropping_finished_shuffles(docs.sparkSession):
        totals = reduce(
            DataFrame.union, map(compute_totals_for_order, range(model.order, 0, -1))
        )
    cogrouped = chunks.rows.groupBy("run").cogroup(totals.groupBy("run"))
    scores = cogrouped.applyInArrow(score_group, _SCORE_SCHEMA)
    return scores.withColumn(
        "perplexity", F.expr("pow(10, -try_divide(log10_score, n_words))")
    )
