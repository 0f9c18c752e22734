"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into overlapping **windows**, each represented as a set of short
shingles and their offsets. With the shingles sorted by ascending corpus frequency, a text that
contains ``t`` of a window's ``n`` shingles must contain one of the first ``n - t + 1``: the window's
**prefix**. The scan emits only occurrences of prefix shingles, each with its surrounding words.
These are joined to the windows and pruned by length and position, and the containment of the
remaining candidates is verified word by word.

The benchmark can be any size: only bounded-size Bloom filters are broadcast unconditionally.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    compute_text_metrics,
    sizes_to_offsets,
    slice_batches,
    share,
    encode_utf8,
)
from footfall.llm.key_filter import BloomFilter
from footfall.llm.rows import row_key, without
from footfall.llm.words import (
    LOWER_ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    ngram_keys,
)
from footfall.plans.joins import skew_join
from footfall.plans.scratch import Checkpoint, materialize

_PROBE_SCHEMA = "struct<shingle long, position long, lead long, context binary>"
# Prevents floating-point error from raising a threshold that is met exactly.
_TOLERANCE_FACTOR = 1 - 1e-12


@dataclass(frozen=True)
class ContaminationRule:
    """Flag a document if matches cover at least ``min_percent`` of its words, and at least one word.

    A window matches a span of the same length if at least ``min_containment`` of its shingles appear
    at the same offsets. A value of 1 requires an exact match, regardless of ``shingle_words``. Lower
    values also find quotes with changed names or numbers, and work best with item-length windows.
    """

    window_words: int = 13
    min_percent: int = 5
    min_containment: float = 1.0
    shingle_words: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the containment above 0 and up to 1"
            )

    def shingles_in(self, length: Column) -> Column:
        """Return the number of shingles in a window of ``length`` words."""
        return F.greatest(length - self.shingle_words + 1, F.lit(1)).cast("int")

    def shingles_needed(self, length: Column) -> Column:
        """Return the minimum number of shingles required to match a window of ``length`` words."""
        return F.ceil(
            self.shingles_in(length) * (self.min_containment * _TOLERANCE_FACTOR)
        ).cast("int")


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> Checkpoint:
    """Checkpoint ``item_id, window, length, shingles``, with the shingle ``sizes`` as a metric."""

    def split_into_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in slice_batches(batches):
            words = TokenizedTexts(texts, LOWER_ALPHANUMERIC_TRANSLATION)
            keys = ngram_keys(words.hashes(), rule.shingle_words)
            item_indices, starts, ends = words.windows(rule.window_words)
            shingle_sizes = np.minimum(ends - starts, rule.shingle_words)
            shingles = [
                keys[size - 1][start : end - size + 1].view(np.int64)
                for start, end, size in zip(starts, ends, shingle_sizes, strict=True)
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_indices),
                    "window": pa.array(words.phrases(starts, ends), pa.binary()),
                    "length": ends - starts,
                    "shingles": pa.array(shingles, pa.list_(pa.int64())),
                }
            )

    schema = "item_id string, window binary, length long, shingles array<long>"
    windows = benchmark.select(
        F.col("item_id").cast("string"), encode_utf8()
    ).mapInArrow(split_into_windows, schema)
    distinct_sizes = F.collect_set(F.least("length", F.lit(rule.shingle_words)))
    return Checkpoint(windows, sizes=distinct_sizes, shingles=F.sum(F.size("shingles")))


def _find_shingle_occurrences(
    words: TokenizedTexts, shingle_sizes: list[int], bloom_filter: BloomFilter
) -> tuple[np.ndarray, ...]:
    """Return the keys and start indices of shingles that pass the Bloom filter, in text order."""
    keys_by_size = ngram_keys(words.hashes(), max(shingle_sizes))
    shingles, shingle_starts = [], []
    for size in shingle_sizes:
        keys = keys_by_size[size - 1].view(np.int64)
        starts = bloom_filter.admitted(keys)
        starts = starts[words.owners[starts] == words.owners[starts + size - 1]]
        shingles.append(keys[starts])
        shingle_starts.append(starts)
    order = np.argsort(np.concatenate(shingle_starts))
    return np.concatenate(shingles)[order], np.concatenate(shingle_starts)[order]


def _count_corpus_shingles(
    docs: DataFrame, shingle_sizes: list[int], bloom_filter: BloomFilter
) -> DataFrame:
    """Return ``shingle, in_corpus``: partial corpus counts of shingles that pass the Bloom filter."""
    broadcast_filter = share(docs.sparkSession, bloom_filter)

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slice_batches(batches):
            shingles, _ = _find_shingle_occurrences(
                TokenizedTexts(texts, LOWER_ALPHANUMERIC_TRANSLATION),
                shingle_sizes,
                broadcast_filter.value,
            )
            distinct_shingles, counts = np.unique(shingles, return_counts=True)
            yield pa.record_batch({"shingle": distinct_shingles, "in_corpus": counts})

    return docs.select(encode_utf8()).mapInArrow(
        count_shingles, "shingle long, in_corpus long"
    )


def _build_prefix_index(
    docs: DataFrame,
    windows: Checkpoint,
    shingle_sizes: list[int],
    rule: ContaminationRule,
) -> Checkpoint:
    """Index windows by their prefix shingles, as ``shingle, offset, item_id, window, length``.

    Shingles absent from the corpus are dropped, which eliminates most windows entirely.
    """
    shingles = windows.rows.select(
        "item_id",
        "window",
        "length",
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    bloom_filter = BloomFilter.of(
        shingles.select("shingle"), windows.metrics["shingles"] or 0
    )
    grouped_counts = _count_corpus_shingles(docs, shingle_sizes, bloom_filter).groupBy(
        "shingle"
    )
    frequencies = Checkpoint(grouped_counts.agg(F.sum("in_corpus").alias("in_corpus")))
    sort_key = F.struct(
        F.coalesce("in_corpus", F.lit(0)).alias("seen"), "shingle", "offset"
    )
    prefix_size = (
        rule.shingles_in(F.col("length")) - rule.shingles_needed(F.col("length")) + 1
    )
    prefixes = (
        skew_join(shingles, frequencies, "shingle", "left")
        .groupBy("item_id", "window", "length")
        .agg(
            F.slice(F.sort_array(F.collect_set(sort_key)), 1, prefix_size).alias(
                "prefix"
            )
        )
        .select(F.inline("prefix"), "item_id", "window", "length")
        .filter("seen > 0")
        .drop("seen")
    )
    return Checkpoint(prefixes, replacing=frequencies, longest=F.max("length"))


def _build_probes(
    docs: DataFrame,
    shingle_sizes: list[int],
    bloom_filter: BloomFilter,
    max_window_words: int,
) -> DataFrame:
    """Return ``key, doc_id, n_words, probes``. A probe's ``context`` starts ``lead`` words before it."""
    broadcast_filter = share(docs.sparkSession, bloom_filter)

    def extract_probes(texts: list[bytes]) -> tuple:
        words = TokenizedTexts(texts, LOWER_ALPHANUMERIC_TRANSLATION)
        shingles, starts = _find_shingle_occurrences(
            words, shingle_sizes, broadcast_filter.value
        )
        doc_indices = words.owners[starts]
        positions = starts - words.bounds[doc_indices]
        words_before = np.minimum(positions, max_window_words - 1)
        contexts = words.phrases(
            starts - words_before,
            np.minimum(starts + max_window_words, words.bounds[doc_indices + 1]),
        )
        probes = pa.StructArray.from_arrays(
            [shingles, positions, words_before, pa.array(contexts, pa.binary())],
            ["shingle", "position", "lead", "context"],
        )
        probe_offsets = sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
        return words.counts, pa.ListArray.from_arrays(probe_offsets, probes)

    keyed_docs = docs.select(row_key("doc_id", "text"), "doc_id", "text")
    return compute_text_metrics(
        keyed_docs, extract_probes, f"n_words long, probes array<{_PROBE_SCHEMA}>"
    )


def _count_aligned_shingles(
    word_matches: Column, length: Column, rule: ContaminationRule
) -> Column:
    """Count fully matching shingles, given per-word equality flags between a span and a window."""
    shingle_size = F.least(length, F.lit(rule.shingle_words))

    def update_count(acc: Column, is_match: Column) -> Column:
        run_length = F.when(is_match, acc["run"] + 1).otherwise(0)
        match_count = acc["found"] + (run_length >= shingle_size).cast("int")
        return F.struct(run_length.alias("run"), match_count.alias("found"))

    return F.aggregate(
        word_matches, F.expr("struct(0 AS run, 0 AS found)"), update_count
    )["found"]


def _find_window_matches(
    doc_probes: DataFrame, prefix_index: Checkpoint, rule: ContaminationRule
) -> DataFrame:
    """Return ``key, item_id, start, end`` for each window match, with offsets in words."""
    probes = doc_probes.select("key", "n_words", F.inline("probes"))
    n_words = F.col("n_words")
    length = F.col("length")
    start = F.col("position") - F.col("offset")
    is_long_enough = length <= n_words
    is_in_bounds = (start >= 0) & (start + length <= n_words)
    context, window = (
        F.split(F.col(name).cast("string"), " ") for name in ("context", "window")
    )
    aligned_words = F.slice(
        context, F.expr("int(lead - offset + 1)"), length.cast("int")
    )
    word_matches = F.zip_with(
        aligned_words, window, lambda actual, expected: actual == expected
    )
    meets_containment = _count_aligned_shingles(
        word_matches, length, rule
    ) >= rule.shingles_needed(length)
    return (
        skew_join(probes, prefix_index, "shingle")
        .filter(F.when(is_long_enough & is_in_bounds, meets_containment))
        .select("key", "item_id", start.alias("start"), (start + length).alias("end"))
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of the sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        newly_covered = end - F.greatest(acc["end"], span["start"])
        return F.struct(
            (acc["covered"] + newly_covered).alias("covered"), end.alias("end")
        )

    return F.aggregate(spans, F.expr("struct(0L AS covered, 0L AS end)"), merge_span)[
        "covered"
    ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``key, doc_id, n_words, spans, item_ids, n_hit, contaminated`` for each row of ``docs``.

    ``benchmark`` has columns ``item_id, text``. Words are runs of ASCII letters, digits and any
    non-ASCII characters, with A to Z lower-cased. An item shorter than a window forms one window.
    ``spans`` holds the word ranges of all window matches, ``n_hit`` the number of words they cover,
    and ``item_ids`` the sorted ids of the matched items, as strings.

    Null and empty texts have no words and never match. Duplicate documents are each returned.
    Items that share an id are listed once; an item with a null id counts towards ``n_hit`` but is
    not listed.
    """
    windows = _build_benchmark_windows(benchmark, rule)
    shingle_sizes = sorted(windows.metrics["sizes"]) or [1]
    prefix_index = _build_prefix_index(docs, windows, shingle_sizes, rule)
    windows.discard()
    bloom_filter = BloomFilter.of(
        prefix_index.rows.select("shingle"), prefix_index.count
    )
    doc_probes = materialize(
        _build_probes(
            docs, shingle_sizes, bloom_filter, prefix_index.metrics["longest"] or 1
        )
    )
    matches_by_doc = _find_window_matches(doc_probes, prefix_index, rule).groupBy("key")
    hits = matches_by_doc.agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return (
        doc_probes.drop("probes")
        .join(hits, "key", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn("n_hit", _count_covered_positions(F.col("spans")))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= rule.min_percent * n_words)
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop contaminated rows, preserving all columns."""
    contaminated_keys = (
        find_contamination(docs, benchmark, rule)
        .filter("contaminated")
        .select("key")
        .distinct()
    )
    return without(docs, row_key("doc_id", "text"), Checkpoint(contaminated_keys))
