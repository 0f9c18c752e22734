"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are read once and reduced to 64-bit fingerprints. Fingerprints are deduplicated before the
search, so a million copies cost as much as one. The pigeonring filter finds edges between distinct
fingerprints, and each connected component forms a group.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from footfall.llm.batches import compute_text_metrics
from footfall.llm.pigeonring import find_spanning_edges
from footfall.llm.rows import row_key, apply_drop_decisions
from footfall.llm.words import LOWER_WHITE_SPACE_TRANSLATION, TokenizedTexts
from footfall.operators.graph.components import connected_labels
from footfall.plans.joins import skew_join, with_group_totals
from footfall.plans.scratch import Checkpoint, materialize, temporary

# Row b holds the eight bits of byte b, least significant first.
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprint settings and the maximum Hamming distance between near duplicates."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42

    def of_texts(self, texts: list[bytes]) -> np.ndarray:
        """Compute each text's fingerprint as a signed 64-bit integer."""
        words = TokenizedTexts(texts, LOWER_WHITE_SPACE_TRANSLATION)
        text_indices, starts, stops = words.windows(self.shingle_words)
        digests = map(xxh64_intdigest, words.phrases(starts, stops), repeat(self.seed))
        hashes = np.fromiter(digests, "<u8", len(text_indices))
        shingle_counts = np.bincount(text_indices, minlength=len(texts))[:, None]
        majority_bits = []
        for byte in hashes.view(np.uint8).reshape(-1, 8).T:
            histograms = np.bincount(
                text_indices * 256 + byte, minlength=len(texts) * 256
            )
            majority_bits.append(
                2 * (histograms.reshape(-1, 256) @ _BITS_OF_BYTE) > shingle_counts
            )
        return np.packbits(np.hstack(majority_bits), bitorder="little").view("<i8")


def compute_fingerprints(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``key, doc_id, fingerprint`` for every row.

    Words are split on ASCII whitespace, with A to Z lowercased. Every shingle, including repeats,
    is hashed with XXH64, and a fingerprint bit is set if over half the hashes have it set. A text
    shorter than the shingle size is a single shingle. Null and empty texts have fingerprint 0.
    """
    keyed_df = docs.select(row_key("doc_id", "text"), "doc_id", "text")
    return compute_text_metrics(
        keyed_df, lambda texts: [config.of_texts(texts)], "fingerprint long"
    )


def _find_duplicate_groups(fingerprints_df: DataFrame, max_distance: int) -> Checkpoint:
    """Return ``fingerprint, first, component_size`` for groups with more than one row.

    ``first`` is the smallest row key in the group.
    """
    counts_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key").alias("least"), F.count("*").alias("rows")
    )
    with temporary(counts_df) as distinct:
        with temporary(
            find_spanning_edges(distinct.rows.select("fingerprint"), max_distance)
        ) as edges:
            labels = connected_labels(edges)
            members = Checkpoint(
                distinct.rows.join(
                    labels.rows.toDF("fingerprint", "label"), "fingerprint", "left"
                )
                .filter("label IS NOT NULL OR rows > 1")
                .withColumn("label", F.coalesce("label", "fingerprint")),
                replacing=labels,
            )
    aggregations = F.min("least").alias("first"), F.sum("rows").alias("component_size")
    groups_df = with_group_totals(members, "label", *aggregations)
    return Checkpoint(
        groups_df.select("fingerprint", "first", "component_size"), replacing=members
    )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``key, doc_id, fingerprint, component_id, component_size, is_first`` for every row.

    ``component_id`` is the smallest id in the row's group, and is null only if all its ids are null.
    Null and empty texts form one group. Duplicate rows are each returned and count towards the size.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, config))
    first_key = F.coalesce("first", "key")
    return skew_join(
        fingerprints_df,
        _find_duplicate_groups(fingerprints_df, config.max_distance),
        "fingerprint",
        "left",
    ).select(
        *fingerprints_df.columns,
        first_key["id"].alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        (first_key == F.col("key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, with all its columns."""
    duplicates_df = find_near_duplicates(docs, config).filter("component_size > 1")
    decisions_df = duplicates_df.groupBy(
        "key", F.col("is_first").alias("stays")
    ).count()
    return apply_drop_decisions(
        docs, row_key("doc_id", "text"), decisions_df.filter("NOT stays OR count > 1")
    )
