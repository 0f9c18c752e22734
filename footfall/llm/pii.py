"""Detect and redact personally identifiable information (PII) and credentials.

High-recall generators produce overlapping candidate spans. Four strict **base** generators cover
email addresses, IPv4 addresses, card numbers and international phone numbers, and their spans are
always kept. Boosted trees score all other candidates on their format and surrounding words, and a
candidate is accepted if its calibrated probability meets the threshold for its kind.

The trees are compiled to SQL, so detection is a single row-level expression: it runs in the JVM,
needs no shuffle and supports streaming. Offsets are zero-based, end-exclusive and in code points.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.boosting import BoostedTrees, fit_boosted_trees
from footfall.llm.pii_candidates import FEATURES, KINDS, generate_candidates, features
from footfall.llm.sql_text import let, quoted, prefix_scan

_HOLDOUT_MODULUS = 4
_MIN_THRESHOLD = 0.5
# Minimum intersection over union (IoU) with a labelled span of the same kind for a positive label.
_MIN_OVERLAP = 0.8


@dataclass(frozen=True)
class PiiModel:
    """A candidate classifier and its per-kind probability thresholds for redaction."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def _threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold meeting ``min_precision`` on holdout rows, or 2.0 if none does."""
    for threshold in np.unique(
        [_MIN_THRESHOLD, *probabilities[probabilities > _MIN_THRESHOLD]]
    ):
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            return float(threshold)
    return 2.0


def train_pii_model(
    labelled_df: DataFrame, max_candidates: int = 50_000, min_precision: float = 0.95
) -> PiiModel:
    """Train on ``text, spans`` rows, where ``spans`` lists the ``kind, start, end`` of all PII.

    At most ``max_candidates`` candidates are sampled by hash. Candidates from a quarter of the
    texts are held out to calibrate the probabilities and then select each kind's threshold.
    """
    intersection = "least(span.end, found.end) - greatest(span.start, found.start)"
    union = "greatest(span.end, found.end) - least(span.start, found.start)"
    is_match = (
        f"span.kind = found.kind AND {intersection} >= {_MIN_OVERLAP} * ({union})"
    )
    sample = (
        labelled_df.selectExpr(
            "xxhash64(text) AS draw",
            "spans",
            f"explode_outer({generate_candidates('text')}) AS found",
        )
        .filter("NOT found.base")
        .selectExpr(
            "draw",
            "found.kind",
            f"coalesce(exists(spans, span -> {is_match}), false) AS label",
            f"{features('found')} AS features",
        )
        .orderBy("draw", "features")
        .limit(max_candidates)
        .collect()
    )
    if len({row.draw % _HOLDOUT_MODULUS == 0 for row in sample}) < 2:
        raise ValueError("the labelled texts yield too few proposals to learn from")
    text_hashes, kinds, labels, feature_matrix = map(
        np.array, zip(*sample, strict=True)
    )
    is_holdout = text_hashes % _HOLDOUT_MODULUS == 0
    trees = fit_boosted_trees(feature_matrix[~is_holdout], labels[~is_holdout])
    trees = trees.calibrated(feature_matrix[is_holdout], labels[is_holdout])
    probabilities = trees.probabilities(feature_matrix)
    kind_masks = (is_holdout & (kinds == kind) for kind in KINDS)
    thresholds = (
        _threshold(probabilities[mask], labels[mask], min_precision)
        for mask in kind_masks
    )
    return PiiModel(trees, dict(zip(KINDS, thresholds, strict=True)))


def _select_spans(text_expr: str, model: PiiModel) -> str:
    """Build SQL for base and accepted spans, sorted by start, longest and most confident first."""
    probability = model.trees.sql([f"described[{i}]" for i in range(len(FEATURES))])
    scored_spans = f"""transform({generate_candidates(text_expr)}, found -> struct(
        found.start AS start,
        -found.end AS minus_end,
        NOT found.base AS added,
        -if(found.base, 1D, {let("described", features("found"), probability)}) AS minus_chance,
        found.kind AS kind
    ))"""
    thresholds = ", ".join(
        f"{quoted(kind)}, {threshold!r}D"
        for kind, threshold in model.thresholds.items()
    )
    is_accepted = (
        f"NOT span.added OR -span.minus_chance >= map({thresholds})[span.kind]"
    )
    return f"sort_array(filter({scored_spans}, span -> {is_accepted}))"


def detect_pii_spans(text_col: str, model: PiiModel) -> Column:
    """Return a text column's PII spans as ``kind, start, end, base, probability``, in offset order.

    Non-base spans contained in another span are dropped. Null and empty texts have no spans.
    """
    is_not_nested = "number = 0 OR span.minus_end < furthest[number - 1]"
    filtered_spans = let(
        "furthest",
        prefix_scan("selected.minus_end", "least({}, {})"),
        f"filter(selected, (span, number) -> NOT span.added OR {is_not_nested})",
    )
    spans = let("selected", _select_spans(f"`{text_col}`", model), filtered_spans)
    return F.expr(f"""transform({spans}, span -> struct(
        span.kind AS kind,
        span.start AS start,
        -span.minus_end AS end,
        NOT span.added AS base,
        -span.minus_chance AS probability
    ))""")


def redact_spans(text_col: str, spans_col: str) -> Column:
    """Replace each span from ``detect_pii_spans`` with ``<KIND>``, merging overlapping spans."""
    prev_end = "if(number = 0, 0, reached[number - 1])"
    substring_template = "array_join(slice(characters, {0} + 1, {1} - {0}), '')"
    segment = f"concat({substring_template.format(prev_end, 'span.start')}, '<', upper(span.kind), '>')"
    segments = f"transform(`{spans_col}`, (span, number) -> if(span.start < {prev_end}, '', {segment}))"
    suffix = substring_template.format("array_max(reached)", "size(characters)")
    running_max_end = prefix_scan(f"`{spans_col}`.end", "greatest({}, {})")
    concatenated = let(
        "reached", running_max_end, f"concat(array_join({segments}, ''), {suffix})"
    )
    redacted_text = let("characters", f"split(`{text_col}`, '')", concatenated)
    return F.expr(f"if(size(`{spans_col}`) > 0, {redacted_text}, `{text_col}`)")


def find_pii(docs_df: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id, spans`` for every input row, including duplicates."""
    return docs_df.select("doc_id", detect_pii_spans("text", model).alias("spans"))


def redact_pii(docs_df: DataFrame, model: PiiModel) -> DataFrame:
    """Redact PII in ``text``, preserving all rows and other columns. Null text stays null."""
    spans_df = docs_df.select(
        F.struct("*").alias("row"),
        "text",
        detect_pii_spans("text", model).alias("spans"),
    )
    redacted_row = F.col("row").withField("text", redact_spans("text", "spans"))
    return spans_df.select(redacted_row.alias("row")).select("row.*")
