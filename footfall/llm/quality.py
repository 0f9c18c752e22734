"""Document-level and host-level quality filters.

Documents that are too short or mostly repetitive fail the **base rules** and are dropped. The junk
rules are too noisy to reject individual documents, but a host with a high failure rate is blocked
entirely. Each host's failure rates are first shrunk towards the global rates (empirical Bayes), so
that two bad pages do not block a small site.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import factorize, compute_text_metrics
from footfall.llm.rows import row_key, without
from footfall.llm.words import WHITE_SPACE_TRANSLATION, TokenizedTexts
from footfall.plans.joins import skew_join
from footfall.plans.scratch import Checkpoint, materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3
# Bounds on the prior strength, in documents, for when between-host variance is extreme or zero.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 4.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds, and the junk rate above which a host is blocked."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3, 10)
    max_host_junk_rate: float = 0.5

    def too_short(self) -> Column:
        """Return a condition that is true for documents with fewer than ``min_words`` words."""
        return F.col("n_words") < self.min_words

    def junk_rules(self) -> dict[str, Column]:
        """Return the failure condition of each rule that counts towards a host's junk rate."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return {
            "repetition": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "dup_lines": F.col("n_dup_lines")
            > self.max_dup_line_share * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate. ``strength`` is a pseudo-count of documents."""

    mean: float
    strength: float

    def shrink(self, failures: Column, trials: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.strength) / (trials + self.strength)


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without a leading ``www.`` or ``m.``; null if it has none."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text, using exact n-gram matching."""
    codes, vocabulary = words.coded()
    ngram_ids, starts, stops = words.windows(_REPEAT_WINDOW)
    is_full = stops - starts == _REPEAT_WINDOW
    ngram_ids = ngram_ids[is_full]
    starts = starts[is_full]
    for offset in range(_REPEAT_WINDOW):
        ngram_ids = factorize(ngram_ids * len(vocabulary) + codes[starts + offset])
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(words), bool)
    covered[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(words.owners[covered], minlength=len(words.counts))


def _compute_batch_metrics(texts: list[bytes]) -> tuple:
    words = TokenizedTexts(texts, WHITE_SPACE_TRANSLATION)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return (
        words.counts,
        [len(text.translate(None, _NON_WORD_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        _count_repeated_words(words),
        [len(lines) for lines in lines_per_text],
    )


def compute_document_metrics(docs: DataFrame, host: str = "source") -> DataFrame:
    """Return ``key, doc_id, host``, the ``METRIC_COLUMNS`` and ``n_lines`` for every row.

    Words are split on ASCII whitespace, and a null text has none. ``word_chars`` counts their
    code points and ``n_symbols`` counts the characters ``#*$%&|<>``. Blank lines are ignored, and
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once in the text.
    """
    keyed_df = docs.select(
        row_key("doc_id", "text", host), "doc_id", F.col(host).alias("host"), "text"
    )
    schema = ", ".join(f"{name} long" for name in (*METRIC_COLUMNS, "n_lines"))
    return compute_text_metrics(keyed_df, _compute_batch_metrics, schema)


def fit_priors(hosts_df: DataFrame, failure_columns: list[str]) -> dict[str, BetaPrior]:
    """Fit a beta prior to each column of failures out of ``n_judged``, by the method of moments.

    Overdispersion across hosts estimates the intraclass correlation between documents from the
    same host (Kleinman, 1973), which equals ``1 / (strength + 1)``.
    """
    trials = F.col("n_judged").cast("double")
    totals_df = hosts_df.agg(
        F.count("*"),
        F.sum(trials),
        F.sum(trials * trials),
        *(
            F.struct(F.sum(name), F.sum(F.pow(name, 2) / trials))
            for name in failure_columns
        ),
    )
    n_hosts, n_docs, sum_squares, *rule_moments = totals_df.first()

    def fit_prior(failures: int, weighted_squares: float) -> BetaPrior:
        mean = failures / n_docs if n_hosts else 0.0
        if n_hosts < 2 or n_hosts == n_docs or mean in (0, 1):
            return BetaPrior(mean, _WEAKEST_PRIOR)
        chi_squared = (weighted_squares - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_squared - (n_hosts - 1)) / (
            n_docs - sum_squares / n_docs - (n_hosts - 1)
        )
        strength = 1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1
        return BetaPrior(mean, max(strength, _WEAKEST_PRIOR))

    return {
        name: fit_prior(*moments)
        for name, moments in zip(failure_columns, rule_moments, strict=True)
    }


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``n_judged``, failure counts, smoothed ``<rule>_rate`` and ``blocked`` per host.

    A document fails the ``junk`` rule if it fails any of the others. Short documents carry little
    signal about their host and are excluded, as are documents without a host.
    """
    conditions = rules.junk_rules()
    conditions["junk"] = F.greatest(*conditions.values())
    eligible_df = metrics_df.filter(F.col("host").isNotNull() & ~rules.too_short())
    failure_counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    hosts_df = materialize(
        eligible_df.groupBy("host").agg(F.count("*").alias("n_judged"), *failure_counts)
    )
    rates = {
        f"{name}_rate": prior.shrink(F.col(name), F.col("n_judged"))
        for name, prior in fit_priors(hosts_df, list(conditions)).items()
    }
    is_blocked = F.col("junk_rate") > rules.max_host_junk_rate
    return hosts_df.withColumns(rates).withColumn("blocked", is_blocked)


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return row metrics with ``failed_rules, base_failed, host_junk_rate, host_blocked, kept``.

    Texts are read once and never shuffled. Null and empty texts count as too short. Rows without a
    host are subject only to the base rules. Duplicate rows are each returned and counted.
    """
    metrics_df = materialize(compute_document_metrics(docs, host))
    host_status_df = evaluate_hosts(metrics_df, rules).selectExpr(
        "host", "junk_rate AS host_junk_rate", "blocked AS host_blocked"
    )
    has_host = F.col("host").isNotNull()
    joined_df = skew_join(
        metrics_df.filter(has_host), Checkpoint(host_status_df), "host", "left"
    )
    combined_df = joined_df.unionByName(
        metrics_df.filter(~has_host), allowMissingColumns=True
    )
    conditions = {"too_short": rules.too_short(), **rules.junk_rules()}
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return combined_df.withColumns(
        {
            "host_blocked": F.coalesce("host_blocked", F.lit(False)),
            "failed_rules": failed_rules,
            "base_failed": conditions["too_short"] | conditions["repetition"],
        }
    ).withColumn("kept", F.expr("NOT base_failed AND NOT host_blocked"))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all their columns."""
    rejected_keys = (
        evaluate_documents(docs, rules, host)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return without(docs, row_key("doc_id", "text", host), Checkpoint(rejected_keys))
