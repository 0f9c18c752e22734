"""Tests for document quality metrics, smoothed host failure rates and the quality filter."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.quality import (
    METRIC_COLUMNS,
    drop_low_quality,
    fit_priors,
    extract_host,
    evaluate_documents,
)
from tests.llm.brute_force import quality_measures
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_retained_rows,
)
from tests.support import assert_rows, make_df, collect_rows


def _make_distinct_words(count, prefix="word"):
    return " ".join(f"{prefix}{i}" for i in range(count))


def _generate_junk_text(seed):
    """Generate low-quality text that passes the base rules."""
    return generate_text(seed, 80).replace(" ", "### ")


def test_metrics_match_brute_force_on_edge_cases(spark):
    texts = ["a a a a", "x\nx\n \n \nx\r\nx", "<b>$5 & 10%</b> | #*", "a b c\na b c"]
    rows = [*enumerate(texts), (9, generate_text(1, 300, 4)), *make_edge_case_rows()]
    evaluated_df = evaluate_documents(documents(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS, "base_failed"
    )
    assert_rows(evaluated_df, [(row[0], *quality_measures(row[1])) for row in rows])


def test_base_rules_at_threshold_boundaries(spark):
    repeated_text = (
        f"{_make_distinct_words(25, 'again')} {_make_distinct_words(25, 'again')}"
    )
    texts = [
        _make_distinct_words(49),
        _make_distinct_words(50),
        f"{repeated_text} {_make_distinct_words(50)}",
        f"{repeated_text} {_make_distinct_words(49)}",
    ]
    evaluated_df = evaluate_documents(
        documents(spark, [(*row, None) for row in enumerate(texts)])
    )
    assert_rows(
        evaluated_df.select("doc_id", "kept"),
        [(0, False), (1, True), (2, True), (3, False)],
    )


def test_blocks_low_quality_hosts_only_with_enough_documents(spark, as_if_large):
    host_counts = {f"site{i}": (38, 2) for i in range(8)} | {
        "farm": (5, 55),
        "tiny": (0, 2),
    }
    text_host_pairs = [
        (text, host)
        for host, (n_good, n_junk) in (host_counts | {None: (0, 30)}).items()
        for text in [generate_text((host, i), 80) for i in range(n_good)]
        + [_generate_junk_text(i) for i in range(n_junk)]
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(text_host_pairs)]
    retained_rows = collect_retained_rows(drop_low_quality(documents(spark, rows)))
    assert retained_rows == sorted((row for row in rows if row[2] != "farm"), key=repr)


def test_short_documents_do_not_count_against_their_host(spark):
    rows = [(doc_id, "$$$ ###", "notes") for doc_id in range(50)] + [
        (50, generate_text(0, 80), "notes")
    ]
    assert collect_retained_rows(drop_low_quality(documents(spark, rows))) == rows[-1:]


def test_fitted_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    trials = rng.integers(1, 80, 4000)
    failures = rng.binomial(trials, rng.beta(4, 16, len(trials)))
    hosts_df = make_df(
        spark, "n_judged long, junk long", zip(trials.tolist(), failures.tolist())
    )
    prior = fit_priors(hosts_df, ["junk"])["junk"]
    assert prior.mean == pytest.approx(0.2, abs=0.01)
    assert prior.strength == pytest.approx(20, rel=0.15)


def test_filter_distinguishes_rows_with_duplicate_or_null_ids(spark):
    passing_rows = [
        row for row in make_edge_case_rows() if not quality_measures(row[1])[-1]
    ]
    assert collect_retained_rows(
        drop_low_quality(documents(spark, make_edge_case_rows()))
    ) == sorted(passing_rows, key=repr)


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "https://WWW.Example.org/a?b",
        "http://m.example.org:80",
        "no address",
        None,
    ]
    hosts_df = make_df(spark, "url string", zip(urls)).select(
        extract_host(F.col("url"))
    )
    assert collect_rows(hosts_df) == [
        ("example.org",),
        ("example.org",),
        (None,),
        (None,),
    ]


def test_handles_empty_input(spark):
    assert collect_retained_rows(drop_low_quality(documents(spark, []))) == []
