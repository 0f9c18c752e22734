"""Tests that scores from partitioned n-gram count tables match an in-memory reference."""

from collections import Counter

import numpy as np
import pytest

from footfall.llm.lm_scoring import StupidBackoff, count_ngrams, score_documents
from footfall.llm.ngram_counts import explode_count_table, pack, unpack
from tests.llm.brute_force import ngram_counts, stupid_backoff
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, collect_rows


def _leave_one_out_scores(rows, order):
    counts = ngram_counts((row[1] for row in rows), order)
    return [
        (row[0], *stupid_backoff(row[1], counts, order, ngram_counts([row[1]], order)))
        for row in rows
    ]


@pytest.mark.parametrize(
    "values", [[], [0], [255, 256], [2**64 - 1, 0], list(range(70_000))]
)
def test_packing_round_trips(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values


def test_score_matches_hand_computed_value(spark):
    counts_df = count_ngrams(documents(spark, [(1, "a b c"), (2, "A b, d. b")]))
    (row,) = score_documents(
        documents(spark, [(9, "a b c b d z")]), counts=counts_df
    ).collect()
    word_scores = [2 / 7, 2 / 2, 1 / 2, 0.4**2 * 3 / 7, 0.4 * 1 / 3, 0.4**3 / 7]
    assert (row.doc_id, row.n_words, row.n_backed_off, row.n_unseen) == (9, 6, 3, 1)
    assert row.perplexity == pytest.approx(np.prod(word_scores) ** (-1 / 6))


def test_scores_match_brute_force_on_edge_cases(spark):
    rows = [(i, generate_text(i, 3 * i, 12)) for i in range(30)] + make_edge_case_rows()
    scores_df = score_documents(documents(spark, rows))
    assert_rows(scores_df.drop("perplexity"), _leave_one_out_scores(rows, 3))
    assert all(
        (row.perplexity is None) == (row.n_words == 0) for row in scores_df.collect()
    )


@pytest.mark.parametrize("order", [1, 5])
def test_multilevel_count_aggregation_matches_brute_force(spark, as_if_large, order):
    rows = list(
        enumerate([*(generate_text(i, i, 4) for i in range(45)), *EDGE_CASE_TEXTS])
    )
    docs_df = documents(spark, rows)
    scores_df = score_documents(
        docs_df, StupidBackoff(order), chunk_bytes=100, fan_out_bits=2
    )
    assert_rows(scores_df.drop("perplexity"), _leave_one_out_scores(rows, order))


def test_scores_new_documents_with_saved_count_tables(spark, tmp_path):
    corpus = [(i, generate_text(i, 40, 9)) for i in range(20)]
    model_df = count_ngrams(
        documents(spark, corpus), order=2, chunk_bytes=500, fan_out_bits=3
    )
    model_df.write.parquet(f"{tmp_path}/model")
    loaded_df = spark.read.parquet(f"{tmp_path}/model")
    counts = ngram_counts(dict(corpus).values(), 2)
    loaded_counts = [count for _, count in collect_rows(explode_count_table(loaded_df))]
    assert sorted(loaded_counts) == sorted(
        count for ngram, count in counts.items() if ngram
    )
    rows = [(i, generate_text(("new", i), 30, 11)) for i in range(5)]
    scores_df = score_documents(
        documents(spark, rows), StupidBackoff(2), loaded_df, fan_out_bits=4
    )
    expected = [
        (doc_id, *stupid_backoff(text, counts, 2, Counter())) for doc_id, text in rows
    ]
    assert_rows(scores_df.drop("perplexity"), expected)


def test_handles_empty_input(spark):
    assert collect_rows(score_documents(documents(spark, []))) == []
    empty_counts_df = count_ngrams(documents(spark, []))
    scores_df = score_documents(documents(spark, [(1, "a b")]), counts=empty_counts_df)
    assert_rows(
        scores_df.drop("perplexity"),
        [(1, *stupid_backoff("a b", Counter(), 3, Counter()))],
    )
