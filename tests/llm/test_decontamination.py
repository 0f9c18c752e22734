"""Tests that the prefix-filtered contamination join matches a brute-force window comparison."""

from operator import eq

import numpy as np
import pytest

from footfall.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from footfall.llm.key_filter import BloomFilter
from tests.llm.brute_force import contamination, ngrams
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_retained_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_rows

RESULT_COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
# A synthetic benchmark question of exactly 13 words.
QUESTION = "Which of the four rivers named below flows north into a cold sea?"


def _make_items_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "item_id long, text string", rows).coalesce(2)
    )


def test_matches_brute_force_on_edge_cases(spark, as_if_large):
    long_item = generate_text("item", 40)
    items = [
        (9, QUESTION),
        (10, QUESTION),
        (10, QUESTION),
        (2, long_item),
        (2, "ONE"),
        (3, "same, id"),
        (None, "b c d"),
        (4, None),
        (5, "?!"),
        (6, " ".join(generate_text("long", 250_000).split()[-13:])),
    ]
    texts = [
        QUESTION.upper().replace(" ", " -- "),
        QUESTION.removeprefix("Which"),
        QUESTION.replace("north", "south"),
        f"{long_item[:100]} {generate_text(1, 30)} {long_item[50:]}",
        "ends with same",
        "id begins",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = find_contamination(documents(spark, rows), _make_items_df(spark, items))
    assert_rows(
        result_df.select(*RESULT_COLUMNS),
        [(row[0], *contamination(row[1], items)) for row in rows],
    )


@pytest.mark.parametrize("shingle_words", [1, 4])
def test_matches_brute_force_without_rare_shingles(spark, shingle_words):
    items = [(i, generate_text(("item", i), 3 + i, 3)) for i in range(12)]
    rows = [(i, generate_text(i, 4 * i, 3)) for i in range(40)]
    rule = ContaminationRule(window_words=6, shingle_words=shingle_words)
    result_df = find_contamination(
        documents(spark, rows), _make_items_df(spark, items), rule
    )
    expected = [(doc_id, *contamination(text, items, 6)) for doc_id, text in rows]
    assert_rows(result_df.select(*RESULT_COLUMNS), expected)


@pytest.mark.parametrize("percent", [40, 70])
def test_finds_fuzzy_matches_of_whole_items(spark, percent):
    items = [(i, generate_text(("item", i), 6 + 2 * i, 2)) for i in range(8)]
    rows = [(i, generate_text(i, 3 * i, 2)) for i in range(30)]

    def find_expected_spans(text):
        spans, doc_ngrams = set(), ngrams(text.split(), 3)
        for item_ngrams in (ngrams(item.split(), 3) for _, item in items):
            for start in range(len(doc_ngrams) - len(item_ngrams) + 1):
                if 100 * sum(map(eq, doc_ngrams[start:], item_ngrams)) >= percent * len(
                    item_ngrams
                ):
                    spans.add((start, start + len(item_ngrams) + 2))
        return sorted(spans)

    rule = ContaminationRule(window_words=1000, min_containment=percent / 100)
    result_df = find_contamination(
        documents(spark, rows), _make_items_df(spark, items), rule
    )
    expected = {doc_id: find_expected_spans(text) for doc_id, text in rows}
    assert (
        any(expected.values())
        and dict(result_df.select("doc_id", "spans").collect()) == expected
    )


def test_drops_documents_at_exactly_five_percent_contamination(spark):
    rows = [
        (1, f"{generate_text(1, 247)} {QUESTION}", "a"),
        (1, f"{generate_text(1, 248)} {QUESTION}", "a"),
    ]
    rows += [(None, QUESTION, None), (None, None, None)]
    clean_df = drop_contaminated(
        documents(spark, rows), _make_items_df(spark, [(1, QUESTION)])
    )
    assert collect_retained_rows(clean_df) == [rows[1], rows[3]]


def test_handles_empty_input(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), _make_items_df(spark, [])
    )
    assert collect_rows(result_df.select(*RESULT_COLUMNS)) == [(1, 2, 0, [], False)]
    assert (
        collect_retained_rows(
            drop_contaminated(documents(spark, []), _make_items_df(spark, [(1, "a")]))
        )
        == []
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 101_000)
    bloom_filter = BloomFilter.of(
        make_df(spark, "key long", zip(keys[:1000].tolist())), 1000
    )
    matched_indices = bloom_filter.admitted(keys)
    assert (
        matched_indices[:1000].tolist() == list(range(1000))
        and len(matched_indices) < 1005
    )
