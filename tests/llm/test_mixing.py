"""Tests for source mixing: target sizes, balanced sampling rates and integer copy counts."""

from collections import Counter

import pytest

from footfall.llm.mixing import cycled_weights, fixed_weights, mix, plan_mix
from tests.llm.brute_force import mix_targets, split_on_whitespace
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_retained_rows,
)
from tests.support import make_df, collect_rows

SOURCE_WEIGHTS = {"source": cycled_weights(5, 2, 1)}


def _sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    return sizes


def _make_corpus():
    doc_counts = {"B": 3, "a": 150, "é": 40, "": 30, "😀": 25, "￿": 20, None: 35}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, generate_text(i, 1 + i * 37 % 90), source)
        for i, source in enumerate(sources)
    ]
    return [*rows, (900, None, "a"), (901, " ", "blank")]


def test_sources_reach_target_sizes(spark, as_if_large):
    rows = _make_corpus()
    sizes = _sizes(rows)
    source_by_doc_id = {row[0]: row[2] for row in rows}
    targets = mix_targets(sizes)
    sampled_sizes = Counter()
    plan_rows = plan_mix(documents(spark, rows), SOURCE_WEIGHTS).collect()
    assert sorted(row.doc_id for row in plan_rows) == sorted(source_by_doc_id)
    for row in plan_rows:
        source = source_by_doc_id[row.doc_id]
        assert row.source_size == sizes[source]
        assert row.source_target == pytest.approx(targets[source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        assert abs(row.copies - row.rate) < 1 if row.size else row.copies == 0
        sampled_sizes[source] += row.taken
    assert targets["B"] == 3 * sizes["B"] == sampled_sizes["B"]
    assert all(
        abs(sampled_sizes[source] - target) <= 10 for source, target in targets.items()
    )


def test_mix_of_edge_case_rows_is_independent_of_input_order(spark):
    rows = _make_corpus() + make_edge_case_rows()
    mixed_rows = collect_retained_rows(mix(documents(spark, rows), SOURCE_WEIGHTS))
    assert mixed_rows == collect_retained_rows(
        mix(documents(spark, rows[::-1]).repartition(3), SOURCE_WEIGHTS)
    )
    input_counts = Counter(rows)
    assert all(split_on_whitespace(row[1]) for row in mixed_rows)
    assert all(
        count <= 3 * input_counts[row] for row, count in Counter(mixed_rows).items()
    )
    for source, target in mix_targets(_sizes(rows)).items():
        max_doc_words = max(
            len(split_on_whitespace(row[1])) for row in rows if row[2] == source
        )
        assert abs(_sizes(mixed_rows)[source] - target) <= max_doc_words / 2 + 1


def test_balances_two_columns_with_one_scale_factor_per_group(spark):
    doc_counts = {
        ("web", "en"): 60,
        ("web", "fr"): 20,
        ("books", "en"): 10,
        ("books", "fr"): 10,
    }
    strata = [stratum for stratum, count in doc_counts.items() for _ in range(count)]
    rows = [(doc_id, "two words", *stratum) for doc_id, stratum in enumerate(strata)]
    docs_df = make_df(
        spark, "doc_id long, text string, source string, lang string", rows
    )
    weights = {
        "source": fixed_weights({"web": 7, "books": 3}),
        "lang": fixed_weights({}, 1),
    }
    rates = {
        strata[row.doc_id]: row.rate for row in plan_mix(docs_df, weights).collect()
    }
    for group, target_words in {"web": 140, "books": 60, "en": 100, "fr": 100}.items():
        planned_words = sum(
            2 * count * rates[stratum]
            for stratum, count in doc_counts.items()
            if group in stratum
        )
        assert planned_words == pytest.approx(target_words, rel=1e-3)
    web_ratio, books_ratio = (
        rates[source, "fr"] / rates[source, "en"] for source in ("web", "books")
    )
    assert web_ratio == pytest.approx(books_ratio)


def test_plan_excludes_unweighted_sources_and_preserves_duplicate_rows(spark):
    docs_df = documents(
        spark, [(1, "a b", "good"), (1, "a b", "good"), (2, "c d e f", "bad")]
    )
    plan_df = plan_mix(docs_df, {"source": fixed_weights({"good": 1})})
    assert sorted(collect_rows(plan_df.select("doc_id", "copies"))) == [
        (1, 2),
        (1, 2),
        (2, 0),
    ]


def test_handles_empty_input(spark):
    assert collect_retained_rows(mix(documents(spark, []), SOURCE_WEIGHTS)) == []
