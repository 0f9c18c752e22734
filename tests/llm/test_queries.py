"""Tests that the built-in corpus queries match SQL or brute-force references on sample data."""

import struct
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from footfall.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpus import load_sample_rows, fetch_sql_rows, tokenizer_file
from tests.support import assert_rows, sample_data_dir


@pytest.fixture(scope="module")
def data():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts():
    return dict(load_sample_rows("documents", "doc_id", "text"))


def test_benchmark_contamination(spark, data):
    expected = fetch_sql_rows(data, queries_sql.BENCHMARK_CONTAMINATION)
    assert_rows(queries.benchmark_contamination(spark, data), expected)


def test_archived_pages(spark, data):
    assert_rows(
        queries.archived_pages(spark, data),
        fetch_sql_rows(data, queries_sql.ARCHIVED_PAGES),
    )


def test_document_quality(spark, data, texts):
    expected_metrics = [
        (doc_id, *brute_force.quality_measures(text)) for doc_id, text in texts.items()
    ]
    result_df = queries.document_quality(spark, data)
    assert_rows(
        result_df.select(result_df.columns[:8]),
        [(*row, not row[-1]) for row in expected_metrics],
    )


def test_personal_data(spark, data, texts):
    rows = queries.personal_data(spark, data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = brute_force.find_base_pii(texts[row.doc_id])
        serialized_spans, kind_counts = [
            ":".join(map(str, span)) for span in base_spans
        ], Counter(span[0] for span in base_spans)
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_token_index(spark, data, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_FILE))
    expected, offset = [], 0
    for doc_id, text in sorted(texts.items()):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        offset += len(token_ids)
    assert_rows(queries.token_index(spark, data), expected)


def test_near_duplicate_groups(spark, data, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    expected = []
    for group in brute_force.hamming_groups(fingerprints.values(), 4):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in fingerprints.items()
            if fingerprint in group
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(doc_ids), len(doc_ids))
            for doc_id in doc_ids
        ]
    assert_rows(queries.near_duplicate_groups(spark, data), expected)


def test_language_model_scores(spark, data, texts):
    counts = brute_force.ngram_counts(texts.values(), 3)
    expected = [
        (
            doc_id,
            *brute_force.stupid_backoff(
                text, counts, 3, brute_force.ngram_counts([text], 3)
            ),
        )
        for doc_id, text in texts.items()
    ]
    assert_rows(queries.language_model_scores(spark, data).drop("perplexity"), expected)


def test_source_mix(spark, data, texts):
    source_by_doc_id = dict(load_sample_rows("documents", "doc_id", "source"))
    sizes = Counter()
    word_counts = {
        doc_id: len(brute_force.split_on_whitespace(text))
        for doc_id, text in texts.items()
    }
    for doc_id, source in source_by_doc_id.items():
        sizes[source] += word_counts[doc_id]
    targets = brute_force.mix_targets(sizes)
    expected = [
        (doc_id, word_counts[doc_id], sizes[source], targets[source])
        for doc_id, source in source_by_doc_id.items()
    ]
    assert_rows(
        queries.source_mix(spark, data).drop("taken", "rate", "copies"), expected
    )


def test_document_licences(spark, data, texts):
    licences_by_doc_id = {
        row.doc_id: row.licences
        for row in queries.document_licences(spark, data).collect()
    }
    licence_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    assert any(licences_by_doc_id.values())
    for doc_id, text in texts.items():
        expected = {
            licence for phrase, licence in licence_by_phrase.items() if phrase in text
        }
        assert set(licences_by_doc_id[doc_id].split(",")) - {""} == expected
