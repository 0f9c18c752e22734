"""Tests for PII detection and redaction. All names, numbers and credentials are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.boosting import fit_boosted_trees
from footfall.llm.pii import find_pii, detect_pii_spans, redact_pii, train_pii_model
from footfall.llm.pii_examples import generate_synthetic_examples
from tests.llm.brute_force import find_base_pii
from tests.llm.corpus import documents, make_edge_case_rows, collect_retained_rows
from tests.support import make_df, physical_plan, collect_rows


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_examples(spark))


def _detect_base_spans(spark, model, texts):
    spans_by_doc_id = dict(
        find_pii(documents(spark, enumerate(texts)), model).collect()
    )
    return [
        sorted(span[:3] for span in spans_by_doc_id[i] if span.base)
        for i in range(len(texts))
    ]


def test_base_spans_match_reference_regexes(spark, model):
    fragments = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "0",
        "00",
        "25",
        "256",
        "é",
        "😀",
        "\n",
        "_",
    ]
    fragments += ["x@y.zz", "1.2.3.4", "4111111111111111", "4111 1111-1111 1111"]
    fragments += ["+49 30 123456", "9.0."]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    texts += [row[1] for row in make_edge_case_rows()]
    assert _detect_base_spans(spark, model, texts) == [
        sorted(find_base_pii(text)) for text in texts
    ]


def test_pathological_inputs_do_not_hang_or_overflow_stack(spark, model):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "+" + "1 " * 100_000,
        "a@" + "b." * 100_000,
    ]
    texts += ["é a@b.cc" * 20_000]
    email_spans = [("email", 8 * i + 2, 8 * i + 8) for i in range(20_000)]
    assert _detect_base_spans(spark, model, texts) == [
        [],
        [],
        [],
        [("email", 0, 200_001)],
        email_spans,
    ]


def test_accuracy_on_held_out_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 2000, seed=99).withColumn(
        "found", detect_pii_spans("text", model)
    )
    rows = examples_df.collect()
    positives = [row for row in rows if row.spans]
    negatives = [row for row in rows if not row.spans]
    true_positives = sum(
        tuple(row.spans[0]) in [span[:3] for span in row.found] for row in positives
    )
    assert true_positives >= 0.95 * len(positives)
    assert sum(bool(row.found) for row in negatives) <= 0.02 * len(negatives)


def test_redacts_only_pii_in_handwritten_examples(spark, model):
    redactions = {
        "Ring +1 (202) 555-0143 4111111111111111 é": "Ring <PHONE> <CARD> é",
        "You can call 2025550143 after six.": "You can call <PHONE> after six.",
        "Our desk is at (202) 555-0188.": "Our desk is at <PHONE>.",
        "😀 jo.doe [at] example [dot] org!": "😀 <EMAIL>!",
        "Paid with 378282246310005 today": "Paid with <CARD> today",
        "Their SSN is 078-05-1120.": "Their SSN is <NATIONAL_ID>.",
        "Seen at 2001:db8::8a2e:370:7334 twice": "Seen at <IP> twice",
        "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to <IBAN> soon",
        "set password=hunter2hunter2 there": "set password=<SECRET> there",
        "10.0.0.1@mail.example.org, 10.0.0.2": "<EMAIL>, <IP>",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped.",
        "It ran 1914-1918, and again on 2021-03-04 at 12:30:45.",
        "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8.",
        "ISBN 978-3-16-148410-0 costs 1 250 000 EUR",
        "",
        None,
    ]
    cases = [*redactions.items(), *zip(non_pii_texts, non_pii_texts)] * 2
    docs_df = documents(spark, [(None, original) for original, _ in cases])
    expected = sorted(((None, redacted, "web") for _, redacted in cases), key=repr)
    assert collect_retained_rows(redact_pii(docs_df, model)) == expected


def test_compiled_trees_match_fitted_model_and_are_calibrated(spark):
    rng = np.random.default_rng(0)
    features = rng.random((9000, 2))
    true_probs = np.where((features[:, 0] > 0.3) & (features[:, 1] < 0.6), 0.9, 0.2)
    labels = rng.random(len(true_probs)) < true_probs
    trees = fit_boosted_trees(features[:6000], labels[:6000], trees=5, depth=2)
    trees = trees.calibrated(features[6000:], labels[6000:])
    sample_df = make_df(spark, "a double, b double", features[:200].tolist())
    predictions_df = sample_df.select(F.expr(trees.sql("ab")))
    assert np.ravel(collect_rows(predictions_df)) == pytest.approx(
        trees.probabilities(features[:200])
    )
    assert np.abs(trees.probabilities(features) - true_probs).mean() < 0.04


def test_detection_uses_no_shuffle_or_python_udf(spark, model):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    plan = physical_plan(find_pii(docs_df, model))
    assert "Exchange" not in plan and "Python" not in plan


def test_handles_empty_input(spark, model):
    assert collect_retained_rows(redact_pii(documents(spark, []), model)) == []
    with pytest.raises(ValueError, match="too few"):
        train_pii_model(generate_synthetic_examples(spark, 0))
