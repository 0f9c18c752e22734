"""Tests that filtering by row key removes exactly the rejected rows at any filter size."""

import pytest

from footfall.llm import rows
from footfall.plans.scratch import Checkpoint
from tests.support import assert_rows


@pytest.mark.parametrize(
    "filter_words", [1 << 21, 50, 1], ids=["roomy", "crowded", "too small"]
)
def test_removes_rejected_rows_regardless_of_filter_saturation(
    spark, as_if_large, monkeypatch, filter_words
):
    monkeypatch.setattr(rows, "_MAX_FILTER_WORDS", filter_words)
    docs_df = spark.range(3000).selectExpr(
        "nullif(id % 1000, 0) AS doc_id", "string(id) AS text"
    )
    key = rows.row_key("doc_id", "text")
    retained_df = rows.without(
        docs_df, key, Checkpoint(docs_df.filter("int(text) % 3 = 0").select(key))
    )
    assert_rows(retained_df, [(i % 1000 or None, str(i)) for i in range(3000) if i % 3])
