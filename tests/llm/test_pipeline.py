"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from footfall.llm.queries import TOKENIZER_FILE
from footfall.llm.tables import BENCHMARK
from footfall.llm.token_files import read_token_files
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_retained_rows,
    tokenizer_file,
)
from tests.support import make_df, collect_rows


def _write_data_folder(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    items_df = make_df(
        spark, BENCHMARK.schema, [(1, generate_text("item", 20)), (None, None)]
    )
    items_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (i, generate_text(i, 100), "a" if i < 10 else None) for i in range(28)
    ]
    bad_rows = [
        (100, "too short", "a"),
        (None, None, None),
        (101, "round and round " * 40, "a"),
        clean_rows[0],
        (102, clean_rows[1][1].upper(), None),
        (103, generate_text("quoting", 100) + generate_text("item", 20), "a"),
    ]
    data_dir = _write_data_folder(spark, tmp_path, bad_rows + clean_rows)
    index_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens")
    copy_counts = Counter(row.doc_id for row in index_df.collect())
    assert set(copy_counts) <= set(range(28))
    assert [copy_counts[doc_id] for doc_id in range(10)] == [2] * 10
    assert sorted(copy_counts[doc_id] for doc_id in range(10, 28)) == [0] * 10 + [1] * 8
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    for row in read_token_files(spark, f"{data_dir}/tokens").collect():
        assert row.ids == [
            *tokenizer.encode(clean_rows[row.doc_id][1], add_special_tokens=False).ids,
            1,
        ]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [1010, 1011, 1012, 1012, None, None]),
        ("near_dedup", [1000, 1003, 1004, 1005, 1010, 1011, 1011, 1012, None, None]),
        ("decontamination", [row[0] for row in make_edge_case_rows()]),
        ("source_mixing", [1010, *[1011, None] * 3]),
        ("token_output", [row[0] for row in make_edge_case_rows()]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, ids):
    data_dir = _write_data_folder(spark, tmp_path, make_edge_case_rows())
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    rows = (
        collect_rows(result_df)
        if name == "token_output"
        else collect_retained_rows(result_df)
    )
    if name == "source_mixing":
        # Ignore short documents from the long document's source, as they are sampled randomly.
        rows = [row for row in rows if row[0] == 1010 or row[2] is None]
    assert Counter(row[0] for row in rows) == Counter(ids)


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(
                spark, _write_data_folder(spark, tmp_path, [(1, "short")])
            )
        )
        == []
    )
