"""Tests for text file I/O and persisted tables."""

import gzip
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from footfall.operators.pageviews.records import clean_pageviews
from footfall.sources import text
from footfall.sources.files import HadoopPath
from footfall.sources.stored import (
    DatePartitionedTable,
    KeyedTable,
    SnapshotTable,
    bucket_by_hash,
)
from tests.support import assert_rows, make_df, make_logs_df, stop, read_text_lines

MONDAY, TUESDAY, WEDNESDAY = (date(2018, 3, day) for day in (12, 13, 14))


def test_log_files_outside_period_are_pruned(spark, tmp_path):
    (tmp_path / "pageviews-20180308-000000.gz").write_bytes(
        gzip.compress(b"en A 1 0\n")
    )
    # Deliberately corrupted for the test: reading this file would fail.
    (tmp_path / "pageviews-20180501-000000.gz").write_bytes(b"not gzip")
    for max_gzip_bytes in (1, 1000):
        clean_df = clean_pageviews(
            text.read_log_folder(spark, str(tmp_path), max_gzip_bytes)
        )
        assert_rows(clean_df.select("title"), [("A",)])


def test_oversized_gzip_file_is_repartitioned(spark, as_if_large, tmp_path):
    large_file_lines = [f"en Page{n} 1 0" for n in range(500)]
    (tmp_path / "flooded.gz").write_bytes(
        gzip.compress("\n".join(large_file_lines).encode())
    )
    (tmp_path / "quiet.gz").write_bytes(gzip.compress(b"en A 1 0"))
    logs_df = text.read_log_folder(spark, str(tmp_path), max_gzip_bytes=100)
    assert_rows(
        logs_df,
        [
            ("quiet.gz", "en A 1 0"),
            *(("flooded.gz", line) for line in large_file_lines),
        ],
    )
    assert logs_df.select(F.spark_partition_id()).distinct().count() > 2


def test_log_folder_round_trip_preserves_non_null_lines(spark, tmp_path):
    logs_df = make_logs_df(
        spark, {"pageviews-20180308-000000": ["a", "a", "", None], "1:2 %": ["é"]}
    )
    path = str(tmp_path / "logs")
    text.write_log_folder(logs_df, path, compression="gzip")
    assert_rows(text.read_log_folder(spark, path), logs_df.dropna().collect())


def test_tsv_round_trip_is_unescaped_and_lossless(spark, tmp_path):
    rows = [
        ('"quoted\\', 1 / 3, [1, -2]),
        ("", 1e-300, [2**40, None]),
        (" x ", None, [0, 0]),
    ]
    df = make_df(spark, "name string, rank double, days array<bigint>", rows)
    text.write_tsv(df, str(tmp_path / "out"))
    assert '"quoted\\\t0.3333333333333333\t1\t-2' in read_text_lines(tmp_path / "out")
    assert_rows(
        text.read_tsv(spark, str(tmp_path / "out"), df.schema), rows, tolerance=0
    )


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2), run=1)
    with pytest.raises(PySparkException):
        table.replace(spark.range(2).filter(F.raise_error("stopped").isNull()), run=2)
    assert table.properties() == {"run": 1} and table.superseded_folders() == []
    table.replace(table.read().selectExpr("id + 5 AS id"), run=3)
    assert_rows(table.read(), [(5,), (6,)])
    assert len(table.superseded_folders()) == 2


def test_replace_dates_overwrites_only_specified_partitions(spark, tmp_path):
    def make_views_df(*rows):
        return make_df(spark, "view_date date, views bigint", rows)

    table = DatePartitionedTable(spark, str(tmp_path))
    table.replace(make_views_df((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)))
    table.replace_dates(make_views_df((TUESDAY, 20)), [TUESDAY, WEDNESDAY])
    assert_rows(table.read(), [(MONDAY, 1), (TUESDAY, 20)])
    assert table.complete_dates() == {MONDAY, TUESDAY, WEDNESDAY}
    assert table.superseded_folders() == []


@pytest.mark.parametrize("bucketing", [None, bucket_by_hash("key")])
@pytest.mark.parametrize(
    ("other_keys", "base_is_rewritten"), [(0, True), (9000, False)]
)
def test_compaction_preserves_upserts_and_deletes(
    spark, tmp_path, bucketing, other_keys, base_is_rewritten
):
    table = KeyedTable(spark, str(tmp_path), ["key"], bucketing, max_updates=2)
    updates = [
        [(str(key), 1, False) for key in ["a", "b", *range(other_keys)]],
        [("a", 2, True), ("c", 2, False)],
        [("c", 3, False), ("d", 3, True)],
        [("a", 4, False), ("b", 4, True)],
    ]
    expected = {}
    for rows in updates:
        table.upsert(make_df(spark, "key string, value bigint, deleted boolean", rows))
        expected |= {key: None if deleted else value for key, value, deleted in rows}
        assert_rows(table.read(), [item for item in expected.items() if item[1]])
    first_version = str(min(tmp_path.glob("version=*")))
    assert (first_version in table.superseded_folders()) == base_is_rewritten
    assert len(list(tmp_path.glob("version=*"))) - len(table.superseded_folders()) == 2


def test_current_version_is_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1), run=1)
    with monkeypatch.context() as patch:
        patch.setattr(HadoopPath, "children", stop)
        table.replace(spark.range(1), run=2)
        patch.setattr(HadoopPath, "update_text", stop)
        with pytest.raises(InterruptedError):
            table.replace(spark.range(1), run=3)
        assert table.properties() == {"run": 3}
    # Simulate a partially written version pointer.
    (tmp_path / "_current").write_text("vers")
    assert table.properties() == {"run": 3}


def test_byte_order_mark_in_data_is_preserved(spark, tmp_path):
    rows = [("\ufeffa\tb",), ("a\tb",), ("\ufeffb\ta",)]
    text.write_edge_lines(
        make_df(spark, "line string", rows).coalesce(1), f"{tmp_path}/edges"
    )
    assert_rows(text.read_edge_lines(spark, f"{tmp_path}/edges"), rows)
    text.write_tsv(make_df(spark, "name string", [("\ufeff",)]), f"{tmp_path}/report")
    assert_rows(
        text.read_tsv(spark, f"{tmp_path}/report", "name string"), [("\ufeff",)]
    )
    logs_df = make_logs_df(spark, {"log": [line for (line,) in rows]})
    text.write_log_folder(logs_df, f"{tmp_path}/logs")
    assert_rows(text.read_log_folder(spark, f"{tmp_path}/logs"), logs_df.collect())
