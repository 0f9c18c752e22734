"""Test helpers for building input DataFrames and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from footfall.sources import tables
from footfall.sources.tables import create_local_df

TABLES = (
    tables.PAGEVIEW_LINES,
    tables.LATE_PAGEVIEW_LINES,
    tables.FILTER_RULES,
    tables.FOLLOW_LINES,
    tables.FOLLOW_CHANGES,
    tables.ACCOUNT_LABELS,
    tables.TOPIC_ACCOUNTS,
)


def sample_data_dir(scale: str) -> str:
    """Return the sample dataset directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    return create_local_df(spark, rows, schema)


def make_edges_df(spark: SparkSession, edges: Iterable[Sequence[str]]) -> DataFrame:
    """Create an edge DataFrame from ID pairs; ``"ab"`` is shorthand for ``("a", "b")``."""
    return make_df(spark, "follower string, followee string", edges)


def make_logs_df(
    spark: SparkSession, lines_by_file: Mapping[str, Iterable[str | None]]
) -> DataFrame:
    """Create a pageview log DataFrame from a mapping of file names to lines."""
    rows = [
        (file_name, line)
        for file_name, lines in lines_by_file.items()
        for line in lines
    ]
    return make_df(spark, tables.PAGEVIEW_LINES.schema, rows)


def make_series_df(
    spark: SparkSession, views_by_title: Mapping[object, Sequence[int]]
) -> DataFrame:
    """Create a time series DataFrame from a mapping of titles to daily views."""
    rows = [(str(title), sum(views), views) for title, views in views_by_title.items()]
    return make_df(
        spark, "title string, total_views bigint, daily_views array<bigint>", rows
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table.name)
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-14)
    return actual == expected


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows equal ``expected`` in any order, comparing floats within ``tolerance``."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*values, tolerance)
            for values in zip(row, expected_row, strict=True)
        ), (row, expected_row)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""

    def normalize_schema(table: pa.Table) -> list[tuple]:
        schema = table.schema
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in schema
        ]

    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert normalize_schema(actual) == normalize_schema(expected), (
        normalize_schema(actual),
        normalize_schema(expected),
    )
    assert_rows(actual, collect_rows(expected))


def physical_plan(result: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark: SparkSession) -> int:
    """Return the number of Spark jobs the session has started so far."""
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(), default=-1) + 1


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def read_text_lines(folder: Path) -> list[str]:
    """Read all lines from a text output directory in part-file order."""
    part_files = sorted(folder.glob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def stop(*_: object, **__: object) -> None:
    """Raise ``InterruptedError`` to simulate a job being killed at the patched step."""
    raise InterruptedError("stopped by the test")


def make_changes_df(spark: SparkSession, changes: Iterable[Sequence]) -> DataFrame:
    """Create a change feed from ``(change_id, changed_minute, received_minute, kind, pair)`` tuples."""
    rows = [
        (
            change_id,
            timestamp_at_minute(changed_minute),
            timestamp_at_minute(received_minute),
            kind,
            *pair,
        )
        for change_id, changed_minute, received_minute, kind, pair in changes
    ]
    return make_df(spark, tables.FOLLOW_CHANGES.schema, rows)


def timestamp_at_minute(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight on 2018-03-11, a DST start date in some zones."""
    return datetime(2018, 3, 11) + timedelta(minutes=minutes)
