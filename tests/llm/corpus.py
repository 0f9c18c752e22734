"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows, sample_data_dir

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "key row size copies host fingerprint n_words spans count kept part kind a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÉTÉ Été x y 😀\x1f\x00z",
    "A b\vc\fd\re F",
]


def generate_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    """Generate seeded random text with ten words per line."""
    rng = random.Random(repr(seed))
    return "".join(
        f"w{rng.randrange(vocab_size):03d}" + ("\n" if i % 10 == 9 else " ")
        for i in range(num_words)
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build ``doc_id, text, source`` rows with nulls, a very long text, ID ties and duplicates."""
    rows = [(first_id + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return rows + [
        (first_id + 10, generate_text("long", 250_000), "odd"),
        (None, generate_text("no id", 60), "odd"),
        (None, generate_text("no id either", 60), None),
        (None, None, None),
        (first_id + 11, generate_text("tie", 60), None),
        (first_id + 11, "the same id", "odd"),
        (first_id + 12, generate_text("twice", 60), "odd"),
        (first_id + 12, generate_text("twice", 60), "odd"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or need quoting."""
    extra_columns = (
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from ``doc_id, text`` and an optional source, adding conflicting columns."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    df = make_df(spark, "doc_id long, text string, source string", rows_with_source)
    return with_conflicting_columns(df.coalesce(2))


def collect_retained_rows(result: DataFrame) -> list[tuple]:
    """Collect a filter's ``doc_id, text, source`` output, asserting other columns are unchanged."""
    assert result.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    rows = collect_rows(result)
    assert all(list(row[3:]) == CONFLICTING_COLUMNS for row in rows)
    return sorted((row[:3] for row in rows), key=repr)


def load_sample_rows(table: str, *columns: str) -> list[tuple]:
    """Load the given columns of a table from the smallest sample dataset."""
    return collect_rows(
        pq.read_table(Path(sample_data_dir("sf0.001"), f"{table}.parquet")).select(
            columns
        )
    )


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).fetchall()


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))
