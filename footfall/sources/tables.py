"""Plain Parquet tables, including the standard inputs stored at ``<data_dir>/<name>.parquet``.

Explicit schemas avoid a schema inference job and can be reused for streaming reads.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.files import require_path_absent


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The path must not already exist."""
    require_path_absent(df.sparkSession, path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Iterable[object]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local tuples, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@dataclass(frozen=True)
class Table:
    """The name and schema of an input table."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return self.read_path(spark, f"{data_dir}/{self.name}.parquet")

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet files at ``path`` using this table's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def read_stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Stream Parquet files from ``input_dir`` using this table's schema."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(input_dir)


PAGEVIEW_LINES = Table("pageview_lines", "file_name string, line string")
LATE_PAGEVIEW_LINES = Table(
    "late_pageview_lines", "file_name string, line string, arrived_at timestamp_ntz"
)
FILTER_RULES = Table(
    "filter_rules", "rule_set string, rule_kind string, rule_text string"
)
FOLLOW_LINES = Table("follow_lines", "line string")
FOLLOW_CHANGES = Table(
    "follow_changes",
    "change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
    "change_kind string, follower string, followee string",
)
ACCOUNT_LABELS = Table(
    "account_labels", "user_id string, is_spam boolean, reviewed_at timestamp_ntz"
)
TOPIC_ACCOUNTS = Table("topic_accounts", "topic string, user_id string")
