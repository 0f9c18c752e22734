"""Plain-text readers and writers for hourly logs, edge lists and TSV reports.

Spark's CSV source is unsuitable because it interprets quotes and converts empty fields to null.
Quotes and empty strings are both valid in IDs and titles.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from footfall.sources.tables import create_local_df

_BYTE_ORDER_MARK = "\ufeff"
# monotonically_increasing_id() stores the row index within a partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def _escape_leading_bom(line: Column) -> Column:
    """Double a leading byte order mark (BOM) in a file's first row, since readers strip one."""
    is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    bom_prefix = F.when(
        is_first_row & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    return F.concat_ws("", bom_prefix, line)


def _select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    file_name = F.col(
        "file_name" if "file_name" in text_df.columns else "_metadata.file_name"
    )
    return text_df.select(
        file_name.cast("string").alias("file_name"), F.col("value").alias("line")
    )


def read_log_folder(
    spark: SparkSession, path: str, max_gzip_bytes: int = 128 * 1024**2
) -> DataFrame:
    """Read plain or gzipped hourly logs as ``file_name, line``.

    The directory contains either one file per hour or one ``file_name=<name>`` partition per hour,
    as written by ``write_log_folder``. Filters on ``file_name`` prune entire files.

    Gzip is not splittable, so files larger than ``max_gzip_bytes`` (e.g. from a traffic spike) are
    rebalanced after decompression to parallelize the much more expensive parsing.
    """
    text_df = spark.read.text(path)
    is_large_gzip = F.col("_metadata.file_name").endswith(".gz") & (
        F.col("_metadata.file_size") > max_gzip_bytes
    )
    rebalanced_df = _select_lines_with_file_name(text_df.filter(is_large_gzip)).hint(
        "rebalance", "line"
    )
    return _select_lines_with_file_name(text_df.filter(~is_large_gzip)).union(
        rebalanced_df
    )


def stream_log_folder(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream hourly log files from a directory as ``file_name, line``."""
    return _select_lines_with_file_name(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    )


def write_log_folder(lines_df: DataFrame, path: str, compression: str = "none") -> None:
    """Write archived ``file_name, line`` rows as text files, dropping null lines.

    Each log becomes a directory of part files, partitioned by day so file listing needs few tasks.
    Skewed hours are written, and later read, in parallel. Lines starting with a BOM are sorted
    last in each part file because readers strip a BOM at the start of a file.
    """
    non_null_df = lines_df.filter(F.col("line").isNotNull()).select("file_name", "line")
    sorted_df = (
        non_null_df.hint("rebalance", "file_name")
        .withColumn("day", F.substring_index("file_name", "-", 2))
        .sortWithinPartitions(
            "day", "file_name", F.col("line").startswith(_BYTE_ORDER_MARK)
        )
    )
    sorted_df.write.partitionBy("day", "file_name").text(path, compression=compression)


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read edge list text files into a ``line`` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def stream_edge_lines(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream edge list text files from a directory into a ``line`` column."""
    text_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    return text_df.select(F.col("value").alias("line"))


def write_edge_lines(lines_df: DataFrame, path: str) -> None:
    """Write archived ``line`` rows as edge list text files, dropping null lines."""
    lines_df.filter("line IS NOT NULL").select(
        _escape_leading_bom(F.col("line"))
    ).write.text(path)


def _field_to_string(field: StructField) -> Column:
    # Replace nulls with empty strings: concat_ws skips nulls, which would shift later fields.
    if isinstance(field.dataType, ArrayType):
        return F.array_join(F.col(field.name).cast("array<string>"), "\t", "")
    return F.coalesce(F.col(field.name).cast("string"), F.lit(""))


def write_tsv(df: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Write ``df`` as TSV without a header or quoting. The path must not already exist.

    Arrays expand to one field per element, and nulls become empty fields. If ``folder_per`` is
    set, that column is used to partition the output instead of being written as a field.
    """
    partition_cols = [folder_per] if folder_per else []
    fields = [
        _field_to_string(field) for field in df.schema if field.name != folder_per
    ]
    lines_df = df.select(*partition_cols, F.concat_ws("\t", *fields).alias("value"))
    lines_df = lines_df.withColumn("value", _escape_leading_bom(F.col("value")))
    lines_df.write.mode("errorifexists").partitionBy(*partition_cols).text(path)


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    folder_per: str | None = None,
) -> DataFrame:
    """Read ``write_tsv`` output. An array column must be last and consumes the remaining fields."""
    fields = F.split("value", "\t")
    columns = []
    for i, field in enumerate(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ):
        is_array = isinstance(field.dataType, ArrayType)
        raw_value = (
            F.slice(fields, i + 1, F.size(fields)) if is_array else F.get(fields, i)
        )
        columns.append(raw_value.try_cast(field.dataType).alias(field.name))
    if folder_per is None:
        return spark.read.text(path).select(*columns)
    lines_df = spark.read.schema(f"value string, {folder_per} string").text(path)
    if not lines_df.inputFiles():
        # With no partition directories, Spark would treat the partition column as a data column.
        lines_df = create_local_df(spark, [], lines_df.schema)
    # Spark stores empty-string partition values as null.
    return lines_df.select(
        F.coalesce(folder_per, F.lit("")).alias(folder_per), *columns
    )
