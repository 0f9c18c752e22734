"""Joins that handle data skew by salting hot keys.

Each row of a hot key gets a *salt* from a hash of its content, and the other side's rows for that
key are replicated for every salt value. Hashing keeps the output deterministic across task retries.
Identical rows get the same salt, so callers should aggregate duplicates first.
"""

import re
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.counting import count_distinct_row_occurrences
from footfall.plans.scratch import Checkpoint
from footfall.sources.tables import create_local_df

# A key is hot if it fills more than this many average shuffle partitions, unless it has too few
# rows for salting to be worthwhile.
HOT_PARTITIONS = 1.0
MIN_HOT_ROWS = 4000
# Salt buckets are smaller than the hot key threshold, because several may hash to the same task.
_LANES_PER_LIMIT = 4
_MIN_PARTITION_ROWS = 500_000
# Maximum number of 64-bit words in the ``prefilter_by_keys`` bitmap.
FILTER_WORDS = 1 << 20

_LANE = "_lane"
_LANES = "_lanes"


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_threshold(spark: SparkSession, total_rows: Column) -> Column:
    """Return the row count above which a key is considered hot."""
    fraction = HOT_PARTITIONS / shuffle_partitions(spark)
    return F.greatest(total_rows * fraction, F.lit(MIN_HOT_ROWS))


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(table: Checkpoint) -> bool:
    """Return whether the table's measured size is within the session's broadcast threshold."""
    return table.size_bytes <= _broadcast_limit(table.rows.sparkSession)


def broadcast_if_small(table: Checkpoint) -> DataFrame:
    """Return the table's DataFrame, with a broadcast hint if its measured size allows it."""
    return F.broadcast(table.rows) if fits_broadcast(table) else table.rows


def _lane(df: DataFrame, num_salts_col: str) -> Column:
    """Compute the salt as the row hash modulo ``num_salts_col``, or 0 where that column is null."""
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return F.coalesce(
        F.pmod(F.xxhash64(*hashable_cols), F.col(num_salts_col)), F.lit(0)
    )


def _explode_salts(num_salts_col: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.coalesce(F.col(num_salts_col), F.lit(1)) - 1)
    )


class _HotKeys:
    """A table's hot keys and the number of salts each needs, derived from per-key row counts.

    By definition there are fewer hot keys than shuffle partitions, regardless of table size,
    so the list can be collected and broadcast.
    """

    def __init__(self, sizes: DataFrame, keys: list[str]) -> None:
        spark = sizes.sparkSession
        sizes = sizes.toDF(*keys, "_rows")
        threshold = sizes.agg(hot_key_threshold(spark, F.sum("_rows"))).scalar()
        load = F.col("_load")
        hot_key = F.when(
            load > 1, F.struct(*keys, F.ceil(load * _LANES_PER_LIMIT).alias(_LANES))
        )
        summary_df = sizes.withColumn("_load", F.col("_rows") / threshold).agg(
            F.sum("_rows").alias("rows"), F.collect_list(hot_key).alias("hot")
        )
        total_rows, hot_keys = summary_df.first()
        salts_df = create_local_df(
            spark, hot_keys, summary_df.schema["hot"].dataType.elementType
        )
        self._keys = keys
        self._lanes = F.broadcast(salts_df) if hot_keys else None
        self.join_keys = [*keys, _LANE] if hot_keys else keys
        self.total_rows: int = total_rows or 0

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign a salt to each row of the skewed side."""
        if self._lanes is None:
            return df
        salt = _lane(df, _LANES)
        return (
            df.join(self._lanes, self._keys, "left")
            .withColumn(_LANE, salt)
            .drop(_LANES)
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row of the non-skewed side for every salt value of its key."""
        if self._lanes is None:
            return df
        salt = _explode_salts(_LANES)
        return (
            df.join(self._lanes, self._keys, "left")
            .withColumn(_LANE, salt)
            .drop(_LANES)
        )


def skew_join(
    df: DataFrame,
    table: Checkpoint,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    skewed_like: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a table that has few rows per key.

    The table is broadcast if its measured size allows it. Otherwise one pass over ``df`` finds
    the hot keys, and the join is salted. If ``df`` is expensive to compute twice, that pass can
    read ``skewed_like`` instead. Provide precomputed per-key row counts as ``sizes`` to skip
    the pass. ``how`` is inner, left, left_semi or left_anti.
    """
    keys = _normalize_join_keys(on)
    if fits_broadcast(table):
        return df.join(F.broadcast(table.rows), keys, how)
    if sizes is None:
        sizes = (df if skewed_like is None else skewed_like).groupBy(*keys).count()
    hot_keys = _HotKeys(sizes, keys)
    replicated_df = hot_keys.copy(table.rows)
    if hot_keys.total_rows >= table.count:
        # Neither side is small, but the planner uses compressed sizes and might broadcast one.
        replicated_df = replicated_df.hint("merge")
    return hot_keys.deal(df).join(replicated_df, hot_keys.join_keys, how).drop(_LANE)


def counting_join(
    df: DataFrame, table: Checkpoint, on: str, sizes: DataFrame
) -> DataFrame:
    """Run an inner ``skew_join`` on the distinct rows of ``df``, each with its ``count``.

    Identical rows get the same salt, so one shuffle serves both the count and the join. ``sizes``
    holds per-key row counts, or upper bounds on them.
    """
    if fits_broadcast(table):
        return df.groupBy(*df.columns).count().join(F.broadcast(table.rows), on)
    hot_keys = _HotKeys(sizes, [on])
    counts_df = count_distinct_row_occurrences(
        hot_keys.deal(df), *hot_keys.join_keys, row_count=hot_keys.total_rows
    )
    return counts_df.join(
        hot_keys.copy(table.rows).hint("merge"), hot_keys.join_keys
    ).drop(_LANE)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose key may occur in ``keys_df``, without shuffling ``df``.

    The keys, which must have the same types on both sides, are hashed into a broadcast bitmap of
    bounded size (a single-hash Bloom filter). Matching rows are always kept, and the false
    positive rate grows with the number of keys in ``keys_df``.
    """
    bit_index = F.pmod(F.xxhash64(*_normalize_join_keys(on)), F.lit(64 * FILTER_WORDS))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(F.broadcast(bitmap_df), is_set, "left_semi")


def pairing_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    right_sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join with two-dimensional salting. Each side is read twice.

    A key's cost is the product of its left and right row counts. Hot keys are split over a grid:
    each side is salted along one axis and replicated along the other, so every pair matches in
    exactly one cell. The partition count is fixed, since AQE would size partitions by their input.

    Pass precomputed per-key row counts as ``right_sizes`` to read ``right`` only once. Keys with
    a single row may be omitted from those counts.
    """
    keys = _normalize_join_keys(on)
    spark = left.sparkSession
    counts_df = left.groupBy(*keys).count().toDF(*keys, "_left")
    if right_sizes is None:
        counts_df = counts_df.join(
            right.groupBy(*keys).count().toDF(*keys, "_right"), keys
        )
    else:
        right_counts_df = right_sizes.toDF(*keys, "_right").hint("merge")
        counts_df = counts_df.join(right_counts_df, keys, "left").fillna(1, "_right")
    pair_count = F.col("_left").cast("double") * F.col("_right")
    sizes = Checkpoint(counts_df, pairs=F.sum(pair_count))
    load = pair_count / hot_key_threshold(spark, F.lit(sizes.metrics["pairs"]))
    num_cells = F.ceil(load * _LANES_PER_LIMIT)
    grid_height = F.least(
        F.ceil(F.sqrt(num_cells * F.col("_left") / F.col("_right"))), num_cells
    )
    # Safe to broadcast: there are fewer hot keys than shuffle partitions.
    grid_df = sizes.rows.filter(load > 1).select(
        *keys,
        grid_height.alias("_down"),
        F.ceil(num_cells / grid_height).alias("_across"),
    )
    salted_keys = [*keys, "_down", "_across"]

    def salt_side(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted_df = df.join(F.broadcast(grid_df), keys, "left").withColumn(
            salt_col, _lane(df, salt_col)
        )
        replicated_df = salted_df.withColumn(replica_col, _explode_salts(replica_col))
        return replicated_df.repartition(shuffle_partitions(spark), *salted_keys)

    joined_df = salt_side(left, "_down", "_across").join(
        salt_side(right, "_across", "_down"), salted_keys
    )
    return joined_df.drop("_down", "_across")


def with_group_totals(
    table: Checkpoint, group_col: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row via a join; a window would put each group in one task."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(group_col).agg(*aggregates)

    # A small table's totals are small too; otherwise checkpoint them to measure their size.
    totals = (
        table.view(aggregate)
        if fits_broadcast(table)
        else Checkpoint(aggregate(table.rows))
    )
    return skew_join(table.rows, totals, group_col)


class PartitionedRows:
    """The large, static side of a repeated join: salted, shuffled and sorted only once.

    Each ``join`` then shuffles only the other side. The rows are cached until the ``with`` block
    ends; partitions lost with an executor are recomputed from ``df``, which should be cheap to
    reread. Precomputed per-key row counts can be passed as ``sizes``.
    """

    def __init__(
        self, df: DataFrame, on: str | Sequence[str], sizes: DataFrame | None = None
    ) -> None:
        self._keys = keys = _normalize_join_keys(on)
        self._hot = _HotKeys(
            df.groupBy(*keys).count() if sizes is None else sizes, keys
        )
        spark = df.sparkSession
        # AQE cannot coalesce cached partitions, so start with fewer for a small table.
        target_partitions = (
            self._hot.total_rows // _MIN_PARTITION_ROWS
            + spark.sparkContext.defaultParallelism
        )
        self._partitions = min(shuffle_partitions(spark), target_partitions)
        self._rows = self._spread(self._hot.deal(df)).sortWithinPartitions(
            *self._hot.join_keys
        )

    def __enter__(self) -> Self:
        # The planner relies on a cache's partitioning and ordering only once it is materialized.
        self._rows.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self._rows.unpersist()

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner or right join with a table that has few rows per key."""
        replicated_df = self._hot.copy(other)
        if self._partitions < shuffle_partitions(other.sparkSession):
            replicated_df = self._spread(replicated_df)
        return self._rows.join(
            replicated_df.hint("merge"), self._hot.join_keys, how
        ).drop(_LANE)

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._partitions, *self._hot.join_keys)
