"""Find articles with correlated daily views.

Each series is mean-centered and L2-normalized into a vector (the ``course`` column). The Pearson
correlation of two series is the dot product of their vectors. Constant series cannot be normalized
and are excluded.
"""

from math import ceil, log2, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import REPORT_PERIOD, Period
from footfall.functions.numeric import mean_center, dot, hash_fraction, l2_normalize
from footfall.plans.barriers import computed_once
from footfall.plans.joins import skew_join
from footfall.plans.ordering import top_per_group
from footfall.plans.scratch import Checkpoint, materialize
from footfall.sources.tables import create_local_df

# Maximum pivots sent to every task (1 MB for 30 days). Larger pivot sets are indexed recursively.
SHIPPED_PIVOTS = 4096
_HOME_CELLS = 3
# A task compares about this many query vectors against as many indexed vectors at a time.
TILE_SIDE = 2048
_MATCHES = "title string, other_title string, correlation double"


def _normalize_series(series: DataFrame) -> DataFrame:
    non_constant = series.where(F.array_min("daily_views") < F.array_max("daily_views"))
    centered = non_constant.select(
        "title", mean_center(F.col("daily_views")).alias("deviations")
    )
    return centered.select("title", l2_normalize(F.col("deviations")).alias("course"))


def co_trending(
    series: DataFrame,
    period: Period = REPORT_PERIOD,
    top_n: int = 100,
    min_correlation: float = 0.8,
) -> DataFrame:
    """Return all series correlated with any of the ``top_n`` most-viewed, using exact search.

    The top series are sent to each task as one array, so cost is linear in the number of series.
    """
    series = materialize(series)
    top_vectors = _normalize_series(
        series.orderBy(F.desc("total_views"), "title").limit(top_n)
    )
    top_array = top_vectors.agg(F.collect_list(F.struct("title", "course"))).scalar()
    pairs = (
        _normalize_series(series)
        .withColumn("leaders", top_array)
        .select("title", "course", F.explode("leaders").alias("leader"))
        .where(F.col("title") != F.col("leader.title"))
    )
    correlation = F.least(dot("course", "leader.course", period.days), F.lit(1.0))
    return (
        computed_once(pairs, correlation=correlation)
        .where(F.col("correlation") >= min_correlation)
        .select("leader.title", F.col("title").alias("other_title"), "correlation")
    )


def _sample_pivots(vectors: DataFrame, distinct: int, at_least: int = 0) -> Checkpoint:
    """Sample about ``2 * sqrt(distinct)`` pivots as ``title, course``; ``title`` is the cell ID.

    Random pivots follow the density of the data, which keeps cell sizes balanced.
    """
    sample_size = max(2 * sqrt(distinct), at_least)
    sampled = vectors.where(
        hash_fraction(F.lit(distinct), F.col("course")) < sample_size / distinct
    )
    cell_id = F.hex(F.xxhash64("course")).alias("title")
    return Checkpoint(sampled.select(cell_id, "course").distinct())


def _nearest_broadcast_pivots(pivots: DataFrame, probes: int) -> Column:
    cell_ids, pivot_vectors = map(np.array, zip(*sorted(pivots.collect())))
    chunk_size = 256

    @F.pandas_udf("array<string>")
    def find_nearest_cells(vectors: pd.Series) -> pd.Series:
        chunks = np.array_split(np.stack(vectors), ceil(len(vectors) / chunk_size))
        rankings = (
            np.argsort(-chunk @ pivot_vectors.T, kind="stable") for chunk in chunks
        )
        return pd.Series(
            [
                cells
                for ranking in rankings
                for cells in cell_ids[ranking[:, :probes]].tolist()
            ]
        )

    return find_nearest_cells("course")


def _with_cells(vectors: DataFrame, pivots: Checkpoint, probes: int) -> DataFrame:
    """Add ``cells``, the IDs of the ``probes`` nearest pivots, ordered by distance."""
    if pivots.count <= SHIPPED_PIVOTS:
        return materialize(
            vectors.withColumn("cells", _nearest_broadcast_pivots(pivots.rows, probes))
        )
    coarse_pivots = _sample_pivots(pivots.rows, pivots.count)
    queries, indexed = (
        _with_cells(df, coarse_pivots, probes) for df in (vectors, pivots.rows)
    )
    nearest_pivots = _best(_search_cells(queries, indexed, probes), probes).groupBy(
        "title"
    )
    cells = F.sort_array(F.collect_list(F.struct("position", "other_title")))[
        "other_title"
    ]
    return materialize(vectors.join(nearest_pivots.agg(cells.alias("cells")), "title"))


def _tiles(queries: DataFrame, indexed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each cell into a grid of tiles to distribute skewed cells across tasks."""

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / TILE_SIDE).alias(output_col)
        )

    grid_sizes = Checkpoint(
        count_blocks(queries, "rows").join(count_blocks(indexed, "columns"), "cell")
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return skew_join(df, grid_sizes, "cell").select(
            "cell",
            F.pmod(F.xxhash64("title"), F.col(hash_axis)).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)).alias(
                replicate_axis
            ),
            "title",
            "course",
        )

    index_tiles = assign_tiles(indexed, "columns", "rows")
    prefixed_tiles = index_tiles.toDF(
        *(f"other_{name}" for name in index_tiles.columns)
    )
    return assign_tiles(queries, "rows", "columns"), prefixed_tiles


def _search_cells(queries: DataFrame, indexed: DataFrame, k: int) -> DataFrame:
    """Return ``title, other_title, correlation`` for at least the top ``k`` in a query's cells."""
    query_tiles, index_tiles = _tiles(
        queries.select("title", "course", F.explode("cells").alias("cell")),
        indexed.select(
            "title", "course", F.explode(F.slice("cells", 1, _HOME_CELLS)).alias("cell")
        ),
    )

    def find_top_k_in_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame()
        scores = np.stack(left["course"]) @ np.stack(right["other_course"]).T
        num_matches = min(k, len(right))
        top_indices = np.argpartition(-scores, num_matches - 1)[:, :num_matches]
        return pd.DataFrame(
            {
                "title": left["title"].to_numpy().repeat(num_matches),
                "other_title": right["other_title"].to_numpy()[top_indices.ravel()],
                "correlation": np.take_along_axis(scores, top_indices, axis=1)
                .ravel()
                .clip(-1, 1),
            }
        )

    tile_keys = ["cell", "rows", "columns"]
    return (
        query_tiles.groupBy(*tile_keys)
        .cogroup(index_tiles.groupBy(*(f"other_{name}" for name in tile_keys)))
        .applyInPandas(find_top_k_in_tile, _MATCHES)
        .groupBy("title", "other_title")
        .agg(F.max("correlation").alias("correlation"))
    )


def _best(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, k, "title", F.desc("correlation"), "other_title")


def similar_series(
    series: DataFrame, k: int = 5, probes: int | None = None
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbors of each series by correlation.

    Uses an inverted file (IVF) index: vectors are indexed in their few nearest cells, and each
    query searches its ``probes`` nearest cells. More probes improve recall; the default grows
    logarithmically with the number of series. The correlations returned are exact.
    """
    vectors = Checkpoint(
        _normalize_series(series), distinct=F.approx_count_distinct("course")
    )
    if vectors.count < 2:
        return create_local_df(series.sparkSession, [], _MATCHES)
    # Every cell contains at least its pivot, so k + 1 cells always yield k other titles.
    probes = max(probes or ceil(1.5 * log2(vectors.count)), k + 1)
    pivots = _sample_pivots(
        vectors.rows, vectors.metrics["distinct"], at_least=4 * probes
    )
    queries = _with_cells(vectors.rows, pivots, probes)
    # Titles with identical vectors are interchangeable, so only k + 1 of them need to be indexed.
    indexed = top_per_group(queries, k + 1, "course", "title")
    neighbors = _search_cells(queries, indexed, k + 1).where("title != other_title")
    return _best(neighbors, k).drop("position")
