"""Match misspelled titles to popular articles with an exact edit-distance similarity join.

Each popular title is split into ``max_distance + 1`` segments. Any title within that distance
contains one segment unchanged, near its original position (Pass-Join; Li, Deng, Wang and Feng,
2011). Each title therefore looks up a fixed number of substrings, regardless of its length, and
the full edit distance is computed only for candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.pageviews.series import POPULARITY_THRESHOLD
from footfall.plans.barriers import computed_once
from footfall.plans.joins import pairing_join, skew_join
from footfall.plans.scratch import Checkpoint, materialize


def _segment(
    title_col: str,
    segment_id: int,
    num_segments: int,
    length_diff: int = 0,
    shift: int = 0,
) -> Column:
    """Return a target segment's join key from a title ``length_diff`` longer than the target."""
    target_length = F.length(title_col) - length_diff
    start, end = (
        F.floor(target_length * boundary / num_segments).cast("int")
        for boundary in (segment_id, segment_id + 1)
    )
    return F.xxhash64(
        target_length,
        F.lit(segment_id),
        F.substr(title_col, start + shift + 1, end - start),
    )


def _segment_lookups(max_distance: int) -> Column:
    """Return the distinct segment keys to look up for a title.

    Shifts are bounded because at least one matching segment has no more edits on either side than
    there are segments on that side.
    """
    keys = (
        _segment("title", segment_id, max_distance + 1, length_diff, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_id in range(max_distance + 1)
        for shift in range(-segment_id, segment_id + 1)
        if abs(length_diff - shift) <= max_distance - segment_id
    )
    return F.array_distinct(F.array(*keys))


def redirect_candidates(
    totals: DataFrame, threshold: int = POPULARITY_THRESHOLD, max_distance: int = 2
) -> DataFrame:
    """Match each title to the closest popular title within ``max_distance`` edits.

    Returns ``title, target_title, distance, total_views, target_views``. Popular titles have a
    total above ``threshold`` and are never redirected. ``distance`` is the Levenshtein distance in
    code points. Ties are broken by target views descending, then target title ascending.
    """
    totals = materialize(totals.select("title", "total_views"))
    is_popular = F.col("total_views") > threshold
    num_segments = max_distance + 1
    target_keys = F.array(
        *(
            _segment("target_title", segment_id, num_segments)
            for segment_id in range(num_segments)
        )
    )
    targets = totals.filter(is_popular).toDF("target_title", "target_views")
    inverted_index = materialize(targets.withColumn("segment", F.explode(target_keys)))
    lookups = totals.filter(~is_popular).withColumn(
        "segment", F.explode(_segment_lookups(max_distance))
    )
    indexed_keys = Checkpoint(inverted_index.select("segment").distinct())
    candidates = materialize(skew_join(lookups, indexed_keys, "segment", "left_semi"))
    distance = F.levenshtein("title", "target_title", max_distance)
    sort_key = F.struct(
        "distance", (-F.col("target_views")).alias("fewer"), "target_title"
    )
    return (
        computed_once(
            pairing_join(candidates, inverted_index, "segment"), distance=distance
        )
        .filter("distance >= 0")
        .groupBy("title", "total_views")
        .agg(F.min(sort_key).alias("best"))
        .selectExpr(
            "title",
            "best.target_title",
            "best.distance",
            "total_views",
            "-best.fewer target_views",
        )
    )
