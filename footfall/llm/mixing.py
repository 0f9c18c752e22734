"""Resample data sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each group's target word count, those with the lowest relative
entropy to sampling every document once are ``exp(tilt)``, where a document's tilt is the sum of its
groups' Lagrange multipliers. Newton's method solves the convex dual for the multipliers, and the
rates are then rounded to integer copy counts. Targets can be set on several columns at once, such
as source and language.

Documents with the same values in all those columns form a **cell** and share a sampling rate, so
the solver iterates over the cell table. Neither cells nor multipliers are collected to the driver,
so there is no limit on their cardinality.
"""

from collections.abc import Callable, Mapping
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.rows import replicate_rows, repeated, row_key
from footfall.plans.joins import skew_join, with_group_totals
from footfall.plans.ordering import (
    SLICE_COLUMN,
    with_range_slices,
    with_position,
    with_running_totals,
)
from footfall.plans.scratch import Checkpoint, materialize, temporary

# Adds a ``weight`` column to a DataFrame with one row per distinct ``value`` of a column.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Relative error allowed before the final Newton step, which squares the error.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each value in ``weights``, falling back to ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def assign_weights(groups_df: DataFrame) -> DataFrame:
        weight_cases = (
            F.when(F.col("value").eqNullSafe(key), weight)
            for key, weight in weights.items()
        )
        return groups_df.withColumn("weight", F.coalesce(*weight_cases, F.lit(default)))

    return assign_weights


def cycled_weights(*weights: float) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin in code point order, nulls last."""
    if min(weights) < 0:
        raise ValueError("weights must not be negative")

    def assign_weights(groups_df: DataFrame) -> DataFrame:
        ranked_df = with_position(groups_df, [], [F.asc_nulls_last("value")])
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", F.get(F.lit(list(map(float, weights))), weight_index)
        )

    return assign_weights


def _allocate_targets(
    groups_df: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` proportional to ``weight``, redistributing any excess over a group's cap."""
    cap = F.col("size") * max_copies
    weight = F.col("weight").cast("double")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale >= cap
        total_words, n_capped, capped_words, uncapped_weight = groups_df.agg(
            F.sum("size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return groups_df.withColumn(
                "target", F.least(weight * scale, cap.cast("double"))
            )
        scale = max(scale, (fraction * total_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _with_targets(
    cells: Checkpoint,
    margin: int,
    weighting: Weighting,
    fraction: float,
    max_copies: int,
) -> Checkpoint:
    """Add the size and target of each cell's group for one margin."""
    group_col = f"group_{margin}"
    sizes_df = cells.rows.groupBy(group_col).agg(F.sum("cell_size").alias("size"))
    with temporary(
        weighting(sizes_df.withColumn("value", F.col(group_col)["value"]))
    ) as weighted:
        targets_df = _allocate_targets(weighted.rows, fraction, max_copies).selectExpr(
            group_col, f"size AS size_{margin}", f"target AS target_{margin}"
        )
        with temporary(targets_df) as targets:
            return Checkpoint(
                skew_join(cells.rows, targets, group_col), replacing=cells
            )


def _fit_sampling_rates(
    cells: Checkpoint, n_margins: int, max_copies: int
) -> Checkpoint:
    """Add the sampling ``rate`` at which every group meets its target.

    The dual gradient for a group is its sampled word count minus its target. Groups within a margin
    are disjoint, so their Hessian block is a diagonal of sampled word counts, and one aggregation
    gives the Newton step for the whole margin. Margins are updated cyclically, with steps capped
    at 1. Rates are capped at ``max_copies``, which can only reduce the true curvature.
    """
    has_positive_targets = (
        F.array_min(F.array(*(f"target_{margin}" for margin in range(n_margins)))) > 0
    )
    rate = F.when(
        has_positive_targets, F.least(F.exp("tilt"), F.lit(max_copies))
    ).otherwise(0.0)
    state = cells.view(
        lambda df: df.withColumn("tilt", F.lit(0.0)).withColumn("rate", rate)
    )
    n_converged = 0
    for margin in islice(cycle(range(n_margins)), _MAX_ITERATIONS):
        sampled_words = F.sum(F.col("cell_size") * F.col("rate")).alias("taken")
        step = F.expr(f"coalesce(try_divide(target_{margin} - taken, taken), 0)")
        state = Checkpoint(
            with_group_totals(state, f"group_{margin}", sampled_words)
            .withColumns(
                {"step": step, "tilt": F.col("tilt") + F.least(step, F.lit(1.0))}
            )
            .withColumn("rate", rate)
            .drop("taken"),
            replacing=state,
            miss=F.coalesce(F.max(F.abs("step")), F.lit(0.0)),
        )
        n_converged = n_converged + 1 if state.metrics["miss"] < _TOLERANCE else 0
        if n_converged == n_margins:
            return state
    raise ValueError(
        "the targets of the columns cannot all be met; relax them or max_copies"
    )


def _round_to_copies(
    unique_docs_df: DataFrame, cells: Checkpoint, seed: int
) -> DataFrame:
    """Join in the cell columns and round each sampling rate to an integer ``copies``.

    Each document gets ``floor(rate)`` copies. Documents that fit the cell's remaining word quota,
    in seeded hash order, get one extra copy, as does the document that best fills the final gap.
    """
    sort_keys = [F.xxhash64(F.lit(seed), "key"), "key"]
    sliced_df = with_range_slices(unique_docs_df, "cell", *sort_keys)
    cumulative_df = with_running_totals(
        sliced_df, ["cell"], sort_keys, reached=F.col("words")
    ).drop(SLICE_COLUMN)
    quota = F.expr("bigint(round(rate * cell_size)) - floor(rate) * cell_size")
    docs_with_quota = Checkpoint(
        skew_join(cumulative_df, cells, "cell", skewed_like=unique_docs_df).withColumn(
            "quota", quota
        )
    )
    within_quota = F.expr("reached <= quota")
    gap = F.first("quota") - F.sum(F.when(within_quota, F.col("words")).otherwise(0))
    best_fit_df = (
        with_group_totals(docs_with_quota, "cell", gap.alias("gap"))
        .filter(~within_quota & F.expr("words > 0 AND words < 2 * gap"))
        .groupBy("cell")
        .agg(F.expr("min_by(key, struct(abs(words - gap), reached))").alias("filler"))
    )
    has_extra_copy = within_quota | F.col("key").eqNullSafe(F.col("filler"))
    copies = F.when(
        F.col("words") > 0, F.floor("rate") + has_extra_copy.cast("long")
    ).otherwise(0)
    return skew_join(
        docs_with_quota.rows, Checkpoint(best_fit_df), "cell", "left"
    ).withColumn("copies", copies)


def _mix_row_key(weights: Mapping[str, Weighting]) -> Column:
    return row_key("doc_id", "text", *weights)


def _plan_copies_by_key(
    docs_df: DataFrame,
    weights: Mapping[str, Weighting],
    fraction: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Return the copy count for each distinct key, with its input row count in ``rows``."""
    if not weights or fraction < 0 or max_copies < 1:
        raise ValueError(
            "give weights for a column, a share of 0 or more and 1 or more copies"
        )
    # Wrap each join key in a struct to make the joins null-safe.
    group_cols = [
        F.struct(F.col(column).cast("string").alias("value")).alias(f"group_{margin}")
        for margin, column in enumerate(weights)
    ]
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    unique_docs_df = materialize(
        docs_df.select(
            _mix_row_key(weights),
            F.struct(*group_cols).alias("cell"),
            word_count.alias("size"),
        )
        .groupBy("key", "cell", "size")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
    )
    sizes_df = unique_docs_df.groupBy("cell").agg(F.sum("words").alias("cell_size"))
    cells = Checkpoint(sizes_df.select("*", "cell.*"))
    for margin, weighting in enumerate(weights.values()):
        cells = _with_targets(cells, margin, weighting, fraction, max_copies)
    return _round_to_copies(
        unique_docs_df, _fit_sampling_rates(cells, len(weights), max_copies), seed
    )


def plan_mix(
    docs_df: DataFrame,
    weights: Mapping[str, Weighting],
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id, size, rate, copies, taken``, plus ``<column>_size, <column>_target``
    for each weighted column.

    ``weights`` maps each column to the weighting of its values. A budget of ``fraction`` times the
    total word count is split among the values by weight. Each is capped at ``max_copies`` times its
    own word count, and the excess is redistributed. Each cell ends within half a document of its
    target word count, and usually much closer. The result depends on ``seed`` but not on row order
    or partitioning.

    Sizes count words separated by ASCII whitespace. Null and empty texts get no copies, null is
    treated as a separate source, and duplicate rows each get the same number of copies. Raises
    ``ValueError`` if the targets of different columns conflict.
    """
    group_stat_cols = [
        F.col(f"{stat}_{margin}").alias(f"{column}_{stat}")
        for margin, column in enumerate(weights)
        for stat in ("size", "target")
    ]
    return repeated(
        _plan_copies_by_key(docs_df, weights, fraction, max_copies, seed), "rows"
    ).select(
        F.col("key.id").alias("doc_id"),
        "size",
        "rate",
        "copies",
        F.expr("size * copies AS taken"),
        *group_stat_cols,
    )


def mix(
    docs_df: DataFrame,
    weights: Mapping[str, Weighting],
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, preserving its ID and other columns."""
    plan_df = _plan_copies_by_key(docs_df, weights, fraction, max_copies, seed).filter(
        "copies > 0"
    )
    return replicate_rows(
        docs_df, _mix_row_key(weights), Checkpoint(plan_df.select("key", "copies"))
    )
