"""Arithmetic on numeric columns and short numeric arrays, such as daily series."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(denominator > 0, numerator / denominator)


def sum_or_zero(amount: Column) -> Column:
    """Sum ``amount`` across rows, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` across rows matching ``condition``, returning 0 when there are no values."""
    return sum_or_zero(F.when(condition, amount))


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns of ``length`` doubles, unrolled for codegen."""
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    return _sum_of_squares(F.zip_with(left, right, lambda a, b: a - b))


def _sum_of_squares(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)


def _divide_array(values: Column, divisor: Column) -> Column:
    # array_repeat evaluates the divisor once; inside the lambda it would be evaluated per element.
    divisors = F.array_repeat(divisor, F.size(values))
    return F.zip_with(
        values, divisors, lambda a, b: F.when(b != 0, a / b).otherwise(0.0)
    )


def l2_normalize(values: Column) -> Column:
    """Scale an array of doubles to unit L2 norm. A zero vector is left unchanged."""
    return _divide_array(values, F.sqrt(_sum_of_squares(values)))


def scale_by_max(values: Column) -> Column:
    """Divide an array by its maximum. Proportional integer arrays yield identical doubles."""
    return _divide_array(values, F.array_max(values))


def mean_center(values: Column) -> Column:
    """Subtract the mean from an integer array.

    After L2 normalization, the dot product of two centered arrays is their Pearson correlation.
    """
    # Shift in integer arithmetic first to preserve small differences between very large values.
    shifted = F.transform(values, lambda x: (x - values[0]).cast("double"))
    mean = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)
    return F.zip_with(shifted, F.array_repeat(mean, F.size(values)), lambda a, b: a - b)


def longest_run(flags: Column) -> Column:
    """Return the length of the longest run of true values in a boolean array."""

    def update_state(state: Column, flag: Column) -> Column:
        run_length = F.when(flag, state["run"] + 1).otherwise(0)
        return F.struct(
            run_length.alias("run"), F.greatest(state["best"], run_length).alias("best")
        )

    initial_state = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))
    return F.aggregate(flags, initial_state, update_state, lambda state: state["best"])


def hash_fraction(*values: Column) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)
