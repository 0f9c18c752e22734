"""Deterministic hash-based sampling at the article level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numeric import hash_fraction


def sample_titles(
    pageviews: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all rows for approximately ``fraction`` of the titles.

    Selection depends only on the decoded title and ``seed``, so no shuffle is needed, and a
    smaller sample is a subset of any larger one with the same seed.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not at {fraction}")
    return pageviews.filter(hash_fraction(F.lit(seed), F.col("title")) < fraction)
