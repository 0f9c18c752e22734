"""Optimizer barriers that prevent expensive expressions from being evaluated repeatedly per row.

Catalyst pushes a filter through a projection by inlining the projected expression into every
predicate that uses it, so a line would be decoded once per rule. It does not push filters
through the output of a generator, and a single-row generator has negligible overhead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace ``columns`` behind a pushdown barrier, so later filters reuse their values."""
    result_df = df.withColumns(columns)
    for name in columns:
        result_df = result_df.withColumn(name, F.explode(F.array(name)))
    return result_df
