"""Build an autocomplete table of the most-viewed articles for each title prefix."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.plans.joins import skew_join
from footfall.plans.ordering import top_per_group
from footfall.plans.scratch import Checkpoint, materialize

_INITIAL_MAX_PREFIX_LENGTH = 8


def _explode_prefixes(titles: DataFrame, min_length: int, max_length: int) -> DataFrame:
    lengths = F.sequence(
        F.lit(min_length), F.least(F.lit(max_length), F.length("lowered"))
    )
    exploded = titles.filter(F.length("lowered") >= min_length).withColumn(
        "length", F.explode(lengths)
    )
    return exploded.select(
        F.left("lowered", "length").alias("typed"), "title", "total_views"
    )


def title_completions(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` titles per prefix as ``typed, position, title, total_views, matches``.

    Matching is case-insensitive, and ties are broken by title in ascending order. A prefix is
    included if it is a single character or its parent prefix has more than ``k`` matches; beyond
    that, the client can filter the suggestions itself. The maximum prefix length doubles on each
    iteration, and only titles whose prefix still has more than ``k`` matches carry over, which
    limits the number of unnecessary prefixes generated.
    """
    titles = Checkpoint(
        totals.select("title", "total_views", F.lower("title").alias("lowered"))
    )
    min_length = 1
    max_length = _INITIAL_MAX_PREFIX_LENGTH
    results = []
    while titles.count or not results:
        prefixes = _explode_prefixes(titles.rows, min_length, max_length)
        match_counts = prefixes.groupBy("typed").agg(F.count("*").alias("matches"))
        top_titles = top_per_group(prefixes, k, "typed", F.desc("total_views"), "title")
        results.append(materialize(top_titles.join(match_counts, "typed")))
        frequent_prefixes = results[-1].filter(
            f"position = 1 AND matches > {k} AND length(typed) = {max_length}"
        )
        titles_with_prefix = titles.rows.withColumn(
            "typed", F.left("lowered", F.lit(max_length))
        )
        remaining_titles = skew_join(
            titles_with_prefix,
            Checkpoint(frequent_prefixes.select("typed")),
            "typed",
            "left_semi",
        )
        titles = Checkpoint(remaining_titles.drop("typed"), replacing=titles)
        min_length = max_length + 1
        max_length = 2 * max_length
    suggestions = reduce(DataFrame.union, results)
    frequent_prefixes = suggestions.filter(
        f"position = 1 AND matches > {k}"
    ).selectExpr("typed AS before")
    with_parent_prefix = suggestions.withColumn(
        "before", F.expr("left(typed, length(typed) - 1)")
    )
    child_suggestions = with_parent_prefix.join(
        frequent_prefixes, "before", "left_semi"
    ).drop("before")
    completions = suggestions.filter("length(typed) = 1").unionByName(child_suggestions)
    return completions.select("typed", "position", "title", "total_views", "matches")
