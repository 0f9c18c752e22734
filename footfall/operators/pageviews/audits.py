"""Data quality checks on raw logs: cleaning rule rejections and anomalous hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import REPORT_PERIOD, Period
from footfall.functions.numeric import sum_where
from footfall.functions.text import has_invalid_percent_escape, percent_decode
from footfall.functions.titles import ENGLISH_ARTICLE_RULES, ArticleFilterRules
from footfall.operators.pageviews.records import (
    with_date_and_hour,
    has_all_fields,
    is_article_record,
    is_record,
    parse_lines,
    with_day_index,
)
from footfall.plans.barriers import computed_once

OUTCOME_KEPT = "kept"
OUTCOMES = (
    "field_count",
    "domain",
    "namespace",
    "suffix",
    "special_page",
    "first_letter",
    "date",
    "count",
    OUTCOME_KEPT,
)
FLOOD_FACTOR = 10
HOURS_PER_DAY = 24


def title_rule_flags(
    pageviews: DataFrame, rules: ArticleFilterRules = ENGLISH_ARTICLE_RULES
) -> DataFrame:
    """Return total views per title, with a boolean column for each title exclusion rule."""
    flags = rules.objections(F.col("title"))
    return (
        pageviews.groupBy("title").agg(F.sum("views").alias("views")).withColumns(flags)
    )


def line_outcomes(
    lines: DataFrame,
    period: Period = REPORT_PERIOD,
    rules: ArticleFilterRules = ENGLISH_ARTICLE_RULES,
) -> DataFrame:
    """Return ``file_name, line, outcome``, where outcome is the first failed check or ``kept``."""
    reject_conditions = {
        "field_count": ~has_all_fields(),
        "domain": ~rules.covers(F.col("domain")),
        **rules.objections(F.col("title")),
        "date": F.col("view_date").isNull() | ~period.contains(F.col("view_date")),
        "count": F.col("views").isNull(),
    }
    outcome = F.coalesce(
        *(F.when(reject_conditions[name], name) for name in OUTCOMES[:-1]),
        F.lit(OUTCOME_KEPT)
    )
    return computed_once(parse_lines(lines), outcome=outcome).select(
        "file_name", "line", "outcome"
    )


def outcome_counts() -> list[Column]:
    """Return one count aggregate per outcome of ``line_outcomes``, aliased to the outcome name."""
    return [F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES]


def funnel_steps(counts: DataFrame) -> DataFrame:
    """Unpivot the ``outcome_counts`` row into one row per step, with the remaining line count."""
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(name).alias("outcome"),
            F.col(name).alias("line_count"),
            sum(map(F.col, OUTCOMES[step:-1]), F.col(OUTCOME_KEPT)).alias("remaining"),
        )
        for step, name in enumerate(OUTCOMES, start=1)
    ]
    return counts.select(F.inline(F.array(*steps)))


def is_flooded(line_count: Column, factor: int = FLOOD_FACTOR) -> Column:
    """Return whether an hour's line count exceeds ``factor`` times the median of non-empty hours.

    Uses an unpartitioned window, so it is intended for small tables with one row per hour.
    """
    return line_count > factor * F.median(F.when(line_count > 0, line_count)).over(
        Window.partitionBy()
    )


def log_hour_audit(
    lines: DataFrame,
    period: Period = REPORT_PERIOD,
    rules: ArticleFilterRules = ENGLISH_ARTICLE_RULES,
) -> DataFrame:
    """Return one row per hour of the period, with status ``missing``, ``flooded`` or ``ok``."""
    parsed = with_day_index(parse_lines(lines), period)
    hourly_stats = (
        computed_once(parsed, is_clean=is_article_record(rules))
        .groupBy("view_date", "view_hour")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~is_record()).alias("malformed_lines"),
            sum_where(F.col("is_clean"), F.col("views")).alias("clean_views"),
        )
    )
    calendar = lines.sparkSession.range(
        0, period.days * HOURS_PER_DAY, numPartitions=1
    ).select(
        period.date_at(F.floor(F.col("id") / HOURS_PER_DAY)).alias("view_date"),
        (F.col("id") % HOURS_PER_DAY).cast("int").alias("view_hour"),
    )
    line_count = F.col("line_count")
    status = (
        F.when(line_count == 0, "missing")
        .when(is_flooded(line_count), "flooded")
        .otherwise("ok")
    )
    all_hours = calendar.join(hourly_stats, ["view_date", "view_hour"], "left").fillna(
        0
    )
    return all_hours.withColumn("status", status)


def encoding_audit(lines: DataFrame) -> DataFrame:
    """Count percent-encoded lines and lines with tolerated decoding errors, per date.

    A rise in invalid percent escapes, invalid UTF-8 or double-encoded titles indicates a faulty
    client, whose views are not attributed to the right article. Misnamed files have a null date.
    """
    line, decoded = F.col("line"), F.col("decoded")
    has_escapes = decoded != line
    replacement_char = F.lit("\N{REPLACEMENT CHARACTER}")
    has_invalid_utf8 = F.regexp_count(decoded, replacement_char) > F.regexp_count(
        line, replacement_char
    )
    return (
        computed_once(with_date_and_hour(lines), decoded=percent_decode(line))
        .groupBy("view_date")
        .agg(
            F.count(line).alias("line_count"),
            F.count_if(has_escapes).alias("escaped_lines"),
            F.count_if(has_invalid_percent_escape(line)).alias("stray_percent_lines"),
            F.count_if(has_escapes & has_invalid_utf8).alias("broken_utf8_lines"),
            F.count_if(percent_decode(decoded) != decoded).alias(
                "double_encoded_lines"
            ),
        )
    )
