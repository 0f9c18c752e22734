"""Parse and clean raw log lines into typed pageviews.

Input rows are ``file_name, line``, where each line has the format ``domain title count size`` and
is still percent-encoded. Terms used throughout the package:

* a **record** is a line from a validly named file with four fields, the third being an integer;
* an **article record** is a record whose domain and title pass the ``ArticleFilterRules``;
* a **clean record** is an article record within the report period.

All steps are narrow transformations, so they run in the scan stage, in both batch and streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import REPORT_PERIOD, Period, log_date, log_hour
from footfall.functions.text import parse_integer, percent_decode, split_fields
from footfall.functions.titles import (
    ENGLISH_ARTICLE_RULES,
    ArticleFilterRules,
    starts_lower_case,
)
from footfall.plans.barriers import computed_once

FIELD_COUNT = 4


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``decoded``, the percent-decoded line."""
    return lines.withColumn("decoded", percent_decode(F.col("line")))


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Add ``decoded`` and its ``fields``. Decoding comes first, so ``%20`` separates fields."""
    return computed_once(decode_lines(lines), fields=split_fields(F.col("decoded")))


def with_date_and_hour(lines: DataFrame) -> DataFrame:
    """Add ``view_date`` and ``view_hour`` from the file name; both are null if it is invalid."""
    dated_lines = computed_once(lines, view_date=log_date(F.col("file_name")))
    hour = F.when(F.col("view_date").isNotNull(), log_hour(F.col("file_name")))
    return dated_lines.withColumn("view_hour", hour)


def project_pageviews(tokenized: DataFrame) -> DataFrame:
    """Add ``domain``, ``title`` and ``views``; missing fields and non-integer counts are null."""
    projected = tokenized.withColumns(
        {"domain": F.get("fields", 0), "title": F.get("fields", 1)}
    )
    return computed_once(projected, views=parse_integer(F.get("fields", 2)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the date, fields, domain, title and views of each line without dropping any rows."""
    return project_pageviews(tokenize_lines(with_date_and_hour(lines)))


def has_all_fields() -> Column:
    """Return whether a tokenized line has exactly four fields; false for a null line."""
    return F.size("fields").eqNullSafe(FIELD_COUNT)


def is_record() -> Column:
    """Return whether a parsed line is a valid record. Never null."""
    return (
        F.col("view_date").isNotNull() & has_all_fields() & F.col("views").isNotNull()
    )


def is_article_record(rules: ArticleFilterRules = ENGLISH_ARTICLE_RULES) -> Column:
    """Return whether a parsed line is an article record. Never null."""
    return is_record() & rules.admits(F.col("domain"), F.col("title"))


def filter_field_count(tokenized: DataFrame) -> DataFrame:
    """Keep the lines with exactly four fields."""
    return tokenized.filter(has_all_fields())


def filter_domain(
    pageviews: DataFrame, rules: ArticleFilterRules = ENGLISH_ARTICLE_RULES
) -> DataFrame:
    """Keep the rows whose domain is allowed by ``rules``."""
    return pageviews.filter(rules.covers(F.col("domain")))


def filter_namespace(
    pageviews: DataFrame, rules: ArticleFilterRules = ENGLISH_ARTICLE_RULES
) -> DataFrame:
    """Drop talk, user, template and other pages outside the article namespace."""
    return pageviews.filter(~rules.has_barred_prefix(F.col("title")))


def filter_suffix(
    pageviews: DataFrame, rules: ArticleFilterRules = ENGLISH_ARTICLE_RULES
) -> DataFrame:
    """Drop media files and disambiguation pages."""
    return pageviews.filter(~rules.has_barred_suffix(F.col("title")))


def filter_special_pages(
    pageviews: DataFrame, rules: ArticleFilterRules = ENGLISH_ARTICLE_RULES
) -> DataFrame:
    """Drop the main page, the error page and the placeholder for an unknown title."""
    return pageviews.filter(~rules.is_special_page(F.col("title")))


def filter_first_letter(pageviews: DataFrame) -> DataFrame:
    """Drop the titles that start with ASCII ``a`` to ``z``."""
    return pageviews.filter(~starts_lower_case(F.col("title")))


def with_day_index(dated_lines: DataFrame, period: Period = REPORT_PERIOD) -> DataFrame:
    """Filter to lines within ``period`` and add ``day_index``, the day offset from its start."""
    in_period = period.may_hold_file(F.col("file_name")) & period.contains(
        F.col("view_date")
    )
    return dated_lines.filter(in_period).withColumn(
        "day_index", period.index_of(F.col("view_date"))
    )


def records(lines: DataFrame) -> DataFrame:
    """Return all valid records, regardless of site, title or date."""
    return parse_lines(lines).filter(is_record())


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not valid records, as ``file_name, line, reason``."""
    reason = (
        F.when(F.col("view_date").isNull(), "file_name")
        .when(~has_all_fields(), "field_count")
        .otherwise("count")
    )
    rejected = parse_lines(lines).filter(~is_record())
    return rejected.select("file_name", "line", reason.alias("reason"))


def _extract_articles(
    dated_lines: DataFrame, rules: ArticleFilterRules, strict: bool
) -> DataFrame:
    articles = (
        dated_lines.filter(rules.may_cover(F.col("line")))
        .transform(tokenize_lines)
        .transform(filter_field_count)
        .transform(project_pageviews)
        .transform(filter_domain, rules)
        .transform(filter_special_pages, rules)
        .transform(filter_first_letter)
        .transform(filter_namespace, rules)
        .transform(filter_suffix, rules)
    )
    if not strict:
        return articles.filter(F.col("views").isNotNull())
    error_message = F.format_string(
        "view count is not an integer in %s: %s", "file_name", "line"
    )
    # The optimizer barrier keeps this check after the filters, so rejected lines cannot trigger it.
    return computed_once(
        articles, views=F.coalesce("views", F.raise_error(error_message))
    )


def article_records(
    lines: DataFrame,
    rules: ArticleFilterRules = ENGLISH_ARTICLE_RULES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return article records for all dates. See ``clean_pageviews`` for ``strict``."""
    return _extract_articles(
        with_date_and_hour(lines).filter(F.col("view_date").isNotNull()), rules, strict
    )


def clean_pageviews(
    lines: DataFrame,
    period: Period = REPORT_PERIOD,
    rules: ArticleFilterRules = ENGLISH_ARTICLE_RULES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return clean records with ``view_date, view_hour, day_index, domain, title, views`` added.

    An otherwise clean line with a non-integer count fails the job if ``strict`` is set, and is
    dropped if not.
    """
    return _extract_articles(
        with_day_index(with_date_and_hour(lines), period), rules, strict
    )
