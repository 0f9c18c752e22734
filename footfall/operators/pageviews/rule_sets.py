"""Build reports for multiple sites in one scan of the logs, using table-driven cleaning rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import REPORT_PERIOD, Period
from footfall.functions.titles import starts_lower_case
from footfall.operators.pageviews.series import (
    POPULARITY_THRESHOLD,
    daily_series,
    filter_popular,
)
from footfall.plans.joins import fits_broadcast, skew_join
from footfall.plans.scratch import Checkpoint


def _rule_excludes_title() -> Column:
    kind = F.col("rule_kind")
    text = F.col("rule_text")
    title = F.col("title")
    return (
        ((kind == "prefix") & F.lower(title).startswith(F.lower(text)))
        | ((kind == "suffix") & F.lower(title).endswith(F.lower(text)))
        | ((kind == "page") & (title == text))
    )


def report_by_rule_set(
    pageviews: DataFrame,
    rules: DataFrame,
    period: Period = REPORT_PERIOD,
    threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return the popular articles per rule set as ``rule_set, title, total_views, daily_views``.

    ``pageviews`` contains the period's records for all sites. ``rules`` has the columns
    ``rule_set, rule_kind, rule_text``. Supported kinds are domain, prefix, suffix and page; other
    rows are ignored. Title rules depend only on the title, so they are applied last, after
    filtering to popular titles.
    """
    domain_rules = rules.filter(F.col("rule_kind") == "domain")
    domains = Checkpoint(
        domain_rules.selectExpr("rule_set", "rule_text AS domain").distinct()
    )
    group_keys = ["domain", "title", "day_index"]
    candidates = pageviews.filter(~starts_lower_case(F.col("title"))).select(
        *group_keys, "views"
    )
    if not fits_broadcast(domains):
        candidates = candidates.groupBy(*group_keys).agg(F.sum("views").alias("views"))
    matched = skew_join(candidates, domains, "domain")
    popular = filter_popular(
        daily_series(matched, period, by=["rule_set", "title"]), threshold
    )
    title_rules = rules.withColumnRenamed("rule_set", "owner")
    is_excluded = (F.col("rule_set") == F.col("owner")) & _rule_excludes_title()
    return popular.join(title_rules, is_excluded, "left_anti")
