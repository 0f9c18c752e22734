"""Jobs that build popular-article reports and the title autocomplete table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import REPORT_PERIOD, Period
from footfall.functions.titles import ENGLISH_ARTICLE_RULES, ArticleFilterRules
from footfall.operators.pageviews.completions import title_completions
from footfall.operators.pageviews.records import (
    clean_pageviews,
    records,
    with_day_index,
)
from footfall.operators.pageviews.rule_sets import report_by_rule_set
from footfall.operators.pageviews.series import (
    POPULARITY_THRESHOLD,
    daily_series,
    filter_popular,
    popular_report,
    shift_series,
    total_views,
)
from footfall.sources.files import require_path_absent
from footfall.sources.stored import SnapshotTable, TextReport
from footfall.sources.tables import write_parquet
from footfall.sources.text import read_log_folder, read_tsv, write_tsv

REPORT_SCHEMA = "total_views bigint, title string, daily_views array<bigint>"


def write_pageview_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    period: Period = REPORT_PERIOD,
    rules: ArticleFilterRules = ENGLISH_ARTICLE_RULES,
    threshold: int = POPULARITY_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Write and return a TSV report of total views, title and daily views from hourly logs.

    With ``strict``, a non-integer view count in an otherwise valid line fails the job.
    """
    require_path_absent(spark, output_path)
    pageviews = clean_pageviews(
        read_log_folder(spark, input_path), period, rules, strict=strict
    )
    write_tsv(popular_report(daily_series(pageviews, period), threshold), output_path)
    return read_tsv(spark, output_path, REPORT_SCHEMA)


def write_title_completions(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    period: Period = REPORT_PERIOD,
    rules: ArticleFilterRules = ENGLISH_ARTICLE_RULES,
) -> DataFrame:
    """Write and return a Parquet table of ``title_completions`` built from hourly logs."""
    require_path_absent(spark, output_path)
    pageviews = clean_pageviews(read_log_folder(spark, input_path), period, rules)
    return write_parquet(title_completions(total_views(pageviews)), output_path)


def write_rule_set_reports(
    lines: DataFrame,
    rules: DataFrame,
    output_path: str,
    period: Period = REPORT_PERIOD,
    threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Write each rule set's report to a ``rule_set=<name>`` partition and return all reports."""
    spark = lines.sparkSession
    require_path_absent(spark, output_path)
    report = report_by_rule_set(
        with_day_index(records(lines), period), rules, period, threshold
    )
    output_df = report.select("rule_set", "total_views", "title", "daily_views")
    write_tsv(output_df, output_path, folder_per="rule_set")
    written_df = read_tsv(spark, output_path, REPORT_SCHEMA, folder_per="rule_set")
    return written_df.select(*report.columns)


class RollingReport:
    """A sliding-window report, updated incrementally each day without rereading old logs.

    Series are stored under ``<path>/series`` for all titles, since any of them may become
    popular. Published reports are stored under ``<path>/report``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: ArticleFilterRules = ENGLISH_ARTICLE_RULES,
        threshold: int = POPULARITY_THRESHOLD,
    ) -> None:
        self.series = SnapshotTable(spark, f"{path}/series")
        self.report = TextReport(spark, f"{path}/report")
        self._rules = rules
        self._threshold = threshold

    def window(self) -> Period:
        """Return the period covered by the stored series."""
        properties = self.series.properties()
        if not properties:
            raise FileNotFoundError(f"no series have been stored in {self.series.path}")
        return Period(date.fromisoformat(properties["start"]), properties["days"])

    def start(self, lines: DataFrame, period: Period = REPORT_PERIOD) -> None:
        """Compute and store the series for the initial window."""
        series = daily_series(clean_pageviews(lines, period, self._rules), period)
        self._store(series.withColumn("previous_total", F.lit(0).cast("long")), period)

    def add_day(self, lines: DataFrame, day: date) -> None:
        """Advance the window to end on ``day``. Already processed days leave it unchanged."""
        window = self.window()
        if day > window.shifted(1).end:
            raise ValueError(f"cannot add {day} to a window that ends on {window.end}")
        if day > window.end:
            new_views = clean_pageviews(lines, Period(day, 1), self._rules)
            self._store(
                shift_series(self.series.read(), new_views, window), window.shifted(1)
            )
        self.issue()

    def issue(self) -> None:
        """Publish the report for the stored window unless it is already up to date."""
        properties = self.series.properties()
        if self.report.properties() != properties:
            self.report.replace(
                popular_report(self.series.read(), self._threshold), **properties
            )

    def popular(self) -> DataFrame:
        """Return popular series, flagged ``newly_popular`` if not popular in the prior window."""
        is_newly_popular = (F.col("previous_total") <= self._threshold).alias(
            "newly_popular"
        )
        popular_df = filter_popular(self.series.read(), self._threshold)
        return popular_df.select(
            "title", "total_views", "daily_views", is_newly_popular
        )

    def _store(self, series: DataFrame, window: Period) -> None:
        self.series.replace(series, start=window.start.isoformat(), days=window.days)
