"""Tests for pageview log jobs: outputs and rerun behavior."""

import gzip
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from footfall.functions.dates import Period
from footfall.jobs import pageview_tables
from footfall.jobs.backfill import PerFileViewsTable, backfill
from footfall.jobs.pageview_reports import (
    RollingReport,
    write_pageview_report,
    write_rule_set_reports,
)
from footfall.sources.files import HadoopPath
from footfall.sources.stored import DatePartitionedTable, SnapshotTable, TextReport
from footfall.sources.tables import FILTER_RULES, LATE_PAGEVIEW_LINES
from tests.support import (
    assert_rows,
    make_df,
    make_logs_df,
    collect_rows,
    stop,
    read_text_lines,
)

DAY_1, DAY_2, DAY_3 = (date(2018, 3, day) for day in (8, 9, 10))
LOG_1, LOG_2, LOG_3 = (
    f"pageviews-{day:%Y%m%d}-000000" for day in (DAY_1, DAY_2, DAY_3)
)


def format_report_line(title, views_by_day):
    daily_views = [views_by_day.get(day, 0) for day in range(30)]
    return "\t".join(map(str, [sum(daily_views), title, *daily_views]))


@pytest.fixture
def logs(tmp_path):
    files = {
        "pageviews-20180308-000000": "en Alpha 60000 0\nen Edge 100000 0\nfr Alpha 999999 0\n",
        "pageviews-20180308-010000": "en.m %41lpha 40000 0\nen Alpha many 0\n",
        "pageviews-20180331-230000": "en C++ 70000 0",
        "pageviews-20180401-000000.gz": "en C%2B%2B 50000 0\n",
        "pageviews-20180406-230000": "en Alpha 1 0\r\n",
        "pageviews-20180407-000000": "en Edge 5 0\n",
        "upload.tmp": "en Edge 5 0\n",
    }
    log_dir = tmp_path / "hourly-logs"
    log_dir.mkdir()
    for name, content in files.items():
        data = content.encode()
        (log_dir / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return str(log_dir)


def test_report_reads_plain_and_compressed_files(spark, logs, tmp_path):
    write_pageview_report(spark, logs, str(tmp_path / "report"))
    assert sorted(read_text_lines(tmp_path / "report")) == [
        format_report_line("Alpha", {0: 100_000, 29: 1}),
        format_report_line("C++", {23: 70_000, 24: 50_000}),
    ]


def test_report_fails_if_output_exists(spark, logs, tmp_path):
    with pytest.raises(FileExistsError):
        write_pageview_report(spark, logs, str(tmp_path))


def test_strict_report_fails_on_invalid_count(spark, logs, tmp_path):
    with pytest.raises(PySparkException, match="en Alpha many 0"):
        write_pageview_report(spark, logs, str(tmp_path / "report"), strict=True)


def test_writes_one_report_per_rule_set(spark, tmp_path):
    logs_df = make_logs_df(spark, {LOG_2: ["de A 3 0", "fr A 4 0", "fr B 5 0"]})
    domain_rules = [("x", "domain", "de"), ("y", "domain", "de"), ("y", "domain", "fr")]
    rules = [*domain_rules, ("y", "page", "B")]
    output_dir = tmp_path / "reports"
    write_rule_set_reports(
        logs_df,
        make_df(spark, FILTER_RULES.schema, rules),
        str(output_dir),
        threshold=0,
    )
    assert read_text_lines(output_dir / "rule_set=x") == [
        format_report_line("A", {1: 3})
    ]
    assert read_text_lines(output_dir / "rule_set=y") == [
        format_report_line("A", {1: 7})
    ]


def test_hourly_load_quarantines_with_reasons_and_is_idempotent(spark, tmp_path):
    logs_df = make_logs_df(
        spark, {LOG_1: ["fr a 1 0", "fr a 2 0", "fr a x 0", None], "x": ["en A 1 0"]}
    )
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        hourly_df = pageview_tables.load_hourly_table(
            logs_df, str(tmp_path / "table"), quarantine_path
        )
        assert_rows(hourly_df, [(DAY_1, 0, "fr", "a", 2, 3)])
    assert_rows(
        SnapshotTable(spark, quarantine_path).read(),
        [
            (LOG_1, "fr a x 0", "count"),
            (LOG_1, None, "field_count"),
            ("x", "en A 1 0", "file_name"),
        ],
    )


def test_funnel_quarantines_each_line_by_first_failed_filter(spark, tmp_path):
    logs_df = make_logs_df(
        spark, {LOG_1: ["en A 1 0", "en file:a.png x 0"], "x": ["en A x 0"]}
    )
    pageview_tables.audit_filters(logs_df, str(tmp_path))
    assert_rows(
        SnapshotTable(spark, str(tmp_path)).read(),
        [(LOG_1, "en file:a.png x 0", "namespace"), ("x", "en A x 0", "date")],
    )


def test_daily_load_resumes_after_interruption(spark, tmp_path, monkeypatch):
    logs_df = make_logs_df(
        spark, {LOG_1: ["en A 1 0"], LOG_2: ["en A 2 0"] * 2, LOG_3: ["fr A 1 0"]}
    )
    path = str(tmp_path)
    assert pageview_tables.load_daily_views(logs_df, path, through=DAY_1) == [DAY_1]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "publish_text", stop)
        pageview_tables.load_daily_views(logs_df, path)
    assert list(tmp_path.glob(f"*/view_date={DAY_2}/part-*"))
    assert pageview_tables.load_daily_views(logs_df, path) == [DAY_2, DAY_3]
    assert pageview_tables.load_daily_views(logs_df, path) == []
    assert_rows(
        DatePartitionedTable(spark, path).read(),
        [(DAY_1, "A", 1, 1), (DAY_2, "A", 4, 2)],
    )


def test_backfill_uses_latest_delivery_regardless_of_merge_order(spark, tmp_path):
    def make_delivery_df(hour, *lines):
        rows = [(LOG_2, line, datetime(2018, 4, 1, hour)) for line in lines]
        return make_df(spark, LATE_PAGEVIEW_LINES.schema, rows)

    views_table = PerFileViewsTable(spark, str(tmp_path / "views"))
    views_table.load(
        make_logs_df(spark, {LOG_1: ["en A 10 0"], LOG_2: ["en A 5 0", "en B 20 0"]})
    )
    period = Period(DAY_1, 2)
    report_path = str(tmp_path / "report")
    changes_df = backfill(
        views_table,
        make_delivery_df(2, "en A 6 0", "en C 30 0"),
        report_path,
        period,
        threshold=9,
    )
    assert_rows(
        changes_df,
        [
            ("A", 15, 16, [10, 6], "changed"),
            ("B", 20, 0, [0, 0], "left"),
            ("C", 0, 30, [0, 30], "entered"),
        ],
    )
    assert_rows(
        TextReport(spark, report_path).read(), [(16, "A", [10, 6]), (30, "C", [0, 30])]
    )
    assert views_table.merge(make_delivery_df(3, None)) == [DAY_2]
    assert views_table.merge(make_delivery_df(1, "en A 999 0")) == []
    assert_rows(views_table.series(period), [("A", 10, [10, 0])])
    assert len(list(tmp_path.glob(f"views/*/view_date={DAY_1}"))) == 1


def test_rolling_report_is_incremental_and_idempotent(spark, tmp_path):
    report = RollingReport(spark, str(tmp_path), threshold=9)
    initial_logs_df = make_logs_df(
        spark, {LOG_1: ["en Gone 50 0"], LOG_2: ["en Slow 6 0", "en Big 20 0"]}
    )
    report.start(initial_logs_df, Period(DAY_1, 2))
    new_logs_df = make_logs_df(spark, {LOG_3: ["en Slow 6 0", "en New 10 0"]})
    with pytest.raises(ValueError, match="cannot add"):
        report.add_day(new_logs_df, date(2018, 3, 11))
    report.add_day(new_logs_df, DAY_3)
    files_before = set(tmp_path.rglob("*"))
    report.add_day(new_logs_df, DAY_3)
    assert set(tmp_path.rglob("*")) == files_before and report.window() == Period(
        DAY_2, 2
    )
    expected = [
        ("Slow", 12, [6, 6], True),
        ("New", 10, [0, 10], True),
        ("Big", 20, [20, 0], False),
    ]
    assert_rows(report.popular(), expected)
    assert_rows(
        report.report.read(),
        [(total, title, daily_views) for title, total, daily_views, _ in expected],
    )


def test_title_sample_keeps_all_encodings_and_is_stable_across_inputs(spark, tmp_path):
    def sample_titles(num_titles, output_name):
        lines = [
            f"en {prefix}{n} {n} 0"
            for n in range(num_titles)
            for prefix in ("T", "%54")
        ]
        path = str(tmp_path / output_name)
        return collect_rows(
            pageview_tables.write_title_sample(
                make_logs_df(spark, {LOG_1: lines}), path
            )
        )

    sampled_rows = sample_titles(2000, "all")
    assert 160 <= len(sampled_rows) <= 240
    assert all(
        (line_count, views) == (2, 2 * int(title[1:]))
        for title, line_count, views in sampled_rows
    )
    assert set(sample_titles(500, "some")) == {
        row for row in sampled_rows if int(row[0][1:]) < 500
    }
    written_df = spark.read.parquet(str(tmp_path / "all"))
    assert written_df.filter("contains(line, '%54')").count() == len(sampled_rows)
