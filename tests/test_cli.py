"""Tests that each CLI subcommand dispatches to its job with the correct arguments."""

from datetime import date, datetime

import pytest

from footfall.cli import build_parser
from footfall.jobs.graph_tables import FollowTable
from footfall.sources.stored import DatePartitionedTable, SnapshotTable, TextReport
from footfall.sources.tables import FILTER_RULES, LATE_PAGEVIEW_LINES
from footfall.streaming.followers import LiveFollowerCounts
from tests.support import (
    assert_rows,
    make_changes_df,
    make_df,
    sample_data_dir,
    read_text_lines,
)

LOG_FILE_NAME = "pageviews-20180309-050000"


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / LOG_FILE_NAME).write_text("en A 7 0\n")
    (tmp_path / "edges").write_text("a\tb\na\tb\nb\ta\n")

    def run_command(command_line):
        argv = [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
        args = build_parser().parse_args(argv)
        args.run(spark, args)

    return run_command


def test_pageview_reports(spark, run, tmp_path):
    run(
        "pageview-report @logs @report --start 2018-03-09 --days 2 --threshold 6 --strict"
    )
    assert read_text_lines(tmp_path / "report") == ["7\tA\t7\t0"]
    run("roll-report @logs @rolling 2018-03-09 --days 2 --threshold 6")
    assert_rows(
        TextReport(spark, f"{tmp_path}/rolling/report").read(), [(7, "A", [0, 7])]
    )


def test_site_reports_and_extracts(spark, run, tmp_path, capsys):
    rules_df = make_df(spark, FILTER_RULES.schema, [("english", "domain", "en")])
    rules_df.write.parquet(f"{tmp_path}/rules")
    run("site-reports @logs @rules @sites --days 2 --threshold 6")
    assert read_text_lines(tmp_path / "sites" / "rule_set=english") == ["7\tA\t0\t7"]
    run("audit-filters @logs @quarantine")
    assert "|9|kept|1|1|" in capsys.readouterr().out.replace(" ", "")
    run("sample-titles @logs @sample --fraction 1")
    assert_rows(spark.read.parquet(f"{tmp_path}/sample"), [(LOG_FILE_NAME, "en A 7 0")])


def test_pageview_loads(spark, run, tmp_path, capsys):
    run("load-hourly @logs @hourly @quarantine")
    hourly_df = DatePartitionedTable(spark, f"{tmp_path}/hourly").read()
    assert_rows(hourly_df, [(date(2018, 3, 9), 5, "en", "A", 1, 7)])
    run("load-daily @logs @daily --through 2018-03-09")
    assert capsys.readouterr().out == "2018-03-09\n"
    late_df = make_df(
        spark,
        LATE_PAGEVIEW_LINES.schema,
        [(LOG_FILE_NAME, "en B 100001 0", datetime(2018, 4, 1))],
    )
    late_df.write.parquet(f"{tmp_path}/late")
    run("backfill @logs @late @views @corrected")
    assert_rows(
        TextReport(spark, f"{tmp_path}/corrected").read().select("title"), ["B"]
    )


def test_graph_reports(spark, run, tmp_path, capsys):
    run("graph-summary @edges")
    assert capsys.readouterr().out == "num_vertices=2\nnum_edges=2\n"
    run("top-followed @edges @top --format parquet -k 1")
    assert_rows(spark.read.parquet(f"{tmp_path}/top"), [("b", 2)])
    run("pagerank @edges @ranks --iterations 1 --damping 0.5")
    run("resume-pagerank @edges @state @resumed --iterations 1")
    for output_dir in ("ranks", "resumed"):
        assert sorted(read_text_lines(tmp_path / output_dir)) == ["a\t0.5", "b\t0.5"]


def test_graph_loads(spark, run, tmp_path):
    run("load-edges @edges @table @quarantine")
    assert_rows(
        SnapshotTable(spark, f"{tmp_path}/table").read(), [("a", "b", 2), ("b", "a", 1)]
    )
    run("number-users @edges @numbered")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/numbered/edges"), [(0, 1), (0, 1), (1, 0)]
    )


def test_change_feed_jobs(spark, run, tmp_path):
    make_changes_df(spark, [(1, 0, 0, "unfollow", "ab")]).write.parquet(
        f"{tmp_path}/changes"
    )
    run("merge-changes @edges @changes @follows @rejected")
    assert_rows(FollowTable(spark, f"{tmp_path}/follows").read(), [("b", "a", None)])
    run("follow-history @edges @changes @history")
    history_df = SnapshotTable(spark, f"{tmp_path}/history").read()
    assert_rows(history_df.filter("valid_to IS NULL").select("follower"), ["b"])
    run("refresh-ranks @edges @changes @ranks")
    ranks_df = SnapshotTable(spark, f"{tmp_path}/ranks").read()
    assert_rows(ranks_df.filter("rank > old_rank").select("user_id"), ["a"])
    run("stream follower-counts @changes @live --edges @edges")
    assert_rows(
        LiveFollowerCounts(spark, f"{tmp_path}/live").read(), [("a", 1, 1), ("b", 1, 0)]
    )


def test_model_training(spark, run, tmp_path):
    run(f"train clusters {sample_data_dir('sf0.001')} @model")
    assert spark.read.parquet(f"{tmp_path}/model/centres").count() == 8


def test_predefined_query(spark, run, tmp_path):
    run(f"query top_followed {sample_data_dir('sf0.001')} @out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 100
