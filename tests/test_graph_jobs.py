"""Tests for the output, idempotency and failure recovery of the follower graph jobs."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from footfall.jobs import graph_reports, graph_tables
from footfall.jobs.ranks import RankTable, ResumablePageRank
from footfall.jobs.spam_purge import purge_spam
from footfall.operators.graph.changes import last_changes, pairs_as_of, valid_changes
from footfall.plans.scratch import Checkpoint
from footfall.sources.files import HadoopPath
from footfall.sources.stored import SnapshotTable
from tests import brute_force
from tests.support import (
    assert_rows,
    make_changes_df,
    make_edges_df,
    make_df,
    timestamp_at_minute,
    collect_rows,
    stop,
    read_text_lines,
)

WRITING_JOBS = [
    graph_reports.write_top_followed_text,
    graph_reports.write_top_followed_parquet,
    graph_reports.write_pagerank,
]


@pytest.fixture
def edge_list(tmp_path):
    path = tmp_path / "edges.txt"
    path.write_text(
        'a\t9\nb\t10\na\t"q\na\t"q\nb\t"q\tnote\nc\t007\nc\t007\nbroken\t\n'
    )
    return str(path)


def test_top_followed_text_is_ordered_and_unquoted(spark, edge_list, tmp_path):
    graph_reports.write_top_followed_text(spark, edge_list, str(tmp_path / "top"), k=3)
    assert read_text_lines(tmp_path / "top") == ['"q\t3', "007\t2", "10\t1"]


@pytest.mark.parametrize("job", WRITING_JOBS)
def test_jobs_fail_if_output_path_exists(spark, edge_list, tmp_path, job):
    with pytest.raises(FileExistsError):
        job(spark, edge_list, str(tmp_path))


@pytest.mark.parametrize("job", WRITING_JOBS)
def test_strict_jobs_fail_on_missing_followee(spark, edge_list, tmp_path, job):
    with pytest.raises(PySparkException, match="without a followee: 'broken"):
        job(spark, edge_list, str(tmp_path / "out"), strict=True)


def test_edge_load_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    lines_df = make_df(
        spark, "line string", [["a\tb"], ["a\tb\tc"], ["\tb"], ["a\t"], [""], [None]]
    )
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        edges_df = graph_tables.load_edge_table(
            lines_df, str(tmp_path / "table"), quarantine_path
        )
        assert_rows(edges_df, [("a", "b", 2), ("", "b", 1)])
    expected_rejected = [("a\t", "no_followee"), ("", "empty"), (None, "null")]
    assert_rows(SnapshotTable(spark, quarantine_path).read(), expected_rejected)


def test_indexed_edges_round_trip_to_original_ids(spark, tmp_path):
    edges = [("7", "007"), ("7", "007"), ("", "7"), ("é", "é")]
    index_df = graph_tables.write_indexed_graph(
        make_edges_df(spark, edges), str(tmp_path / "out")
    )
    id_by_index = {index: user_id for user_id, index in collect_rows(index_df)}
    assert sorted(id_by_index) == [0, 1, 2, 3]
    indexed_edges = collect_rows(spark.read.parquet(str(tmp_path / "out" / "edges")))
    assert Counter(
        (id_by_index[a], id_by_index[b]) for a, b in indexed_edges
    ) == Counter(edges)


def test_follow_table_ignores_stale_changes_and_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch
):
    table = graph_tables.FollowTable(spark, str(tmp_path / "follows"))
    quarantine_path = str(tmp_path / "quarantine")
    table.create(make_edges_df(spark, ["ab", "ab", "bc"]))
    changes_df = make_changes_df(
        spark,
        [
            (1, 5, 5, "unfollow", "ab"),
            (2, 5, 5, "follow", "cd"),
            (3, 5, 5, "mute", "bc"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table.table, "_commit", stop)
        table.merge(changes_df, quarantine_path)
    assert_rows(table.read(), [("a", "b", None), ("b", "c", None)])
    table.merge(changes_df, quarantine_path)
    table.merge(
        changes_df.union(make_changes_df(spark, [(9, 4, 99, "follow", "ab")])),
        quarantine_path,
    )
    assert_rows(table.read(), [("b", "c", None), ("c", "d", timestamp_at_minute(5))])
    rejected_df = SnapshotTable(spark, quarantine_path).read()
    assert_rows(rejected_df.select("change_id", "reason"), [(3, "unknown_kind")])


def test_follow_history_supports_point_in_time_queries(spark, tmp_path):
    changes = [
        (1, 10, 10, "unfollow", "ab"),
        (2, 20, 20, "follow", "ab"),
        (3, 10, 10, "follow", "cd"),
    ]
    history_df = graph_tables.write_follow_history(
        make_edges_df(spark, ["ab"]), make_changes_df(spark, changes), str(tmp_path)
    )
    for minute, expected in {9: ["ab"], 10: ["cd"], 20: ["ab", "cd"]}.items():
        as_of = F.lit(timestamp_at_minute(minute).isoformat()).cast("timestamp_ntz")
        assert_rows(pairs_as_of(history_df, as_of), expected)


def test_pagerank_resumes_from_last_completed_iteration(spark, tmp_path, monkeypatch):
    edges = ["ab", "bc", "cb", "cd"]
    edges_df = make_edges_df(spark, edges)
    state_path = str(tmp_path / "state")
    ResumablePageRank(spark, state_path).advance(edges_df, through=2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "publish_text", stop)
        ResumablePageRank(spark, state_path).advance(edges_df)
    resumed_run = ResumablePageRank(spark, state_path)
    assert resumed_run.completed() == 2
    with pytest.raises(ValueError, match="another graph"):
        resumed_run.advance(make_edges_df(spark, ["ab", "bc", "cd", "da"]))
    ranks_df = resumed_run.finish(edges_df, str(tmp_path / "ranks"), iterations=4)
    assert_rows(ranks_df, brute_force.pagerank(edges, 4).items())
    # Four completed iterations plus the uncommitted version from the interrupted run.
    assert len(list(tmp_path.glob("state/version=*"))) == 5


def test_refresh_warm_starts_from_stored_ranks_and_overwrites_them(spark, tmp_path):
    rank_table = RankTable(spark, str(tmp_path))
    rank_table.table.replace(
        make_df(spark, "user_id string, rank double", [("a", 0.25), ("b", 0.75)])
    )
    changes_df = make_changes_df(
        spark, [(1, 0, 0, "unfollow", "ab"), (2, 0, 0, "follow", "ac")]
    )
    rank_table.refresh(make_edges_df(spark, ["ab"]), changes_df, iterations=0)
    assert_rows(rank_table.table.read(), [("a", 0.25, 1 / 3), ("c", None, 2 / 3)])


def test_single_pair_batch_reads_only_one_bucket(spark, tmp_path):
    table = graph_tables.FollowTable(spark, str(tmp_path))
    table.create(make_edges_df(spark, [(str(n), "x") for n in range(100)]))
    changes_df = valid_changes(make_changes_df(spark, [(1, 0, 0, "unfollow", "7x")]))
    updates_df = table.news(Checkpoint(last_changes(changes_df)))
    assert_rows(updates_df.select("follower", "held"), [("7", True)])
    assert len(list(tmp_path.glob("version=*/bucket=*"))) == 4
    assert (
        len(
            {
                path.split("/")[-2]
                for path in updates_df.inputFiles()
                if "bucket=" in path
            }
        )
        == 1
    )


def test_spam_purge_preserves_raw_lines_and_removes_nothing_on_second_pass(
    spark, edge_list, tmp_path
):
    label_rows = [
        ("a", True),
        ("10", True),
        ("b", False),
        ("c", None),
        ("stranger", True),
    ]
    labels_df = make_df(spark, "user_id string, is_spam boolean", label_rows)
    rankings_df = purge_spam(spark, edge_list, labels_df, f"{tmp_path}/once")
    assert_rows(
        rankings_df, [('"q', 3, 1, 1, 2), ("007", 2, 2, 2, 1), ("9", 1, 0, 3, 3)]
    )
    assert sorted(read_text_lines(tmp_path / "once/kept")) == [
        'b\t"q\tnote',
        "c\t007",
        "c\t007",
    ]
    assert len(read_text_lines(tmp_path / "once/removed")) == 4
    purge_spam(spark, f"{tmp_path}/once/kept", labels_df, f"{tmp_path}/twice")
    assert read_text_lines(tmp_path / "twice/removed") == []
    with pytest.raises(FileExistsError):
        purge_spam(spark, edge_list, labels_df, f"{tmp_path}/once")
