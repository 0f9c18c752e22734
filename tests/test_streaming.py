"""Tests for streaming jobs across micro-batch boundaries, restarts and batch replays."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from footfall.sources.tables import FOLLOW_CHANGES
from footfall.sources.text import stream_edge_lines, stream_log_folder
from footfall.streaming.activity import (
    LiveFollowBacks,
    LiveFollowBursts,
    LiveFollowSessions,
)
from footfall.streaming.followers import LiveFollowerCounts, LiveTopFollowed
from footfall.streaming.pageviews import LivePageviewReport
from tests.support import (
    assert_rows,
    make_changes_df,
    make_edges_df,
    timestamp_at_minute,
    stop,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, inbox):
    """Return a helper that appends changes to the source and runs the job on all available data."""

    def run(job, *changes):
        if changes:
            make_changes_df(spark, changes).write.mode("append").parquet(str(inbox))
        job.catch_up(FOLLOW_CHANGES.read_stream(spark, str(inbox)))

    return run


@pytest.fixture
def deliver_twice(deliver, monkeypatch):
    """Like ``deliver``, but fail the job after its upsert, then restart it to replay the batch."""

    def run(job, *changes):
        original_upsert = job.table.upsert
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                job.table,
                "upsert",
                lambda *args, **kwargs: stop(original_upsert(*args, **kwargs)),
            )
            deliver(job, *changes)
        deliver(job)

    return run


def rejected(spark, job_dir):
    return spark.read.parquet(f"{job_dir}/rejected").select("change_id", "reason")


def test_live_report_adds_and_removes_title_crossing_threshold(spark, inbox, home):
    job = LivePageviewReport(spark, home, threshold=10)
    for hour, (views, expected) in enumerate([(6, []), (5, [(11, "A")]), (-1, [])]):
        (inbox / f"pageviews-20180308-0{hour}0000").write_text(
            f"en A {views} 0\nbroken\n"
        )
        job.catch_up(stream_log_folder(spark, str(inbox)))
        assert_rows(job.read().drop("daily_views"), expected)


def test_top_followed_is_published_after_each_batch(spark, inbox, home):
    job = LiveTopFollowed(spark, home, k=1)
    [query] = job.start(stream_edge_lines(spark, str(inbox)), interval="0 seconds")
    try:
        for file_name, followees, expected_row in [
            ("1", "aab", (1, "a", 2)),
            ("2", "bb", (1, "b", 3)),
        ]:
            staging_file = inbox.parent / file_name
            staging_file.write_text(
                "".join(f"x\t{followee}\n" for followee in followees)
            )
            staging_file.rename(inbox / file_name)
            query.processAllAvailable()
            assert_rows(job.read(), [expected_row])
    finally:
        query.stop()


def test_follower_counts_are_idempotent_on_batch_replay(
    spark, home, deliver, deliver_twice
):
    job = LiveFollowerCounts(spark, home)
    job.create(make_edges_df(spark, ["ax", "ax", "bx"]))
    deliver_twice(
        job,
        (1, 9, 9, "unfollow", "ax"),
        (2, 9, 9, "follow", "ay"),
        (3, 9, 9, "?", "bx"),
    )
    assert_rows(job.read(), [("x", 2, 1), ("y", 0, 1)])
    stale = (4, 1, 9 * MINUTES_PER_DAY, "follow", "ax")
    duplicate = (2, 9, 9, "follow", "ay")
    deliver(job, stale, duplicate, (5, 9, 9, "unfollow", "az"))
    assert_rows(job.read(), [("x", 2, 1), ("y", 0, 1), ("z", 0, 0)])
    assert_rows(rejected(spark, home), [(3, "unknown_kind")])


def test_late_change_merges_two_sessions(spark, home, deliver, deliver_twice):
    job = LiveFollowSessions(spark, home)
    duplicate = (2, 60, 60, "follow", "ac")
    deliver(job, (1, 0, 0, "follow", "ab"), duplicate, (3, 90.5, 91, "follow", "ad"))
    assert job.read().count() == 3
    deliver_twice(
        job,
        (4, 30, 30 + MINUTES_PER_DAY, "unfollow", "ab"),
        (5, 75, 76 + MINUTES_PER_DAY, "follow", "ae"),
        duplicate,
    )
    expected = [
        ("a", timestamp_at_minute(0), timestamp_at_minute(60), 2, 1),
        ("a", timestamp_at_minute(90.5), timestamp_at_minute(90.5), 1, 0),
    ]
    assert_rows(job.read(), expected)
    assert_rows(rejected(spark, home), [(5, "too_late")])


def test_bursts_handle_clock_skew_and_backlog(spark, home, deliver, deliver_twice):
    job = LiveFollowBursts(spark, home, min_followers=2)
    first_change = (1, 0, 0, "follow", "ax")
    deliver(job, first_change, (2, 900 * MINUTES_PER_DAY, 1, "follow", "zy"))
    deliver(
        job,
        first_change,
        (3, 50, MINUTES_PER_DAY, "follow", "bx"),
        (4, 59, MINUTES_PER_DAY, "follow", "bx"),
    )
    assert_rows(job.read(), [("x", timestamp_at_minute(0), 2, 3)])
    deliver(job, (5, 5 * MINUTES_PER_DAY, 5 * MINUTES_PER_DAY, "follow", "aw"))
    assert_rows(job.read(), [("x", timestamp_at_minute(0), 2, 3)])
    deliver_twice(job, (6, -1, 0, "follow", "cx"))
    earlier_windows = [
        ("x", timestamp_at_minute(start), 2, 2) for start in (-45, -30, -15)
    ]
    assert_rows(job.read(), [*earlier_windows, ("x", timestamp_at_minute(0), 2, 3)])


def test_follow_backs_match_regardless_of_arrival_order(spark, home, deliver):
    job = LiveFollowBacks(spark, home)
    follow_back = (2, 30, 30, "follow", "ba")
    deliver(job, follow_back, (3, 0, 0, "follow", "ba"), (6, 0, 0, "follow", "cc"))
    deliver(
        job,
        follow_back,
        (1, 0, MINUTES_PER_DAY, "follow", "ab"),
        (4, MINUTES_PER_DAY, MINUTES_PER_DAY, "follow", "ba"),
        (5, MINUTES_PER_DAY + 1, MINUTES_PER_DAY + 1, "follow", "ba"),
        (7, 1, MINUTES_PER_DAY, "follow", "cc"),
    )
    assert_rows(job.read().select("change_id", "back_change_id"), [(1, 2), (1, 4)])


def _expected_bursts(changes):
    followers_by_window = defaultdict(list)
    for _, event_minute, _, kind, (follower, followee) in changes:
        for start in (
            range(event_minute // 15 * 15, event_minute - 60, -15)
            if kind == "follow"
            else []
        ):
            followers_by_window[followee, timestamp_at_minute(start)].append(follower)
    counts = [
        (*window, len(set(followers)), len(followers))
        for window, followers in followers_by_window.items()
    ]
    return [row for row in counts if row[2] >= 10]


def _expected_sessions(changes):
    sessions = []
    for follower, event_minute, kind in sorted(
        (row[4][0], row[1], row[3]) for row in changes
    ):
        if (
            not sessions
            or sessions[-1][0] != follower
            or sessions[-1][2] < timestamp_at_minute(event_minute - 30)
        ):
            sessions.append([follower, timestamp_at_minute(event_minute), None, 0, 0])
        sessions[-1][2] = timestamp_at_minute(event_minute)
        sessions[-1][3 if kind == "follow" else 4] += 1
    return sessions


def _expected_follow_backs(changes):
    follows = [row for row in changes if row[3] == "follow" and len(set(row[4])) == 2]
    return [
        (
            follow[0],
            follow_back[0],
            *follow[4],
            timestamp_at_minute(follow[1]),
            timestamp_at_minute(follow_back[1]),
        )
        for follow, follow_back in product(follows, follows)
        if follow[4] == follow_back[4][::-1]
        and 0 < follow_back[1] - follow[1] <= MINUTES_PER_DAY
    ]


@pytest.mark.parametrize("arrival", ["at once", "mixed", "newest first"])
@pytest.mark.parametrize(
    ("job_type", "brute_force"),
    [
        (LiveFollowBursts, _expected_bursts),
        (LiveFollowSessions, _expected_sessions),
        (LiveFollowBacks, _expected_follow_backs),
    ],
)
def test_on_time_changes_are_not_dropped_in_any_arrival_order(
    spark, home, inbox, job_type, brute_force, arrival
):
    rng, on_time_changes = random.Random(0), []
    for change_id in range(500):
        event_minute = rng.choice([1, 2, 9, 20]) * MINUTES_PER_DAY + rng.randrange(
            -70, 70
        )
        kind = rng.choice(["follow"] * 4 + ["unfollow"])
        edge = rng.choice("abcdefghijklmnop") + rng.choice("aab")
        on_time_changes.append(
            (
                change_id,
                event_minute,
                event_minute + rng.choice([0, 5, MINUTES_PER_DAY]),
                kind,
                edge,
            )
        )
    invalid_changes = [
        (-1, MINUTES_PER_DAY, 2 * MINUTES_PER_DAY + 1, "follow", "ab"),
        (-2, MINUTES_PER_DAY, MINUTES_PER_DAY, "mute", "ab"),
    ]
    feed = rng.sample(on_time_changes + on_time_changes[:100] + invalid_changes, 602)
    if arrival == "newest first":
        feed.sort(key=lambda change: -change[2])
    batch_size = len(feed) if arrival == "at once" else 160
    for start in range(0, len(feed), batch_size):
        batch_df = make_changes_df(spark, feed[start : start + batch_size]).coalesce(1)
        batch_df.write.mode("append").parquet(str(inbox))
    job = job_type(spark, home)
    job.catch_up(FOLLOW_CHANGES.read_stream(spark, str(inbox), files_per_batch=1))
    assert brute_force(on_time_changes)
    assert_rows(job.read(), brute_force(on_time_changes))
    assert_rows(rejected(spark, home), [(-1, "too_late"), (-2, "unknown_kind")])
