"""Tests for query boundary conditions, using small inputs with hand-computed results."""

from datetime import date, timedelta

import numpy as np
import pytest

from footfall.queries import (
    articles,
    cleaning,
    followers,
    influence,
    log_jobs,
    streams,
    structure,
)
from footfall.sources import tables
from tests import brute_force
from tests.support import (
    assert_rows,
    make_changes_df,
    make_df,
    timestamp_at_minute,
    collect_rows,
)


def day(offset):
    return date(2018, 3, 8) + timedelta(days=offset)


def log_name(day_offset, hour=0):
    return f"pageviews-{day(day_offset):%Y%m%d}-{hour:02d}0000"


class DataFolder:
    """Builder that writes input tables to a directory and runs queries against it."""

    def __init__(self, spark, path):
        self._spark, self._path = spark, path

    def table(self, table, rows):
        return self._write(table, make_df(self._spark, table.schema, rows))

    def logs(self, lines):
        return self.table(tables.PAGEVIEW_LINES, lines)

    def series(self, views_by_title):
        """Write pageview logs from each title's view counts by day offset."""
        records = (
            (title, *entry)
            for title, daily_views in views_by_title.items()
            for entry in dict(daily_views).items()
        )
        return self.logs(
            (log_name(day_offset), f"en {title} {count} 0")
            for title, day_offset, count in records
        )

    def totals(self, views_by_title):
        return self.series(
            {title: {0: total} for title, total in views_by_title.items()}
        )

    def edges(self, edges):
        return self.table(tables.FOLLOW_LINES, [["\t".join(edge)] for edge in edges])

    def changes(self, changes):
        return self._write(tables.FOLLOW_CHANGES, make_changes_df(self._spark, changes))

    def run(self, query):
        return query(self._spark, self._path)

    def _write(self, table, df):
        df.coalesce(1).write.parquet(f"{self._path}/{table.name}.parquet")
        return self


@pytest.fixture
def data(spark, tmp_path):
    return DataFolder(spark, str(tmp_path))


def test_rolling_mean_starts_on_seventh_day(data):
    data.series({"A": {0: 70_000, 6: 35_000}, "Not_quite": {0: 100_000}})
    rows = sorted(collect_rows(data.run(articles.rolling_views)))
    assert len(rows) == 30
    assert rows[0] == ("A", day(0), 70_000, None, None, 70_000)
    assert rows[5] == ("A", day(5), 0, 0, None, 70_000)
    assert rows[6] == ("A", day(6), 35_000, 35_000, 15_000, 105_000)
    assert rows[7] == ("A", day(7), 0, -35_000, 5_000, 105_000)


def test_spike_must_exceed_five_times_median(data):
    baseline_week = [0, 0, 0, 300, 300, 300, 9000]
    views = {
        "Five_times": enumerate([*baseline_week, 1500]),
        "Above": enumerate([*baseline_week, 1501]),
    }
    data.series(views | {"Small": {9: 999}, "From_nothing": {29: 1000}})
    expected = [("Above", day(7), 1501, 300), ("From_nothing", day(29), 1000, 0)]
    assert_rows(data.run(articles.pageview_spikes), expected)


def test_series_stats_with_even_length_median_tied_peak_and_plateau(data):
    data.series({"A": enumerate([1, 2, 3, 3, 4, 9, 9, 8, 7, 6, 5, 5, 5, 5, 5])})
    assert_rows(
        data.run(articles.article_series_stats), [("A", 77, 15, day(5), 9, 0.5, 2, 4)]
    )


def test_daily_top_articles_breaks_tie_at_rank_100(data):
    views = {f"T{n:03d}": {0: 5} for n in range(99)}
    data.series(views | {"Z": {0: 5, 1: 1, 3: 1}, "É": {0: 5, 1: 2}})
    result_df = data.run(articles.daily_top_articles).filter("title NOT LIKE 'T%'")
    expected = [(0, 100, "Z", 5, None), (1, 1, "É", 2, None)]
    expected += [(1, 2, "Z", 1, 100), (3, 1, "Z", 1, None)]
    assert_rows(result_df, [(day(day_offset), *rest) for day_offset, *rest in expected])


def test_trending_articles_compares_only_last_two_weeks(data):
    rising_views = {15: 99, 16: 1, 22: 3, 23: 4, 29: 6}
    data.series({"Up": rising_views, "New": {23: 6}, "Flat": {22: 5, 23: 5}})
    expected = [(1, "New", 0, 6, 6, None), (2, "Up", 4, 10, 6, 1.5)]
    assert_rows(data.run(articles.trending_articles), expected)


def test_traffic_concentration_rounds_title_count_up(data):
    data.totals({"A": 9, "B": 3, "C": -2})
    tiers = [(1, 9, 9, 0.9)] * 33 + [(2, 12, 3, 1.2)] * 33 + [(3, 10, -2, 1.0)] * 34
    expected = [(percent, *tier) for percent, tier in enumerate(tiers, 1)]
    assert_rows(data.run(articles.traffic_concentration), expected)


def test_case_variants_break_ties_by_byte_order_and_are_accent_sensitive(data):
    variants = {"Été": 4, "ÉTÉ": 4, "été": 1}
    data.totals(variants | {"Ete": 9})
    expected = [(title, views, "ÉTÉ", 3, 9) for title, views in variants.items()]
    assert_rows(data.run(articles.title_case_variants), expected)


def test_rollup_counts_distinct_titles_per_level(data):
    lines = [(0, "en A 1 0"), (0, "en.m.d A 2 0"), (1, "en.mw B 4 0"), (30, "en A 8 0")]
    data.logs((log_name(day_offset), line) for day_offset, line in lines)
    expected = [
        (3, "en", "desktop", day(0), 1, 1, 1),
        (3, "en", "desktop", day(1), 1, 4, 1),
        (3, "en", "mobile", day(0), 1, 2, 1),
        (2, "en", "desktop", None, 2, 5, 2),
        (2, "en", "mobile", None, 1, 2, 1),
        (1, "en", None, None, 3, 7, 2),
        (0, None, None, None, 3, 7, 2),
    ]
    assert_rows(data.run(articles.domain_traffic_rollup), expected)


def test_hourly_profile_averages_over_hours_logged_by_either_domain(data):
    lines = {0: "en A 6 0", 7: "en.m A 3 0", 14: ""}
    data.logs((log_name(day_offset, 23), line) for day_offset, line in lines.items())
    expected = [("en", 4, 23, 6, 2, 3.0), ("en.m", 4, 23, 3, 2, 1.5)]
    assert_rows(data.run(articles.hourly_traffic_profile), expected)


def test_flooded_hour_must_exceed_ten_times_even_length_median(data):
    counts = [1, 1, 1, 2, 15, 16]
    lines = [
        (log_name(0, hour), "en A 1 0")
        for hour, n in enumerate(counts)
        for _ in range(n - 1)
    ]
    data.logs(lines + [(log_name(0, hour), None) for hour in range(6)])
    rows = sorted(collect_rows(data.run(cleaning.log_hour_audit)))
    assert len(rows) == 720
    expected = [
        (4, 15, 1, 14, "ok"),
        (5, 16, 1, 15, "flooded"),
        (6, 0, 0, 0, "missing"),
    ]
    assert [row[1:] for row in rows[4:7]] == expected


def test_co_trending_articles_applies_correlation_threshold(data):
    # Two series that are constant for their first 15 and k days (k <= 15), then zero,
    # have correlation sqrt(k / (30 - k)).
    lengths = {"Long": 15, "Near": 12, "Short": 11, "Constant": 30}
    data.series({title: dict.fromkeys(range(n), 10**5) for title, n in lengths.items()})
    result_df = data.run(articles.co_trending_articles).filter(
        "title IN ('Long', 'Constant')"
    )
    assert_rows(result_df, [("Long", "Near", (12 / 18) ** 0.5)])


def test_completions_extend_only_prefixes_with_more_than_ten_matches(data):
    prefix = "A" + "é" * 19
    data.totals(
        {f"{prefix}{n:x}": n for n in range(11)} | {f"B{n}": 1 for n in range(10)}
    )
    completions_df = data.run(log_jobs.title_completion_job)
    shared_prefix_rows = [(prefix.lower()[:length], 11, 10) for length in range(1, 21)]
    full_title_rows = [(f"{prefix.lower()}{n:x}", 1, 1) for n in range(11)]
    assert_rows(
        completions_df.groupBy("typed", "matches").count(),
        [*shared_prefix_rows, *full_title_rows, ("b", 10, 10)],
    )
    last_position_df = completions_df.filter("length(typed) = 1 AND position = 10")
    assert_rows(
        last_position_df, [("a", 10, f"{prefix}1", 1, 11), ("b", 10, "B9", 1, 10)]
    )


def test_redirects_find_all_titles_within_edit_distance_two_and_prefer_nearest(data):
    def generate_single_edits(title):
        splits = [(title[:i], title[i:]) for i in range(len(title) + 1)]
        edits = [("", 1), ("😀", 0), ("😀", 1)]
        return {
            head + inserted + tail[num_deleted:]
            for head, tail in splits
            for inserted, num_deleted in edits
        }

    one_edit_titles = generate_single_edits("ABCDEFG") - {"ABCDEFG"}
    two_edit_titles = (
        set().union(*map(generate_single_edits, one_edit_titles))
        - one_edit_titles
        - {"ABCDEFG"}
    )
    popular_views = {"ABCDEFG": 100_001, "X": 200_000, "Y": 200_000, "WZZ": 300_000}
    data.totals(
        popular_views
        | dict.fromkeys(
            [*one_edit_titles, *two_edit_titles, "ABCD", "Z", "QZ"], 100_000
        )
    )
    expected = [
        (title, "ABCDEFG", 1 + (title in two_edit_titles))
        for title in one_edit_titles | two_edit_titles
    ]
    result_df = data.run(articles.redirect_candidates).select(
        "title", "target_title", "distance"
    )
    assert_rows(result_df, [*expected, ("Z", "X", 1), ("QZ", "WZZ", 2)])


def test_adjacency_lists_and_degrees_with_duplicate_edges_and_self_loop(data):
    data.edges(["aé", "ab", "ab", "aa", "ba", ("b", "na")])
    expected_adjacency = [
        ("a", list("abbé"), 4),
        ("b", ["a", "na"], 2),
        ("é", [], 0),
        ("na", [], 0),
    ]
    assert_rows(data.run(followers.adjacency_lists), expected_adjacency)
    sink_node_rows = [(user, 1, 0, 1, 0, 0, None) for user in ("é", "na")]
    expected_degrees = [
        ("a", 2, 4, 1, 2, 1, 0.5),
        ("b", 2, 2, 1, 2, 1, 0.5),
        *sink_node_rows,
    ]
    assert_rows(data.run(followers.user_degrees), expected_degrees)


def test_follower_growth_ignores_no_op_changes(data):
    feed = [
        (0, "follow", "ax"),
        (1, "unfollow", "ax"),
        (1, "follow", "ax"),
        (1439, "follow", "bx"),
    ]
    feed += [(1440, "unfollow", "bx"), (3000, "unfollow", "cx")]
    data.edges(["ax", "ax"]).changes(
        (n, minute, minute, *rest) for n, (minute, *rest) in enumerate(feed)
    )
    expected = [("x", day(3), 2, 1, 2), ("x", day(4), 0, 1, 1)]
    assert_rows(data.run(followers.follower_growth_daily), expected)


def test_follow_origins_applies_same_timestamp_changes_sequentially(data):
    feed = ["+ac", "-ac", "-bc", "+ac", "+ca", "+ac", "+za", "+zz"]
    kinds = {"+": "follow", "-": "unfollow"}
    data.edges(["ab", "bc", "ad", "dc", "aa"])
    data.changes(
        (n, 0, 0, kinds[change[0]], change[1:]) for n, change in enumerate(feed)
    )
    expected = [
        (0, 2, "two_step"),
        (3, 1, "two_step"),
        (4, 0, "follow_back"),
        (6, 0, "stranger"),
    ]
    result_df = data.run(followers.follow_origins).select(
        "change_id", "via_count", "origin"
    )
    assert_rows(result_df, expected)


def test_rank_contributions_use_ninth_iteration_ranks(data):
    edges = ["ab", "ab", "ac", "ba", "ca", "za"]
    a, b, c = map(brute_force.pagerank(edges, 9).get, "abc")
    expected = [("a", "b", 2 * a / 3, 1.0), ("a", "c", a / 3, 1.0)]
    expected += [("b", "a", b, b / (b + c)), ("c", "a", c, c / (b + c))]
    assert_rows(data.edges(edges).run(influence.rank_contributions), expected)


def test_dangling_rank_is_redistributed_to_topic_accounts(data):
    accounts = [
        ("t", "a"),
        ("t", "a"),
        ("t", None),
        ("t", "stranger"),
        ("empty", "stranger"),
    ]
    data.edges(["ab", "za"]).table(tables.TOPIC_ACCOUNTS, accounts)
    b = 0.85 / 1.85 * (1 - 0.85**10)
    assert_rows(data.run(influence.topic_pagerank), [("t", "a", 1 - b), ("t", "b", b)])


def test_hubs_and_authorities_are_ratios_of_fibonacci_numbers(data):
    data.edges(["ax", "ax", "ay", "by", "zz"])
    x, y, a = np.array([6765, 10946, 17711], float)
    expected = [("a", a / (a + y), 0.0), ("b", y / (a + y), 0.0)]
    expected += [("x", 0.0, x / a), ("y", 0.0, y / a)]
    assert_rows(data.run(influence.hubs_and_authorities), [*expected, ("z", 0.0, 0.0)])


def test_triangle_counts_ignore_direction_and_duplicate_edges(data):
    data.edges(["ab", "ba", "bc", "ac", "ac", "cd", "zz"])
    expected = [
        ("a", 2, 1, 1.0),
        ("b", 2, 1, 1.0),
        ("c", 3, 1, 1 / 3),
        ("d", 1, 0, 0.0),
    ]
    assert_rows(data.run(structure.triangle_counts), [*expected, ("z", 0, 0, 0.0)])


def test_bridge_edge_does_not_merge_friend_communities(data):
    mutual_edges = ["ab", "ay", "by", "cd", "cz", "dz", "yz"]
    data.edges([*mutual_edges, *(edge[::-1] for edge in mutual_edges), "qa"])
    expected = [
        (user, community[0], 3) for community in ("aby", "cdz") for user in community
    ]
    assert_rows(data.run(structure.friend_communities), expected)


def test_overlap_and_reach_break_tie_at_rank_100(data):
    filler_edges = [(f"fan{n}", f"m{n:02d}") for n in range(97)]
    data.edges(
        [*filler_edges, "pa", "pa", "qa", "ba", "aa", "pb", "ab", "rb", "py", "pz"]
    )
    expected = [("a", "b", 1, 0.2), ("a", "y", 1, 1 / 3), ("b", "y", 1, 1 / 3)]
    assert_rows(data.run(structure.audience_overlap), expected)
    reach_df = data.run(structure.two_step_reach).filter("user_id NOT LIKE 'm%'")
    assert_rows(reach_df, [("a", 3, 4), ("b", 3, 4), ("y", 1, 1)])


def test_hourly_traffic_includes_all_domains_and_dates(data):
    lines = ["de a 5 0", "de a 5 0", "de b -7 0", "DE a -1 0", "de broken", None]
    data.logs([*((log_name(-1, 3), line) for line in lines), ("undated", "de a 1 0")])
    expected = [(day(-1), 3, "de", 3, 3, 5), (day(-1), 3, "DE", 1, -1, -1)]
    assert_rows(data.run(streams.stream_hourly_traffic), expected)


def test_file_deliveries_uses_only_latest_delivery_per_file(data):
    lines = ["en A 2 0", "en A 2 0", "en a 5 0", None]
    latest_rows = [(log_name(40), line, timestamp_at_minute(9)) for line in lines]
    other_rows = [
        (log_name(40), "en A 100 0", timestamp_at_minute(1)),
        ("undated", "en A 1 0", timestamp_at_minute(2)),
    ]
    data.table(tables.LATE_PAGEVIEW_LINES, latest_rows + other_rows)
    expected = [
        (log_name(40), 2, timestamp_at_minute(9), 4, 4),
        ("undated", 1, timestamp_at_minute(2), 1, 0),
    ]
    assert_rows(data.run(streams.stream_file_deliveries), expected)
