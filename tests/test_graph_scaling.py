"""Shuffle and memory behavior of graph algorithms when the graph is too large for one task."""

import random
import subprocess
import sys
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from footfall.jobs.ranks import RankTable, ResumablePageRank
from footfall.models import recommender
from footfall.operators.graph import (
    audiences,
    blocks,
    components,
    lookalikes,
    origins,
    reach,
    suggestions,
    topic_rank,
)
from footfall.operators.graph.changes import follow_intervals, valid_changes
from footfall.operators.graph.converged_rank import converged_pagerank
from footfall.operators.graph.cores import core_numbers
from footfall.operators.graph.degrees import adjacency_lists
from footfall.operators.graph.hubs import hubs_and_authorities
from footfall.operators.graph.numbering import NumberedGraph
from footfall.operators.graph.origins import follow_origins
from footfall.operators.graph.pagerank import RankGraph
from footfall.operators.graph.paths import topic_hops
from footfall.operators.graph.rank_insights import pagerank_trace, rank_contributions
from footfall.operators.graph.summary import quality_audit
from footfall.plans import counting, joins, scratch
from footfall.plans.joins import PartitionedRows
from footfall.sources.files import HadoopPath
from tests import brute_force
from tests.odd_data import generate_edge_case_graph
from tests.support import (
    assert_rows,
    make_changes_df,
    make_edges_df,
    make_df,
    timestamp_at_minute,
    physical_plan,
    collect_rows,
    stop,
)

EDGES = generate_edge_case_graph(random.Random(3))
USERS = brute_force.users(EDGES)
FOLLOWEES = brute_force.followees(EDGES)


@pytest.fixture
def in_blocks(monkeypatch):
    """Partition small graphs into several blocks, and fail on repeated row-level edge joins."""
    monkeypatch.setattr(blocks, "MIN_BLOCK_ARCS", 150)
    original_join, calls = PartitionedRows.join, []

    def join_once(*args):
        calls.append(args)
        assert len(calls) == 1, "every pass shuffles a row per link"
        return original_join(*args)

    monkeypatch.setattr(PartitionedRows, "join", join_once)


def test_hot_node_edges_are_split_across_lanes(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1500)
    star_df = spark.range(1, 300).selectExpr("0L AS node", "id AS peer")
    with blocks.BlockGraph(star_df, nodes=300, arc_count=299) as graph:
        assert graph._tiles.select("lane").distinct().count() > 2
        received = graph.step(
            graph.filled(amount=2.0),
            lambda state, tile: blocks.message(tile.far, state["amount"][tile.near]),
            graph.filled(amount=1.0),
            lambda state, inbox: {
                "amount": blocks.aggregate_messages(state["amount"], inbox)
            },
        )
        expected = [(node, 3.0 if node else 1.0) for node in range(300)]
        assert_rows(graph.unpack(received, "amount double"), expected)


def spy(monkeypatch, module, name, capture):
    """Patch a function to record ``capture(*args)`` on each call, and return the recorded list."""
    original, captured = getattr(module, name), []

    def wrapper(*args, **kwargs):
        captured.append(capture(*args))
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, wrapper)
    return captured


@pytest.fixture
def few_broadcasts(monkeypatch):
    monkeypatch.setattr(joins, "_broadcast_limit", lambda _: 1500)


def test_blockwise_pagerank_converges(spark, in_blocks):
    expected = brute_force.pagerank(EDGES, 300, keep_all=True)
    assert_rows(
        converged_pagerank(make_edges_df(spark, EDGES)),
        expected.items(),
        tolerance=1e-3,
    )


def test_topics_are_ranked_in_batches(spark, monkeypatch, in_blocks):
    monkeypatch.setattr(topic_rank, "TOPICS_PER_PASS", 2)
    accounts = make_df(
        spark, "topic string, user_id string", ["xa", "yb", "za", "zb", "w?"]
    )
    result = topic_rank.topic_pagerank(
        make_edges_df(spark, ["ab", "cb"]), accounts, 2, damping=0.5
    )
    expected = {"xa": 0.75, "xb": 0.25, "yb": 1.0, "za": 0.40625, "zb": 0.59375}
    assert_rows(result, [(*key, rank) for key, rank in expected.items()])


def test_blockwise_core_numbers_match_brute_force(spark, in_blocks):
    edges = EDGES + list(combinations("ABCDEFGHI", 2))
    assert_rows(
        core_numbers(make_edges_df(spark, edges)), brute_force.core_numbers(edges)
    )


def test_recommender_limits_popular_account_candidates(spark, monkeypatch):
    users = [f"u{n:03d}" for n in range(200)]
    edges = [
        (user, users[i - offset])
        for i, user in enumerate(users)
        for offset in range(1, 21)
    ]
    feed = make_changes_df(spark, [(1, 1440, 1440, "follow", ("u100", "u000"))])

    def count_exploded_rows(users_df, _):
        return users_df.selectExpr("sum(last)").first()[0]

    candidate_counts = spy(
        monkeypatch, recommender, "explode_positions", count_exploded_rows
    )
    edges_df = make_edges_df(spark, edges)
    test_from = timestamp_at_minute(1440).date()
    model = recommender.FollowRecommender(edges_df, valid_changes(feed), test_from)
    assert_rows(model.held_out_hits(), [(1, 1, 1)])
    assert candidate_counts[0] < 15 * len(users) and candidate_counts[1] == 11


def test_largest_component_is_merged_before_label_propagation(
    spark, monkeypatch, few_broadcasts
):
    edge_counts = spy(
        monkeypatch, components, "_first_relatives", lambda df: df.count()
    )
    result = components.strong_components(make_edges_df(spark, EDGES))
    assert_rows(result, brute_force.strong_components(EDGES))
    assert edge_counts[0] < 0.2 * sum(map(len, FOLLOWEES.values()))


def test_topic_hops_are_computed_blockwise_in_batches(spark, monkeypatch, in_blocks):
    monkeypatch.setattr(topic_rank, "TOPICS_PER_PASS", 2)
    seeds = [("x", "1"), ("x", "2"), ("y", "chain1"), ("z", "star")]
    expected = {}
    for topic, source in seeds:
        for user, (hops, _) in brute_force.shortest_paths(FOLLOWEES, source).items():
            expected[topic, user] = min(
                expected.get((topic, user), (1e9,)), (hops, source)
            )
    accounts = make_df(spark, "topic string, user_id string", seeds)
    result = topic_hops(make_edges_df(spark, EDGES), accounts)
    assert_rows(result, [(*key, *nearest) for key, nearest in expected.items()])


def test_stored_ranks_of_large_graph_are_refreshed(
    spark, tmp_path, in_blocks, few_broadcasts
):
    edges_df = make_edges_df(spark, EDGES)
    table = RankTable(spark, str(tmp_path / "ranks"))
    table.compute(edges_df, iterations=3)
    old, new = (
        brute_force.pagerank(EDGES, iterations, keep_all=True) for iterations in (3, 5)
    )
    result = table.refresh(edges_df, make_changes_df(spark, []), iterations=2)
    assert_rows(result, [(user, old[user], new[user]) for user in USERS])


def test_hubs_and_authorities_are_aggregated_blockwise(spark, in_blocks):
    adjacency = np.array(
        [[peer in FOLLOWEES[user] for peer in USERS] for user in USERS], float
    )
    authorities = adjacency.T @ adjacency @ adjacency.sum(axis=0)
    hubs = adjacency @ authorities
    expected = zip(USERS, hubs / hubs.sum(), authorities / authorities.sum())
    assert_rows(
        hubs_and_authorities(make_edges_df(spark, EDGES), iterations=2), expected
    )


def test_audience_sort_excludes_signature_columns(spark, monkeypatch):
    columns = spy(monkeypatch, lookalikes, "with_position", lambda df, *_: df.columns)
    edges = [(follower, "x") for follower in "abcde"] + [
        (follower, "y") for follower in "abcdef"
    ]
    assert_rows(
        lookalikes.similar_audiences(make_edges_df(spark, edges)),
        [("x", "y", 5, 5 / 6)],
    )
    assert columns == [["follower", "followee", "followees"]]


def test_rank_contributions_join_large_graph_edges_once(
    spark, in_blocks, few_broadcasts
):
    ranks = brute_force.pagerank(EDGES, 2)
    out_degree = Counter(user for user, _ in EDGES)
    expected = [
        (user, peer, ranks[user] * weight / out_degree[user])
        for (user, peer), weight in Counter(EDGES).items()
        if user in ranks
    ]
    assert_rows(
        rank_contributions(make_edges_df(spark, EDGES), 3).drop("share"), expected
    )


def test_pagerank_trace_runs_blockwise_on_large_graph(spark, in_blocks, few_broadcasts):
    followers, expected, prev_ranks = {user for user, _ in EDGES}, [], None
    for iteration in range(4):
        ranks = Counter(brute_force.pagerank(EDGES, iteration))
        dangling_mass = sum(
            rank for user, rank in ranks.items() if user not in followers
        )
        l1_delta = prev_ranks and sum(
            abs(ranks[user] - prev_ranks[user]) for user in USERS
        )
        expected.append((iteration, len(ranks), ranks.total(), dangling_mass, l1_delta))
        prev_ranks = ranks
    assert_rows(pagerank_trace(make_edges_df(spark, EDGES), 3), expected)


@pytest.mark.parametrize("listed, paired", [(1000, 1000), (8, 6)])
def test_audiences_are_compared_as_lists_unless_large(
    spark, monkeypatch, listed, paired
):
    monkeypatch.setattr(lookalikes, "MAX_LISTED", listed)
    monkeypatch.setattr(lookalikes, "MAX_PAIRED", paired)
    rng = random.Random(5)
    sets = {
        f"a{n:02d}": set(rng.sample(range(14), rng.randint(5, 11))) for n in range(10)
    }
    sets["twin"] = sets["a00"]
    overlaps = [
        (a, b, sets[a] & sets[b], sets[a] | sets[b]) for a, b in combinations(sets, 2)
    ]
    expected = [
        (a, b, len(shared), len(shared) / len(union))
        for a, b, shared, union in overlaps
    ]
    left_columns = spy(
        monkeypatch, lookalikes, "pairing_join", lambda left, *_: left.columns
    )
    edges_df = make_edges_df(
        spark, [(str(n), name) for name, ids in sets.items() for n in ids]
    )
    assert_rows(
        lookalikes.similar_audiences(edges_df),
        [row for row in expected if row[3] >= 0.5],
    )
    assert (["follower", "followee"] in left_columns) == (listed < 11)


def test_link_farms_connect_through_high_and_low_degree_followers(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "MAX_PAIRED", 2)
    edges = [(f"fan{i}", f"a{n}") for n in range(6) for i in range(2 * n, 2 * n + 6)]
    farms = lookalikes.link_farms(make_edges_df(spark, edges))
    assert_rows(farms, [(f"a{n}", "a0", 6) for n in range(6)])


def test_approx_reach_uses_packed_sketches_on_large_graph(
    spark, monkeypatch, in_blocks
):
    monkeypatch.setattr(audiences, "MAX_UNPACKED_EDGES", 100)
    monkeypatch.setattr(reach, "SORTED_REGISTERS", 50)
    edges = EDGES + [(f"admirer{n}", USERS[5]) for n in range(5000)]
    followers = brute_force.followees([edge[::-1] for edge in edges])
    result = collect_rows(audiences.approx_reach(make_edges_df(spark, edges)))
    assert sorted(row[0] for row in result) == brute_force.users(edges)
    for user, *estimates in result:
        lengths = [
            length for length, _ in brute_force.shortest_paths(followers, user).values()
        ]
        exact = [sum(0 < length <= hops for length in lengths) for hops in (1, 2, 3)]
        assert estimates[0] == exact[0]
        assert estimates == pytest.approx(exact, rel=0.1, abs=2 if exact[0] else 0)


def test_large_pagerank_run_resumes_from_saved_graph(
    spark, tmp_path, monkeypatch, in_blocks, few_broadcasts
):
    edges_df = make_edges_df(spark, EDGES)
    state_path = str(tmp_path / "state")
    ResumablePageRank(spark, state_path).advance(edges_df, through=2)
    monkeypatch.setattr(
        RankGraph, "from_edges", lambda _: pytest.fail("numbered again")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "publish_text", stop)
        ResumablePageRank(spark, state_path).advance(edges_df)
    second_run = ResumablePageRank(spark, state_path)
    assert second_run.completed() == 2
    with pytest.raises(ValueError, match="another graph"):
        second_run.advance(make_edges_df(spark, EDGES + EDGES[:1] * 2))
    ranks = second_run.finish(edges_df, str(tmp_path / "ranks"), iterations=3)
    assert_rows(ranks, brute_force.pagerank(EDGES, 3).items())
    # Three completed iterations plus the partially written one.
    assert len(list(tmp_path.glob("state/version=*"))) == 4


def test_suggestions_are_counted_and_ranked_after_one_shuffle(spark):
    graph = NumberedGraph(make_edges_df(spark, ["ab", "bc", "bd", "ad"]))
    result = suggestions.suggest_nodes(graph.links)
    assert physical_plan(result).count("Exchange hashpartitioning") == 1
    assert_rows(result, [(0, 1, 2, 1)])


def test_suggestions_are_exact_with_long_adjacency_lists(
    spark, monkeypatch, few_broadcasts
):
    monkeypatch.setattr(suggestions, "MAX_LISTED", 5)
    expected = []
    for user in USERS:
        excluded = FOLLOWEES[user] | {user}
        path_counts = Counter(
            peer for via in FOLLOWEES[user] for peer in FOLLOWEES[via] - excluded
        )
        ranking = sorted(path_counts.items(), key=lambda item: (-item[1], item[0]))
        expected += [(user, rank, *item) for rank, item in enumerate(ranking[:10], 1)]
    assert_rows(suggestions.follow_suggestions(make_edges_df(spark, EDGES)), expected)


def test_quality_audit_avoids_map_side_aggregation(spark, monkeypatch):
    lines = [None, "", "alone", *map("\t".join, EDGES)]
    lines_df = make_df(spark, "line string", [(line,) for line in lines])
    expected = collect_rows(quality_audit(lines_df))
    monkeypatch.setattr(counting, "TASK_ROWS", 100)
    audit = quality_audit(lines_df)
    assert "Aggregate" not in physical_plan(audit).rpartition("Exchange")[2]
    assert_rows(audit, expected)


def test_counting_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(counting, "TASK_ROWS", 100)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    counts = counting.count_distinct_row_occurrences(
        spark.range(100 * num_tasks).selectExpr("id div 2 AS key"), "key"
    )
    assert counts.rdd.getNumPartitions() == num_tasks
    assert_rows(counts, [(key, 2) for key in range(50 * num_tasks)])


def test_rank_graph_indexing_does_not_recount_edges(spark, monkeypatch, as_if_large):
    graph = RankGraph.from_edges(make_edges_df(spark, EDGES))
    plans = spy(monkeypatch, joins, "_HotKeys", lambda sizes, _: physical_plan(sizes))
    expected = [
        (*map(USERS.index, edge), weight) for edge, weight in Counter(EDGES).items()
    ]
    assert_rows(graph.arcs(), expected)
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


def test_large_graph_adjacency_lists_are_aggregated_after_one_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(counting, "TASK_ROWS", 100)
    adjacency_df = adjacency_lists(make_edges_df(spark, EDGES))
    _, scan = physical_plan(adjacency_df).split("Exchange")
    assert "Aggregate" not in scan
    expected = {
        user: sorted(dst for src, dst in EDGES if src == user) for user in USERS
    }
    actual = {
        user: (list(followees), size)
        for user, followees, size in collect_rows(adjacency_df)
    }
    assert actual == {
        user: (followees, len(followees)) for user, followees in expected.items()
    }


def test_follow_origins_size_joins_without_shuffling_graph(
    spark, monkeypatch, as_if_large
):
    edges_df = make_edges_df(spark, ["ab", "bc", "ad", "dc", "ea"])
    changes = [(1, "follow", "ac"), (2, "unfollow", "ac"), (3, "unfollow", "bc")]
    changes += [(4, "follow", "ac"), (5, "follow", "ec"), (6, "follow", "ca")]
    feed = valid_changes(
        make_changes_df(spark, [(n, n, n, *change) for n, *change in changes])
    )
    assert "LeftAnti" not in physical_plan(follow_intervals(edges_df, feed))
    plans = spy(monkeypatch, joins, "Checkpoint", physical_plan)
    result = follow_origins(edges_df, feed).select("change_id", "via_count", "origin")
    expected = [
        (1, 2, "two_step"),
        (4, 1, "two_step"),
        (5, 1, "two_step"),
        (6, 0, "follow_back"),
    ]
    assert_rows(result, expected)
    assert [plan.count("partial_count") for plan in plans] == [1, 1]


def test_follow_origins_shuffle_only_edges_adjacent_to_new_follows(spark, monkeypatch):
    edges_df = make_edges_df(
        spark, ["ab", "bc"] + [(f"fan{n}", f"idol{n}") for n in range(200)]
    )
    feed = valid_changes(make_changes_df(spark, [(1, 1, 1, "follow", "ac")]))
    shuffled_counts = spy(
        monkeypatch, origins, "pairing_join", lambda _, df, *__: df.count()
    )
    assert_rows(
        follow_origins(edges_df, feed).select("via_count", "origin"), [(1, "two_step")]
    )
    assert shuffled_counts[0] == 2


def test_saturated_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    filtered_df = joins.prefilter_by_keys(
        spark.range(1000), spark.range(0, 1000, 7), "id"
    )
    assert_rows(filtered_df.filter("id % 7 = 0"), [(key,) for key in range(0, 1000, 7)])


def test_pairing_join_does_not_broadcast_all_key_sizes(spark, monkeypatch):
    plans = spy(monkeypatch, joins, "Checkpoint", physical_plan)
    keys = spark.range(5)
    joined = joins.pairing_join(keys, keys, "id", keys.selectExpr("id", "1L AS size"))
    assert_rows(joined, [(key,) for key in range(5)])
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_duplicates_are_counted_in_join_shuffle(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(counting, "TASK_ROWS", 100)
    edges = EDGES + [(USERS[0], user) for user in USERS] * 3
    edges_df = make_edges_df(spark, edges)
    index = joins.Checkpoint(
        make_df(spark, "number long, follower string", enumerate(USERS))
    )
    joined = joins.counting_join(
        edges_df, index, "follower", edges_df.groupBy("follower").count()
    )
    assert physical_plan(joined).count("Exchange hashpartitioning") == 2
    expected = [
        (USERS.index(user), peer, n) for (user, peer), n in Counter(edges).items()
    ]
    assert_rows(joined.select("number", "followee", "count"), expected)


@pytest.fixture
def no_copy_of_the_pairs(monkeypatch):
    """Force the large-graph counting path, and fail if edges are materialized with string ids."""
    monkeypatch.setattr(counting, "TASK_ROWS", 100)

    def assert_no_string_edges(df, _):
        assert not {("follower", "string"), ("followee", "string")} <= set(df.dtypes)

    spy(monkeypatch, scratch, "_written", assert_no_string_edges)


def test_audiences_ignore_duplicate_edges(
    spark, monkeypatch, as_if_large, no_copy_of_the_pairs
):
    monkeypatch.setattr(lookalikes, "MAX_LISTED", 6)
    followers = {"x": "abcde", "y": "abcdef", "z": "abcdefg"}
    edges = [
        (follower, name) for name, ids in followers.items() for follower in ids + name
    ] * 8
    expected = [("x", "y", 5, 5 / 6), ("x", "z", 5, 5 / 7), ("y", "z", 6, 6 / 7)]
    assert_rows(lookalikes.similar_audiences(make_edges_df(spark, edges)), expected)


def test_graph_is_indexed_directly_from_edges(spark, as_if_large, no_copy_of_the_pairs):
    graph = NumberedGraph(make_edges_df(spark, EDGES + EDGES[:1] * 500))
    assert_rows(graph.index.rows, [(user, i) for i, user in enumerate(USERS)])
    expected = {
        (USERS.index(user), USERS.index(peer)) for user, peer in EDGES if user != peer
    }
    assert_rows(graph.links.rows, expected)


def test_resumed_run_reuses_saved_tiles(
    spark, tmp_path, monkeypatch, in_blocks, few_broadcasts, no_copy_of_the_pairs
):
    edges_df = make_edges_df(spark, EDGES)
    state_path = str(tmp_path / "state")
    ResumablePageRank(spark, state_path).advance(edges_df, through=1)
    # Without the saved layout, the second run would use a single block.
    monkeypatch.setattr(blocks, "MIN_BLOCK_ARCS", 10**6)
    monkeypatch.setattr(blocks, "Checkpoint", lambda _: pytest.fail("laid out again"))
    ranks = ResumablePageRank(spark, state_path).advance(edges_df, through=2)
    assert_rows(ranks, brute_force.pagerank(EDGES, 2).items())


def test_resumes_from_state_with_one_row_per_edge(
    spark, tmp_path, in_blocks, few_broadcasts
):
    edges_df = make_edges_df(spark, EDGES)
    state_path = str(tmp_path / "state")
    first_run = ResumablePageRank(spark, state_path)
    first_run.advance(edges_df, through=1)
    first_run._arcs.replace(RankGraph.from_edges(edges_df).arcs())
    ranks = ResumablePageRank(spark, state_path).advance(edges_df, through=2)
    assert_rows(ranks, brute_force.pagerank(EDGES, 2).items())


def test_suggestions_shuffle_only_edges_on_traversed_paths(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "MAX_LISTED", 2)
    edges = ["ab", "ac", "ad", "be", "ce", "cf"] + [
        (f"fan{n}", f"idol{n}") for n in range(200)
    ]
    shuffled_counts = spy(
        monkeypatch, suggestions, "pairing_join", lambda _, df, *__: df.count()
    )
    result = suggestions.follow_suggestions(make_edges_df(spark, edges))
    assert_rows(result, [("a", 1, "e", 2), ("a", 2, "f", 1)])
    assert shuffled_counts == [3]


def test_quality_audit_partitions_scale_with_user_count(spark, monkeypatch):
    monkeypatch.setattr(counting, "TASK_ROWS", 100)
    num_tasks = spark.sparkContext.defaultParallelism + 1
    num_rows = 100 * num_tasks
    audit = quality_audit(
        make_df(spark, "line string", [(f"fan{n}\tstar",) for n in range(num_rows)])
    )
    [exchange] = [
        line
        for line in physical_plan(audit).splitlines()
        if "partitioning(user" in line
    ]
    assert f", {2 * num_tasks})" in exchange
    assert_rows(
        audit, [(num_rows, 0, num_rows, num_rows, 0, 0, num_rows + 1, 1, num_rows)]
    )


def test_adjacency_lists_use_more_partitions_for_long_ids(spark, monkeypatch):
    monkeypatch.setattr(counting, "TASK_ROWS", 100)
    parallelism = spark.sparkContext.defaultParallelism
    edges = [(f"fan{n}", f"{n}{'x' * 160 * parallelism}") for n in range(40)]
    adjacency_df = adjacency_lists(make_edges_df(spark, edges))
    assert adjacency_df.rdd.getNumPartitions() > 2 * parallelism
    expected = [(src, [dst], 1) for src, dst in edges] + [
        (dst, [], 0) for _, dst in edges
    ]
    assert_rows(adjacency_df, expected)
