"""Compare graph algorithms with brute force on graphs with hot keys, unusual ids and long chains."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from footfall.operators.graph import audiences, components, cores, paths
from footfall.operators.graph.lookalikes import link_farms, similar_audiences
from footfall.operators.graph.suggestions import follow_suggestions
from footfall.operators.graph.summary import approx_summary
from footfall.plans import joins
from tests import brute_force
from tests.odd_data import generate_edge_case_graph
from tests.support import (
    assert_rows,
    make_edges_df,
    make_df,
    count_spark_jobs,
    collect_rows,
)

EDGES = generate_edge_case_graph(random.Random(3))
FOLLOWERS = brute_force.followees([edge[::-1] for edge in EDGES])


def chain(prefix, length):
    return list(pairwise(f"{prefix}{n:04d}" for n in range(length)))


def test_long_chain_is_one_weak_component(spark):
    result = components.weak_components(make_edges_df(spark, chain("u", 400)))
    assert_rows(result, [(f"u{n:04d}", "u0000", 400) for n in range(400)])


def test_strong_components_with_hot_keys(spark, as_if_large):
    result = components.strong_components(make_edges_df(spark, EDGES))
    assert_rows(result, brute_force.strong_components(EDGES))


def test_strong_components_with_long_cycle_and_chain_of_small_cycles(spark):
    edges = [*chain("ring", 300), ("ring0299", "ring0000"), ("ring0007", "bead0000")]
    for node, next_node in chain("bead", 12):
        edges += [(node, next_node), (node, f"{node}'"), (f"{node}'", node)]
    result = components.strong_components(make_edges_df(spark, edges))
    assert_rows(result, brute_force.strong_components(edges))


def test_core_numbers(spark, as_if_large):
    edges = EDGES + chain("tail", 24) + list(combinations("ABCDEFGHI", 2))
    assert_rows(
        cores.core_numbers(make_edges_df(spark, edges)), brute_force.core_numbers(edges)
    )


def make_graph_with_long_chains(length):
    """Return EDGES plus a dead-end chain, a mutual chain, a connecting path and a separate cycle."""
    start, end = EDGES[0][0], EDGES[-1][1]
    last_suffix = f"{length - 1:04d}"
    mutual = [(start, "both0000"), *chain("both", length)]
    return [
        *EDGES,
        *[(start, "tail0000"), *chain("tail", length)],
        *mutual,
        *(edge[::-1] for edge in mutual),
        *[(start, "way0000"), *chain("way", length), (f"way{last_suffix}", end)],
        *[*chain("ring", length), (f"ring{last_suffix}", "ring0000")],
    ]


def test_topic_hops_job_count_is_bounded_on_long_chains(spark):
    edges = make_graph_with_long_chains(1000)
    topics = {"one": [EDGES[0][0], "both0600"], "two": ["way0500", "ring0003"]}
    followees = brute_force.followees(edges)
    expected = {}
    for topic, sources in topics.items():
        for source in sources:
            for user, (hops, _) in brute_force.shortest_paths(
                followees, source
            ).items():
                expected[topic, user] = min(
                    expected.get((topic, user), (1e9,)), (hops, source)
                )
    seeds = [(topic, user) for topic, sources in topics.items() for user in sources]
    accounts = make_df(spark, "topic string, user_id string", seeds)
    jobs_before = count_spark_jobs(spark)
    result = paths.topic_hops(make_edges_df(spark, edges), accounts)
    assert_rows(result, [(*key, *nearest) for key, nearest in expected.items()])
    assert count_spark_jobs(spark) - jobs_before < 200


def test_core_numbers_job_count_is_bounded_on_long_chains(spark):
    edges = make_graph_with_long_chains(500)
    jobs_before = count_spark_jobs(spark)
    assert_rows(
        cores.core_numbers(make_edges_df(spark, edges)), brute_force.core_numbers(edges)
    )
    assert count_spark_jobs(spark) - jobs_before < 250


@pytest.mark.parametrize("more_junctions", [0, 70])
def test_suggestions_through_hot_nodes_are_exact(
    spark, as_if_large, monkeypatch, more_junctions
):
    if more_junctions:
        monkeypatch.setattr(joins, "HOT_PARTITIONS", 0.01)
    rng = random.Random(5)
    users = [f"u{n}" for n in range(40 + 3 * more_junctions)]
    edges = [(rng.choice(users), rng.choice(users)) for _ in range(60)] + [
        "AB",
        "BC",
        "CA",
    ]
    for hot_node in [*"ABC", *map("J{}".format, range(more_junctions))]:
        edges += [(user, hot_node) for user in rng.sample(users, 25)]
        edges += [(hot_node, user) for user in rng.sample(users, 25)]
    followees = brute_force.followees(edges)
    expected = []
    for user in brute_force.users(edges):
        excluded = followees[user] | {user}
        path_counts = Counter(
            peer for via in followees[user] for peer in followees[via] - excluded
        )
        top_k = sorted(path_counts, key=lambda peer: (-path_counts[peer], peer))[:3]
        expected += [
            (user, rank, peer, path_counts[peer])
            for rank, peer in enumerate(top_k, start=1)
        ]
    assert_rows(follow_suggestions(make_edges_df(spark, edges), k=3), expected)


def test_small_shortlist_does_not_change_greedy_cover(spark):
    covered, expected = set(), []
    for pick in range(1, 6):
        best = min(FOLLOWERS, key=lambda user: (-len(FOLLOWERS[user] - covered), user))
        added = FOLLOWERS[best] - covered
        covered |= added
        expected.append((pick, best, len(added), len(covered)))
    assert_rows(
        audiences.audience_cover(make_edges_df(spark, EDGES), picks=5, shortlist=2),
        expected,
    )


@pytest.mark.parametrize("min_jaccard", [0.2, 0.5])
def test_similar_audiences_finds_all_pairs_meeting_threshold(spark, min_jaccard):
    rng = random.Random(6)
    sets = {
        f"a{n}": set(rng.sample("abcdefghijklmnop", rng.randrange(3, 13)))
        for n in range(60)
    }
    sets |= {f"twin{n}": sets[f"a{n % 4}"] for n in range(10)}
    edges = [
        (member, account) for account, members in sets.items() for member in members
    ]
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(name for name in sets if len(sets[name]) >= 5), 2
        )
    ]
    expected = [row for row in overlaps if row[3] >= min_jaccard]
    assert_rows(similar_audiences(make_edges_df(spark, edges), min_jaccard), expected)


@pytest.mark.parametrize("own_followers", [0, 1])
def test_large_link_farm_is_detected_without_enumerating_pairs(spark, own_followers):
    accounts = spark.range(20_000).selectExpr(
        "format_string('farm%05d', id) AS followee"
    )
    follower_expr = (
        "if(member < 8, concat('bot', member), concat('fan of ', followee)) AS follower"
    )
    edges = accounts.selectExpr(
        f"explode(sequence(0, 7 + {own_followers})) AS member", "followee"
    )
    farms = link_farms(edges.selectExpr(follower_expr, "followee"))
    assert_rows(
        farms.groupBy("farm", "farm_size").count(), [("farm00000", 20_000, 20_000)]
    )


def test_reach_estimates_are_within_tolerance(spark, as_if_large):
    rng = random.Random(7)
    edges = EDGES + [
        (str(rng.randrange(900)), str(rng.randrange(900))) for _ in range(6000)
    ]
    followers = brute_force.followees([edge[::-1] for edge in edges])
    result = collect_rows(audiences.approx_reach(make_edges_df(spark, edges)))
    assert sorted(row[0] for row in result) == brute_force.users(edges)
    for user, *estimates in result:
        lengths = [
            length for length, _ in brute_force.shortest_paths(followers, user).values()
        ]
        exact = [sum(0 < length <= hops for length in lengths) for hops in (1, 2, 3)]
        assert estimates[0] == exact[0] and estimates == pytest.approx(exact, rel=0.15)


def test_summary_estimates_are_within_tolerance(spark):
    edges = EDGES + [(f"f{n % 9000}", f"g{n % 7001}") for n in range(30_000)]
    followers, followees = map(set, zip(*edges))
    exact = [
        len(followers | followees),
        len(followers),
        len(followees),
        len(set(edges)),
    ]
    [(edge_count, *estimates)] = collect_rows(
        approx_summary(make_edges_df(spark, edges))
    )
    assert edge_count == len(edges) and estimates == pytest.approx(exact, rel=0.03)
    assert_rows(approx_summary(make_edges_df(spark, [("", "")])), [(1, 1, 1, 1, 1)])
    assert_rows(approx_summary(make_edges_df(spark, [])), [(0, 0, 0, 0, 0)])
