"""PageRank tests on graphs small enough to verify by hand."""

import random

import pytest

from footfall.operators.graph.converged_rank import (
    NotConvergedError,
    converged_pagerank,
)
from footfall.operators.graph.pagerank import pagerank
from tests import brute_force
from tests.odd_data import generate_edge_case_graph
from tests.support import assert_rows, make_edges_df

# Ranks after ten iterations, computed with exact fractions. "ab" means that a follows b.
KNOWN_RANKS = [
    ("ab ac ba bc", False, {"a": 0.2919708031, "b": 0.2919708031, "c": 0.4160583939}),
    (
        "ab ab ac ba ca",
        False,
        {"a": 0.4563345507, "b": 0.3457769662, "c": 0.1978884831},
    ),
    ("aa ab ba", False, {"a": 0.6490941366, "b": 0.3509058634}),
    ("ab bc cb cd", False, {"b": 0.1727653118, "c": 0.2268337620, "d": 0.1727653118}),
    ("ab bc", False, {}),
    ("ab bc", True, {"a": 0.1842977002, "b": 0.3411991903, "c": 0.4745031095}),
]


@pytest.mark.parametrize(("graph", "keep_all", "expected"), KNOWN_RANKS)
def test_known_ranks(spark, graph, keep_all, expected):
    ranks = pagerank(make_edges_df(spark, graph.split()), keep_all_vertices=keep_all)
    assert_rows(ranks, expected.items())


def test_damping_and_num_vertices_are_configurable(spark):
    ranks = pagerank(
        make_edges_df(spark, ["ab"]), iterations=1, damping=0.5, num_vertices=10
    )
    assert_rows(ranks, [("b", 0.5 / 10 + 0.5 * (0.1 + 0.1 / 10))])


def test_converged_ranks_are_within_tolerance(spark):
    edges = generate_edge_case_graph(random.Random(2))
    expected = brute_force.pagerank(edges, 300, keep_all=True)
    assert_rows(
        converged_pagerank(make_edges_df(spark, edges)),
        expected.items(),
        tolerance=1e-3,
    )


def test_raises_when_ranks_do_not_converge(spark):
    with pytest.raises(NotConvergedError):
        converged_pagerank(make_edges_df(spark, ["ab", "bc", "cb"]), max_iterations=7)
