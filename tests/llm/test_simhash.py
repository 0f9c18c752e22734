"""Tests for SimHash fingerprints, pigeonring search and grouping against an all-pairs reference."""

import random
from itertools import combinations

import pytest

from footfall.llm.pigeonring import Ring, find_spanning_edges
from footfall.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.brute_force import groups, hamming_groups, simhash
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_retained_rows,
)
from tests.support import assert_rows, make_df, collect_rows


def _to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def _flip_bits(value, bits):
    return _to_signed_int64(value ^ sum(1 << bit for bit in bits))


def _make_near_duplicate_chain():
    """Yield chains of texts where neighbours differ by one word but the endpoints are dissimilar."""
    for seed in range(3):
        words = generate_text(seed, 300).split()
        for step in range(25):
            words[step * 11] = f"edit{step}"
            yield " ".join(words)


def test_every_three_bit_difference_passes_a_key_and_its_chain_filters():
    ring = Ring(3)
    filters = [
        (
            key_mask,
            [
                (ring.chain(start, length), ring.budget(length))
                for length in range(1, 5)
            ],
        )
        for start, key_mask in ring.keys()
    ]
    for bits in combinations(range(64), 3):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            not diff_mask & key_mask
            and all(
                (diff_mask & chain_mask).bit_count() <= max_bits
                for chain_mask, max_bits in chains
            )
            for key_mask, chains in filters
        )


@pytest.mark.parametrize(
    "distance, lane_size", [(0, 2048), (1, 2048), (4, 2048), (4, 8), (9, 64)]
)
def test_spanning_edges_preserve_connected_components(
    spark, as_if_large, distance, lane_size
):
    rng = random.Random(distance)
    centres = [0, -1, *(rng.getrandbits(64) for _ in range(60))]
    fingerprints = {
        _flip_bits(centre, rng.sample(range(64), rng.randint(0, distance + 2)))
        for centre in centres * 4 + centres[:1] * 150
    }
    fingerprints_df = make_df(spark, "fingerprint long", zip(fingerprints))
    edges = set(collect_rows(find_spanning_edges(fingerprints_df, distance, lane_size)))
    components = groups(
        fingerprints, lambda left, right: (min(left, right), max(left, right)) in edges
    )
    assert components == hamming_groups(fingerprints, distance)


def test_clique_is_not_expanded_into_all_pairs(spark):
    fingerprints = [_flip_bits(0, bits) for bits in combinations(range(64), 2)]
    edges_df = find_spanning_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)), 4
    )
    assert len(fingerprints) - 1 <= edges_df.count() <= 10 * len(fingerprints)


def test_groups_match_brute_force_on_edge_cases(spark, as_if_large):
    rows = [*enumerate(_make_near_duplicate_chain()), *make_edge_case_rows()]
    rows += [(200 + i, "Hot text") for i in range(50)]
    fingerprints = [_to_signed_int64(simhash(row[1])) for row in rows]
    expected = []
    for group in hamming_groups(fingerprints, 4):
        members = [
            (row[0], fingerprint)
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in group
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, component_id, len(members)) for member in members]
    assert any(len(group) > 5 for group in hamming_groups(fingerprints, 4))
    result_df = find_near_duplicates(documents(spark, rows))
    assert_rows(
        result_df.select("doc_id", "fingerprint", "component_id", "component_size"),
        expected,
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 40) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a.upper()),
        (None, text_a),
        (None, text_b),
        (None, text_b),
    ]
    rows += [(7, text_c), (8, None), (9, "")]
    retained_rows = collect_retained_rows(drop_near_duplicates(documents(spark, rows)))
    assert [row[:2] for row in retained_rows] == [
        (5, text_a),
        (7, text_c),
        (8, None),
        (None, text_b),
    ]


def test_handles_empty_input(spark):
    assert collect_retained_rows(drop_near_duplicates(documents(spark, []))) == []
