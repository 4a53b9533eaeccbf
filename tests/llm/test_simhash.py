from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from docketmill.llm import queries
from docketmill.llm.pigeonhole import (
    allocate_thresholds,
    group_bits,
    hamming_pairs,
    choose_partition_count,
    plan_partitions,
)
from docketmill.llm.simhash import drop_near_duplicates, simhash_groups
from tests.helpers import assert_rows, listed, get_physical_plan, table
from tests.llm.brute_force import find_component_ids
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def generate_clustered_fingerprints() -> np.ndarray:
    """Generate unique fingerprints, including random values, a group sharing 40 bits, and a dense Hamming ball."""
    rng = np.random.default_rng(0)
    random_values = rng.integers(-(2**63), 2**63, 600)
    flip_masks = np.bitwise_xor.reduce(np.int64(1) << rng.integers(0, 64, (4, 900)))
    ball_masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(0, 63, 5), 3)
    ]
    return np.unique(
        np.concatenate(
            [
                random_values,
                random_values ^ 1 << 40,
                random_values >> 40,
                flip_masks ^ 99,
                random_values[0] ^ ball_masks,
            ]
        )
    )


def make_fingerprints_df(fingerprints: np.ndarray):
    return table([(value,) for value in fingerprints.tolist()], fingerprint="bigint")


def test_allocate_thresholds_returns_minimum_cost_valid_allocation():
    costs = np.random.default_rng(1).random((3, 5, 40)).cumsum(axis=1)
    thresholds, total_cost = allocate_thresholds(costs)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    assert total_cost == pytest.approx(
        np.min(
            [
                costs[range(3), allocation].sum(axis=0)
                for allocation in valid_allocations
            ],
            axis=0,
        )
    )
    assert total_cost == pytest.approx(
        np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(axis=(0, 1))
    )
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()


def test_correlated_bits_are_grouped_and_partitions_widen_with_row_count():
    signs = np.random.default_rng(2).choice([-1, 1], (500, 64))
    signs[:, ::4] = signs[:, :1]
    groups = group_bits(signs.T @ signs, 4)
    assert groups[0] == list(range(0, 64, 4)) and sorted(sum(groups, [])) == list(
        range(64)
    )
    assert (
        choose_partition_count(10**5, 2),
        choose_partition_count(10**10, 2),
    ) == (3, 2)


def test_skewed_buckets_get_unequal_thresholds():
    fingerprints = generate_clustered_fingerprints()
    allocations = {
        tuple(column)
        for column in plan_partitions(make_fingerprints_df(fingerprints), 2)
        .thresholds(fingerprints)[:3]
        .T.tolist()
    }
    assert (0, 0, 0) in allocations and any(
        -1 in thresholds for thresholds in allocations
    )


@pytest.mark.parametrize(
    ("distance", "partitions"), [(0, None), (2, None), (2, 1), (2, 2), (5, 4)]
)
def test_hamming_pairs_match_brute_force(distance, partitions):
    fingerprints = generate_clustered_fingerprints()
    left_idx, right_idx = np.nonzero(
        np.triu(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= distance,
            1,
        )
    )
    actual = listed(
        hamming_pairs(make_fingerprints_df(fingerprints), distance, partitions)
    )
    assert sorted(actual) == list(
        zip(fingerprints[left_idx].tolist(), fingerprints[right_idx].tolist())
    )


def test_simhash_duplicates_query_matches_brute_force(spark, data_root, no_broadcast):
    docs = read_table_rows(data_root / "sf0.01", "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = np.array([reference_simhash(doc["text"]) for doc in docs], np.uint64)
    components = find_component_ids(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2, ids
    )
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), components)
    assert_rows(
        queries.simhash_duplicates(spark, str(data_root / "sf0.01")), "*", *expected
    )


def test_deduplicates_edge_case_rows_to_one_per_group(no_broadcast):
    longest_text = EDGE_CASE_ROWS[-2][1]
    docs_df = with_conflicting_columns(
        documents(*EDGE_CASE_ROWS, (None, "WORD", "a"), (20, f"{longest_text} ba", "a"))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.dtypes == docs_df.dtypes
        and "hashpartitioning(cast(key" not in get_physical_plan(deduplicated_df)
    )
    assert_rows(deduplicated_df, "doc_id", 1, 4, 5, 6, 6, None, -(2**63), 7, 20)


def test_assigns_fingerprint_and_group_to_every_edge_case_row():
    actual = listed(simhash_groups(documents(*EDGE_CASE_ROWS)))
    expected = [
        (doc_id, reference_simhash(text), 1 if doc_id in (2, 3) else doc_id)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(
        (
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ),
        key=str,
    ) == sorted(expected, key=str)


def test_tie_breaking_is_independent_of_row_order():
    rows = [(1, "one and the same text", "b"), (1, "one and the same text", "a")]
    results = [
        listed(drop_near_duplicates(documents(*ordered_rows).coalesce(1)), "source")
        for ordered_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and len(results[0]) == 1
