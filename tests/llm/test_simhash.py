"""Tests for SimHash fingerprints, pigeonhole search and connected components against brute-force references."""

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from reelcast.llm import jobs
from reelcast.llm.components import connected_components
from reelcast.llm.pigeonhole import (
    ProbePlan,
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from reelcast.llm.simhash import drop_near_duplicates
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, settings, collect_tuples


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def reference_near_duplicate_groups(fingerprints, max_distance):
    return reference_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if hamming_distance(a, b) <= max_distance
        ),
    )


def generate_clustered_fingerprints():
    rng, fingerprints = random.Random(1), set()
    for cluster_size in [400] + [3] * 100:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    return sorted(value - 2**63 for value in fingerprints)


def test_job_matches_all_pairs_comparison(spark, mixed_corpus, mixed_rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in mixed_rows]
    groups = reference_near_duplicate_groups({value for _, value in fingerprints}, 2)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                (i for i, v in fingerprints if v in groups[value] and i is not None),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    assert_rows_equal(jobs.near_duplicates(spark, mixed_corpus), expected)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 1_000), (2, 8), (1, 2), (3, 100)]
)
def test_edges_are_within_max_distance_and_connect_all_near_duplicates(
    spark, like_a_cluster, max_distance, max_bucket
):
    fingerprints = generate_clustered_fingerprints()
    edges = collect_tuples(
        find_hamming_edges(
            make_df(spark, list(zip(fingerprints)), "fingerprint bigint"),
            max_distance,
            max_bucket,
        )
    )
    assert all(0 < hamming_distance(a, b) <= max_distance for a, b in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_near_duplicate_groups(fingerprints, max_distance)


def test_threshold_allocation_skips_skewed_bit_partition(spark):
    rng = random.Random(2)
    fingerprints = [
        rng.getrandbits(42) << 21 | rng.choice([0, 2**21 - 1]) for _ in range(3_000)
    ]
    plan = ProbePlan.fit(
        make_df(spark, list(zip(fingerprints)), "fingerprint bigint"), 2
    )
    assert sorted(plan.partitions[0]) == list(range(21))
    thresholds = allocate_thresholds(plan.costs(np.array(fingerprints)))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 50, 5))
    allocations = allocate_thresholds(costs) + 1
    candidates = [
        candidate for candidate in product(range(5), repeat=3) if sum(candidate) == 4
    ]
    for row in range(50):
        assert tuple(allocations[:, row]) == min(
            candidates, key=lambda candidate: costs[range(3), row, candidate].sum()
        )


def test_partitions_cover_every_bit_once():
    assert sorted(sum(group_correlated_bits(np.zeros((64, 64)), 3), [])) == list(
        range(64)
    )


def test_connected_components_handles_path_and_star_graphs_with_limited_memory(
    spark, like_a_cluster
):
    path = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((5_000, leaf) for leaf in range(1_000, 1_200)),
        (7_000, 7_000),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        components_df = connected_components(
            make_df(spark, edges, "a bigint, b bigint"), links_in_memory=20
        )
    assert_rows_equal(
        components_df,
        [
            *((node, 0) for node in range(1, 300)),
            *((n, 1_000) for n in [*range(1_001, 1_200), 5_000]),
        ],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    base_text = generate_text(1, 5_000)
    variants = (f"{base_text} {generate_text(n, n)}" for n in range(1, 99))
    near_duplicate = next(
        text
        for text in variants
        if reference_simhash(text) != reference_simhash(base_text)
    )
    assert (
        hamming_distance(
            reference_simhash(base_text), reference_simhash(near_duplicate)
        )
        <= 2
    )
    rows = [
        (5, base_text),
        (3, near_duplicate),
        (None, base_text),
        (7, generate_text(2)),
        (7, generate_text(2)),
        (7, generate_text(3)),
        (None, generate_text(4)),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (9, None), (8, "")]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [
            (3, near_duplicate),
            (7, generate_text(2)),
            (7, generate_text(3)),
            (None, generate_text(4)),
            (8, ""),
        ],
    )
