from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from orderloom.llm import bk_tree, hamming_links, queries
from orderloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from orderloom.runtime.scratch import create_local_df
from orderloom.sources.feeds import read_input
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose, with_extra_columns
from tests.support import get_data_dir, executed_plan


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_radius(left: int, right: int, radius: int = 4) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= radius


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_groups(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if within_hamming_radius(fingerprints[a], fingerprints[b])
    ]
    return sorted(
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    )


def clustered_values(count: int) -> list[int]:
    """Generate random walks with steps within and beyond the Hamming radius. Half the values vary in only 20 bits."""
    rng, values = random.Random(0), [0, -1]
    for i in range(count):
        bits = range(0, 60, 3) if i % 2 else range(63)
        values.append(
            values[-2] ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 6)))
        )
    return sorted(set(values))


@pytest.mark.parametrize("radius", [0, 4, 9, 64])
def test_bk_forest_finds_all_values_within_radius_per_bucket(radius):
    values = np.array(clustered_values(200))
    matches = bk_tree.search(
        bk_tree.build_forest(values % 3, values), values % 4, values, radius
    )
    pairs = itertools.product(values.tolist(), repeat=2)
    assert sorted(map(tuple, matches.T)) == [
        (a, b)
        for a, b in pairs
        if a % 4 == b % 3 and within_hamming_radius(a, b, radius)
    ]


@pytest.mark.parametrize("count", [0, 10**6, 10**10])
def test_values_within_radius_share_bucket_at_any_scale(count):
    masks = hamming_links.bucket_masks(count, 4)
    rng = random.Random(0)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    ]
    assert all(
        any(not difference & mask for mask in masks) for difference in differences
    )
    assert len(masks) == {0: 5, 10**6: 15, 10**10: 35}[count]


@pytest.mark.parametrize(
    ("shard_size", "max_broadcast"), [(10_000, 0), (64, 10**6), (64, 0)]
)
def test_sharding_skewed_buckets_preserves_connected_components(
    cluster, monkeypatch, shard_size, max_broadcast
):
    monkeypatch.setattr(hamming_links, "MAX_BROADCAST_NODES", max_broadcast)
    values = clustered_values(600)
    edges = hamming_links.find_hamming_edges(
        create_local_df(cluster, zip(values), "fingerprint long"), 4, shard_size
    )
    expected_edges = [
        pair
        for pair in itertools.combinations(values, 2)
        if within_hamming_radius(*pair)
    ]
    assert reference_components(values, edges.collect()) == reference_components(
        values, expected_edges
    )


def test_groups_edge_cases_transitive_matches_and_frequent_duplicates(cluster):
    words = prose(1, 900).split()
    overlapping_texts = [
        " ".join(words[start : start + 800]) for start in range(0, 100, 5)
    ]
    texts = [*EDGE_CASE_TEXTS, *overlapping_texts, *[prose(2).upper(), prose(2)] * 9]
    actual = find_near_duplicate_groups(
        with_extra_columns(make_documents(cluster, texts), "fingerprint", "identity")
    ).collect()
    assert sorted(
        (row[0], row[1] % 2**64, row[2]) for row in actual
    ) == expected_groups(dict(enumerate(texts)))


def test_groups_match_brute_force_on_sample_data(spark):
    data_dir = get_data_dir("sf0.001")
    expected = expected_groups(
        dict(
            read_input(spark, data_dir, "documents").select("doc_id", "text").collect()
        )
    )
    assert sorted(queries.simhash_groups(spark, data_dir).collect()) == [
        (a, f"{b:016x}", c) for a, b, c in expected
    ]


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_deduplication_keeps_one_row_per_group(request, session):
    spark = request.getfixturevalue(session)
    first, second, third = map(prose, range(3))
    rows = [
        (5, first),
        (2, first),
        (2, first),
        (None, first),
        (None, second),
        (5, third),
        (8, None),
        (7, ""),
    ]
    docs = with_extra_columns(
        create_local_df(spark, rows, "doc_id long, text string"), "component"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.text, row.doc_id) for row in deduplicated.collect()) == sorted(
        [(first, 2), (second, None), (third, 5), ("", 7)]
    )
    null_id_docs = find_near_duplicate_groups(docs).filter("doc_id IS NULL")
    assert {row.component_id for row in null_id_docs.collect()} == {2, None}


@pytest.mark.parametrize(
    ("session", "repeats", "shuffles"),
    [("spark", 1, 0), ("cluster", 1, 1), ("cluster", 30, 1)],
)
def test_texts_are_shuffled_at_most_once(request, session, repeats, shuffles):
    rows = [(1, prose(1))] * repeats + [(2, prose(1)), (3, prose(3))]
    docs = create_local_df(
        request.getfixturevalue(session), rows, "doc_id long, text string"
    )
    deduplicated = drop_near_duplicates(docs)
    assert (
        executed_plan(deduplicated).count("Exchange hashpartitioning") == 2 * shuffles
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 3]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
