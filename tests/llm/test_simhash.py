"""SimHash fingerprints and near-duplicate clusters match a brute-force, all-pairs reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lakewarden.llm import gray_index, queries, simhash
from tests.compare import assert_rows_equal, collect_rows
from tests.helpers import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_ids(num_nodes, links):
    """Return the smallest index in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for left, right in links:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def brute_force_component_ids(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints[None]) <= max_distance
    )
    return find_component_ids(
        len(fingerprints), np.argwhere(np.triu(adjacency)).tolist()
    )


def make_clustered_fingerprints(rng, count):
    """Generate random fingerprints and near-duplicate chains, with a third in one dense cluster."""
    centre = rng.getrandbits(64)
    fingerprints = {centre ^ rng.getrandbits(22) << 20 for _ in range(count // 3)} | {
        0,
        2**64 - 1,
    }
    while len(fingerprints) < count:
        fp = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 8)):
            fingerprints.add(fp)
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randrange(3, 7)))
    return sorted(fingerprints)


@pytest.mark.parametrize("distance", [0, 4, 7])
def test_components_within_page_match_brute_force(distance):
    fingerprints = np.array(
        make_clustered_fingerprints(random.Random(1), 1500), np.uint64
    )
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    gray_ordered = gray_index.gray_encode(np.sort(ranks))
    assert sorted(gray_ordered) == sorted(fingerprints)
    component_ids = gray_index.find_connected_components(
        gray_ordered, np.zeros(len(fingerprints), int), distance
    )
    assert component_ids.tolist() == brute_force_component_ids(gray_ordered, distance)


@pytest.mark.parametrize(
    ("page_size", "run_length"), [(16, 128), (5000, 128), (64, 0.01)]
)
def test_links_are_preserved_across_pages_and_tables(
    spark, monkeypatch, page_size, run_length
):
    monkeypatch.setattr(simhash, "_RUN_LENGTH", run_length)
    fingerprints = make_clustered_fingerprints(random.Random(2), 600)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = make_df(spark, "fingerprint long", [(fp,) for fp in signed * 2]).repartition(3)
    indices = {fp: i for i, fp in enumerate(signed)}
    links = collect_rows(simhash.find_near_duplicate_links(df, page_size=page_size))
    component_ids = find_component_ids(
        len(fingerprints), [(indices[left], indices[right]) for left, right in links]
    )
    assert component_ids == brute_force_component_ids(fingerprints, 4)


def test_long_run_is_subdivided_without_losing_links(spark, monkeypatch):
    rng = random.Random(4)
    original_fn = simhash._facing_parts
    pair_counts = []
    fingerprints = sorted({rng.getrandbits(30) for _ in range(4000)})

    def record_pair_count(parts, max_distance):
        pair_counts.append(original_fn(parts, max_distance).count())
        return original_fn(parts, max_distance)

    monkeypatch.setattr(simhash, "_facing_parts", record_pair_count)
    df = make_df(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    indices = {fp: i for i, fp in enumerate(fingerprints)}
    links = collect_rows(simhash.find_near_duplicate_links(df, page_size=64))
    component_ids = find_component_ids(
        len(fingerprints), [(indices[left], indices[right]) for left, right in links]
    )
    assert (
        component_ids == brute_force_component_ids(fingerprints, 4)
        and 100 < len(set(component_ids)) < len(fingerprints) - 100
    )

    subdivided_pair_count = sum(pair_counts)
    monkeypatch.setattr(simhash, "_LONG_RUN_PAGES", len(fingerprints))
    simhash.find_near_duplicate_links(df, page_size=64)
    assert len(pair_counts) > 2 and 3 * subdivided_pair_count < pair_counts[-1]


def test_masks_are_balanced_over_informative_bits_only():
    masks = (
        simhash._build_balanced_masks(np.r_[np.zeros(24), np.full(40, 0.5)], 5)
        .view(np.uint64)
        .tolist()
    )
    assert (
        sum(masks) == 2**64 - 1
        and [(mask >> 24).bit_count() for mask in masks] == [8] * 5
    )
    assert not len(
        simhash._build_balanced_masks(np.r_[np.ones(60), np.full(4, 0.5)], 5)
    )


def test_clusters_edge_case_and_near_duplicate_texts(spark):
    rng = random.Random(3)
    base_words = generate_text(rng, 1500).split()
    variants = [
        [*base_words[:i], "changed", *base_words[i + 1 :]] for i in range(0, 1500, 50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, variants),
        "ONE",
        generate_text(rng, 70_000),
        "tie of two five words",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters_df = simhash.cluster_near_duplicates(
        documents(spark, rows, ["fingerprint", "component"])
    )
    assert_rows_equal(
        [
            (doc_id, fp % 2**64, component)
            for doc_id, fp, component in collect_rows(clusters_df)
        ],
        zip(
            [doc_id for doc_id, _ in rows],
            fingerprints,
            brute_force_component_ids(fingerprints, 4),
        ),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (5, "a b c d e"),
        (2, "A b  c d e"),
        (2, "A b  c d e"),
        (7, None),
        (8, ""),
        (None, "z"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, rows, ["key", "row", "place"])
    )
    expected = [(2, "A b  c d e"), (7, None), (None, "z")]
    assert_rows_equal(
        deduplicated_df, [(*row, "key", "row", "place") for row in expected]
    )
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_clusters_match_brute_force(spark, sample_export):
    rows = sorted(
        collect_rows(spark.read.parquet(f"{sample_export}/documents.parquet"))
    )
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    expected = zip(rows, fingerprints, brute_force_component_ids(fingerprints, 4))
    assert_rows_equal(
        queries.near_duplicates(spark, sample_export),
        [(row[0], f"{fp:016x}", rows[root][0]) for row, fp, root in expected],
    )
