import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from loadbay.llm import vantage_trees
from loadbay.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_fingerprint,
)
from tests.llm.corpus import create_df, collect_sorted_by_id, generate_text, texts
from tests.support import assert_rows


def simhash(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def cluster_by_hamming_distance(fingerprints, radius):
    fingerprints = set(fingerprints)
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= radius
        ),
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def test_fingerprints_match_reference_implementation(spark):
    values = [
        None,
        "",
        " \x0b",
        "One",
        "A b\tC",
        "É é x y z\x1cw v",
        "a a a a a a b",
        generate_text(1, 150_000),
    ]
    values += ["x" * 600_000 + " y", "a" + " " * 600_000 + "b c d e"]
    for shingle_size in (1, 4):
        rows = collect_sorted_by_id(
            with_fingerprint(texts(spark, values), shingle_words=shingle_size).drop(
                "text"
            )
        )
        assert [row.fingerprint % 2**64 for row in rows] == [
            simhash(value, shingle_size) for value in values
        ]


def generate_clustered_fingerprints(radius):
    """Generate random fingerprints, neighbors at or just beyond the Hamming radius, a dense cluster and a chain."""
    rng = random.Random(radius)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(700))]
    fingerprints += [
        flip_random_bits(value, radius + rng.choice([0, 0, 1]))
        for value in fingerprints
    ]
    fingerprints += [
        flip_random_bits(fingerprints[5], rng.randint(1, 4)) for _ in range(700)
    ]
    for _ in range(100):
        fingerprints.append(flip_random_bits(fingerprints[-1], radius))
    return fingerprints


def collect_close_links(spark, fingerprints, *args, **kwargs):
    df = create_df(
        spark,
        [(to_signed_int64(value),) for value in set(fingerprints)],
        "fingerprint bigint",
    )
    return [
        (a % 2**64, b % 2**64)
        for a, b in vantage_trees.find_similarity_edges(df, *args, **kwargs).collect()
    ]


@pytest.mark.parametrize(
    ("radius", "shard_size"), [(4, 100), (4, None), (9, 400), (3, 400), (1, 400)]
)
def test_vantage_tree_components_match_brute_force(spark, radius, shard_size):
    edges = collect_close_links(
        spark,
        fingerprints := generate_clustered_fingerprints(radius),
        radius,
        shard_size,
    )
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, radius)
    assert len(edges) < 5 * len(fingerprints)


def test_large_corpus_covering_forest_matches_brute_force(spark):
    edges = collect_close_links(
        spark, fingerprints := generate_clustered_fingerprints(4), 4, 800, cover_from=0
    )
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, 4)


@pytest.mark.parametrize("radius", range(5))
def test_at_least_one_covering_tree_masks_out_each_difference_within_radius(radius):
    differences = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], radius)), np.uint64
    )
    assert np.any(
        [
            differences & metric.mask == 0
            for metric, _ in vantage_trees._build_covering_forest_metrics(radius)
        ],
        axis=0,
    ).all()


def test_covering_trees_rarely_replicate_fingerprints_across_shards():
    sample, points = np.random.default_rng(0).integers(0, 2**64, (2, 30_000), np.uint64)
    for metrics in vantage_trees._build_covering_forest_metrics(4)[::10]:
        root, num_shards = vantage_trees._build_tree(sample, 48, metrics)
        leaves = vantage_trees._route_to_leaves(
            root, points, np.arange(len(points)), np.arange(0)
        )
        assert num_shards > 800 and sum(
            len(replicas) for _, _, replicas in leaves
        ) < 0.01 * len(points)


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    trees = (
        vantage_trees._build_tree(points, 128, metrics)[0]
        for metrics in vantage_trees._build_forest_metrics(4)
    )
    leaves_per_tree = (
        vantage_trees._route_to_leaves(
            tree, points, np.arange(len(points)), np.arange(0)
        )
        for tree in trees
    )
    num_comparisons = sum(
        len(members) * (len(members) + len(replicas))
        for leaves in leaves_per_tree
        for _, members, replicas in leaves
    )
    assert num_comparisons < 0.15 * len(points) ** 2 / 2


@pytest.fixture(scope="module")
def corpus():
    originals = [generate_text(seed, 400) for seed in range(40)]
    rows = list(
        enumerate(
            originals
            + [f"{text} edit {n}" for n in range(3) for text in originals[:15]]
        )
    )
    rows += [(doc_id, originals[0].upper()) for doc_id in range(100, 150)]
    edge_cases = [
        (200, None),
        (201, ""),
        (None, originals[1]),
        (None, "nameless"),
        (None, "also nameless"),
        (3, "same id"),
    ]
    return rows + edge_cases + rows[20:23] * 2


def test_groups_match_brute_force(spark, corpus):
    docs_df = create_df(spark, corpus, "doc_id bigint, text string")
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in corpus]
    groups = cluster_by_hamming_distance([value for _, value in fingerprints], 4)

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["fingerprint", "member", "component_id"], F.lit("clash"))
    )
    assert_rows(
        find_near_duplicate_groups(conflicting_df),
        [
            (doc_id, to_signed_int64(value), get_min_doc_id(value))
            for doc_id, value in fingerprints
        ],
    )
    assert find_near_duplicate_groups(docs_df.limit(0)).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_group(spark, corpus):
    docs_df = create_df(spark, corpus, "doc_id bigint, text string").withColumn(
        "member", F.lit("kept as it is")
    )
    groups = cluster_by_hamming_distance([simhash(text) for _, text in corpus], 4)
    expected = {}
    for doc_id, text in sorted(corpus, key=lambda row: (row[0] is None, row[0])):
        expected.setdefault(min(groups[simhash(text)]), (doc_id, text, "kept as it is"))
    assert len(expected) < 55
    assert_rows(drop_near_duplicates(docs_df), expected.values())
