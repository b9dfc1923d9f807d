"""Exact radius search over 64-bit fingerprints with vantage-point trees (Yianilos, SODA 1993).

A node splits fingerprints by their Hamming distance to a vantage point. By the triangle inequality, a fingerprint
further than the search radius from the boundary cannot match any on the other side.

Distances over all 64 bits concentrate so tightly around 32 that a radius of 4 prunes little. However, if the bits are
divided into thirds, two fingerprints within 4 bits are within 1, 1 or 0 bits respectively on at least one third. Each
third therefore gets a tree, which uses that third with its smaller radius, or all bits where that splits better.

Even with a radius of 1, the work per fingerprint doubles each time the corpus grows eightfold. A very large corpus
uses 31 trees instead, each on about half of the bits, such that two matching fingerprints agree on all bits of at least
one tree (Pagh, SODA 2016). The base cost is higher, but the cost per fingerprint stays constant until those 2^32 values
are densely populated.

The top of each tree is fitted on a sample, and its leaves define the shards. Each fingerprint is a member of one shard
and is also sent as a query (a ``guest`` row) to the earlier shards whose boundary is within its radius. Each shard
builds a subtree over its members and streams the queries through it. The sample only affects shard balance; every pair
is found regardless of the trees' shape.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadbay.functions.buffers import sizes_to_offsets
from loadbay.session import materialize

_TREES = 3
_LEAF_SIZE = 128
_VANTAGE_TRIALS = 8
_CHUNK = 1 << 20
_LEAST_SHARD = 1 << 10
_MOST_SHARD = 1 << 18
_JUDGED_PER_SPLIT = 1 << 12
_MAX_COVERING_RADIUS = 5
_SAMPLED_PER_SHARD, _MOST_SAMPLED = 32, 1 << 20
_EMPTY_INDICES = np.empty(0, np.int64)


class _HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with ``radius`` as the maximum distance for a match."""

    mask: np.uint64
    radius: int


class _Split(NamedTuple):
    """A node sending fingerprints within ``boundary`` of ``vantage`` to ``inner``. Children are splits or leaf ids."""

    measure: _HammingMetric
    vantage: np.uint64
    boundary: int
    inner: "_Split | int"
    outer: "_Split | int"


def _build_forest_metrics(radius: int) -> list[tuple[_HammingMetric, _HammingMetric]]:
    """Return each tree's masked metric and the full metric. A pair outside all masked radii is outside ``radius``."""
    num_trees = min(_TREES, radius + 1)
    full_metric = _HammingMetric(np.uint64(2**64 - 1), radius)
    masks = (
        np.uint64(sum(1 << bit for bit in range(tree, 64, num_trees)))
        for tree in range(num_trees)
    )
    return [
        (_HammingMetric(mask, (radius - tree) // num_trees), full_metric)
        for tree, mask in enumerate(masks)
    ]


def _build_covering_forest_metrics(
    radius: int,
) -> list[tuple[_HammingMetric, _HammingMetric]]:
    """Return metrics like ``_build_forest_metrics``, but for more trees, each with a masked radius of 0.

    Each bit has a label of ``radius`` + 1 binary digits, and tree ``t`` uses the bits whose label shares an odd
    number of set bits with ``t``. For any ``radius`` labels, some ``t`` is orthogonal to all of them.
    """
    num_trees = 2 ** (radius + 1) - 1
    full_metric = _HammingMetric(np.uint64(2**64 - 1), radius)
    labels = {1 << bit: bit % num_trees + 1 for bit in range(64)}
    masks = (
        sum(bit for bit in labels if (labels[bit] & tree).bit_count() % 2)
        for tree in range(1, num_trees + 1)
    )
    return [(_HammingMetric(np.uint64(mask), 0), full_metric) for mask in masks]


def _find_best_split(
    points: np.ndarray, metric: _HammingMetric
) -> tuple[float, _HammingMetric, np.uint64, int]:
    """Pick from sampled vantage points, preferring few comparisons and a balanced split to keep the tree shallow."""
    points = points[:: -(-len(points) // _JUDGED_PER_SPLIT)]
    candidates = points[:: -(-len(points) // _VANTAGE_TRIALS)]
    distances = np.bitwise_count((candidates[:, None] ^ points) & metric.mask)
    distance_cdf = np.cumsum(
        [np.bincount(row, minlength=65 + metric.radius) for row in distances], axis=1
    ) / len(points)
    inner_frac = distance_cdf[:, :65]
    query_frac = distance_cdf[:, metric.radius :]
    cost = np.where(
        inner_frac < 1,
        inner_frac * query_frac + (1 - inner_frac) ** 2 + abs(inner_frac - 0.5),
        np.inf,
    )
    best_index, boundary = np.unravel_index(cost.argmin(), cost.shape)
    return cost.min(), metric, candidates[best_index], int(boundary)


def _build_tree(
    points: np.ndarray, leaf_size: int, metrics: tuple[_HammingMetric, ...]
) -> tuple[_Split | int, int]:
    """Build a tree over distinct fingerprints and return its root and leaf count."""
    leaf_ids = count()

    def build_subtree(points: np.ndarray) -> _Split | int:
        if len(points) <= leaf_size:
            return next(leaf_ids)
        _, metric, vantage, boundary = min(
            _find_best_split(points, metric) for metric in metrics
        )
        is_inner = np.bitwise_count((points ^ vantage) & metric.mask) <= boundary
        return _Split(
            metric,
            vantage,
            boundary,
            build_subtree(points[is_inner]),
            build_subtree(points[~is_inner]),
        )

    return build_subtree(points), next(leaf_ids)


def _route_to_leaves(
    node: _Split | int, points: np.ndarray, members: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each leaf id with the indices of its members and of the queries to compare against them.

    Only outer members are sent across a boundary as queries, so each pair of members is compared in at most one leaf.
    """
    if not len(members) + len(queries):
        return
    if isinstance(node, int):
        yield node, members, queries
        return
    mask, radius = node.measure
    member_dists, query_dists = (
        np.bitwise_count((points[indices] ^ node.vantage) & mask)
        for indices in (members, queries)
    )
    is_outer = member_dists > node.boundary
    max_dist = node.boundary + radius
    inner_queries = np.concatenate(
        [
            members[is_outer & (member_dists <= max_dist)],
            queries[query_dists <= max_dist],
        ]
    )
    yield from _route_to_leaves(node.inner, points, members[~is_outer], inner_queries)
    yield from _route_to_leaves(
        node.outer,
        points,
        members[is_outer],
        queries[query_dists > node.boundary - radius],
    )


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into chunks of about ``_CHUNK`` rows."""
    buffer, num_rows = [], 0
    for array in arrays:
        buffer.append(array)
        num_rows += len(array)
        if num_rows >= _CHUNK:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.concatenate(buffer)


def _find_pairs_within_radius(
    points: np.ndarray, queries: np.ndarray, members: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    step = (_CHUNK >> 4) // _LEAF_SIZE
    for start in range(0, len(queries), step):
        is_match = (
            np.bitwise_count(
                points[members, None] ^ points[queries[start : start + step]]
            )
            <= radius
        )
        if is_match.any():
            member_indices, query_indices = np.nonzero(is_match)
            yield np.stack(
                [members[member_indices], queries[start + query_indices]], axis=1
            )


def _build_spanning_edges(
    points: np.ndarray, pairs: Iterable[np.ndarray]
) -> pa.RecordBatch:
    """Use union-find to reduce the pairs to at most one edge per point, preserving connected components."""
    roots = np.arange(len(points))
    for edges in _coalesce_arrays(pairs):
        left = roots[edges[:, 0]]
        right = roots[edges[:, 1]]
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            left, right = roots[left], roots[right]
    has_parent = roots != np.arange(len(points))
    signed_points = points.view(np.int64)
    return pa.record_batch(
        {"a": signed_points[has_parent], "b": signed_points[roots[has_parent]]}
    )


def _search_shard(
    shard_points: np.ndarray,
    query_batches: Iterable[np.ndarray],
    metrics: tuple[_HammingMetric, _HammingMetric],
) -> Iterator[pa.RecordBatch]:
    tree, _ = _build_tree(shard_points, _LEAF_SIZE, metrics)
    shard_indices = np.arange(len(shard_points))
    radius = metrics[-1].radius
    members_by_leaf = {
        leaf: members
        for leaf, members, _ in _route_to_leaves(
            tree, shard_points, shard_indices, _EMPTY_INDICES
        )
    }

    def find_edges(
        points: np.ndarray, members: np.ndarray, queries: np.ndarray
    ) -> pa.RecordBatch:
        assignments = _route_to_leaves(tree, points, members, queries)
        pairs = (
            _find_pairs_within_radius(
                points, np.concatenate(groups), members_by_leaf[leaf], radius
            )
            for leaf, *groups in assignments
        )
        return _build_spanning_edges(points, chain.from_iterable(pairs))

    yield find_edges(shard_points, shard_indices, _EMPTY_INDICES)
    for chunk in _coalesce_arrays(query_batches):
        yield find_edges(
            np.concatenate([shard_points, chunk]),
            _EMPTY_INDICES,
            len(shard_points) + np.arange(len(chunk)),
        )


def find_similarity_edges(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int | None = None,
    cover_from: int = 1 << 28,
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as the graph of all pairs within ``radius`` bits.

    ``fingerprints`` is one materialized column of distinct, non-null longs. Every matching pair is found, but each task
    reduces its pairs to a spanning forest, so a dense cluster produces as many edges per tree as it has members.

    With at least ``cover_from`` fingerprints, radii up to 5 use the larger covering forest, which gives the same
    components. By default each tree has one shard per core, sized at 1,024 to 262,144 fingerprints for every three
    trees. The sample has 32 fingerprints per shard, capped at 2^20 in total.
    """
    cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    total = fingerprints.count()
    forest_metrics = (
        _build_covering_forest_metrics(radius)
        if total >= cover_from and radius <= _MAX_COVERING_RADIUS
        else _build_forest_metrics(radius)
    )
    shard_size = shard_size or int(
        np.clip(total // cores, _LEAST_SHARD, _MOST_SHARD)
    ) * max(1, len(forest_metrics) // _TREES)
    fraction = min(1.0, _SAMPLED_PER_SHARD / shard_size, _MOST_SAMPLED / max(total, 1))
    sample = (
        fingerprints.sample(fraction, seed=0).toArrow()[0].to_numpy().view(np.uint64)
    )
    routing_trees, leaf_counts = zip(
        *(
            _build_tree(sample, 3 * _SAMPLED_PER_SHARD // 2, metrics)
            for metrics in forest_metrics
        )
    )
    shard_offsets = sizes_to_offsets(leaf_counts)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in _coalesce_arrays(batch[0].to_numpy() for batch in batches):
            for tree, shard_offset in zip(routing_trees, shard_offsets):
                for leaf, *groups in _route_to_leaves(
                    tree, points.view(np.uint64), np.arange(len(points)), _EMPTY_INDICES
                ):
                    point_lists = pa.ListArray.from_arrays(
                        sizes_to_offsets([*map(len, groups)]),
                        points[np.concatenate(groups)],
                    )
                    shard = np.full(2, shard_offset + leaf, np.int32)
                    yield pa.record_batch(
                        {"shard": shard, "guest": [False, True], "points": point_lists}
                    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_rows = (
            zip(batch["shard"].to_pylist(), batch["guest"].to_pylist(), batch["points"])
            for batch in batches
        )
        shard_points = _EMPTY_INDICES
        for (shard, is_query), group in groupby(
            chain.from_iterable(batch_rows), key=lambda row: row[:2]
        ):
            arrays = (
                points.values.to_numpy().view(np.uint64) for _, _, points in group
            )
            if not is_query:
                shard_points = np.concatenate(list(arrays))
            elif len(shard_points):
                yield from _search_shard(
                    shard_points,
                    arrays,
                    forest_metrics[shard_offsets.searchsorted(shard, "right") - 1],
                )

    assignments = fingerprints.mapInArrow(
        assign_shards, "shard int, guest boolean, points array<bigint>"
    )
    shards = assignments.repartitionById(
        sum(leaf_counts), "shard"
    ).sortWithinPartitions("shard", "guest")
    # A retried task may produce different spanning edges, so materialize each task's output as a whole.
    return materialize(shards.mapInArrow(search_partition, "a bigint, b bigint"))
