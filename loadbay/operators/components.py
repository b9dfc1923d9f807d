"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the node that has the minimum hash among itself and its neighbours. This
shrinks the graph by a constant factor regardless of topology, so long chains converge in O(log n) iterations.
High-degree nodes do not cause skew, because label selection uses partial aggregation.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.frames import join_summary
from loadbay.session import materialize


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    ranked = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in "ab"
    ]
    return materialize(
        candidates.groupBy("node").agg(
            F.min(F.least(*ranked))["name"].alias("component")
        )
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_summary(df, labels.toDF(column, "new_name"), [column], "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


def _label_components_locally(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Label a small graph in memory by repeatedly linking each root to its smallest neighbour and compressing paths."""
    if not (frames := list(batches)):
        return
    node_indices, nodes = pd.factorize(pd.concat(frames).to_numpy().ravel())
    endpoints = node_indices.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while (endpoints[:, 0] != endpoints[:, 1]).any():
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pd.DataFrame({"node": nodes, "component": nodes[roots]})


def connected_components(edges: DataFrame, max_local_edges: int = 200_000) -> DataFrame:
    """Map each ``node`` in the ``a``-``b`` edge list to a representative of its ``component``, ignoring self-loops.

    Once at most ``max_local_edges`` edges remain, a single task finishes the job to avoid many small iterations.
    """
    edges = _deduplicate_edges(edges)
    label_mappings = []
    while edges.count() > max_local_edges:
        label_mappings.append(_choose_component_labels(edges, seed=len(label_mappings)))
        edges = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
            )
        )
    labels = edges.coalesce(1).mapInPandas(
        _label_components_locally, edges.toDF("node", "component").schema
    )
    for mapping in reversed(label_mappings):
        labels = materialize(
            _relabel_nodes(mapping, "component", labels).select("node", "component")
        )
    return labels
