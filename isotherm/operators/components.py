"""Connected components of a graph with 64-bit integer node IDs."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, struct

from isotherm.operators.skew import salted_join
from isotherm.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges``, which has columns ``node`` and ``other``.

    Each component is labelled with one of its node IDs. In each pass, tasks find the local components
    of each Arrow batch of edges. Nodes that appear in several batches link those components, forming
    a much smaller contracted graph for the next pass. A task holds only one batch in memory at a time,
    regardless of component size or node degree.
    """
    labels_by_pass = []
    while True:
        symmetric_edges = edges.select(
            inline(array(_edge("node", "other"), _edge("other", "node")))
        )
        roots = checkpoint(
            symmetric_edges.repartitionByRange("node", "other")
            .sortWithinPartitions("node", "other")
            .mapInArrow(
                partial(_merge_batches, seed=len(labels_by_pass)),
                "node long, root long",
            )
        )
        labels = roots.groupBy("node").agg(F.min("root").alias("component"))
        labels_by_pass.append(labels)
        edges = (
            roots.join(labels, "node")
            .filter(col("root") != col("component"))
            .select(col("root").alias("node"), col("component").alias("other"))
            .distinct()
        )
        if edges.isEmpty():
            break

    components = labels_by_pass.pop()
    for labels in reversed(labels_by_pass):
        label_mapping = components.select(
            col("node").alias("component"), col("component").alias("merged_into")
        )
        joined = salted_join(labels, label_mapping, ["component"], ["node"], "left")
        components = checkpoint(
            joined.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return components


def _edge(src_col: str, dst_col: str) -> Column:
    return struct(col(src_col).alias("node"), col(dst_col).alias("other"))


def _merge_batches(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """For each batch of edges, yield its nodes with the roots of their batch-local components.

    All batches in a pass prioritize roots in the same pseudorandom order, so adjacent batches tend
    to choose the same root regardless of how node IDs are assigned.
    """
    hash_multiplier = np.random.default_rng(seed).integers(2**63, dtype=np.int64) | 1
    for batch in batches:
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        _, first_indices, ranks = np.unique(
            endpoints * hash_multiplier, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[_find_component_roots(*ranks.reshape(2, -1), len(nodes))],
            }
        )


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node in ``0 .. num_nodes - 1`` to the smallest node in its component."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
