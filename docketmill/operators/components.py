"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a representative, the locally reachable node with the smallest hash, and
contracts the graph onto those representatives. In expectation this removes at least a quarter of the nodes, so
even a chain of n nodes takes about log(n) iterations. Local reachability covers everything connected to a node
within one task's edges, not just its neighbours, so in practice it converges much faster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.operators.skew import join_lookup
from docketmill.runtime import (
    materialize,
    release_materialized,
    register_pickle_by_value,
)

_MAX_EDGES_IN_MEMORY = 1_000_000

register_pickle_by_value(__name__)


def _local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the node with the smallest hash in its connected component within ``edges``."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = np.concatenate([edges["hash_a"].to_numpy(), edges["hash_b"].to_numpy()])
    hashes, first_indices, inverse_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    a, b = inverse_indices.reshape(2, -1)
    root = np.arange(len(hashes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a][roots_differ]
        b = root[b][roots_differ]
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {"node": nodes, "component": nodes[root], "hash": hashes[root]}
    )


def _choose_components(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    def find_partition_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), edges_in_memory):
                buffer.append(batch.slice(start, edges_in_memory))
                if sum(map(len, buffer)) >= edges_in_memory:
                    yield _local_components(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield _local_components(pa.Table.from_batches(buffer))

    # For a fixed seed this hash is collision-free on 64-bit ids, so it uniquely identifies the node.
    hashed = edges.withColumns(
        {
            f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    candidates = hashed.mapInArrow(
        find_partition_components, "node bigint, component bigint, hash bigint"
    )
    return candidates.groupBy("node").agg(
        F.min_by("component", "hash").alias("component")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the node ids in ``columns`` with their component ids, leaving unmapped nodes unchanged."""
    relabelled = df
    for column in columns:
        relabelled = join_lookup(
            relabelled, mapping.toDF(column, "new_name"), column, "left", like=df
        )
        relabelled = relabelled.withColumn(
            column, F.coalesce("new_name", column)
        ).select(*df.columns)
    return relabelled


def connected_components(
    edges: DataFrame, edges_in_memory: int = _MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``(node, component)`` for each node in the bigint edge list ``(a, b)``, ignoring self-loops.

    A component's id is the id of one of its nodes. Each task buffers about ``edges_in_memory`` edges at a time.
    """
    edges = materialize(_canonicalize_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_choose_components(edges, len(mappings), edges_in_memory))
        )
        previous_edges = edges
        edges = materialize(
            _canonicalize_edges(_relabel_nodes(edges, mappings[-1], "a", "b"))
        )
        release_materialized(previous_edges)
    # Compose the mappings in reverse, starting from the smallest, so that each is joined only once.
    components = mappings.pop()
    while mappings:
        mapping, next_mapping = mappings.pop(), components
        components = materialize(_relabel_nodes(mapping, next_mapping, "component"))
        release_materialized(mapping)
        release_materialized(next_mapping)
    return components
