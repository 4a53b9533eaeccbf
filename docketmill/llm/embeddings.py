"""Detect near-duplicate embeddings using a flat proximity graph with robust pruning.

1. Deduplicate identical vectors into a single node.
2. Partition the nodes into overlapping clusters and build a graph for each.
3. Merge each node's adjacency lists across its clusters.
4. In each of a node's clusters, run a range search on the merged graph, starting from the medoid and the node itself.
5. Verify every candidate pair in double precision. Tasks return spanning stars and per-node neighbour bitmaps instead
   of pairs. The bitmaps are OR-merged, so a pair is counted once regardless of which node finds it.
   In a dense group of near-duplicates, the triangle inequality verifies all links at once, and prefix sums count them.
6. Audit recall by comparing a sample of nodes with all other nodes, and widen the search if recall is too low.
   If it stays too low, fall back to an exact comparison of all pairs that the clustering cannot rule out.

Vectors are compared only if they have the same non-null label and the same dimension. Null, empty and zero vectors, and
those with a null or non-finite component, get no links. Each row counts as a separate vector, so duplicate rows are
linked to each other. Empty input produces empty output.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import acos, cos, inf, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.llm.execution import map_batches
from docketmill.llm.packets import find_run_starts
from docketmill.llm.prefix_sums import with_prefix_sums
from docketmill.llm.proximity_graph import (
    build_adjacency,
    build_graph,
    medoid,
    paired_dot_products,
    range_search,
)
from docketmill.llm.vector_shards import (
    UNLIMITED,
    explode_blocks,
    overlapping_clusters,
    unit_vectors,
)
from docketmill.operators.components import connected_components
from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize

_log = logging.getLogger(__name__)

# Also traverse points slightly outside the query radius, since they can lead to points inside it.
_RANGE_SLACK = 1.25
_ATTEMPTS = 3

# An audit with fewer linked vectors than this is unreliable, so it is retried once with a larger sample.
_LEAST_AUDITED, _AUDIT_GROWTH = 30, 10

# Conservative rounding error bounds for cosines in the graph search and for angles in double precision.
_FLOAT32_TOLERANCE = 1e-5
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class GraphSettings:
    """Settings for clustering, graph search and the recall audit.

    ``shard_size`` limits both a cluster's primary (``home``) nodes and the replicas a task loads alongside them.
    ``degree``, ``beam`` and ``alpha`` configure the graph, and ``overlap`` and ``probes`` the clustering. The audit
    collects and broadcasts ``audit_size`` vectors (ten times as many on retry) and requires a recall of at least
    ``least_recall``.
    """

    shard_size: int = 512
    overlap: float = 2.5
    probes: int = 16
    degree: int = 16
    beam: int = 20
    alpha: float = 1.2
    audit_size: int = 2000
    least_recall: float = 0.95
    is_exact: bool = False

    def widened(self) -> GraphSettings:
        wider = replace(self, overlap=2 * self.overlap + 1, probes=4 * self.probes)
        return replace(wider, degree=2 * self.degree, beam=2 * self.beam)

    def exact(self) -> GraphSettings:
        return replace(self, overlap=inf, probes=UNLIMITED, is_exact=True)


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row is not valid for comparison."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hashes = [
        F.xxhash64(F.lit(name), "label", "embedding").alias(name)
        for name in ("luck", "check")
    ]
    return F.when(is_valid, F.struct(*hashes)).alias("digest")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    blocking_key = F.concat_ws("/", F.size("embedding"), F.col("label").cast("string"))
    valid_vectors = vectors.select(
        "vec_id", "embedding", blocking_key.alias("cluster"), _vector_digest()
    ).filter("digest IS NOT NULL")
    deduplicated = valid_vectors.groupBy("digest", "cluster").agg(
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    return materialize(
        deduplicated.withColumns(
            {"node": F.monotonically_increasing_id(), "luck": F.col("digest.luck")}
        )
    )


def _repartition_and_group(rows: DataFrame, *keys: str):
    """Group by ``keys`` using the full shuffle partition count, since these stages are expensive for their size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


def _build_merged_graph(members: DataFrame, settings: GraphSettings) -> DataFrame:
    """Build a graph per cluster and merge the adjacency lists into ``(node, neighbours)``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("luck")
        points = unit_vectors(shard["embedding"]).astype(np.float32)
        nodes = shard["node"].to_numpy()
        graph = build_graph(points, settings.degree, settings.beam, settings.alpha)
        offsets = np.append(0, np.cumsum((graph >= 0).sum(axis=1)))
        return pa.table(
            {
                "node": nodes,
                "neighbours": pa.ListArray.from_arrays(
                    offsets, nodes[graph[graph >= 0]]
                ),
            }
        )

    shards = _repartition_and_group(
        members.select("cluster", "node", "luck", "embedding"), "cluster"
    )
    adjacency = shards.applyInArrow(
        build_shard_graph, "node long, neighbours array<long>"
    )
    return adjacency.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )


def _find_indices(nodes: pa.ChunkedArray, value_set: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.index_in(nodes, value_set.combine_chunks())
        .fill_null(-1)
        .to_numpy()
        .astype(int)
    )


def _find_component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given ``count`` nodes and edges ``(a, b)``."""
    roots = np.arange(count)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _encode_link_bitmaps(
    linked: np.ndarray, block: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return ``(node, root, word, bits)`` for both ends of each link.

    A neighbour in slot ``seat`` is stored as bit ``seat % 64`` of word ``seat // 64``.
    """
    nodes, slots = (
        np.concatenate([block[name], shard[name]]) for name in ("node", "seat")
    )
    query_idx, primary_idx = np.nonzero(linked)
    sources = np.append(query_idx, len(block) + primary_idx)
    targets = np.append(len(block) + primary_idx, query_idx)
    words, word_inverse = np.unique(slots >> 6, return_inverse=True)
    flat_idx = sources * len(words) + word_inverse[targets]
    order = flat_idx.argsort()
    roots = _find_component_roots(len(nodes), query_idx, len(block) + primary_idx)
    run_starts = find_run_starts(flat_idx[order])
    node_idx, word_idx = np.divmod(flat_idx[order[run_starts]], len(words))
    bits = np.bitwise_or.reduceat(1 << (slots[targets[order]] & 63), run_starts)
    return pa.table(
        {
            "node": nodes[node_idx],
            "root": nodes[roots[node_idx]],
            "word": words[word_idx],
            "bits": bits,
        }
    )


def _mask_pairs_counted_in_balls(block: pa.Table, shard: pa.Table) -> np.ndarray:
    """Mask the pairs counted by ``_count_links_in_balls``, where the query's primary ball contains the other node."""
    mask = np.zeros((len(block), len(shard)), bool)
    replica_rows, ball_ids = (
        func(shard["visited"]).to_numpy()
        for func in (pc.list_parent_indices, pc.list_flatten)
    )
    query_idx, match_idx = np.nonzero(
        block["ball"].fill_null(0).to_numpy()[:, None] == ball_ids
    )
    mask[query_idx, replica_rows[match_idx]] = (
        block["luck"].to_numpy()[query_idx]
        < shard["luck"].to_numpy()[replica_rows[match_idx]]
    )
    return mask


def _find_dense_group(
    queries: np.ndarray, primaries: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the queries that need no graph search and for the core of primary nodes near the medoid.

    By the triangle inequality, these queries are linked to every core node and to no other primary node.
    """
    centre = primaries[medoid(primaries)]
    max_angle = acos(threshold)
    query_angles, primary_angles = (
        np.arccos(np.clip(vectors @ centre, -1, 1)) for vectors in (queries, primaries)
    )
    is_core = primary_angles <= max(max_angle / 2, primary_angles.min())
    matches_core = (
        query_angles + primary_angles[is_core].max() < max_angle - _ANGLE_TOLERANCE
    )
    return (
        matches_core
        & (
            primary_angles[~is_core].min(initial=np.inf) - query_angles
            > max_angle + _ANGLE_TOLERANCE
        ),
        is_core,
    )


def _range_search(
    queries: np.ndarray,
    query_positions: np.ndarray,
    shard: pa.Table,
    points: np.ndarray,
    threshold: float,
    beam: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return candidate pairs from a range search over this cluster's subgraph of the merged graph."""
    sources = pc.list_parent_indices(shard["neighbours"]).to_numpy()
    targets = _find_indices(pc.list_flatten(shard["neighbours"]), shard["node"])
    local_edges = np.flatnonzero(targets >= 0)[
        targets[targets >= 0].argsort(kind="stable")
    ]
    graph = build_adjacency(len(shard), sources[local_edges], targets[local_edges])
    entry_points = np.column_stack(
        [np.full(len(queries), medoid(points)), query_positions]
    )
    relaxed_threshold = (
        cos(min(_RANGE_SLACK * acos(threshold), pi)) - _FLOAT32_TOLERANCE
    )
    return range_search(
        np.float32(queries),
        np.float32(points),
        graph,
        entry_points,
        beam,
        relaxed_threshold,
    )


def _search_block(
    block: pa.Table, shard: pa.Table, threshold: float, settings: GraphSettings
) -> pa.Table:
    """Return bitmaps of the verified links between a block of queries and a cluster's primary nodes."""
    if not len(block):
        return pa.table(
            dict.fromkeys(("node", "root", "word", "bits"), np.empty(0, np.int64))
        )
    points = unit_vectors(shard["embedding"])
    queries = unit_vectors(block["embedding"])
    is_primary = shard["home"].to_numpy()
    if settings.is_exact:
        linked = queries @ points.T >= threshold
    else:
        is_resolved, is_core = _find_dense_group(queries, points[is_primary], threshold)
        linked = np.zeros((len(block), len(shard)), bool)
        unresolved = np.flatnonzero(~is_resolved)
        linked[np.ix_(is_resolved, np.flatnonzero(is_primary)[is_core])] = True
        query_positions = _find_indices(block["node"], shard["node"])[unresolved]
        for query_idx, point_idx in _range_search(
            queries[unresolved],
            query_positions,
            shard,
            points,
            threshold,
            settings.beam,
        ):
            linked[unresolved[query_idx], point_idx] = (
                paired_dot_products(queries, unresolved[query_idx], points, point_idx)
                >= threshold
            )
    is_not_self = block["node"].to_numpy()[:, None] != shard["node"].to_numpy()
    return _encode_link_bitmaps(
        linked & is_primary & is_not_self & ~_mask_pairs_counted_in_balls(block, shard),
        block,
        shard,
    )


def _count_links_in_balls(members: DataFrame) -> DataFrame:
    """Count links within balls, where every member is linked to all of the ball's primary nodes.

    A pair is counted here only if the primary node has the lower ``luck`` hash.
    """
    copies = F.col("copies")
    primary_flag = F.col("home").cast("long")
    weights = {"links": copies, "partners": F.lit(1)}
    values = weights | {
        f"home_{name}": primary_flag * weight for name, weight in weights.items()
    }
    totals = [F.sum(weight).alias(f"all_{name}") for name, weight in weights.items()]
    root = F.min(F.when(F.col("home"), F.col("node"))).alias("root")
    balls = materialize(members.groupBy("cluster").agg(root, *totals))
    prefix_sums = with_prefix_sums(
        members.drop("embedding"), values, ["luck"], within=["cluster"]
    )

    def build_count(name: str) -> Column:
        suffix_sum = F.col(f"all_{name}") - F.col(name) - weights[name]
        return (F.col(f"home_{name}") + primary_flag * suffix_sum).alias(name)

    with_roots = join_lookup(
        prefix_sums, balls.filter("root IS NOT NULL"), "cluster", like=members
    )
    return with_roots.select("node", "root", *map(build_count, weights))


def _assign_node_slots(shards: DataFrame, balls: DataFrame | None) -> DataFrame:
    """Assign each node a bitmap slot (``seat``), contiguous within its primary cluster.

    Also attach the node's primary ``ball`` and the balls it is replicated to (``visited``).
    """
    primaries = (
        shards.filter("home").select("cluster", "node", "copies").repartition("cluster")
    )
    slots = primaries.sortWithinPartitions("cluster", "node").select(
        "node", "copies", F.monotonically_increasing_id()
    )
    ball_id = F.xxhash64("cluster")
    ball_members = shards.limit(0) if balls is None else balls
    primary_ball = F.max(F.when(F.col("home"), ball_id))
    replica_balls = F.collect_list(F.when(~F.col("home"), ball_id))
    memberships = ball_members.groupBy("node").agg(
        primary_ball.alias("ball"), replica_balls.alias("visited")
    )
    return materialize(
        slots.toDF("node", "copies", "seat").join(memberships, "node", "left")
    )


def _count_neighbours(bitmaps: DataFrame, slots: DataFrame) -> DataFrame:
    """Merge all tasks' bitmaps into ``(node, root, links, partners)``. Each copy of a neighbour counts as one link."""
    extra_copies = F.struct(
        (F.col("seat") % 64).cast("int").alias("bit"),
        (F.col("copies") - 1).alias("copies"),
    )
    duplicates = (
        slots.filter("copies > 1")
        .groupBy(F.shiftright("seat", 6).alias("word"))
        .agg(F.collect_list(extra_copies))
    )
    merged = bitmaps.groupBy("node", "word").agg(F.bit_or("bits").alias("bits"))
    neighbour_count = F.bit_count("bits").cast("long")
    link_count = F.aggregate(
        "copied",
        neighbour_count,
        lambda acc, slot: acc + F.getbit("bits", slot["bit"]) * slot["copies"],
    )
    joined = join_lookup(
        merged, duplicates.toDF("word", "copied"), "word", "left", like=bitmaps
    )
    counts = joined.groupBy("node").agg(
        F.sum(F.coalesce(link_count, neighbour_count)).alias("links"),
        F.sum(neighbour_count).alias("partners"),
    )
    star_edges = bitmaps.select("node", "root", F.lit(0), F.lit(0)).distinct()
    return counts.selectExpr("node", "node AS root", "links", "partners").union(
        star_edges
    )


def _count_links_in_shards(
    members: DataFrame, slots: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    num_blocks = F.greatest(
        F.ceil((F.col("rows") - F.col("homes")) / settings.shard_size), F.lit(1)
    )
    # Co-locate replicas whose slots share a bitmap word, so the bitmaps of a large group stay dense.
    block_id = F.when(F.col("home"), 0).otherwise(
        F.pmod(F.xxhash64("cluster", F.shiftright("seat", 6)), num_blocks)
    )
    members = members.join(slots.drop("copies"), "node").withColumn("block", block_id)
    graph_nodes = members.filter("block = 0")
    shards = graph_nodes.join(
        _build_merged_graph(graph_nodes, settings), "node"
    ).withColumn("block", explode_blocks(num_blocks))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_block(block, shard.sort_by("luck"), threshold, settings)

    # toDF assigns new column IDs so that Spark can disambiguate the two sides of the cogroup.
    queries = _repartition_and_group(
        members.filter("seeking").toDF(*members.columns), "cluster", "block"
    )
    cogrouped = queries.cogroup(
        _repartition_and_group(shards.toDF(*shards.columns), "cluster", "block")
    )
    bitmaps = cogrouped.applyInArrow(
        search, "node long, root long, word long, bits long"
    )
    return _count_neighbours(materialize(bitmaps), slots)


def _search_neighbours(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return ``(node, root, links, partners)``, with multiple rows per node.

    ``links`` counts neighbouring vectors, including duplicates, and ``partners`` counts distinct neighbouring nodes.
    """
    projected = nodes.select("cluster", "node", "luck", "embedding", "copies")
    radius = sqrt(2 - 2 * threshold)
    shards, balls = overlapping_clusters(
        projected, settings.shard_size, radius, settings.overlap, settings.probes
    )
    link_counts = _count_links_in_shards(
        shards, _assign_node_slots(shards, balls), threshold, settings
    )
    return materialize(
        link_counts
        if balls is None
        else link_counts.unionByName(_count_links_in_balls(balls))
    )


def _count_exact_neighbours(
    nodes: DataFrame, threshold: float, audit_size: int
) -> DataFrame:
    """Compute ``(node, true_partners)`` by brute force for a hash-based sample, omitting nodes with no neighbours."""
    projected = nodes.select("cluster", "node", "luck", "embedding")
    sample = projected.orderBy(F.xxhash64("luck")).limit(audit_size).toArrow()
    samples_by_cluster = {}
    for cluster in sample["cluster"].unique():
        cluster_sample = sample.filter(pc.equal(sample["cluster"], cluster))
        samples_by_cluster[cluster.as_py()] = cluster_sample[
            "node"
        ].to_numpy(), unit_vectors(cluster_sample["embedding"])
    sample_broadcast = nodes.sparkSession.sparkContext.broadcast(samples_by_cluster)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, 512)
            for batch in batches
            for start in range(0, len(batch), 512)
        ):
            for cluster in (
                sample_broadcast.value.keys() & chunk["cluster"].unique().to_pylist()
            ):
                (sample_nodes, queries), rows = sample_broadcast.value[
                    cluster
                ], chunk.filter(pc.equal(chunk["cluster"], cluster))
                is_match = queries @ unit_vectors(rows["embedding"]).T >= threshold
                match_counts = (
                    is_match & (sample_nodes[:, None] != rows["node"].to_numpy())
                ).sum(axis=1)
                yield pa.record_batch(
                    {"node": sample_nodes, "partners": match_counts}
                ).filter(match_counts > 0)

    counts = map_batches(projected, count_matches, "node long, partners long")
    return materialize(
        counts.groupBy("node").agg(F.sum("partners").alias("true_partners"))
    )


def _estimate_recall(link_counts: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the lower of the sample's micro- and macro-averaged recall, or None if the sample has no links."""
    joined = ground_truth.join(
        link_counts.groupBy("node").agg(F.sum("partners").alias("partners")),
        "node",
        "left",
    ).fillna(0)
    micro_recall = F.sum("partners") / F.sum("true_partners")
    macro_recall = F.avg(F.col("partners") / F.col("true_partners"))
    return joined.agg(F.least(micro_recall, macro_recall)).first()[0]


def _search_with_recall_audit(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float | None]:
    ground_truth = _count_exact_neighbours(nodes, threshold, settings.audit_size)
    current_settings = settings
    if ground_truth.count() < _LEAST_AUDITED and nodes.count() > settings.audit_size:
        ground_truth = _count_exact_neighbours(
            nodes, threshold, _AUDIT_GROWTH * settings.audit_size
        )
    for _ in range(_ATTEMPTS):
        link_counts = _search_neighbours(nodes, threshold, current_settings)
        if (
            recall := _estimate_recall(link_counts, ground_truth)
        ) is None or recall >= settings.least_recall:
            return link_counts, recall
        _log.warning(
            "The audit found a recall of only %.3f under %s.", recall, current_settings
        )
        current_settings = current_settings.widened()
    link_counts = _search_neighbours(nodes, threshold, settings.exact())
    return link_counts, _estimate_recall(link_counts, ground_truth)


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept, audited_recall)`` for each ``(vec_id, embedding, label)`` row.

    Pairs with a cosine similarity below ``threshold`` are never linked. ``component_id`` is the minimum ``vec_id`` in
    the row's connected component, and ``kept`` is true if that is the row's own ID. Null IDs sort last.
    ``audited_recall`` is null if no audited vector has a neighbour, since recall cannot be measured in that case.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    nodes = _deduplicate_vectors(vectors)
    link_counts, recall = _search_with_recall_audit(nodes, threshold, settings)
    components = connected_components(
        link_counts.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    min_ids = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("linked_first"))
    )
    link_totals = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = join_lookup(components, min_ids, "component").join(
        link_totals, "node", "left"
    )
    per_node = nodes.join(linked_nodes, "node", "left").select(
        "digest",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("linked_first", "first_id").alias("first_id"),
    )
    component_id = F.coalesce("first_id", "vec_id")
    return join_lookup(
        vectors.select("vec_id", _vector_digest()), per_node, "digest", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )
