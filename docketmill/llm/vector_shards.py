"""Partition a table of vectors into overlapping clusters of bounded size.

Each vector is a primary member (``home``) of its nearest centroid's cluster, and is replicated to the few nearest
other clusters whose boundary it lies close to. A cluster with too many primary members is split again by k-means,
which breaks up both skewed labels and large groups of near-duplicates. A cluster may have any number of replicas, so
its rows are always processed in blocks.

Splitting a large group of near-duplicates would replicate each member to every subcluster. So a split first isolates
such a group as a ball, small enough that all vectors inside it are neighbours. These need no pairwise comparison: only
the surrounding vectors are replicated to the ball's subclusters, and the rows routed grow linearly with group size.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize

# The maximum number of clusters (and of balls) per split, and the approximate sample size for fitting their centres.
_MAX_CENTROIDS = 256
_FIT_SAMPLE_SIZE = 8192
_ROWS_PER_ROUTING_BLOCK = 4096
_KMEANS_ITERATIONS = 5
_MIN_BALL_SAMPLES = 8
UNLIMITED = 1 << 62
_FITTED_COLUMNS = ("balls", "centres")

# A safe bound on the rounding error of a distance in double precision.
_DISTANCE_TOLERANCE = 1e-6

# Score noise, just above rounding error. It spreads same-direction vectors across clusters, so splitting terminates.
_JITTER = 1e-6


class Clusters(NamedTuple):
    """Cluster assignments: one row per node and assigned cluster, with ``home`` marking the primary assignment.

    ``shards`` adds the cluster's ``homes`` and ``rows`` counts, and ``seeking``: whether the node must still be
    compared with its primary members. ``balls`` holds the nodes inside each ball, or is None if there are no balls.
    """

    shards: DataFrame
    balls: DataFrame | None


def unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a float64 matrix with L2-normalised rows."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_block(num_blocks: Column) -> Column:
    """Hash a cluster's rows evenly into ``num_blocks`` blocks."""
    return F.pmod(F.xxhash64("cluster", "luck"), num_blocks)


def explode_blocks(num_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_blocks - 1))


def _fit_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run spherical k-means, initialised from the first points. The points are assumed to be in random order."""
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ others.T, 0))


def _is_inside_ball(distances: np.ndarray, radius: float) -> np.ndarray:
    """Test ball membership from the ``distances`` to its centre.

    By the triangle inequality, any two vectors inside one ball are within ``radius`` of each other.
    """
    return distances < radius / 2 - _DISTANCE_TOLERANCE


def _find_balls(
    points: np.ndarray, radius: float, size_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres of balls containing more than ``size_threshold`` points, and the unassigned points."""
    balls, unassigned = [], np.ones(len(points), bool)
    for is_near in _pairwise_distances(points[:_MAX_CENTROIDS], points) <= radius:
        if (candidates := is_near & unassigned).sum() > size_threshold:
            centre = _fit_centroids(points[candidates], 1)[0]
            if (
                inside := _is_inside_ball(_pairwise_distances(points, centre), radius)
                & unassigned
            ).sum() > size_threshold:
                balls.append(centre)
                unassigned &= ~inside
    return np.reshape(balls, (-1, points.shape[1])), points[unassigned]


def _fit_cluster(sample: pa.Table, shard_size: int, radius: float) -> pa.Table:
    """Fit a cluster's balls, and centroids for its remaining primary members.

    Primary members of an existing ball have ``seeking`` set to false and never form another ball.
    """
    points = unit_vectors(sample["embedding"])
    sample_weight = sample["homes"][0].as_py() / len(sample)
    size_threshold = (
        max(shard_size / sample_weight, _MIN_BALL_SAMPLES)
        if sample["seeking"][0].as_py()
        else len(points)
    )
    balls, remaining = _find_balls(points, radius, size_threshold)
    num_centroids = min(
        _MAX_CENTROIDS, ceil(2 * sample_weight * len(remaining) / shard_size)
    )
    centroids = _fit_centroids(remaining, num_centroids) if num_centroids else balls[:1]
    return pa.table(
        {
            "cluster": sample["cluster"][:1],
            "balls": [balls.tobytes()],
            "centres": [centroids.tobytes()],
        }
    )


def _route_block(
    block: pa.Table, model: pa.Table, radius: float, overlap: float
) -> pa.Table:
    """Emit each row once per ball and centroid it is assigned to. In combined matrices, ball columns come first."""
    points = unit_vectors(block["embedding"])
    num_rows = len(block)
    balls, centroids = (
        np.frombuffer(model[name][0].as_py()).reshape(-1, points.shape[1])
        for name in _FITTED_COLUMNS
    )
    scores = points @ centroids.T + _JITTER * np.random.default_rng(0).random(
        (num_rows, len(centroids))
    )
    nearest = scores.argmax(axis=1)
    margin = radius * min(1, overlap / sqrt(points.shape[1]))
    score_gaps = scores.max(axis=1, keepdims=True) - scores
    near_boundary = (
        score_gaps
        <= margin * _pairwise_distances(centroids, centroids)[nearest] + 2 * _JITTER
    )
    probes = block["probes"].to_numpy()[:, None] // (
        1 + score_gaps.argsort(axis=1).argsort(axis=1)
    )

    ball_distances = _pairwise_distances(points, balls)
    inside = _is_inside_ball(ball_distances, radius)
    primary = np.hstack([inside, nearest[:, None] == np.arange(len(centroids))]).argmax(
        axis=1
    )
    needs_search = block["seeking"].to_numpy()
    assignments = (
        np.hstack([ball_distances <= 1.5 * radius, near_boundary & (probes > 0)])
        & needs_search[:, None]
    )
    assignments[np.arange(num_rows), primary] = True

    row, child = np.nonzero(assignments)
    is_ball_member = np.pad(inside, [(0, 0), (0, len(centroids))])[row, child]
    parent = block["cluster"][0].as_py()
    updates = {
        "cluster": pa.array(
            [f"{i}.{parent}" for i in range(assignments.shape[1])]
        ).take(child),
        "home": block["home"].to_numpy()[row] & (child == primary[row]),
        "seeking": needs_search[row] & ~is_ball_member,
        "settled": is_ball_member,
        "probes": np.pad(probes, [(0, 0), (len(balls), 0)], constant_values=UNLIMITED)[
            row, child
        ],
    }
    return pa.table(
        {
            name: updates[name] if name in updates else block[name].take(row)
            for name in block.column_names
        }
    )


def _split_clusters(
    members: DataFrame, sizes: DataFrame, shard_size: int, radius: float, overlap: float
) -> DataFrame:
    """Reassign the ``members`` of oversized clusters to subclusters. Rows must include their cluster's size columns."""
    num_blocks = F.ceil(F.col("rows") / _ROWS_PER_ROUTING_BLOCK)
    schema = members.drop("homes", "rows").schema

    def fit(sample: pa.Table) -> pa.Table:
        return _fit_cluster(sample.sort_by("luck"), shard_size, radius)

    def route(block: pa.Table, model: pa.Table) -> pa.Table:
        block = block.select(schema.names).sort_by("luck")
        return _route_block(block, model, radius, overlap) if len(block) else block

    sample = members.filter(
        F.col("home") & (assign_block(F.col("homes")) < _FIT_SAMPLE_SIZE)
    ).groupBy("cluster")
    models = sample.applyInArrow(
        fit, "cluster string, balls binary, centres binary"
    ).join(sizes, "cluster")
    block_models = models.select(
        "cluster", *_FITTED_COLUMNS, explode_blocks(num_blocks).alias("block")
    ).groupBy("cluster", "block")
    block_members = members.withColumn("block", assign_block(num_blocks)).groupBy(
        "cluster", "block"
    )
    return block_members.cogroup(block_models).applyInArrow(route, schema)


def overlapping_clusters(
    nodes: DataFrame,
    shard_size: int,
    radius: float,
    overlap: float,
    probes: int = UNLIMITED,
) -> Clusters:
    """Partition ``nodes`` into overlapping clusters for finding pairs within ``radius``.

    ``nodes`` must have an ``embedding``, a hash column ``luck`` and an initial ``cluster``.

    In d dimensions, a step of length ``radius`` moves a vector about radius / sqrt(d) towards any given boundary. A
    vector within ``overlap`` times that distance of a boundary is replicated across it. With an overlap of at least
    sqrt(d), it is guaranteed to reach the primary cluster of every vector within ``radius``, if its ``probes`` budget
    allows. It is assigned to its r-th nearest centroid with 1/r of its current budget, and not at all once that is less
    than one. This keeps replication low however dense the vectors are.
    """
    flags = {"home": F.lit(True), "seeking": F.lit(True), "settled": F.lit(False)}
    members = nodes.withColumns(flags | {"probes": F.lit(probes).cast("long")})
    is_active = F.col("home") | F.col("seeking")
    shards = []
    balls = []
    while True:
        counts = F.count_if("home").alias("homes"), F.count_if(is_active).alias("rows")
        cluster_stats = materialize(
            members.groupBy("cluster").agg(
                *counts, F.bool_or("settled").alias("is_ball")
            )
        )
        sizes = cluster_stats.drop("is_ball")
        is_oversized = F.col("homes") > shard_size
        with_sizes = join_lookup(members.filter(is_active), sizes, "cluster")
        shards.append(
            with_sizes.filter(~is_oversized & (F.col("homes") > 0)).drop("settled")
        )
        any_oversized, any_ball = cluster_stats.agg(
            F.bool_or(is_oversized), F.bool_or("is_ball")
        ).first()
        if any_ball:
            balls.append(members.filter("settled").drop("seeking", "settled"))
        if not any_oversized:
            return Clusters(
                *(
                    reduce(DataFrame.unionByName, dfs) if dfs else None
                    for dfs in (shards, balls)
                )
            )
        members = materialize(
            _split_clusters(
                with_sizes.filter(is_oversized), sizes, shard_size, radius, overlap
            )
        )
