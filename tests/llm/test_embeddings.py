from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from docketmill.llm import embeddings
from docketmill.llm.embeddings import GraphSettings, group_similar_embeddings
from docketmill.llm.proximity_graph import (
    build_graph,
    greedy_search,
    medoid,
    robust_prune,
)
from docketmill.llm.vector_shards import overlapping_clusters
from tests.helpers import assert_rows
from tests.llm.brute_force import find_component_ids
from tests.llm.samples import with_conflicting_columns


def make_vectors_df(*rows: tuple):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return SparkSession.active().createDataFrame(pa.Table.from_pylist(records, schema))


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_robust_prune_keeps_one_edge_per_direction():
    angles = np.array([0, 0.1, 0.12, 0.14, -0.5], np.float32)
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(
        points, np.array([0]), np.array([[0, 4, 3, 2, 1, 1, -1]]), 3, 1.2
    ).tolist() == [[1, 4, -1]]


def test_greedy_search_from_medoid_reaches_nearly_all_points():
    points = unit(np.random.default_rng(0).normal(size=(700, 64))).astype(np.float32)
    visited = greedy_search(
        points,
        points,
        build_graph(points, 16, 20, 1.2),
        np.full((700, 1), medoid(points)),
        20,
    )
    assert (visited == np.arange(700)[:, None]).any(axis=1).mean() > 0.97


def test_links_closely_match_brute_force(no_broadcast):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(1200, 64)))
    near_threshold = base[:600] + 0.024 * rng.normal(size=(600, 64))
    dense_cluster = base[700] + 0.004 * rng.normal(size=(700, 64))
    points = np.vstack(
        [base, near_threshold, dense_cluster, np.repeat(base[:3], 50, axis=0)]
    ).astype(np.float32)
    labels = (rng.random(len(points)) < 0.1).astype(int)
    ids = list(range(len(points)))
    adjacency = (unit(np.float64(points)) @ unit(np.float64(points)).T >= 0.98) & (
        labels[:, None] == labels
    )

    vectors_df = make_vectors_df(*zip(ids, points.tolist(), labels.tolist()))
    result = (
        group_similar_embeddings(vectors_df, settings=GraphSettings(shard_size=200))
        .toArrow()
        .sort_by("vec_id")
    )
    link_counts = result["n_links"].to_numpy()
    expected_counts = adjacency.sum(axis=1) - 1
    assert (
        (link_counts <= expected_counts).all()
        and link_counts.sum() % 2 == 0
        and link_counts.sum() >= 0.999 * expected_counts.sum()
    )
    assert (
        link_counts[expected_counts == 1].mean() >= 0.97
        and result["audited_recall"][0].as_py() >= 0.97
    )
    components = result["component_id"].to_numpy()
    expected_components = np.array(find_component_ids(adjacency, ids))
    assert (expected_components[components] == expected_components).all() and (
        components == expected_components
    ).mean() >= 0.99


def test_collinear_vectors_are_split_into_bounded_clusters():
    vectors_df = make_vectors_df(*((i, [i, 0, 0], 0) for i in range(1, 301)))
    nodes_df = vectors_df.select(
        "embedding", F.xxhash64("vec_id").alias("luck"), F.lit("all").alias("cluster")
    )
    shards_df = overlapping_clusters(nodes_df, 50, 0.2, 2.5).shards
    cluster_sizes = (
        shards_df.filter("home").groupBy("cluster").count().toArrow()["count"]
    )
    assert (
        sum(cluster_sizes.to_pylist()) == 300 and max(cluster_sizes.to_pylist()) <= 50
    )


def test_near_duplicates_are_not_replicated_across_shards():
    points = np.eye(32)[0] + 0.004 * np.random.default_rng(3).normal(size=(3000, 32))
    vectors_df = make_vectors_df(
        *((i, point, 0) for i, point in enumerate(points.tolist()))
    )
    nodes_df = vectors_df.select(
        "embedding", F.xxhash64("vec_id").alias("luck"), F.lit("all").alias("cluster")
    )
    shards_df, balls_df = overlapping_clusters(nodes_df, 100, 0.2, 2.5)
    assert (
        shards_df.count() == balls_df.count() == 3000
        and shards_df.filter("seeking").isEmpty()
    )


def test_links_are_exact_for_adjacent_large_clusters_and_nearby_vectors():
    rng, axes = np.random.default_rng(4), np.eye(8)
    clusters = [
        axes[0] + offset * axes[1] + 0.02 * rng.normal(size=(400, 8))
        for offset in (0, 0.15, 0.4)
    ]
    nearby = axes[0] + 0.08 * rng.normal(size=(300, 8))
    points = np.vstack(
        [*clusters, nearby, clusters[0][:50], nearby[:20], rng.normal(size=(200, 8))]
    ).astype(np.float32)
    adjacency = unit(np.float64(points)) @ unit(np.float64(points)).T >= 0.98
    ids = list(range(len(points)))

    vectors_df = make_vectors_df(
        *((i, point, 0) for i, point in zip(ids, points.tolist()))
    )
    result = group_similar_embeddings(
        vectors_df, settings=GraphSettings(shard_size=150, overlap=3, beam=300)
    )
    result = result.toArrow().sort_by("vec_id")
    assert result["n_links"].to_pylist() == (adjacency.sum(axis=1) - 1).tolist()
    assert result["component_id"].to_pylist() == find_component_ids(adjacency, ids)


def test_audit_widens_search_when_recall_is_low(caplog):
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(300, 16)))
    points = np.vstack([base, base + 0.04 * rng.normal(size=base.shape)])
    vectors_df = make_vectors_df(
        *((i, point, 0) for i, point in enumerate(points.tolist()))
    )
    result_df = group_similar_embeddings(
        vectors_df, settings=GraphSettings(shard_size=150, overlap=0, least_recall=0.98)
    )
    assert result_df.first().audited_recall >= 0.98 and "recall of only" in caplog.text


def test_invalid_vectors_have_no_links():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    isolated_rows = [
        (10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    isolated_rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0, 1.0, 0.0], 1),
    ]
    linked_rows = [
        (2, [1.0, 1.0], 1),
        (2, [1.0, 1.0], 1),
        (1, [3e38, 3e38], 1),
        (None, [1e-40, 1e-40], 1),
    ]
    result_df = group_similar_embeddings(
        with_conflicting_columns(make_vectors_df(*isolated_rows, *linked_rows))
    )
    expected = [(row[0], 0, row[0], True) for row in isolated_rows] + [
        (row[0], 3, 1, row[0] == 1) for row in linked_rows
    ]
    assert_rows(result_df, "vec_id n_links component_id kept", *expected)


def test_handles_empty_input_and_rejects_invalid_threshold():
    assert group_similar_embeddings(make_vectors_df()).isEmpty()
    with pytest.raises(ValueError, match="cosine"):
        group_similar_embeddings(make_vectors_df(), 98)


def generate_similar_pairs(num_pairs: int, dimensions: int, crowding: float = 0.0):
    """Return a DataFrame of vectors where rows ``i`` and ``num_pairs + i`` have a cosine similarity of 0.9805."""
    rng = np.random.default_rng(5)
    base = unit(rng.normal(size=(num_pairs, dimensions)) + crowding)
    noise = rng.normal(size=(num_pairs, dimensions))
    orthogonal = unit(noise - base * (noise * base).sum(axis=1, keepdims=True))
    points = np.vstack([base, 0.9805 * base + np.sqrt(1 - 0.9805**2) * orthogonal])
    return make_vectors_df(*((i, point, 0) for i, point in enumerate(points.tolist())))


def test_pair_is_linked_when_found_in_either_direction(monkeypatch):
    captured = []
    cluster_fn = embeddings.overlapping_clusters
    monkeypatch.setattr(
        embeddings,
        "overlapping_clusters",
        lambda *args: captured.append(cluster_fn(*args)) or captured[-1],
    )
    vectors_df = generate_similar_pairs(300, 5)
    result_df = group_similar_embeddings(
        vectors_df,
        settings=GraphSettings(shard_size=150, overlap=0.3, beam=200, least_recall=0),
    )
    assignments = (
        captured[0]
        .shards.join(vectors_df, "embedding")
        .select("vec_id", "cluster", "home")
        .collect()
    )
    primary_clusters = {row[0]: row[1] for row in assignments if row.home}
    probes = {row[:2] for row in assignments}
    points = unit(
        np.array([row.embedding for row in vectors_df.orderBy("vec_id").collect()])
    )
    adjacency = (points @ points.T >= 0.98) & ~np.eye(600, dtype=bool)
    directed_links = adjacency & [
        [(query_id, primary_clusters[other_id]) in probes for other_id in range(600)]
        for query_id in range(600)
    ]
    assert (directed_links & ~directed_links.T).sum() >= 10
    assert_rows(
        result_df,
        "vec_id n_links",
        *enumerate((directed_links | directed_links.T).sum(axis=1).tolist()),
    )


def test_probe_limit_bounds_replication_of_densely_clustered_vectors():
    nodes_df = generate_similar_pairs(2000, 64, crowding=3).selectExpr(
        "embedding", "xxhash64(vec_id) AS luck", "'all' AS cluster"
    )
    low_replication, high_replication = (
        overlapping_clusters(nodes_df, 200, 0.2, 2.5, probes).shards.count() / 4000
        for probes in (4, 1000)
    )
    assert low_replication < 8 < high_replication


def test_failed_audit_falls_back_to_exact_search(monkeypatch):
    monkeypatch.setattr(embeddings, "_ATTEMPTS", 1)
    result_df = group_similar_embeddings(
        generate_similar_pairs(200, 32),
        settings=GraphSettings(shard_size=100, probes=1, least_recall=1),
    )
    assert_rows(result_df.select("n_links", "audited_recall").distinct(), "*", (1, 1.0))


def test_unmeasured_recall_is_null():
    assert_rows(
        group_similar_embeddings(
            make_vectors_df((1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0))
        ),
        "audited_recall",
        None,
        None,
    )
