"""Cluster courts by subject distribution, so that case durations and win rates are compared among peers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.operators.subjects import with_subject
from docketmill.runtime import materialize

_MAX_ITERATIONS = 1000
_MAX_INITIALIZATIONS = 20


def chapter_distributions(cases: DataFrame, nos_codes: DataFrame) -> DataFrame:
    """Return ``(court_slug, n_cases, mix)``, where ``mix`` is the court's share of cases in each listed chapter."""
    chapters = nos_codes.agg(F.sort_array(F.collect_set("chapter"))).scalar()
    code_counts = cases.groupBy(
        "court_slug", F.col("nature_of_suit_numeric").alias("nos")
    ).count()
    counts = F.col("counts")
    return (
        with_subject(code_counts, nos_codes, "chapter", how="inner")
        .groupBy("court_slug", "chapter")
        .agg(F.sum("count").alias("n"))
        .groupBy("court_slug")
        .agg(
            F.sum("n").alias("n_cases"),
            F.map_from_entries(F.collect_list(F.struct("chapter", "n"))).alias(
                "counts"
            ),
        )
        .withColumn("chapters", chapters)
        .select(
            "court_slug",
            "n_cases",
            F.transform(
                "chapters",
                lambda name: F.coalesce(counts[name], F.lit(0)) / F.col("n_cases"),
            ).alias("mix"),
        )
    )


def _fit_centroids(distributions: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means and return its centroids, retrying with a new seed if any cluster is empty."""
    distinct_rows = (
        distributions.select("mix").distinct().orderBy("mix").take(num_clusters + 1)
    )
    if len(distinct_rows) <= num_clusters:
        return [row.mix for row in distinct_rows]
    features = distributions.select(array_to_vector("mix").alias("features"))
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(k=num_clusters, tol=0.0, maxIter=_MAX_ITERATIONS, seed=seed).fit(
            features
        )
        if all(model.summary.clusterSizes):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_INITIALIZATIONS} starts."
    )


def peer_clusters(
    cases: DataFrame, nos_codes: DataFrame, num_clusters: int = 5
) -> DataFrame:
    """Return each court's ``cluster`` and the Euclidean ``distance`` from its chapter distribution to the centroid."""
    distributions = materialize(
        chapter_distributions(cases, nos_codes).sortWithinPartitions("court_slug")
    )
    centroids = F.from_json(
        F.lit(str(_fit_centroids(distributions, num_clusters))), "array<array<double>>"
    )

    def distance_to(centroid):
        squared_diffs = F.zip_with(
            "mix", centroid, lambda share, mean: (share - mean) ** 2
        )
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    min_distance = F.array_min("distances")
    return distributions.withColumn(
        "distances", F.transform(centroids, distance_to)
    ).select(
        "court_slug",
        "n_cases",
        (F.array_position("distances", min_distance) - 1).cast("int").alias("cluster"),
        min_distance.alias("distance"),
    )
