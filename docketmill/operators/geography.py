"""Filing counts by district and geometry transformations for choropleth maps."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketmill.functions.mercator import map_points, to_degrees, to_metres
from docketmill.operators.rankings import court_counts
from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.runtime import register_pickle_by_value

TOLERANCE_METRES = 2500.0

_MIN_RING_POINTS = 4

register_pickle_by_value(__name__)


def district_counts(
    cases: DataFrame, court_districts: DataFrame, case_slice: CaseSlice = ALL_CASES
) -> DataFrame:
    """Return ``(court_slug, filings, district)``, omitting courts with no district or no filings."""
    return court_counts(cases, case_slice).join(
        court_districts.dropna().distinct(), "court_slug"
    )


def district_map(
    cases: DataFrame,
    court_districts: DataFrame,
    boundaries: DataFrame,
    case_slice: CaseSlice = ALL_CASES,
) -> DataFrame:
    """Return each court's boundaries, filing count and ``shade`` (the count min-max scaled to [0, 1]).

    Scaling runs on one row per court, before the large geometry column is joined.
    """
    mapped_counts = district_counts(cases, court_districts, case_slice).join(
        boundaries, "district", "left_semi"
    )
    global_window = Window.partitionBy()
    min_filings = F.min("filings").over(global_window)
    max_filings = F.max("filings").over(global_window)
    shade = F.coalesce(
        F.try_divide(F.col("filings") - min_filings, max_filings - min_filings),
        F.lit(0.0),
    )
    return (
        mapped_counts.withColumn("shade", shade)
        .join(boundaries, "district")
        .select("court_slug", "feature_id", "district", "filings", "shade", "geometry")
    )


def reproject(boundaries: DataFrame, epsg: int) -> DataFrame:
    """Convert ``geometry`` from degrees to Web Mercator metres (3857), or back (4326)."""
    conversions = {3857: to_metres, 4326: to_degrees}
    if epsg not in conversions:
        raise ValueError(f"Cannot convert to EPSG:{epsg}; choose 3857 or 4326.")
    return boundaries.withColumn(
        "geometry", map_points(F.col("geometry"), conversions[epsg])
    )


def explode_rings(boundaries: DataFrame) -> DataFrame:
    """Explode boundaries into one row per ring, with ``polygon_no``, ``ring_no`` and ``points``."""
    keys = ["feature_id", "district"]
    polygons = boundaries.select(
        *keys, F.posexplode("geometry").alias("polygon_no", "polygon")
    )
    return polygons.select(
        *keys, "polygon_no", F.posexplode("polygon").alias("ring_no", "points")
    )


def explode_points(boundaries: DataFrame) -> DataFrame:
    """Explode boundaries into one row per ``point``, indexed within its ring by ``point_no``."""
    points = F.posexplode("points").alias("point_no", "point")
    return explode_rings(boundaries).select(
        "feature_id", "polygon_no", "ring_no", points
    )


def assemble_rings(rings: DataFrame) -> DataFrame:
    """Aggregate rings back into boundary geometries. This is the inverse of ``explode_rings``."""

    def collect_sorted(index_col: str, value_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(index_col, value_col)))[value_col]

    polygons = rings.groupBy("feature_id", "district", "polygon_no").agg(
        collect_sorted("ring_no", "points").alias("rings")
    )
    return polygons.groupBy("feature_id", "district").agg(
        collect_sorted("polygon_no", "rings").alias("geometry")
    )


def _douglas_peucker(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the indexes retained by the Douglas-Peucker algorithm (1973). ``points`` are complex numbers."""
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[[0, -1]] = True
    segments = [(0, len(points) - 1)]
    while segments:
        start, end = segments.pop()
        if end - start < 2:
            continue
        offsets = points[start + 1 : end] - points[start]
        chord = points[end] - points[start]
        projections = chord * (offsets / chord).real.clip(0, 1) if chord else 0
        distances = np.abs(offsets - projections)
        farthest_index = int(distances.argmax())
        if distances[farthest_index] > tolerance:
            split_index = start + 1 + farthest_index
            keep_mask[split_index] = True
            segments += [(start, split_index), (split_index, end)]
    return np.flatnonzero(keep_mask).astype(np.int32)


def simplify_rings(rings: DataFrame, tolerance: float = TOLERANCE_METRES) -> DataFrame:
    """Simplify each ring, dropping points within ``tolerance`` Mercator metres of the simplified outline.

    A ring is left unchanged if it would collapse or touches a pole. Retained points are selected from the input by
    index, so the projection never alters their coordinates. Adds ``points_in``, the original point count.
    """

    @F.pandas_udf("array<int>")
    def find_retained_indexes(coordinates: pd.Series) -> pd.Series:
        return coordinates.map(
            lambda xy: _douglas_peucker(xy[0::2] + 1j * xy[1::2], tolerance),
            na_action="ignore",
        )

    points = F.col("points")
    metres = F.col("metres")
    indexes = F.col("kept")
    return (
        rings.withColumns(
            {
                "points_in": F.size(points),
                "metres": F.flatten(F.transform(points, to_metres)),
            }
        )
        .withColumn(
            "kept",
            find_retained_indexes(
                F.when(F.col("points_in") > _MIN_RING_POINTS, metres)
            ),
        )
        .withColumn(
            "points",
            F.when(
                F.size(indexes) >= _MIN_RING_POINTS,
                F.transform(indexes, lambda i: points[i]),
            ).otherwise(points),
        )
        .drop("metres", "kept")
    )
