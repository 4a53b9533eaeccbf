"""Queries that prepare district boundaries and join them to filing counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill.functions.mercator import to_degrees
from docketmill.jobs.exports import export_simplified_boundaries
from docketmill.operators import geography
from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.plans.shared_sql import BOUNDARIES
from docketmill.plans.volumes import COURT_COUNTS_SQL
from docketmill.runtime import create_scratch_dir
from docketmill.sources.archive import restore_district_lookup
from docketmill.sources.dataset import read_table, read_tables
from docketmill.sources.geojson import parse_features
from docketmill.sources.lookups import read_district_lookup


def _load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_features(read_table(spark, data_dir, "district_features"))


def district_counts(
    spark: SparkSession, data_dir: str, case_slice: CaseSlice = ALL_CASES
) -> DataFrame:
    """Count cases with a filing date per court and add the district name. Courts without a district are excluded."""
    return geography.district_counts(
        *read_tables(spark, data_dir, "cases", "court_districts"), case_slice
    )


DISTRICT_COUNTS_SQL = f"""
SELECT DISTINCT court_slug, filings, district FROM ({COURT_COUNTS_SQL}) JOIN court_districts USING (court_slug)
WHERE district IS NOT NULL
"""


def district_map(
    spark: SparkSession, data_dir: str, case_slice: CaseSlice = ALL_CASES
) -> DataFrame:
    """Return each court's boundaries, filing count and min-max scaled shade for the choropleth map."""
    districts = read_district_lookup(spark, restore_district_lookup(spark, data_dir))
    return geography.district_map(
        read_table(spark, data_dir, "cases"),
        districts,
        _load_boundaries(spark, data_dir),
        case_slice,
    )


DISTRICT_MAP_SQL = f"""
SELECT court_slug, feature_id, district, filings,
       coalesce((filings - min(filings) OVER ()) / nullif(max(filings) OVER () - min(filings) OVER (), 0), 0) AS shade,
       geometry
FROM ({DISTRICT_COUNTS_SQL}) JOIN {BOUNDARIES} USING (district)
"""


def reproject_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each boundary point to Web Mercator metres and back to longitude and latitude, returning both."""
    metres = F.col("point")
    degrees = to_degrees(metres)
    points = geography.explode_points(
        geography.reproject(_load_boundaries(spark, data_dir), epsg=3857)
    )
    coordinates = {
        "x": metres[0],
        "y": metres[1],
        "longitude": degrees[0],
        "latitude": degrees[1],
    }
    return points.withColumns(coordinates).drop("point")


REPROJECT_BOUNDARIES_SQL = f"""
WITH polygons AS (
    SELECT feature_id, generate_subscripts(geometry, 1) - 1 AS polygon_no, unnest(geometry) AS parts FROM {BOUNDARIES}
),
rings AS (
    SELECT feature_id, polygon_no, generate_subscripts(parts, 1) - 1 AS ring_no, unnest(parts) AS ring FROM polygons
),
points AS (
    SELECT feature_id, polygon_no, ring_no, generate_subscripts(ring, 1) - 1 AS point_no, unnest(ring) AS point
    FROM rings
)
SELECT feature_id, polygon_no::INTEGER AS polygon_no, ring_no::INTEGER AS ring_no, point_no::INTEGER AS point_no,
       6378137 * radians(place[1]) AS x, 6378137 * asinh(tan(radians(place[2]))) AS y,
       place[1] AS longitude, place[2] AS latitude
FROM (SELECT *, CASE WHEN abs(point[2]) < 90 THEN point END AS place FROM points)
"""


def simplify_district_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write simplified GeoJSON for the map, and return each ring with its retained points."""
    simplified = export_simplified_boundaries(
        _load_boundaries(spark, data_dir), create_scratch_dir(spark, "boundaries")
    )
    return simplified.rings.select(
        "feature_id", "polygon_no", "ring_no", "district", "points_in", "points"
    )
