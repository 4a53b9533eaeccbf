"""Read and write district boundaries as GeoJSON.

A boundary row is ``(feature_id, district, geometry)``. The geometry is a nested array of polygons, rings and
``[longitude, latitude]`` points; a Polygon is normalized to a single-element MultiPolygon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill.functions.strict_json import parse_json_strict, with_json_object
from docketmill.sources.results import resolve_current_dir, publish_files

GEOMETRY_TYPE = "array<array<array<array<double>>>>"

# Coordinates are first read as a string because their nesting depth depends on the geometry type.
_FEATURE_SCHEMA = "properties: struct<NAME: string>, geometry: struct<type: string, coordinates: string>"


def parse_features(features: DataFrame) -> DataFrame:
    """Parse ``(feature_id, feature)`` rows of GeoJSON text into boundaries.

    Malformed features are dropped. Geometries other than Polygon or MultiPolygon become null.
    """
    geometry_type = F.col("parsed.geometry.type")
    coordinates = F.col("parsed.geometry.coordinates")
    polygons = F.when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", F.concat(F.lit("["), coordinates, F.lit("]"))
    )
    return (
        with_json_object(features, "parsed", F.col("feature"), _FEATURE_SCHEMA)
        .filter(F.col("parsed").isNotNull())
        .select(
            "feature_id",
            F.col("parsed.properties.NAME").alias("district"),
            F.explode(F.array(parse_json_strict(polygons, GEOMETRY_TYPE))).alias(
                "geometry"
            ),
        )
    )


def extract_district_names(features: DataFrame) -> DataFrame:
    """Extract each feature's ``district`` without the cost of parsing its coordinates."""
    parsed = with_json_object(
        features, "parsed", F.col("feature"), "properties: struct<NAME: string>"
    )
    return parsed.select(F.col("parsed.properties.NAME").alias("district"))


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read boundaries from FeatureCollection documents (``.geojson``, ``.json``) or newline-delimited Features.

    A document is not splittable and is read by one task. A newline-delimited file can be read in parallel.
    """
    if path.endswith((".geojson", ".json")):
        documents = spark.read.schema("features array<string>").json(
            path, multiLine=True, mode="FAILFAST"
        )
        features = documents.select(F.explode("features").alias("feature"))
    else:
        features = spark.read.schema("feature string").text(
            resolve_current_dir(spark, path)
        )
    return parse_features(features.withColumn("feature_id", F.xxhash64("feature")))


def write_feature_lines(boundaries: DataFrame, path: str) -> str:
    """Write one Feature per line, with only its NAME and geometry, and return the output directory."""
    geometry = F.struct(
        F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates")
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.col("district").alias("NAME")).alias("properties"),
        F.when(F.col("geometry").isNotNull(), geometry).alias("geometry"),
    )
    lines = boundaries.select(
        F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature")
    )
    return publish_files(lines, path, "text")
