"""Conversions between spherical Web Mercator (EPSG:3857) and longitude/latitude (EPSG:4326)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6378137.0


def to_metres(point: Column) -> Column:
    """Project ``[longitude, latitude]`` to ``[x, y]``; null at or beyond a pole."""
    longitude = F.get(point, 0)
    latitude = F.get(point, 1)
    x = EARTH_RADIUS_METRES * F.radians(longitude)
    # Spark's asinh loses precision on large negative values, so apply the sign separately.
    y = (
        EARTH_RADIUS_METRES
        * F.signum(latitude)
        * F.asinh(F.tan(F.radians(F.abs(latitude))))
    )
    return F.when(F.abs(latitude) < 90, F.array(x, y))


def to_degrees(point: Column) -> Column:
    """Convert ``[x, y]`` to ``[longitude, latitude]``."""
    x = F.get(point, 0) / EARTH_RADIUS_METRES
    y = F.get(point, 1) / EARTH_RADIUS_METRES
    return F.when(
        point.isNotNull(), F.array(F.degrees(x), F.degrees(F.atan(F.sinh(y))))
    )


def map_points(geometry: Column, convert: Callable[[Column], Column]) -> Column:
    """Apply ``convert`` to every point of a multipolygon, preserving its polygon and ring structure."""
    return F.transform(
        geometry,
        lambda polygon: F.transform(polygon, lambda ring: F.transform(ring, convert)),
    )
