from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pytest

from docketmill.jobs.exports import export_simplified_boundaries
from docketmill.operators import geography
from docketmill.plans.maps import simplify_district_boundaries
from docketmill.sources.dataset import read_table
from docketmill.sources.geojson import read_boundaries
from tests.datasets import make_geojson_feature
from tests.helpers import listed

DEGREES_PER_KM = 1 / 111.32


def make_bulged_square(bulge_km: float) -> list:
    """Return a one-degree square at the equator with one edge's midpoint offset outwards by ``bulge_km``."""
    return [[0, 0], [0.5, -bulge_km * DEGREES_PER_KM], [1, 0], [1, 1], [0, 1], [0, 0]]


def test_simplified_boundaries_keep_only_names_and_significant_vertices(
    spark, tmp_path
):
    small_ring = [
        [x * DEGREES_PER_KM, y * DEGREES_PER_KM] for x, y in make_bulged_square(0)
    ]
    features = [
        make_geojson_feature("Flat", "Polygon", [make_bulged_square(1)]),
        make_geojson_feature(
            "Bulging", "MultiPolygon", [[make_bulged_square(5)], [small_ring]]
        ),
    ]
    source_path = tmp_path / "districts.geojson"
    source_path.write_text(
        json.dumps(
            {"type": "FeatureCollection", "features": list(map(json.loads, features))},
            indent=1,
        )
    )
    out_dir = str(tmp_path / "light")
    export_simplified_boundaries(
        read_boundaries(spark, str(source_path)), out_dir, tolerance=1
    )
    export_result = export_simplified_boundaries(
        read_boundaries(spark, str(source_path)), out_dir
    )

    assert dict(listed(read_boundaries(spark, out_dir), "district geometry")) == {
        "Flat": [[make_bulged_square(1)[:1] + make_bulged_square(1)[2:]]],
        "Bulging": [[make_bulged_square(5)], [small_ring]],
    }
    text = "".join(
        part.read_text() for part in Path(export_result.folder).glob("part-*")
    )
    assert export_result.size_in_bytes == len(text)
    assert all(
        json.loads(line)["properties"].keys() == {"NAME"} for line in text.splitlines()
    )


def to_web_mercator(ring: list) -> np.ndarray:
    longitude, latitude = np.radians(ring).T
    return 6378137 * np.column_stack([longitude, np.arcsinh(np.tan(latitude))])


def distance_to_segment(point: np.ndarray, start: np.ndarray, end: np.ndarray) -> float:
    segment = end - start
    projection_fraction = np.clip(
        (point - start) @ segment / (segment @ segment or 1), 0, 1
    )
    return float(np.linalg.norm(point - start - projection_fraction * segment))


def douglas_peucker_count(points: np.ndarray) -> int:
    vertex_count, spans = 2, [(0, len(points) - 1)]
    while spans:
        start, end = spans.pop()
        distances = [
            distance_to_segment(point, *points[[start, end]])
            for point in points[start:end]
        ]
        if max(distances, default=0) > 2500:
            farthest_index = start + int(np.argmax(distances))
            vertex_count = vertex_count + 1
            spans += [(start, farthest_index), (farthest_index, end)]
    return vertex_count if vertex_count >= 4 else len(points)


def test_reproject_rejects_unsupported_crs(spark):
    with pytest.raises(ValueError, match="5070"):
        geography.reproject(spark.range(0), 5070)
