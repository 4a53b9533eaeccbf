"""Export tables and files for downstream tools. Each run overwrites the previous output."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from docketmill import filesystem
from docketmill.operators import geography
from docketmill.operators.discovery import flatten_all_fields
from docketmill.operators.kpis import summary_cube
from docketmill.operators.litigants import litigant_sketches
from docketmill.operators.reconciling import reconcile
from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.runtime import materialize
from docketmill.schemas import CASES
from docketmill.sources.geojson import write_feature_lines
from docketmill.sources.results import publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SimplifiedBoundaries:
    """Result of a boundary export: the simplified ``rings``, the GeoJSON output ``folder`` and its size."""

    rings: DataFrame
    folder: str
    size_in_bytes: int


def export_slice(
    cases: DataFrame, out_dir: str, case_slice: CaseSlice = ALL_CASES
) -> DataFrame:
    """Publish the cases in a slice and return the published table."""
    return publish(case_slice.apply(cases).select(*CASES), out_dir)


def export_all_fields(lines: DataFrame, out_dir: str) -> DataFrame:
    """Publish raw lines as a wide table with one typed column per field, and return the published table."""
    return publish(flatten_all_fields(lines), out_dir)


def export_summary_cube(cases: DataFrame, out_dir: str) -> DataFrame:
    """Publish the KPIs for every combination of court, code and month, and return the published table."""
    return publish(
        summary_cube(cases).sortWithinPartitions("grain", "court_slug", "filing_month"),
        out_dir,
    )


def export_litigant_sketches(
    parties: DataFrame, cases: DataFrame, out_dir: str
) -> DataFrame:
    """Publish a mergeable sketch of party names per court and year, and return the published table."""
    return publish(litigant_sketches(parties, cases), out_dir)


def export_reconciliation(
    cases: DataFrame, responses: DataFrame, api_root: str, out_dir: str
) -> DataFrame:
    """Reconcile the cases against the recorded API responses, publish the report and return the published table."""
    return publish(reconcile(cases, responses, api_root), out_dir)


def export_simplified_boundaries(
    boundaries: DataFrame, out_dir: str, tolerance: float = geography.TOLERANCE_METRES
) -> SimplifiedBoundaries:
    """Simplify full-resolution boundaries and write them as lightweight GeoJSON for the map."""
    rings = materialize(
        geography.simplify_rings(
            geography.explode_rings(boundaries).hint("rebalance"), tolerance
        )
    )
    geojson_dir = write_feature_lines(geography.assemble_rings(rings), out_dir)
    size_in_bytes = filesystem.footprint(boundaries.sparkSession, geojson_dir).bytes
    log.info(
        "Wrote %.1f MiB of simplified boundaries to %s.",
        size_in_bytes / 1024**2,
        geojson_dir,
    )
    return SimplifiedBoundaries(rings, geojson_dir, size_in_bytes)
