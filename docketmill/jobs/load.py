"""Entry points that run multiple load stages in sequence."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from docketmill.jobs.fetch import fetch_all_recorded
from docketmill.jobs.ingest import ingest
from docketmill.jobs.transform import transform
from docketmill.sources.store import Store

STAGES = ("transform", "ingest")


def load_raw(
    raw_dir: str,
    tidy_dir: str,
    store: Store,
    stages: Collection[str] = STAGES,
    strict: bool = False,
    full: bool = False,
) -> DataFrame:
    """Run transform, ingest or both on changed files, or on all files if ``full``; return the stored cases."""
    if unknown := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown)}; choose from {', '.join(STAGES)}."
        )
    if "transform" in stages:
        transform(store.spark, raw_dir, tidy_dir, strict, full)
    if "ingest" in stages:
        ingest(tidy_dir, store, strict, full)
    return store.cases.read()


def rebuild(
    responses: DataFrame, api_root: str, raw_dir: str, tidy_dir: str, store: Store
) -> DataFrame:
    """Fetch, transform and ingest every recorded API pull; return the stored cases.

    Failed pulls are reported in the raw directory, and their partial results are still loaded.
    """
    fetch_all_recorded(responses, api_root, raw_dir)
    return load_raw(raw_dir, tidy_dir, store)
