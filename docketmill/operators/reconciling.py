"""Reconcile the stored cases against the latest source API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.operators.keyed import last_per_key
from docketmill.operators.normalize import (
    parse_dockets,
    valid_dockets,
    with_rejection_reason,
)
from docketmill.operators.pagination import (
    days_per_month,
    unnest_results,
    visited_pages,
)
from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize
from docketmill.schemas import DOCKET, PULL

_FETCH_ORDER = ("fetched_at", "response_id", "element_no")


def _compare_with_stored(versions: DataFrame, cases: DataFrame) -> DataFrame:
    fields = sorted(DOCKET.keys() - {"case_id"})
    stored = F.col("stored")
    is_stored = F.col("stored").isNotNull()
    changed_columns = [
        F.when(is_stored & ~stored[name].eqNullSafe(F.col(name)), name)
        for name in fields
    ]
    status = (
        F.when(~is_stored, "missing")
        .when(F.size("differing") > 0, "differs")
        .otherwise("same")
    )
    return (
        versions.join(
            cases.select("case_id", F.struct(*fields).alias("stored")),
            "case_id",
            "left",
        )
        .withColumn("differing", F.array_compact(F.array(*changed_columns)))
        .select(
            "case_id",
            F.coalesce(stored["court_slug"], "court_slug"),
            status,
            "differing",
        )
    )


def _find_unlisted_cases(
    cases: DataFrame, records: DataFrame, coverage: DataFrame
) -> DataFrame:
    filings = cases.select(
        "case_id",
        F.col("court_slug").alias("court"),
        F.trunc("filing_date", "month").alias("month"),
        "filing_date",
    )
    return (
        join_lookup(filings, materialize(coverage), ["court", "month"])
        .filter(F.getbit("fetched", F.day("filing_date")) == 1)
        .join(records.select("case_id").distinct(), "case_id", "left_anti")
        .select("case_id", "court", F.lit("unlisted"), F.array())
    )


def reconcile(cases: DataFrame, responses: DataFrame, api_root: str) -> DataFrame:
    """Return ``(case_id, court_slug, status, differing)`` for the cases covered by the recorded pulls.

    Each case's latest valid docket is compared with the store and marked ``missing``, ``same`` or ``differs``,
    with mismatched columns listed in ``differing``. A stored case is ``unlisted`` if a pull fully covered its
    court and filing date but no fetched docket has its ID.
    """
    pulls = responses.select(*PULL).distinct()
    pages = materialize(visited_pages(responses, pulls, api_root))
    payloads = responses.select("response_id", "fetched_at", "body").join(
        pages.filter("dockets > 0"), "response_id", "semi"
    )
    records = materialize(
        with_rejection_reason(parse_dockets(unnest_results(payloads, "line")))
    )
    versions = last_per_key(valid_dockets(records), "case_id", _FETCH_ORDER)
    results = _compare_with_stored(versions, cases).union(
        _find_unlisted_cases(cases, records, days_per_month(pulls, pages))
    )
    return results.toDF("case_id", "court_slug", "status", "differing")
