"""Look up all stored records by case id. Cost scales with the size of the request rather than the store."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.frames import conform_to_schema, create_literal_df
from docketmill.runtime import materialize
from docketmill.sources.keyed_tables import KeySet
from docketmill.sources.store import Store

_RECORD_SCHEMA = {
    "record_id": "bigint",
    "record_date": "date",
    "label": "string",
    "detail": "string",
}


def _to_case_records(df: DataFrame, kind: str, *source_cols: str | None) -> DataFrame:
    fields = [
        F.col(source_col).alias(name)
        for name, source_col in zip(_RECORD_SCHEMA, source_cols)
        if source_col
    ]
    records = df.select("case_id", F.lit(kind).alias("kind"), *fields)
    return conform_to_schema(
        records, {"case_id": "bigint", "kind": "string"} | _RECORD_SCHEMA
    )


def case_records(store: Store, case_ids: Iterable[int] | DataFrame) -> DataFrame:
    """Return ``(case_id, kind, record_id, record_date, label, detail)`` for the requested cases.

    ``case_ids`` is an iterable of ids or a DataFrame with a ``case_id`` column. Each stored case produces one row of
    kind ``case``, plus one per ``entry``, ``party`` and ``outcome``. Any other id produces one row of kind ``missing``.
    Null and duplicate ids are ignored.

    Small lookups read only the matching buckets and row groups. Large lookups use a bucketed join.
    """
    if not isinstance(case_ids, DataFrame):
        case_ids = create_literal_df(store.spark, zip(case_ids), {"case_id": "bigint"})
    requested_keys = KeySet(case_ids)
    stored_cases = store.cases.matching(requested_keys)
    cases = materialize(
        _to_case_records(
            stored_cases, "case", "case_id", "filing_date", "court_slug", "case_name"
        )
    )
    found_keys = KeySet(cases)
    record_dfs = [
        cases,
        _to_case_records(
            store.filings.matching(found_keys),
            "entry",
            "filing_id",
            "entry_date",
            "category",
            "description",
        ),
        _to_case_records(
            store.parties.matching(found_keys),
            "party",
            "party_id",
            None,
            "role",
            "name",
        ),
        _to_case_records(
            store.outcomes.matching(found_keys),
            "outcome",
            "case_id",
            "outcome_date",
            "outcome",
            "disposition",
        ),
        _to_case_records(
            requested_keys.named("case_id").join(cases, "case_id", "left_anti"),
            "missing",
        ),
    ]
    return reduce(DataFrame.union, record_dfs)
