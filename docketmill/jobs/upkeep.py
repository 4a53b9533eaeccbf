"""Jobs that update stored rows. Each writes only the changed rows, unless they make up much of a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.operators.integrity import plan_deletion
from docketmill.operators.judges import corrected_win_rates, judge_win_rates
from docketmill.operators.keyed import size_aware_join, anti_join_stored
from docketmill.operators.merging import (
    DETAIL_COLUMNS,
    changed_cases,
    backfill_case_details,
    merge_win_labels,
    latest_versions,
)
from docketmill.operators.normalize import extract_case_details, with_rejection_reason
from docketmill.operators.slicing import CaseSlice
from docketmill.runtime import materialize, release_materialized, run_concurrently
from docketmill.schemas import LANDING_ORDER
from docketmill.sources.keyed_tables import KeySet
from docketmill.sources.raw import read_raw
from docketmill.sources.store import Store
from docketmill.sources.tidy import conform_tidy
from docketmill.sources.versioned import VersionedTable, VersionedFolder


def _write_case_updates(store: Store, changed: DataFrame) -> None:
    if not changed.isEmpty():
        store.cases.amend(remove=changed, add=changed)


def _get_state_tag(store: Store) -> str:
    """Return a tag identifying the current versions of the cases and outcomes tables."""
    return f"{store.cases.last_number()}-{store.outcomes.last_number()}"


def _get_changed_ids(
    store: Store, state_tag: str | None
) -> tuple[DataFrame, DataFrame] | None:
    """Return the ids written to cases and to outcomes since ``state_tag``. None means treat all ids as changed."""
    table_versions = zip(
        (store.cases, store.outcomes), state_tag.split("-") if state_tag else ()
    )
    changed_ids = tuple(
        table.keys_changed_since(int(version)) for table, version in table_versions
    )
    return (
        changed_ids
        if changed_ids and all(ids is not None for ids in changed_ids)
        else None
    )


def _sync_labels(store: Store, cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    labels = materialize(
        merge_win_labels(cases, outcomes)
        .filter("changed")
        .select("case_id", "win_bool")
    )
    if labels.isEmpty():
        return labels
    if store.cases.is_worth_rewriting(labels):
        store.cases.rewrite(merge_win_labels(store.cases.read(), labels))
    else:
        store.cases.amend(
            remove=labels,
            add=size_aware_join(cases.drop("win_bool"), labels, "case_id"),
        )
    return labels


def sync_win_labels(store: Store) -> DataFrame:
    """Copy each outcome's label onto its case; return ``(case_id, old_win_bool, win_bool, changed)``.

    Stale labels are detected from two narrow columns, and full rows are joined only for those cases. If much of a
    large table is stale, the table is rewritten instead, since an amendment would need immediate compaction.
    """
    cases = store.cases.read()
    labels = _sync_labels(store, cases, store.outcomes.read())
    return merge_win_labels(cases, labels).select(
        "case_id", "old_win_bool", "win_bool", "changed"
    )


def sync_changed_labels(store: Store) -> None:
    """Sync labels like ``sync_win_labels``, but only for cases and outcomes written since the last call."""
    checkpoints = VersionedFolder(store.spark, f"{store.path}/label_syncs")
    if checkpoints.last_tag() == _get_state_tag(store) or all(
        version.mode == "empty" for version in store.outcomes.live()
    ):
        return
    if changed_ids := _get_changed_ids(store, checkpoints.last_tag()):
        keys = KeySet(DataFrame.union(*changed_ids))
        release_materialized(
            _sync_labels(
                store, store.cases.matching(keys), store.outcomes.matching(keys)
            )
        )
    else:
        release_materialized(
            _sync_labels(store, store.cases.read(), store.outcomes.read())
        )
    checkpoints.mark(_get_state_tag(store))


def refresh_win_rates(store: Store) -> DataFrame:
    """Recompute and overwrite the yearly win rates per judge, and return the stored result.

    The old rows stay readable until the new ones are fully written.
    """
    store.judge_win_rates.create()
    store.judge_win_counts.replace(
        judge_win_rates(store.cases.read(), store.outcomes.read()),
        tag=_get_state_tag(store),
    )
    return store.judge_win_rates.read()


def refresh_stale_win_rates(store: Store) -> None:
    """Refresh the stored win rates incrementally, at a cost that scales with the writes since the last refresh.

    Subtracts the changed cases' previous contributions and adds their current ones. Falls back to a full recompute
    only if too many cases changed or their previous rows are no longer available. The result is the same either way.
    """
    rates_table = store.judge_win_counts
    if (last_tag := rates_table.last_tag()) == (current_tag := _get_state_tag(store)):
        return
    if (updated_rates := _update_rates_incrementally(store, last_tag)) is None:
        refresh_win_rates(store)
    else:
        rates_table.replace(updated_rates, tag=current_tag)


def _update_rates_incrementally(
    store: Store, state_tag: str | None
) -> DataFrame | None:
    """Derive current win rates from those stored at ``state_tag``; return None to fall back to a full recompute."""
    if not (changed_ids := _get_changed_ids(store, state_tag)):
        return None
    stored_rates = store.judge_win_counts.read()
    tables = (store.cases, store.outcomes)
    if (
        changed_ids[1].isEmpty()
        and store.outcomes.matching(KeySet(changed_ids[0])).isEmpty()
    ):
        return stored_rates
    keys = KeySet(DataFrame.union(*changed_ids))
    snapshots = [
        table.as_of(int(version))
        for table, version in zip(tables, state_tag.split("-"))
    ]
    if (
        None in snapshots
        or not keys.are_few
        or not stored_rates.filter("total_cases IS NULL").isEmpty()
    ):
        return None
    before, after = (
        judge_win_rates(*(table.matching(keys) for table in pair))
        for pair in (snapshots, tables)
    )
    return corrected_win_rates(stored_rates, before, after)


def upsert_cases(dockets: DataFrame, store: Store) -> DataFrame:
    """Upsert the most recently landed valid docket for each case; return all cases with an ``action`` column.

    Dockets whose id was merged into another case are ignored.
    """
    dockets = conform_tidy(dockets)
    keys = KeySet(dockets)
    latest_dockets = anti_join_stored(
        latest_versions(dockets, LANDING_ORDER), store.merged_ids.near(keys), "case_id"
    )
    changes, _ = run_concurrently(
        store.spark,
        lambda: materialize(changed_cases(store.cases.near(keys), latest_dockets)),
        lambda: store.quarantine("cases").add(with_rejection_reason(dockets)),
    )
    _write_case_updates(store, changes)
    actions = changes.select("case_id", "action")
    return size_aware_join(store.cases.read(), actions, "case_id", "left").fillna(
        {"action": "unchanged"}
    )


def backfill_details(lines: DataFrame, store: Store, order: Sequence[str]) -> DataFrame:
    """Backfill the stored cases' missing causes, names and judges from raw ``lines``, and refresh the win rates.

    Regular loads drop these fields. Each takes the latest non-null value by ``order``, and existing values are never
    overwritten. Returns every case with the three columns and a ``filled`` count of how many were backfilled.
    """
    candidates = extract_case_details(lines)
    changes = materialize(
        backfill_case_details(store.cases.near(KeySet(candidates)), candidates, order)
    )
    _write_case_updates(store, changes)
    refresh_stale_win_rates(store)
    cases = store.cases.read().select("case_id", *DETAIL_COLUMNS)
    return size_aware_join(
        cases, changes.select("case_id", "filled"), "case_id", "left"
    ).fillna({"filled": 0})


def backfill_from_raw(raw_dir: str, store: Store) -> DataFrame:
    """Run ``backfill_details`` on the files in a raw folder, giving precedence to the most recently landed file."""
    return backfill_details(read_raw(store.spark, raw_dir), store, LANDING_ORDER)


def delete_cases(store: Store, case_slice: CaseSlice) -> DataFrame:
    """Delete a slice's cases, cascading to their filings and parties; return the status of each requested case.

    Cases with an outcome are not deleted. Filings and parties are deleted first, so an interrupted run leaves no
    orphan rows and a retry completes the deletion. A small slice reads only its own buckets and row groups.
    """
    requested_ids = case_slice.apply(store.cases.read()).select("case_id")
    keys = KeySet(requested_ids)
    child_dfs = [
        table.near(keys) for table in (store.filings, store.parties, store.outcomes)
    ]
    plan = materialize(plan_deletion(requested_ids, *child_dfs))
    to_delete = plan.filter("status = 'deleted'")

    def delete_rows(table: VersionedTable, cases: DataFrame) -> None:
        if not cases.isEmpty():
            table.amend(remove=cases)

    run_concurrently(
        store.spark,
        lambda: delete_rows(
            store.filings, to_delete.filter(F.col("filings_removed") > 0)
        ),
        lambda: delete_rows(
            store.parties, to_delete.filter(F.col("parties_removed") > 0)
        ),
    )
    delete_rows(store.cases, to_delete)
    return plan
