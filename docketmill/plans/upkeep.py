"""Maintenance queries that modify or summarise existing data in the store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketmill.jobs import (
    changes,
    compaction,
    duplicates,
    ingest,
    load,
    lookup,
    updates,
    upkeep,
)
from docketmill.operators.merging import DETAIL_COLUMNS
from docketmill.operators.slicing import CaseSlice
from docketmill.plans.loading import NEW_CASES_SQL, first_new_dockets_sql
from docketmill.plans.shared_sql import (
    DECIDED_CASES,
    DOCKET_COLUMNS,
    RAW_DOCKETS,
    STAGED_DOCKETS,
    extract_json_integer_sql,
    valid,
)
from docketmill.runtime import create_scratch_dir
from docketmill.schemas import ARRIVAL_ORDER, CASES
from docketmill.sources.archive import restore_raw_files, restore_staged_files
from docketmill.sources.dataset import read_table
from docketmill.sources.store import CORE_TABLES, create_scratch_store

EXPIRED_SLICE = CaseSlice(end=date(2013, 12, 31))


def sync_win_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each outcome's win label to its stored case and return the old and new label of every case."""
    return upkeep.sync_win_labels(
        create_scratch_store(spark, data_dir, "cases", "outcomes")
    )


SYNC_WIN_LABELS_SQL = """
SELECT *, old_win_bool IS DISTINCT FROM win_bool AS changed
FROM (SELECT cases.case_id, cases.win_bool AS old_win_bool,
             CASE WHEN outcomes.case_id IS NULL THEN cases.win_bool ELSE outcomes.win_bool END AS win_bool
      FROM cases LEFT JOIN outcomes ON cases.case_id = outcomes.case_id)
"""


def refresh_judge_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the yearly win rates per judge and read them back from the store."""
    return upkeep.refresh_win_rates(
        create_scratch_store(spark, data_dir, "cases", "outcomes")
    )


REFRESH_JUDGE_WIN_RATES_SQL = f"""
SELECT judge_id, year(outcome_date)::INTEGER AS filing_year, avg(won::INTEGER) AS win_rate
FROM {DECIDED_CASES} GROUP BY ALL
"""


def upsert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged version of each docket and return all cases with the action taken."""
    merged = upkeep.upsert_cases(
        read_table(spark, data_dir, "tidy_dockets"),
        create_scratch_store(spark, data_dir, "cases"),
    )
    return merged.select(*CASES, "action")


UPSERT_CASES_SQL = f"""
WITH incoming AS (
    SELECT {DOCKET_COLUMNS} FROM {valid(STAGED_DOCKETS)} QUALIFY row_id = max(row_id) OVER (PARTITION BY case_id)
),
changes AS (SELECT * FROM incoming EXCEPT SELECT {DOCKET_COLUMNS} FROM cases)
SELECT changes.*, cause, case_name, judge_id, win_bool, disposition,
       CASE WHEN cases.case_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM changes LEFT JOIN cases ON changes.case_id = cases.case_id
UNION ALL BY NAME
SELECT *, 'unchanged' AS action FROM cases ANTI JOIN changes USING (case_id)
"""


def backfill_case_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files, then backfill and return the cause, case name and judge columns that the load drops."""
    store = create_scratch_store(spark, data_dir, "cases", "outcomes")
    load.load_raw(
        restore_raw_files(spark, data_dir), create_scratch_dir(spark, "tidy"), store
    )
    return upkeep.backfill_details(
        read_table(spark, data_dir, "docket_lines"), store, ARRIVAL_ORDER
    )


_LATEST_DETAILS_CTE = f"""
WITH offers AS (
    SELECT case_id, (landed_at, line_id) AS arrival, {extract_json_integer_sql("doc", "$.assigned_to.id")} AS judge,
           if(json_type(doc, '$.cause') = 'VARCHAR', doc ->> '$.cause', NULL) AS ground,
           if(json_type(doc, '$.case_name') = 'VARCHAR', doc ->> '$.case_name', NULL) AS title
    FROM {RAW_DOCKETS}
),
latest AS (SELECT case_id, arg_max(COLUMNS('judge|ground|title'), arrival) FROM offers GROUP BY case_id)"""

BACKFILL_CASE_DETAILS_SQL = f"""{_LATEST_DETAILS_CTE}
SELECT case_id, coalesce(stored.cause, ground) AS cause, coalesce(stored.case_name, title) AS case_name,
       coalesce(stored.judge_id, judge) AS judge_id,
       (stored.cause IS NULL AND ground IS NOT NULL)::INTEGER + (stored.judge_id IS NULL AND judge IS NOT NULL)::INTEGER
           + (stored.case_name IS NULL AND title IS NOT NULL)::INTEGER AS filled
FROM (FROM cases UNION ALL BY NAME ({first_new_dockets_sql(RAW_DOCKETS, "file_name, line_id")})) AS stored
LEFT JOIN latest USING (case_id)
"""


def backfill_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store, load the raw files, then backfill new cases from staged candidates; return case details."""
    store = create_scratch_store(spark, data_dir, "cases", "outcomes")
    updates.stage_backfill_candidates(
        read_table(spark, data_dir, "docket_lines").withColumnRenamed(
            "line_id", "row_id"
        ),
        store,
    )
    updates.backfill_from_candidates(store)
    load.load_raw(
        restore_raw_files(spark, data_dir), create_scratch_dir(spark, "tidy"), store
    )
    updates.backfill_from_candidates(store)
    return store.cases.read().select("case_id", *DETAIL_COLUMNS)


BACKFILL_NEW_CASES_SQL = f"SELECT * EXCLUDE (filled) FROM ({BACKFILL_CASE_DETAILS_SQL})"


def update_judge_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates, update them incrementally through an upsert and a backfill, and return rates and counts."""
    store = create_scratch_store(spark, data_dir, "cases", "outcomes")
    upkeep.refresh_win_rates(store)
    upkeep.upsert_cases(read_table(spark, data_dir, "tidy_dockets"), store)
    upkeep.backfill_details(
        read_table(spark, data_dir, "docket_lines"), store, ARRIVAL_ORDER
    )
    return store.judge_win_counts.read()


UPDATE_JUDGE_WIN_RATES_SQL = f"""{_LATEST_DETAILS_CTE},
decided AS (
    SELECT coalesce(stored.judge_id, judge) AS judge_id, outcome_date, coalesce(outcomes.win_bool, false) AS won
    FROM ({UPSERT_CASES_SQL}) AS stored JOIN outcomes USING (case_id) LEFT JOIN latest USING (case_id)
    WHERE outcome IS NOT NULL
)
SELECT judge_id, year(outcome_date)::INTEGER AS filing_year, avg(won::INTEGER) AS win_rate,
       count(*) AS total_cases, count(*) FILTER (won) AS wins
FROM decided GROUP BY ALL
"""


def merge_duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate cases stored under different ids and return a summary of each remaining case."""
    store = create_scratch_store(spark, data_dir, *CORE_TABLES)
    duplicates.merge_duplicates(store)
    return duplicates.build_merge_report(store)


_MERGED_CASES_CTE = """
WITH members AS (
    SELECT case_id, if(number <> '', min(case_id) OVER (PARTITION BY court_slug, number), case_id) AS kept
    FROM (SELECT *, trim(lower(docket_number), ' ') AS number FROM cases)
),
decided AS (
    SELECT kept, case_id AS outcome_from, outcome, win_bool FROM members JOIN outcomes USING (case_id)
    QUALIFY row_number() OVER (PARTITION BY kept ORDER BY outcome_date DESC NULLS LAST, case_id) = 1
)"""

MERGE_DUPLICATE_CASES_SQL = f"""{_MERGED_CASES_CTE},
lawsuits AS (
    SELECT kept, list(case_id ORDER BY case_id)[2:] AS merged_ids,
           sum((SELECT count(*) FROM filings WHERE case_id = members.case_id))::BIGINT AS entry_rows,
           sum((SELECT count(*) FROM parties WHERE case_id = members.case_id))::BIGINT AS party_rows
    FROM members GROUP BY kept
)
SELECT kept AS case_id, * EXCLUDE (kept, win_bool) FROM lawsuits LEFT JOIN decided USING (kept)
"""


def cascade_delete_cases(
    spark: SparkSession, data_dir: str, case_slice: CaseSlice = EXPIRED_SLICE
) -> DataFrame:
    """Delete expired cases with their entries and parties, unless they have an outcome; report each case's status."""
    return upkeep.delete_cases(
        create_scratch_store(spark, data_dir, *CORE_TABLES), case_slice
    )


CASCADE_DELETE_CASES_SQL = """
SELECT case_id, status,
       (SELECT count(*) FROM filings WHERE case_id = requested.case_id AND status = 'deleted') AS filings_removed,
       (SELECT count(*) FROM parties WHERE case_id = requested.case_id AND status = 'deleted') AS parties_removed
FROM (SELECT case_id, CASE WHEN case_id IN (SELECT case_id FROM outcomes) THEN 'blocked' ELSE 'deleted' END AS status
      FROM cases WHERE filing_date < DATE '2014-01-01') AS requested
"""


def case_change_log(
    spark: SparkSession, data_dir: str, expired_slice: CaseSlice = EXPIRED_SLICE
) -> DataFrame:
    """Upsert the staged dockets, delete expired cases and read the net change per case from the store."""
    store = create_scratch_store(spark, data_dir, *CORE_TABLES)
    start_version = store.cases.last_number()
    upkeep.upsert_cases(read_table(spark, data_dir, "tidy_dockets"), store)
    upkeep.delete_cases(store, expired_slice)
    return changes.get_case_changes(store, start_version).drop("kept_case_id")


_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(kept.{name} IS DISTINCT FROM cases.{name}, ['{name}'], [])"
    for name in sorted(CASES)
)

CASE_CHANGE_LOG_SQL = f"""
WITH kept AS (
    SELECT * EXCLUDE (action), action AS change FROM ({UPSERT_CASES_SQL})
    WHERE filing_date IS NULL OR filing_date >= DATE '2014-01-01' OR case_id IN (SELECT case_id FROM outcomes)
)
SELECT kept.*, if(change = 'updated', flatten([{_CHANGED_COLUMNS_SQL}]), []) AS differing
FROM kept LEFT JOIN cases ON kept.case_id = cases.case_id WHERE change <> 'unchanged'
UNION ALL BY NAME
SELECT *, 'deleted' AS change, [] AS differing FROM cases ANTI JOIN kept USING (case_id)
"""


def maintain_store(
    spark: SparkSession, data_dir: str, expired_slice: CaseSlice = EXPIRED_SLICE
) -> DataFrame:
    """Merge duplicates, ingest the staged files, delete expired cases and compact; return a summary of each case."""
    store = create_scratch_store(spark, data_dir, *CORE_TABLES)
    with compaction.postponed(store):
        duplicates.merge_duplicates(store)
        ingest.ingest(restore_staged_files(spark, data_dir), store)
        upkeep.delete_cases(store, expired_slice)
    compaction.compact(store)
    return duplicates.summarise_case_records(store).select(
        *CASES, "entry_rows", "party_rows", "outcome"
    )


MAINTAIN_STORE_SQL = f"""{_MERGED_CASES_CTE},
loaded AS (
    SELECT cases.* REPLACE (if(kept IS NULL, cases.win_bool, decided.win_bool) AS win_bool), outcome, outcome_from
    FROM cases LEFT JOIN decided ON kept = case_id WHERE case_id IN (SELECT kept FROM members)
    UNION ALL BY NAME
    SELECT added.* EXCLUDE (source_file), outcome, outcomes.case_id AS outcome_from
    FROM ({NEW_CASES_SQL}) AS added LEFT JOIN outcomes ON outcomes.case_id = added.case_id
),
held AS (
    SELECT coalesce(kept, case_id) AS case_id, count(filing_id) AS entries, count(party_id) AS people
    FROM (FROM filings UNION ALL BY NAME FROM parties) LEFT JOIN members USING (case_id) GROUP BY 1
)
SELECT {", ".join(CASES)}, coalesce(entries, 0) AS entry_rows, coalesce(people, 0) AS party_rows, outcome
FROM loaded LEFT JOIN held USING (case_id)
WHERE outcome_from IS NOT NULL OR filing_date IS NULL OR filing_date >= DATE '2014-01-01'
"""


def lookup_case_records(
    spark: SparkSession, data_dir: str, extra_case_id: int = 1000001
) -> DataFrame:
    """Build and compact a store, then look up the records for every staged case id and for ``extra_case_id``."""
    store = create_scratch_store(spark, data_dir, *CORE_TABLES)
    compaction.compact(store)
    staged_ids = read_table(spark, data_dir, "tidy_dockets").select("case_id")
    return lookup.case_records(
        store, staged_ids.union(spark.range(extra_case_id, extra_case_id + 1, 1, 1))
    )


LOOKUP_CASE_RECORDS_SQL = """
SELECT case_id, coalesce(kind, 'missing') AS kind, record_id, record_date, label, detail
FROM (SELECT case_id FROM tidy_dockets WHERE case_id IS NOT NULL UNION SELECT 1000001)
LEFT JOIN (
    FROM (SELECT case_id, 'case', case_id, filing_date, court_slug, case_name FROM cases
          UNION ALL SELECT case_id, 'entry', filing_id, entry_date, category, description FROM filings
          UNION ALL SELECT case_id, 'party', party_id, NULL, role, name FROM parties
          UNION ALL SELECT case_id, 'outcome', case_id, outcome_date, outcome, disposition FROM outcomes
         ) AS records (case_id, kind, record_id, record_date, label, detail)
    SEMI JOIN cases USING (case_id)
) USING (case_id)
"""
