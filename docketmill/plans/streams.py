"""Streaming queries that read a table's files, incrementally update a target table and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketmill.jobs.ingest import DELIVERY_KEYS
from docketmill.plans.judges import JUDGE_WIN_RATES_SQL
from docketmill.plans.loading import first_new_dockets_sql
from docketmill.plans.shared_sql import (
    DURATION_DAYS,
    DOCKET_COLUMNS,
    RAW_DOCKETS,
    STAGED_DOCKETS,
    valid,
)
from docketmill.schemas import CASES, DOCKET
from docketmill.sources.dataset import stream_table
from docketmill.sources.store import create_scratch_store
from docketmill.streaming import feeds, figures, ingest


def stream_ingest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed raw dockets regardless of filing date, deduplicate by case ID, and return the cases table."""
    lines = stream_table(spark, data_dir, "docket_lines")
    return ingest.ingest_landed_lines(
        lines, create_scratch_store(spark, data_dir, "cases")
    ).select(*DOCKET, "source_file")


STREAM_INGEST_CASES_SQL = f"""
SELECT {DOCKET_COLUMNS} FROM cases UNION ALL BY NAME ({first_new_dockets_sql(RAW_DOCKETS, "landed_at, line_id")})
"""


def stream_upsert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each case's latest raw docket by arrival time so closures apply immediately; return the cases table."""
    lines = stream_table(spark, data_dir, "docket_lines")
    return ingest.ingest_landed_lines(
        lines, create_scratch_store(spark, data_dir, "cases"), upsert=True
    ).select(*CASES)


STREAM_UPSERT_CASES_SQL = f"""
WITH newest AS (
    SELECT {DOCKET_COLUMNS} FROM {valid(RAW_DOCKETS)}
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT newest.*, cause, case_name, judge_id, win_bool, disposition
FROM newest LEFT JOIN cases ON newest.case_id = cases.case_id
UNION ALL BY NAME
SELECT * FROM cases ANTI JOIN newest USING (case_id)
"""


def stream_store_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the case, entry, party and outcome feeds, and return each key's status: stored, waiting or conflict."""
    store = create_scratch_store(spark, data_dir, "cases")
    feeds.ingest_feeds(
        store, {name: stream_table(spark, data_dir, name) for name in feeds.FEED_NAMES}
    )
    return feeds.build_feed_report(store)


_DELIVERED_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {key} AS key_value, if(count(*) = 1, min(case_id), NULL) AS case_id,"
    f" count(*) AS versions FROM (SELECT DISTINCT * FROM {name}) AS delivered GROUP BY delivered.{key}"
    for name, key in DELIVERY_KEYS.items()
)

STREAM_STORE_FEEDS_SQL = f"""
SELECT *, status = 'stored' AND case_id IS NOT NULL AND case_id NOT IN (SELECT case_id FROM cases) AS new_case
FROM (SELECT *, CASE WHEN versions > 1 THEN 'conflict'
                     WHEN case_id IS NULL OR case_id IN (SELECT case_id FROM cases) THEN 'stored'
                     WHEN case_id IN (SELECT case_id FROM {valid(STAGED_DOCKETS)}) THEN 'stored'
                     ELSE 'waiting' END AS status
      FROM ({_DELIVERED_KEYS_SQL}))
"""


def stream_filing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update weekly filing counts per court as staged rows arrive, without a full recount."""
    staged_dockets = stream_table(spark, data_dir, "tidy_dockets")
    return figures.track_filing_counts(
        staged_dockets, create_scratch_store(spark, data_dir, "cases")
    )


STREAM_FILING_COUNTS_SQL = f"""
SELECT court_slug, date_trunc('week', filing_date)::DATE AS bucket, count(*) AS filings, count(source_file) AS added
FROM (SELECT * FROM cases UNION ALL BY NAME ({first_new_dockets_sql(STAGED_DOCKETS, "row_id")}))
WHERE filing_date IS NOT NULL GROUP BY ALL
"""


def stream_court_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each court's KPIs as new docket versions close, reopen or correct cases."""
    return figures.track_court_figures(
        stream_table(spark, data_dir, "docket_lines"),
        create_scratch_store(spark, data_dir),
    )


STREAM_COURT_KPIS_SQL = f"""
SELECT court_slug, count(*) AS total, count(closing_date) AS closed, 1 - closed / total AS open_rate,
       avg({DURATION_DAYS}) AS avg_days
FROM (SELECT * FROM {valid(RAW_DOCKETS)}
      QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY landed_at DESC, line_id DESC) = 1)
WHERE filing_date IS NOT NULL GROUP BY court_slug
"""


def stream_judge_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update yearly win rates per judge as outcomes arrive, without a full refresh."""
    return figures.track_win_rates(
        stream_table(spark, data_dir, "outcomes"),
        create_scratch_store(spark, data_dir, "cases"),
    )


STREAM_JUDGE_WIN_RATES_SQL = JUDGE_WIN_RATES_SQL
