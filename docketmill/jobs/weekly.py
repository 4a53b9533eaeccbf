"""The weekly Monday job that pulls and loads the past seven days' dockets, and its run and pull logs.

A raw file is weekly if its name ends with ``_START_END.jsonl``, where END is a Monday and START the Monday before.
Other files are backfills and are handled by the general load.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketmill.frames import create_literal_df, sum_by_key
from docketmill.functions.dates import iso_day
from docketmill.jobs.fetch import Courts, Fetched, fetch_pulls, plan_pulls, replay_pulls
from docketmill.jobs.ingest import append_cases
from docketmill.operators.normalize import (
    parse_dockets,
    tidy_dockets,
    with_rejection_reason,
)
from docketmill.runtime import materialize, staged
from docketmill.schemas import LOAD_ORDER, PULL
from docketmill.sources.api import ApiClient
from docketmill.sources.raw import raw_files, read_raw
from docketmill.sources.store import Store
from docketmill.sources.tidy import get_tidy_table
from docketmill.sources.versioned import TableLayout, VersionedTable

_COUNT_COLUMNS = ("files", "records", "rejected", "inserted")
_WEEK_SCHEMA = {"run_date": "date", "files": "bigint", "files_digest": "bigint"}
_RUN_LOG_LAYOUT = TableLayout(
    _WEEK_SCHEMA | dict.fromkeys((*_COUNT_COLUMNS, "stored_after"), "bigint")
)
_PULL_LOG_LAYOUT = TableLayout(
    PULL | {"status": "string", "dockets": "bigint", "inserted": "bigint"}
)
_FILE_SUFFIX_LENGTH = len("_YYYY-MM-DD_YYYY-MM-DD.jsonl")


def _get_run_log_table(store: Store) -> VersionedTable:
    return store.table("weekly_runs", _RUN_LOG_LAYOUT)


def read_run_log(store: Store) -> DataFrame:
    """Return one row per loaded week: file, record, reject and insert counts, and total stored cases after the load."""
    return _get_run_log_table(store).read().drop("files_digest")


def get_pull_log_table(store: Store) -> VersionedTable:
    """Return the pull log: one row per loaded weekly pull, with its status, docket count and inserted case count."""
    return store.table("weekly_pulls", _PULL_LOG_LAYOUT)


def load_week(raw_dir: str, store: Store, run_date: date) -> DataFrame:
    """Load the files of the week that ends on the Monday ``run_date``, and return the run log."""
    if run_date.weekday() != 0:
        raise ValueError(f"{run_date} is not a Monday.")
    _load_weeks(
        raw_dir,
        store,
        _summarise_weekly_files(raw_dir, store)
        .filter(F.col("run_date") == run_date)
        .collect()
        or [(run_date, 0, 0)],
    )
    return read_run_log(store)


def load_pending_weeks(
    raw_dir: str, store: Store, until: date = date.max, tidy_dir: str | None = None
) -> DataFrame:
    """Load every week up to ``until`` whose files are new or have changed since its last run; return the run log.

    A week is reloaded when a file is added or rewritten. All weeks share one pass over the store, with the same
    result as loading them sequentially, oldest first. Their dockets are also appended to ``tidy_dir``, if given.
    """
    weeks = _summarise_weekly_files(raw_dir, store).filter(F.col("run_date") <= until)
    if pending_weeks := weeks.join(
        _get_run_log_table(store).read(), list(_WEEK_SCHEMA), "left_anti"
    ).collect():
        _load_weeks(raw_dir, store, pending_weeks, tidy_dir)
    return read_run_log(store)


def pull_and_load(
    pulls: DataFrame,
    fetch: Callable[[DataFrame], Fetched],
    raw_dir: str,
    tidy_dir: str,
    store: Store,
    until: date,
) -> DataFrame:
    """Run the full weekly job: ``fetch`` the weekly ``pulls`` up to ``until``, load them, and return the pull log.

    Pulls logged as complete are skipped. The log is written last, so the next call recovers from missed weeks,
    incomplete pulls and interrupted runs. Partial data from a failed pull is still loaded.
    """
    pull_log = get_pull_log_table(store)
    weekly_pulls = pulls.filter(
        _is_weekly_window(F.col("start_date"), F.col("end_date"))
        & (F.col("end_date") <= until)
    )
    pending_pulls = materialize(
        weekly_pulls.join(
            pull_log.read().filter("status = 'complete'"), list(PULL), "left_anti"
        )
    )
    if not pending_pulls.isEmpty():
        report = fetch(pending_pulls).report
        load_pending_weeks(raw_dir, store, until, tidy_dir)
        insert_counts = (
            store.cases.read()
            .filter("run_date IS NOT NULL")
            .groupBy("pull_id", "source_file")
            .count()
        )
        new_entries = report.join(
            insert_counts.toDF("pull_id", "file_name", "inserted"),
            ["pull_id", "file_name"],
            "left",
        )
        unchanged_entries = pull_log.read().join(pending_pulls, list(PULL), "left_anti")
        pull_log.replace(
            unchanged_entries.unionByName(
                pull_log.layout.shape(new_entries.fillna({"inserted": 0}))
            )
        )
    return pull_log.read()


def run_weekly_live(
    client: ApiClient,
    courts: Courts,
    raw_dir: str,
    tidy_dir: str,
    store: Store,
    run_date: date,
) -> DataFrame:
    """Pull and load the last full week before ``run_date``, and any week missed since the job first ran."""
    monday = run_date - timedelta(days=run_date.weekday())
    start_date = (
        get_pull_log_table(store)
        .read()
        .agg(F.least(F.min("start_date"), F.date_sub(F.lit(monday), 7)))
        .first()[0]
    )
    pulls = plan_pulls(store.spark, courts, start_date, monday, days_each=7).filter(
        "court <> ''"
    )
    return pull_and_load(
        pulls,
        lambda pending: fetch_pulls(pending, client, raw_dir),
        raw_dir,
        tidy_dir,
        store,
        monday,
    )


def run_weekly_replay(
    responses: DataFrame,
    api_root: str,
    raw_dir: str,
    tidy_dir: str,
    store: Store,
    run_date: date = date.max,
) -> DataFrame:
    """Replay and load the weekly pulls from recorded API responses, up to ``run_date``."""
    fetch = partial(
        replay_pulls, responses=responses, api_root=api_root, raw_dir=raw_dir
    )
    return pull_and_load(
        responses.select(*PULL).distinct(), fetch, raw_dir, tidy_dir, store, run_date
    )


def _is_weekly_window(start: Column, end: Column) -> Column:
    return (F.weekday(end) == 0) & (F.datediff(end, start) == 7)


def _file_suffix(file_name: Column | str) -> Column:
    return F.right(file_name, F.lit(_FILE_SUFFIX_LENGTH))


def _date_from_file_name(group: int) -> Column:
    return iso_day(F.regexp_extract("file_name", r"_(.{10})_(.{10})\.jsonl\z", group))


def _summarise_weekly_files(raw_dir: str, store: Store) -> DataFrame:
    """Return one row per week, so the result stays small. The digest changes with any write to the week's files."""
    files = (
        raw_files(store.spark, raw_dir)
        .filter(_is_weekly_window(_date_from_file_name(1), _date_from_file_name(2)))
        .distinct()
    )
    return files.groupBy(_date_from_file_name(2).alias("run_date")).agg(
        F.count_distinct("file_name").alias("files"),
        F.bit_xor(F.xxhash64(*files.columns)).alias("files_digest"),
    )


def _load_weeks(
    raw_dir: str, store: Store, weeks: Sequence[tuple], tidy_dir: str | None = None
) -> None:
    mondays = [monday for monday, *_ in weeks]
    suffixes = [f"_{monday - timedelta(days=7)}_{monday}.jsonl" for monday in mondays]
    store.create_tables()
    lines = read_raw(
        store.spark,
        raw_dir,
        wanted=lambda file_name: _file_suffix(file_name).isin(suffixes),
    )
    with staged(with_rejection_reason(parse_dockets(lines))) as records:
        if tidy_dir:
            get_tidy_table(store.spark, tidy_dir).append(tidy_dockets(records))
        weekly_records = records.withColumn("run_date", _date_from_file_name(2))
        append_cases(store, weekly_records, records, order=["run_date", *LOAD_ORDER])
        # Count stored cases by run date so the log stays accurate if a run was interrupted just before writing it.
        stored_cases = store.cases.read().select(
            F.when(F.col("run_date").isin(mondays), F.col("run_date")).alias("run_date")
        )
        _upsert_run_log(
            _get_run_log_table(store),
            _build_run_log_rows(
                create_literal_df(store.spark, weeks, _WEEK_SCHEMA),
                weekly_records,
                stored_cases,
            ),
        )


def _build_run_log_rows(
    weeks: DataFrame, records: DataFrame, stored_cases: DataFrame
) -> DataFrame:
    """Build the run log rows for ``weeks``. Stored cases with a null ``run_date`` count as predating the first week."""
    counts = sum_by_key(
        "run_date",
        (weeks, {"files": F.col("files"), "files_digest": F.col("files_digest")}),
        (records, {"records": F.lit(1), "rejected": F.col("reason").isNotNull()}),
        (stored_cases, {"inserted": F.lit(1)}),
    )
    running_total = F.sum("inserted").over(
        Window.orderBy(F.asc_nulls_first("run_date"))
    )
    return counts.withColumn("stored_after", running_total).filter(
        F.col("run_date").isNotNull()
    )


def _upsert_run_log(run_log: VersionedTable, runs: DataFrame) -> None:
    """Upsert ``runs`` into the run log. A rerun with unchanged counts keeps its original ``stored_after``."""
    existing_runs = run_log.read()
    previous_counts = existing_runs.withColumnRenamed(
        "stored_after", "stored_then"
    ).drop("files_digest")
    runs = runs.join(previous_counts, ["run_date", *_COUNT_COLUMNS], "left")
    runs = runs.withColumn(
        "stored_after", F.coalesce("stored_then", "stored_after")
    ).drop("stored_then")
    run_log.replace(existing_runs.join(runs, "run_date", "left_anti").unionByName(runs))
