"""Command-line interface. Each registered function is a subcommand, and its parameters define the options."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from docketmill.functions.dates import PERIODS
from docketmill.jobs import (
    changes,
    compaction,
    dashboard,
    duplicates,
    exports,
    fetch,
    ingest,
    load,
    lookup,
    modelling,
    transform,
    updates,
    upkeep,
    weekly,
)
from docketmill.models import wins
from docketmill.operators import geography, latency, pagination
from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.runtime import build_session, materialize
from docketmill.schemas import RECORDED_PAGES, to_ddl
from docketmill.sources import geojson, lookups
from docketmill.sources.api import ApiClient
from docketmill.sources.database import URL_CONF, CaseDatabase
from docketmill.sources.dataset import stream_table
from docketmill.sources.raw import read_raw
from docketmill.sources.results import publish, read_published
from docketmill.sources.store import CORE_TABLES, Store
from docketmill.streaming.feeds import FEED_NAMES, ingest_feeds
from docketmill.streaming.ingest import ingest_landed_files

TOKEN_ENV_VAR = "DOCKET_API_TOKEN"

_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "raw": {"help": "folder of raw JSONL files"},
    "tidy": {"help": "folder of tidy Parquet files"},
    "store": {"help": "folder of the case store"},
    "out": {"help": "folder to publish the result in"},
    "data": {"help": "dataset folder with one NAME.parquet per table"},
    "models": {"help": "folder of the saved win models"},
    "source": {"help": "file or folder to load"},
    "start": {**_DATE_ARGUMENT, "help": "first filing date"},
    "end": {**_DATE_ARGUMENT, "help": "last filing date"},
    "before": {**_DATE_ARGUMENT, "help": "the day after the last filing date"},
    "run_date": {
        **_DATE_ARGUMENT,
        "help": "the Monday that ends the week; without it, all missed weeks are loaded",
    },
    "as_of": {
        **_DATE_ARGUMENT,
        "help": "load the weeks that have ended by this day; the default is today",
    },
    "test_from": {
        **_DATE_ARGUMENT,
        "help": "cases filed from this day on are held out",
    },
    "courts": {"nargs": "+", "help": "court slugs"},
    "codes": {"nargs": "+", "help": "Nature of Suit codes"},
    "court_list": {"help": "text file or folder with one court slug per line"},
    "api_root": {
        "help": f"address of the docket API; its token is read from {TOKEN_ENV_VAR}"
    },
    "recorded": {
        "help": "Parquet table of recorded API responses, or the raw folder of live pulls"
    },
    "connections": {"type": int, "help": "tasks that call the API at once"},
    "pause": {"type": float, "help": "seconds that each task waits after a page"},
    "stages": {"nargs": "+", "choices": load.STAGES},
    "strict": {
        "action": "store_true",
        "help": "stop at a faulty record instead of quarantining it",
    },
    "full": {
        "action": "store_true",
        "help": "work on all files, not only on those that have changed",
    },
    "upsert": {
        "action": "store_true",
        "help": "let each case follow its last docket instead of keeping its first",
    },
    "pulls": {
        "help": "folder with a table of pulls, as the coverage command writes it"
    },
    "feeds": {"nargs": "+", "choices": FEED_NAMES},
    "since": {
        "type": int,
        "help": "the version of the cases that the last call printed; 0 for the empty store",
    },
    "case_ids": {"nargs": "+", "type": int},
    "table": {"choices": list(ingest.DELIVERY_KEYS)},
    "tables": {"nargs": "+", "choices": CORE_TABLES},
    "boundaries": {"help": "district boundaries in GeoJSON"},
    "districts": {
        "help": "court_slug,district CSV; the default lists the United States district courts"
    },
    "subjects": {"help": "nos,title,chapter CSV; the default is the federal list"},
    "period": {"choices": PERIODS},
    "latency_by": {"choices": latency.GROUPINGS},
    "sort_by": {"choices": list(latency.STATISTICS)},
    "ascending": {"action": "store_true"},
    "uniform_filters": {
        "action": "store_true",
        "help": "apply every filter to every panel",
    },
    "tolerance": {"type": float, "help": "in Web Mercator metres"},
    "kinds": {"nargs": "+", "choices": wins.MODEL_KINDS},
    "kind": {"choices": wins.MODEL_KINDS},
    "statement": {"help": "a Spark SQL query over the store's tables"},
    "name": {"help": "a function of docketmill.plans, such as volumes.court_ranking"},
}

_COMMANDS: dict[str, Callable[..., None]] = {}


def _command(run: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[run.__name__.strip("_").replace("_", "-")] = run
    return run


def _read_recorded_responses(spark: SparkSession, path: str) -> DataFrame:
    recordings = fetch.recordings(spark, path)
    return (
        recordings.read()
        if recordings.versions()
        else spark.read.schema(to_ddl(RECORDED_PAGES)).parquet(path)
    )


def _resolve_courts(
    spark: SparkSession, courts: list[str] | None, court_list: str | None
) -> fetch.Courts:
    if (courts is None) == (court_list is None):
        raise SystemExit("Give either --courts or --court-list.")
    return courts or lookups.read_slug_list(spark, court_list)


def _read_model_inputs(spark: SparkSession, path: str) -> list[DataFrame]:
    store = Store.existing(spark, path)
    return [store.cases.read(), store.outcomes.read(), store.parties.read()]


def _build_case_facts(spark: SparkSession, path: str) -> DataFrame:
    return materialize(wins.build_model_inputs(*_read_model_inputs(spark, path)))


@_command
def _list_courts(spark, api_root, out):
    """Write the slugs of the active district courts."""
    fetch.fetch_active_courts(
        spark, ApiClient(api_root, os.environ.get(TOKEN_ENV_VAR)), out
    )


@_command
def _fetch(
    spark,
    api_root,
    raw,
    start,
    before,
    courts=None,
    court_list=None,
    recorded=None,
    connections=1,
    pause=1.0,
):
    """Pull dockets into raw JSONL files."""
    courts = _resolve_courts(spark, courts, court_list)
    if recorded:
        fetch.fetch_recorded(
            _read_recorded_responses(spark, recorded),
            api_root,
            raw,
            courts,
            start,
            before,
        )
    else:
        client = ApiClient(api_root, os.environ.get(TOKEN_ENV_VAR), connections, pause)
        fetch.fetch_live(spark, client, raw, courts, start, before)


@_command
def _coverage(spark, recorded, api_root, store, court_list, out, pulls):
    """Write each court's complete, lost and unpulled days, and the pulls needed to backfill the gaps."""
    cases_df = Store.existing(spark, store).cases.read()
    courts = lookups.read_slug_list(spark, court_list)
    publish(
        fetch.plan_gap_pulls(
            cases_df, courts, _read_recorded_responses(spark, recorded), api_root, pulls
        ),
        out,
    )


@_command
def _fetch_pulls(spark, api_root, raw, pulls, connections=1, pause=1.0):
    """Run a table of planned pulls against the API."""
    client = ApiClient(api_root, os.environ.get(TOKEN_ENV_VAR), connections, pause)
    fetch.fetch_pulls(read_published(spark, pulls), client, raw)


@_command
def _retry_log(spark, raw, out):
    """Write the log of failed request attempts for a raw directory's pulls."""
    publish(fetch.retry_log(spark, raw), out)


@_command
def _audit_pulls(spark, recorded, out):
    """Write each recorded pull's requests, retries and lost pages."""
    publish(pagination.audit_pulls(_read_recorded_responses(spark, recorded)), out)


@_command
def _reconcile(spark, recorded, api_root, store, out):
    """Write the differences between the stored cases and the latest API responses."""
    cases_df = Store.existing(spark, store).cases.read()
    exports.export_reconciliation(
        cases_df, _read_recorded_responses(spark, recorded), api_root, out
    )


@_command
def _transform(spark, raw, tidy, strict=False, full=False):
    """Normalise raw files into the tidy layer."""
    transform.transform(spark, raw, tidy, strict, full)


@_command
def _flatten(spark, raw, out):
    """Flatten the raw files into typed columns, including unknown fields."""
    exports.export_all_fields(read_raw(spark, raw), out)


@_command
def _ingest(spark, tidy, store, strict=False, full=False):
    """Add the tidy layer's new cases to the store."""
    ingest.ingest(tidy, Store(spark, store), strict, full)


@_command
def _load(spark, raw, tidy, store, stages=load.STAGES, strict=False, full=False):
    """Run transform, ingest or both."""
    load.load_raw(raw, tidy, Store(spark, store), stages, strict, full)


@_command
def _rebuild(spark, recorded, api_root, raw, tidy, store):
    """Replay, transform and ingest every recorded pull."""
    load.rebuild(
        _read_recorded_responses(spark, recorded),
        api_root,
        raw,
        tidy,
        Store(spark, store),
    )


@_command
def _weekly(spark, raw, store, run_date=None):
    """Run the Monday load of the past seven days."""
    if run_date:
        weekly.load_week(raw, Store(spark, store), run_date)
    else:
        weekly.load_pending_weeks(raw, Store(spark, store))


@_command
def _monday(
    spark,
    api_root,
    raw,
    tidy,
    store,
    courts=None,
    court_list=None,
    recorded=None,
    as_of=None,
    connections=1,
    pause=1.0,
):
    """Pull and load the past week's dockets, backfilling any missed or incomplete weeks."""
    common_args = raw, tidy, Store(spark, store), as_of or date.today()
    if recorded:
        weekly.run_weekly_replay(
            _read_recorded_responses(spark, recorded), api_root, *common_args
        )
    else:
        client = ApiClient(api_root, os.environ.get(TOKEN_ENV_VAR), connections, pause)
        weekly.run_weekly_live(
            client, _resolve_courts(spark, courts, court_list), *common_args
        )


@_command
def _follow(spark, raw, store, upsert=False):
    """Incrementally load the raw files added or changed since the last run."""
    ingest_landed_files(raw, Store(spark, store), upsert=upsert)


@_command
def _follow_feeds(spark, data, store, feeds=FEED_NAMES):
    """Incrementally load new cases, entries, parties and outcomes from a dataset directory."""
    ingest_feeds(
        Store(spark, store), {name: stream_table(spark, data, name) for name in feeds}
    )


@_command
def _upsert(spark, tidy, store, full=False):
    """Upsert the most recently landed tidy version of each docket into the store."""
    updates.upsert_tidy(tidy, Store(spark, store), full)


@_command
def _backfill(spark, raw, store):
    """Backfill missing causes, case names and judges from the raw files."""
    updates.backfill_raw_incremental(raw, Store.existing(spark, store))


@_command
def _merge_duplicates(spark, store):
    """Merge duplicate cases that represent the same lawsuit under different ids."""
    duplicates.merge_duplicates(Store.existing(spark, store))


@_command
def _adopt(spark, data, store, tables=CORE_TABLES):
    """Initialise the store from existing Parquet tables without copying them."""
    Store(spark, store).adopt(data, *tables)


@_command
def _deliver(spark, source, table, store):
    """Load delivered entries, parties or outcomes from Parquet."""
    ingest.load_delivery(spark.read.parquet(source), Store(spark, store), table)


@_command
def _retry_orphans(spark, table, store):
    """Reprocess quarantined entries, parties or outcomes whose parent case now exists."""
    ingest.retry_orphans(Store.existing(spark, store), table)


@_command
def _load_courts(spark, source, store):
    """Load the manually maintained court file."""
    ingest.load_courts(source, Store(spark, store))


@_command
def _sync_labels(spark, store):
    """Copy each outcome's win label onto its case."""
    upkeep.sync_win_labels(Store.existing(spark, store))


@_command
def _refresh_rates(spark, store):
    """Recompute the yearly win rates per judge."""
    upkeep.refresh_win_rates(Store.existing(spark, store))


@_command
def _delete(spark, store, start=None, end=None, courts=(), codes=()):
    """Delete the cases matching the filters, cascading to their entries and parties."""
    case_slice = CaseSlice(start, end, courts, codes)
    if case_slice == ALL_CASES:
        raise SystemExit("Give at least one of --start, --end, --courts and --codes.")
    upkeep.delete_cases(Store.existing(spark, store), case_slice).groupBy(
        "status"
    ).count().show()


@_command
def _compact(spark, store):
    """Compact each table into a single version, then print table sizes and superseded directories."""
    store = Store.existing(spark, store)
    compaction.compact(store).show(truncate=False)
    print(*store.superseded(), sep="\n")


@_command
def _lookup(spark, store, out, case_ids=None, source=None):
    """Write the requested cases with their entries, parties and outcomes."""
    if (case_ids is None) == (source is None):
        raise SystemExit(
            "Give either --case-ids or --source, a Parquet table with a case_id."
        )
    publish(
        lookup.case_records(
            Store.existing(spark, store), case_ids or spark.read.parquet(source)
        ),
        out,
    )


@_command
def _changes(spark, store, since, out):
    """Write the cases inserted, updated, merged or deleted since a version, and print the current version."""
    store = Store.existing(spark, store)
    publish(
        changes.get_case_changes(
            store, since, current_version := store.cases.last_number()
        ),
        out,
    )
    print(current_version)


@_command
def _publish(spark, store):
    """Append new cases to the serving database."""
    if not (url := spark.conf.get(URL_CONF, None)):
        raise SystemExit(f"Set {URL_CONF} to the database's JDBC address.")
    CaseDatabase(spark, url).publish(Store.existing(spark, store).cases.read())


@_command
def _export(spark, store, out, start=None, end=None, courts=(), codes=()):
    """Export the cases matching the filters."""
    exports.export_slice(
        Store.existing(spark, store).cases.read(),
        out,
        CaseSlice(start, end, courts, codes),
    )


@_command
def _dashboard(
    spark,
    store,
    boundaries,
    out,
    districts=None,
    subjects=None,
    start=None,
    end=None,
    courts=(),
    codes=(),
    period="Daily",
    latency_by="court",
    sort_by="mean",
    ascending=False,
    uniform_filters=False,
):
    """Write every dashboard panel. Courts and codes also accept "All" and "Top 5"."""
    filters = dashboard.Selectors(
        start,
        end,
        courts,
        codes,
        period,
        latency_by,
        sort_by,
        ascending,
        uniform_filters,
    )
    lookup_tables = dashboard.Lookups(
        lookups.read_district_lookup(spark, districts),
        geojson.read_boundaries(spark, boundaries),
        lookups.read_subject_codes(spark, subjects),
    )
    dashboard.write_dashboard(
        Store.existing(spark, store).cases.read(), lookup_tables, filters, out
    )


@_command
def _simplify(spark, boundaries, out, tolerance=geography.TOLERANCE_METRES):
    """Simplify full-resolution boundaries and write them as GeoJSON."""
    exports.export_simplified_boundaries(
        geojson.read_boundaries(spark, boundaries), out, tolerance
    )


@_command
def _features(spark, store, test_from, out, subjects=None):
    """Write the design matrix for win prediction."""
    modelling.build_features(
        *_read_model_inputs(spark, store),
        lookups.read_subject_codes(spark, subjects),
        test_from,
        out,
    )


@_command
def _train(spark, store, models, test_from=None, kinds=wins.MODEL_KINDS):
    """Fit and save the win models."""
    modelling.train(_build_case_facts(spark, store), models, test_from, kinds)


@_command
def _evaluate(spark, store, models, test_from, out, kinds=wins.MODEL_KINDS):
    """Write the saved models' test predictions, metrics and calibration table."""
    modelling.evaluate(_build_case_facts(spark, store), models, test_from, out, kinds)


@_command
def _score(spark, store, models, out, kind="logistic"):
    """Write a saved model's win probability for every pending case."""
    modelling.score_pending(_build_case_facts(spark, store), models, out, kind)


@_command
def _sql(spark, store, statement, out):
    """Run a SQL query against the store and write the result."""
    Store.existing(spark, store).create_views()
    publish(spark.sql(statement), out)


@_command
def _query(spark, name, data, out):
    """Run a named query against a dataset directory and write the result."""
    publish(resolve_name(f"docketmill.plans.{name}")(spark, data), out)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="docketmill", description="Load and analyse court dockets on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        _, *params = inspect.signature(handler).parameters.values()
        for param in params:
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **kwargs, **_OPTIONS[param.name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.pop("run")(build_session(), **options)
