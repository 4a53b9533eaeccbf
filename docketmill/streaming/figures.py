"""Stored aggregates that are updated incrementally from streams, without a full recomputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.functions.dates import abs_days_between, period_start
from docketmill.operators.judges import with_decision
from docketmill.operators.keyed import first_per_key, last_per_key, anti_join_stored
from docketmill.operators.kpis import with_rates
from docketmill.operators.normalize import parse_dockets, valid_dockets
from docketmill.operators.tallies import MEASURES
from docketmill.runtime import staged
from docketmill.schemas import ARRIVAL_ORDER
from docketmill.sources.keyed_tables import KeySet
from docketmill.sources.store import Store
from docketmill.streaming.batches import RunningTotals, process_available_batches


def _build_superseding_entries(
    batch_df: DataFrame,
    totals: RunningTotals,
    order_by: Sequence[str],
    first_wins: bool = False,
) -> DataFrame:
    """Build ledger entries that add each case's new row and retract the row it supersedes, if any.

    The last row by ``order_by`` takes precedence, or the first if ``first_wins`` is set. ``batch_df`` must have the
    ledger's columns, with the first measure set to 1.
    """
    deduplicate = first_per_key if first_wins else last_per_key
    sort_key = F.struct(*order_by)
    current_df = deduplicate(
        totals.ledger.matching(KeySet(batch_df)).filter(F.col(totals.measures[0]) > 0),
        "case_id",
        order_by,
    )

    def build_entry(sign: int) -> Column:
        signed_measures = [(sign * F.col(name)).alias(name) for name in totals.measures]
        return F.struct(*order_by, *totals.keys, *signed_measures)

    supersedes = (
        sort_key < F.col("counted_at") if first_wins else sort_key > F.col("counted_at")
    )
    return (
        deduplicate(batch_df, "case_id", order_by)
        .join(
            current_df.select(
                "case_id", sort_key.alias("counted_at"), build_entry(-1).alias("undo")
            ),
            "case_id",
            "left",
        )
        .filter(F.col("counted_at").isNull() | supersedes)
        .select("case_id", F.inline(F.array_compact(F.array(build_entry(+1), "undo"))))
    )


def track_filing_counts(staged_dockets: DataFrame, store: Store) -> DataFrame:
    """Update weekly ``(court_slug, bucket, filings, added)`` counts from an unordered stream of ``tidy_dockets``.

    The counts are initialized from the stored cases. Each new case is counted once, using its valid row with the
    lowest ``row_id``. If that row arrives late, the case is reassigned to that row's court and week.
    """
    group_keys = {"court_slug": "string", "bucket": "date"}
    totals = RunningTotals(
        store,
        "weekly_filings",
        group_keys,
        ["filings", "added"],
        {"row_id": "bigint"},
        counted="bucket IS NOT NULL",
    )

    def build_ledger_entries(cases_df: DataFrame, added: int) -> DataFrame:
        week_start = period_start(F.col("filing_date"), "Weekly")
        entry_columns = {
            "bucket": week_start,
            "filings": F.lit(1),
            "added": F.lit(added),
        }
        return totals.ledger.layout.shape(cases_df.withColumns(entry_columns))

    def add_new_cases(batch_df: DataFrame) -> None:
        with staged(batch_df, store.spark) as staged_df:
            totals.add(
                _build_superseding_entries(
                    staged_df, totals, ["row_id"], first_wins=True
                )
            )

    if not totals.ledger.versions():
        # Existing cases have a null row_id, which sorts first. Merged ids have a null bucket, so they are not counted.
        existing_df = store.cases.read().unionByName(
            store.merged_ids.read().select("case_id"), allowMissingColumns=True
        )
        totals.ledger.append(build_ledger_entries(existing_df, added=0))
    totals.settle()
    process_available_batches(
        build_ledger_entries(valid_dockets(staged_dockets), added=1),
        store,
        "weekly_filings",
        add_new_cases,
    )
    return totals.sums.read().filter("filings > 0")


def track_court_figures(lines: DataFrame, store: Store) -> DataFrame:
    """Update each court's KPIs from an unordered stream of ``docket_lines``.

    Only a docket's latest valid line is counted, and the contributions of earlier lines are retracted. A later pull
    can therefore close a case, reopen it, move it to another court or clear its filing date.
    """
    totals = RunningTotals(
        store,
        "court_figures",
        {"court_slug": "string"},
        list(MEASURES),
        case_state={"landed_at": "timestamp", "line_id": "bigint"},
        counted="court_slug IS NOT NULL",
    )
    updates_df = valid_dockets(parse_dockets(lines)).select(
        "case_id",
        *ARRIVAL_ORDER,
        F.when(F.col("filing_date").isNotNull(), F.col("court_slug")).alias(
            "court_slug"
        ),
        F.lit(1).cast("bigint").alias("total"),
        F.col("closing_date").isNotNull().cast("bigint").alias("closed"),
        F.coalesce(abs_days_between("closing_date", "filing_date"), F.lit(0))
        .cast("bigint")
        .alias("sum_days"),
    )

    def apply_updates(batch_df: DataFrame) -> None:
        with staged(batch_df, store.spark) as staged_df:
            totals.add(_build_superseding_entries(staged_df, totals, ARRIVAL_ORDER))

    process_available_batches(updates_df, store, "court_figures", apply_updates)
    kpis_df = with_rates(totals.sums.read().filter("total > 0"))
    return kpis_df.select("court_slug", "total", "closed", "open_rate", "avg_days")


def track_win_rates(outcomes: DataFrame, store: Store) -> DataFrame:
    """Update the yearly win rates per judge from a stream of ``outcomes``.

    Redelivered outcomes are deduplicated against the ledger of counted cases. Only the batch's cases are joined.
    """
    group_keys = {"judge_id": "bigint", "filing_year": "int"}
    win_rate = F.try_divide("wins", "total_cases")
    totals = RunningTotals(
        store,
        "running_win_rates",
        group_keys,
        ["total_cases", "wins"],
        ratios={"win_rate": win_rate},
    )
    entry_columns = {
        "filing_year": F.year("outcome_date"),
        "total_cases": F.lit(1),
        "wins": F.col("won").cast("int"),
    }

    def add_outcomes(batch_df: DataFrame) -> None:
        with staged(
            first_per_key(batch_df, "case_id", ["outcome_date"]), store.spark
        ) as staged_df:
            case_ids = KeySet(staged_df)
            new_outcomes_df = anti_join_stored(
                staged_df, totals.ledger.near(case_ids), "case_id"
            )
            totals.add(
                with_decision(
                    store.cases.matching(case_ids), new_outcomes_df
                ).withColumns(entry_columns)
            )

    process_available_batches(
        outcomes.filter("outcome IS NOT NULL").drop("disposition"),
        store,
        "running_win_rates",
        add_outcomes,
    )
    return totals.sums.read()
