"""Ingestion coverage per court: which dates were fully pulled, missed by a failed pull, or never requested."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketmill.functions.numbers import total
from docketmill.operators.pagination import complete_months
from docketmill.runtime import materialize


def _range_deltas(ranges: DataFrame, delta_column: str) -> DataFrame:
    """Emit a +1 delta on the start date of each range and a -1 delta on its exclusive end date."""
    deltas = F.expr(f"stack(2, start_date, 1, end_date, -1) AS (day, {delta_column})")
    return ranges.filter("start_date < end_date").select(
        F.col("court").alias("court_slug"), deltas
    )


def pull_coverage(
    cases: DataFrame, courts: DataFrame, pulls: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return ``(court_slug, start_date, end_date, status, stored_cases)`` per same-status interval, end exclusive.

    A day is ``complete`` if any pull fully fetched its month, else ``lost`` if it was requested, else ``unpulled``.
    For each court in any input, the intervals cover the overall filing date range without gaps or overlaps. They come
    from a sweep line over event dates, so a court has at most one row per day, regardless of pull and case volume.
    """
    daily = cases.groupBy("court_slug", F.col("filing_date").alias("day")).agg(
        F.count("*").alias("filed")
    )
    daily = materialize(daily)
    range_start, range_end = (
        daily.agg(bound).scalar()
        for bound in (F.min("day"), F.date_add(F.max("day"), 1))
    )
    slugs = (
        courts.select("court_slug")
        .union(pulls.select("court"))
        .union(daily.select("court_slug"))
    )
    sources = [
        daily.dropna(subset="day"),
        slugs,
        _range_deltas(pulls, "asked"),
        _range_deltas(complete_months(pages), "fetched"),
    ]
    events = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    # Clamp earlier events, and each court's undated placeholder rows, to the start of the range.
    events_in_range = events.withColumn("day", F.greatest("day", range_start)).filter(
        F.col("day") < range_end
    )
    sums = [total(name).alias(name) for name in ("filed", "asked", "fetched")]
    daily_totals = events_in_range.groupBy("court_slug", "day").agg(*sums)

    window = Window.partitionBy("court_slug").orderBy("day")
    status = F.when(F.sum("fetched").over(window) > 0, "complete").when(
        F.sum("asked").over(window) > 0, "lost"
    )
    intervals = (
        daily_totals.withColumns(
            {
                "status": status.otherwise("unpulled"),
                "until": F.lead("day").over(window),
            }
        )
        .withColumn("opens", ~F.col("status").eqNullSafe(F.lag("status").over(window)))
        .withColumn("run", F.count_if("opens").over(window))
        .withColumn("until", F.coalesce("until", range_end))
        .groupBy("court_slug", "run", "status")
        .agg(
            F.min("day").alias("start_date"),
            F.max("until").alias("end_date"),
            F.sum("filed").alias("stored_cases"),
        )
    )
    return intervals.select(
        "court_slug", "start_date", "end_date", "status", "stored_cases"
    )
