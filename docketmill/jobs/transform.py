"""Transform: convert raw JSONL files into the tidy Parquet layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill.frames import sum_by_key
from docketmill.operators.normalize import (
    MALFORMED,
    is_blank,
    parse_lines,
    tidy_dockets,
)
from docketmill.runtime import run_concurrently, staged
from docketmill.sources import manifests
from docketmill.sources.quarantine import Quarantine, raise_if_rejected
from docketmill.sources.raw import list_raw, read_raw
from docketmill.sources.tidy import (
    get_tidy_table,
    get_transformed_files,
    write_file_log,
)
from docketmill.sources.versioned import Version


def get_malformed_quarantine(spark: SparkSession, tidy_dir: str) -> Quarantine:
    """Return the quarantine for raw lines that could not be transformed."""
    return Quarantine(spark, f"{tidy_dir}/quarantine")


def transform(
    spark: SparkSession,
    raw_dir: str,
    tidy_dir: str,
    strict: bool = False,
    full: bool = False,
) -> DataFrame:
    """Sync the tidy table with the raw directory and return the table.

    Only files added or modified since the last run are read, or all files in a ``full`` run. Their existing rows are
    replaced, and rows from deleted files are removed. A line that is not a JSON object is quarantined with its file
    name, or fails a ``strict`` run before anything is written.
    """
    table = get_tidy_table(spark, tidy_dir)
    files = manifests.diff_manifest(
        list_raw(spark, raw_dir), get_transformed_files(spark, tidy_dir)
    )
    if full or not table.versions():
        _store(
            read_raw(spark, raw_dir),
            files.fillna({"change": manifests.REWRITTEN}),
            tidy_dir,
            strict,
            is_all=True,
        )
        return table.read()
    with staged(files) as files:
        changed_files = files.dropna(subset="change")
        if selection := manifests.FileSelection(changed_files):
            lines = read_raw(spark, raw_dir, wanted=lambda _: selection.include())
            _store(
                lines,
                changed_files,
                tidy_dir,
                strict,
                is_all=len(selection) == files.count(),
            )
    return table.read()


def _store(
    lines: DataFrame,
    changed_files: DataFrame,
    tidy_dir: str,
    strict: bool,
    is_all: bool,
) -> None:
    """Write the rows and file log for ``changed_files`` as a single version. Each line is parsed only once."""
    spark = lines.sparkSession
    table = get_tidy_table(lines.sparkSession, tidy_dir)
    with staged(parse_lines(lines)) as parsed:
        is_record = F.col(MALFORMED).isNull() | ~is_blank(F.col(MALFORMED))
        malformed = (
            parsed.filter(is_record)
            .select("file_name", MALFORMED, F.lit(MALFORMED).alias("reason"))
            .dropna()
        )
        if strict:
            raise_if_rejected(malformed)

        # Later runs skip these files, so their malformed lines must be quarantined before the version is committed.
        def write_log_and_quarantine(version: Version) -> None:
            counts = sum_by_key(
                "file_name",
                (
                    parsed,
                    {
                        "records": is_record,
                        "malformed": is_record & F.col(MALFORMED).isNotNull(),
                    },
                ),
                (table.read_version(version), {"tidy_rows": F.lit(1)}),
            )
            log_entries = changed_files.join(counts, "file_name", "left").fillna(
                0, counts.drop("file_name").columns
            )
            run_concurrently(
                spark,
                lambda: write_file_log(log_entries, version),
                lambda: get_malformed_quarantine(spark, tidy_dir).add(malformed),
            )

        if is_all:
            table.replace(tidy_dockets(parsed), before_commit=write_log_and_quarantine)
        else:
            table.amend(
                remove=changed_files,
                add=tidy_dockets(parsed),
                before_commit=write_log_and_quarantine,
            )
