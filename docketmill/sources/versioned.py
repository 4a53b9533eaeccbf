"""Atomic writes to plain Parquet directories.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode can leave partial output.
Here every write goes to a new numbered directory, which is committed only once its marker file exists::

    cases/version=000001-full/      full snapshot
    cases/version=000002-append/    appended rows
    cases/version=000003-amend/     appended rows, plus tombstones that delete earlier rows by key

An interrupted job therefore leaves the old table intact, a job can read the table it is replacing, and no write
renames or deletes files. Updates write only the delta (merge-on-read): until the table is compacted, reads need
an anti-join against the tombstones. Each table expects one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from math import inf
from posixpath import basename, dirname
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill import filesystem
from docketmill.frames import conform_to_schema, empty
from docketmill.functions.text import regexp_extract_or_null
from docketmill.operators.skew import join_salted
from docketmill.runtime import fits_in_memory
from docketmill.schemas import Schema, to_ddl

COMMIT_MARKER = "_COMMITTED"
REMOVED_KEY = "removed_key"

_LINK_SOURCE_FILE = "_SOURCE"
_COMPACTION_METADATA_FILE = "_COMPACTS"
_VERSION_NAME_PATTERN = re.compile(
    r"version=(\d+)-(empty|full|link|append|amend)(?:-(.+))?"
)
_SNAPSHOT_KINDS = ("empty", "full", "link")


@dataclass(frozen=True, order=True)
class Version:
    """Metadata for one write, parsed from its directory name."""

    number: int
    mode: str
    tag: str | None
    path: str

    @classmethod
    def at(cls, path: str) -> Version:
        number, mode, tag = _VERSION_NAME_PATTERN.fullmatch(basename(path)).groups()
        return cls(int(number), mode, tag, path)

    @property
    def has_rows(self) -> bool:
        """Whether the version directory contains its own data files."""
        return self.mode not in ("empty", "link")


PreCommitHook = Callable[[Version], None] | None
"""Callback run after a version's rows are written. If it raises, the version is not committed."""


class VersionedFolder:
    """A directory of numbered versions, which may contain files of any format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._newest = inf

    @staticmethod
    def number_in_path() -> Column:
        """Extract the version number from a scanned file's parent directory; null if that is not a version."""
        return regexp_extract_or_null(
            F.substring_index("_metadata.file_path", "/", -2), r"\Aversion=([0-9]+)-"
        ).cast("int")

    def commit_times(self) -> dict[Version, int]:
        """Map each committed version to its commit time in milliseconds."""
        marker_times = filesystem.get_modification_times(
            self.spark, f"{self.path}/version=*/{COMMIT_MARKER}"
        )
        return {
            Version.at(dirname(marker)): mtime for marker, mtime in marker_times.items()
        }

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        return sorted(
            version for version in self.commit_times() if version.number <= self._newest
        )

    def live(self) -> list[Version]:
        """List the committed versions not superseded by a later snapshot, oldest first."""
        versions = self.versions()
        snapshot_indices = [
            index
            for index, version in enumerate(versions)
            if version.mode in _SNAPSHOT_KINDS
        ]
        return versions[max(snapshot_indices, default=0) :]

    def superseded(self) -> list[str]:
        """List directories that new reads no longer use. A retention policy may delete them once old readers finish."""
        oldest_live = min((version.number for version in self.live()), default=0)
        return [
            version.path for version in self._attempts() if version.number < oldest_live
        ]

    def free_superseded(self) -> list[str]:
        """Delete the superseded directories written by this run, and return the remaining ones."""
        return [
            version_dir
            for version_dir in self.superseded()
            if not filesystem.remove_claimed_directory(self.spark, version_dir)
        ]

    def last_number(self) -> int:
        return max((version.number for version in self.versions()), default=0)

    def last_tag(self) -> str | None:
        return next((version.tag for version in reversed(self.versions())), None)

    def mark(self, tag: str | None = None) -> None:
        """Commit an empty snapshot with an optional ``tag``, superseding all earlier versions."""
        with self.writing("empty", tag) as version:
            filesystem.make_directory(self.spark, version.path)

    def next_number(self) -> int:
        return 1 + max((version.number for version in self._attempts()), default=0)

    @contextmanager
    def writing(self, mode: str = "full", tag: str | None = None) -> Iterator[Version]:
        """Allocate the next version, and commit it if the ``with`` block exits without an error."""
        version = Version.at(
            f"{self.path}/version={self.next_number():06d}-{mode}"
            + (f"-{tag}" if tag else "")
        )
        filesystem.claim_directory(self.spark, version.path)
        yield version
        filesystem.write_note(self.spark, f"{version.path}/{COMMIT_MARKER}")

    def _attempts(self) -> list[Version]:
        return [
            Version.at(path)
            for path in filesystem.glob(self.spark, f"{self.path}/version=*")
        ]


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: partitioned by the integer column ``partition_by``, and sorted within partitions.

    ``amended_by`` is the key column used for deletes. It need not be unique. ``has_hot_keys`` indicates
    whether that column may be skewed, with one value accounting for a large share of the rows.
    """

    schema: Schema
    partition_by: str | None = None
    partition_value: Callable[[], Column] | None = None
    sort_by: Sequence[str] = ()
    amended_by: str | None = None
    has_hot_keys: bool = True

    def shape(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the declared schema and derive the partition column."""
        rows = conform_to_schema(rows, self.schema)
        return (
            rows.withColumn(self.partition_by, self.partition_value())
            if self.partition_value
            else rows
        )


class VersionedTable(VersionedFolder):
    """A directory of versions that is read as a single table."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        super().__init__(spark, path)
        self.layout = layout

    def read(self, versions: list[Version] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to some live ``versions``. Later writes do not affect it."""
        return self._current(versions).select(*self.layout.schema)

    def read_version(self, version: Version) -> DataFrame:
        """Read only the rows written by ``version``."""
        return self._scan([version]).filter(self._is_row()).select(*self.layout.schema)

    def as_of(self, number: int) -> Self | None:
        """Return the table as of version ``number``, for reading only, or None if a required version is missing."""
        versions = self.versions()
        required_numbers = [number]
        for version in versions:
            if version.number > number and number in (
                source_numbers := self._compacted_by(version)
            ):
                number = version.number if number == source_numbers[-1] else number
                required_numbers = (
                    [number]
                    if number == version.number
                    else source_numbers[: source_numbers.index(number) + 1]
                )
        snapshot = copy(self)
        snapshot._newest = number
        has_base_version = all(
            first.mode in _SNAPSHOT_KINDS or first.number == 1
            for first in snapshot.live()[:1]
        )
        return (
            snapshot
            if has_base_version
            and {0, *(version.number for version in versions)} >= set(required_numbers)
            else None
        )

    def changes_after(self, number: int) -> list[Version] | None:
        """List appends and amendments after version ``number``; None if one is missing or the table was overwritten."""
        later_versions = {
            version.number: version
            for version in self.versions()
            if version.number > number
        }
        for version in later_versions.values():
            if version.mode in ("full", "link"):
                source_numbers = self._compacted_by(version)
                if not source_numbers or any(
                    source > number and source not in later_versions
                    for source in source_numbers
                ):
                    return None
        return [
            version
            for version in later_versions.values()
            if version.mode not in _SNAPSHOT_KINDS
        ]

    def footprint(self) -> filesystem.StorageUsage:
        """Return the storage usage of the live versions, including any linked dataset."""
        paths = [
            self._linked_path(version) if version.mode == "link" else version.path
            for version in self.live()
        ]
        return filesystem.footprint(self.spark, *paths)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.versions():
            self.mark()

    def adopt(self, parquet_path: str) -> None:
        """Initialise the table by linking to an existing Parquet dataset, without copying or ever modifying it."""
        if self.versions():
            raise FileExistsError(f"{self.path} is a table already.")
        with self.writing("link") as version:
            source_path = filesystem.qualify_path(self.spark, parquet_path)
            filesystem.write_note(
                self.spark, f"{version.path}/{_LINK_SOURCE_FILE}", source_path
            )

    def replace(
        self,
        rows: DataFrame,
        tag: str | None = None,
        before_commit: PreCommitHook = None,
    ) -> Version:
        """Overwrite all rows. The ``tag`` is part of the version name, so it commits atomically with the data."""
        return self._write(
            self._gathered(self.layout.shape(rows)), "full", tag, before_commit
        )

    def append(self, rows: DataFrame, tag: str | None = None) -> Version:
        """Append rows atomically."""
        return self._write(self._gathered(self.layout.shape(rows)), "append", tag)

    def amend(
        self,
        remove: DataFrame,
        add: DataFrame | None = None,
        before_commit: PreCommitHook = None,
    ) -> Version:
        """Atomically delete the stored rows whose key appears in ``remove`` and insert the rows in ``add``."""
        key = F.col(self.layout.amended_by).cast(self._stored_schema()[REMOVED_KEY])
        tombstones_df = remove.select(key.alias(REMOVED_KEY)).dropna().distinct()
        inserts_df = (
            empty(self.spark, self.layout.schema)
            if add is None
            else self.layout.shape(add)
        )
        changes_df = inserts_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._write(self._gathered(changes_df), "amend", None, before_commit)

    def compact(self) -> Version:
        """Rewrite the table as one version, range-partitioned by any sort columns. The last tag is preserved."""
        rows = self.read()
        sort_columns = self.layout.sort_by
        repartitioned_df = (
            rows.repartitionByRange(*sort_columns)
            if sort_columns
            else rows.hint("rebalance")
        )
        with self._compacting(self.last_tag()) as version:
            self._save(repartitioned_df, version)
        return version

    @contextmanager
    def _compacting(self, tag: str | None = None) -> Iterator[Version]:
        """Wrap ``writing`` for a compaction of the live versions, recording their numbers as metadata."""
        source_numbers = " ".join(str(version.number) for version in self.live())
        with self.writing("full", tag) as version:
            yield version
            filesystem.write_note(
                self.spark,
                f"{version.path}/{_COMPACTION_METADATA_FILE}",
                source_numbers,
            )

    def _compacted_by(self, version: Version) -> list[int]:
        metadata_path = f"{version.path}/{_COMPACTION_METADATA_FILE}"
        is_compaction = version.mode == "full" and filesystem.exists(
            self.spark, metadata_path
        )
        return (
            list(map(int, filesystem.read_text_file(self.spark, metadata_path).split()))
            if is_compaction
            else []
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column; otherwise every task would write a file to every partition."""
        return (
            rows.hint("rebalance", self.layout.partition_by)
            if self.layout.partition_by
            else rows
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        tag: str | None,
        before_commit: PreCommitHook = None,
    ) -> Version:
        with self.writing(mode, tag) as version:
            self._save(rows, version)
            if before_commit:
                before_commit(version)
        return version

    def _save(self, rows: DataFrame, version: Version) -> None:
        sorted_df = (
            rows.sortWithinPartitions(*self.layout.sort_by)
            if self.layout.sort_by
            else rows
        )
        sorted_df.write.options(**self._options()).parquet(
            version.path, partitionBy=self.layout.partition_by
        )

    def _options(self) -> dict:
        return {}

    def _stored_schema(self) -> Schema:
        layout = self.layout
        return layout.schema | {
            REMOVED_KEY: layout.schema.get(layout.amended_by, "bigint"),
            "version": "string",
        }

    def _is_row(self) -> Column:
        """Return a predicate that matches data rows and excludes tombstones."""
        return F.col(REMOVED_KEY).isNull()

    def _scan(self, versions: list[Version]) -> DataFrame:
        """Read all records in ``versions``, with the version name in ``version``. Those names sort chronologically."""
        if not versions:
            return empty(self.spark, self._stored_schema())
        reader = self.spark.read.schema(to_ddl(self._stored_schema())).option(
            "basePath", self.path
        )
        return reader.parquet(*(version.path for version in versions))

    def _written(self, versions: list[Version]) -> DataFrame:
        """Read the rows written by ``versions``, including those deleted since."""
        rows = self._scan([version for version in versions if version.has_rows])
        if any(version.mode == "amend" for version in versions):
            rows = rows.filter(self._is_row())
        if versions and versions[0].mode == "link":
            linked_df = self.spark.read.schema(to_ddl(self.layout.schema)).parquet(
                self._linked_path(versions[0])
            )
            base_df = self.layout.shape(linked_df).withColumn("version", F.lit(""))
            rows = rows.unionByName(base_df, allowMissingColumns=True)
        return rows

    def _current(self, versions: list[Version] | None = None) -> DataFrame:
        live_versions = self.live()
        versions = live_versions if versions is None else sorted(versions)
        rows = self._written(versions)
        later_amendments = [
            version
            for version in live_versions
            if version.mode == "amend" and versions and version > versions[0]
        ]
        return (
            self._without_removed(rows, later_amendments) if later_amendments else rows
        )

    def _amendments(self) -> list[Version]:
        return [version for version in self.live() if version.mode == "amend"]

    def _removals(self, amendments: list[Version]) -> DataFrame:
        tombstones_df = self._scan(amendments).dropna(subset=REMOVED_KEY)
        return (
            tombstones_df.groupBy(REMOVED_KEY)
            .agg(F.max("version"))
            .toDF("gone", "gone_in")
        )

    def _without_removed(self, rows: DataFrame, amendments: list[Version]) -> DataFrame:
        key = self.layout.amended_by
        tombstones_df = self._removals(amendments)
        predates_tombstone = F.col("version") < F.col("gone_in")
        if fits_in_memory(tombstones_df):
            return rows.join(
                F.broadcast(tombstones_df),
                (F.col(key) == F.col("gone")) & predates_tombstone,
                "left_anti",
            )
        if not self.layout.has_hot_keys:
            # Skip salting so a downstream join on the same key needs no extra shuffle.
            return rows.join(
                tombstones_df.hint("merge"),
                (F.col(key) == F.col("gone")) & predates_tombstone,
                "left_anti",
            )
        joined_df = join_salted(
            rows, tombstones_df.toDF(key, "gone_in").hint("merge"), [key], "left"
        )
        return joined_df.filter(~predates_tombstone.eqNullSafe(True)).drop("gone_in")

    def _linked_path(self, version: Version) -> str:
        return filesystem.read_text_file(
            self.spark, f"{version.path}/{_LINK_SOURCE_FILE}"
        )
