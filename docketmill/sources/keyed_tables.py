"""Tables laid out so that lookup cost scales with the keys requested and reads rarely shuffle stored rows.

No separate index is maintained. Parquet Bloom filters and statistics skip row groups, while Spark bucketing prunes
files and co-locates joins.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property
from math import ceil
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill import filesystem
from docketmill.frames import conform_to_schema, is_in_integers
from docketmill.operators.clustering import z_order
from docketmill.operators.keyed import size_aware_join
from docketmill.operators.skew import join_salted
from docketmill.runtime import (
    get_default_parallelism,
    estimate_size_bytes,
    fits_in_memory,
    bind_to_session,
    get_shuffle_partitions,
    clone_session,
)
from docketmill.schemas import Schema, to_ddl
from docketmill.sources.versioned import (
    REMOVED_KEY,
    TableLayout,
    VersionedTable,
    Version,
)

TARGET_FILE_BYTES = 256 * 1024**2
MOST_LISTED_KEYS = 20_000
LEAST_SPREAD_ROWS = 100_000
REWRITTEN_ROWS_PER_TASK = 500_000

# Planning one IN-list key costs about as much as scanning the keys of this many stored bytes.
_BYTES_PER_IN_LIST_KEY = 1024**2
_MIN_IN_LIST_LIMIT = 1_000

# Compaction targets at least this many row groups, subject to these minimum and maximum rows per group.
_ROW_GROUPS = 512
_LEAST_GROUP_ROWS = 200
_MOST_GROUP_ROWS = 200_000
_FALSE_POSITIVE_RATE = 1e-5

# Minimum fraction of rows that must change to trigger a rewrite, keeping its cost proportional to the changes.
_REWRITE_THRESHOLD = 0.25

_BUCKET_METADATA_FILE = "_BUCKETS"
_BUCKET_KEY = "bucket_key"
_REMOVED_ROW = "removed_row"
_MAX_BUCKETS = 100_000


class KeySet:
    """The non-null integer keys in a column, used for lookups in one or more tables."""

    def __init__(self, rows: DataFrame, column: str = "case_id"):
        self._keys = rows.select(F.col(column).cast("bigint").alias("key")).dropna()

    def named(self, column: str) -> DataFrame:
        return self._keys.distinct().toDF(column)

    @cached_property
    def listed(self) -> list[int] | None:
        """The distinct keys collected to the driver, or None if there are too many to push down to a scan."""
        collected = self._keys.limit(MOST_LISTED_KEYS + 1).toArrow()["key"]
        return (
            None
            if len(collected) > MOST_LISTED_KEYS
            else collected.unique().to_pylist()
        )

    @property
    def are_few(self) -> bool:
        """Whether the key set is small enough to filter a table without shuffling it."""
        return fits_in_memory(self._keys) or self.listed is not None


def _get_row_group_size(count: int) -> int:
    return min(max(count // _ROW_GROUPS, _LEAST_GROUP_ROWS), _MOST_GROUP_ROWS)


class KeyedTable(VersionedTable):
    """A table with a Bloom filter on each of its integer ``keys`` in every row group.

    Compaction Z-orders the rows by the ``clustered_by`` columns, if any. Once the tombstones are too large to
    broadcast, reads shuffle the columns they need. When the tombstones also reach a quarter of the row count, the
    table materializes the result of one such read in the normal write order, so reads become plain scans again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        keys: Sequence[str] = ("case_id",),
        clustered_by: Callable[[], list[Column]] | None = None,
    ):
        super().__init__(spark, path, layout)
        self.keys = list(dict.fromkeys(keys))
        self._clustered_by = clustered_by
        self.compacts_itself = True

    def near(self, keys: KeySet, column: str | None = None) -> DataFrame:
        """Return a superset of the rows whose ``column`` is in ``keys``. The filter is skipped for large key sets."""
        return self._narrowed(keys, column or self.keys[0])[0].select(
            *self.layout.schema
        )

    def matching(self, keys: KeySet, column: str | None = None) -> DataFrame:
        """Return only rows whose ``column`` is in ``keys``, using pushdown for few keys and a semi join for many."""
        column = column or self.keys[0]
        rows, is_exact = self._narrowed(keys, column)
        return (rows if is_exact else self._semi_join(rows, keys.named(column))).select(
            *self.layout.schema
        )

    def keys_changed_since(self, number: int) -> DataFrame | None:
        """Return the keys added or removed after version ``number``, or None if that history is unavailable."""
        if (versions := self.changes_after(number)) is None:
            return None
        # Use an unbucketed scan, since versions before and after a compaction may be bucketed differently.
        return VersionedTable._scan(self, versions).select(
            F.coalesce(self.keys[0], REMOVED_KEY).alias(self.keys[0])
        )

    def amend(self, remove: DataFrame, add: DataFrame | None = None) -> Version:
        return self._settled(super().amend(remove, add))

    def rewrite(self, rows: DataFrame) -> Version:
        """Like ``replace``, but skip the shuffle because a join has already partitioned ``rows`` evenly."""
        return self._write(self._in_small_tasks(self.layout.shape(rows)), "full", None)

    def is_worth_rewriting(self, changes: DataFrame) -> bool:
        """Return whether ``changes`` (one row per key) is too large to broadcast and meets the rewrite threshold."""
        return (
            not fits_in_memory(changes)
            and changes.count()
            >= _REWRITE_THRESHOLD * self._written(self.live()).count()
        )

    def compact(self) -> Version:
        rows, sort_cols = self.read(), self.layout.sort_by
        row_count = rows.count()
        num_files = self._files_needed()
        if self._clustered_by:
            rows = rows.withColumn(
                "cell", z_order(rows, row_count, self._clustered_by())
            )
            sort_cols = [*filter(None, [self.layout.partition_by]), "cell", *sort_cols]
        sorted_rows = (
            rows.repartitionByRange(num_files, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .drop("cell")
        )
        with self._compacting(self.last_tag()) as version:
            writer = sorted_rows.write.options(
                **self._options(_get_row_group_size(row_count))
            )
            writer.parquet(version.path, partitionBy=self.layout.partition_by)
        return version

    def _files_needed(self) -> int:
        return max(
            get_default_parallelism(self.spark),
            ceil(self.footprint().bytes / TARGET_FILE_BYTES),
        )

    def _options(self, rows_per_group: int = _MOST_GROUP_ROWS) -> dict:
        filters = {f"enabled#{key}": True for key in self.keys}
        filters |= {f"fpp#{key}": _FALSE_POSITIVE_RATE for key in self.keys}
        sizing = {
            "adaptive.enabled": True,
            "max.bytes": 1 << (8 * rows_per_group + 4096).bit_length(),
        }
        sizing |= {f"candidates.number#{key}": 12 for key in self.keys}
        bloom_options = {
            f"parquet.bloom.filter.{name}": value
            for name, value in (filters | sizing).items()
        }
        return bloom_options | {"parquet.block.row.count.limit": rows_per_group}

    def _settled(self, amendment: Version) -> Version:
        return (
            self._fold_removals()
            if self.compacts_itself and self._has_many_removals()
            else amendment
        )

    def _has_many_removals(self) -> bool:
        return self.is_worth_rewriting(self._removals(self._amendments()))

    def _fold_removals(self) -> Version:
        """Rewrite the table with tombstones applied, reusing the join's partitioning to avoid a second shuffle."""
        rows = self._in_small_tasks(self.read())
        with self._compacting(self.last_tag()) as version:
            self._save(rows, version)
        return version

    def _in_small_tasks(self, rows: DataFrame) -> DataFrame:
        """Increase the shuffle partitions for a full-table join if the session has too few for the table's size.

        Each task sorts its rows for the join and again for the write, so an oversized partition would spill twice.
        """
        num_partitions = ceil(
            self._written(self.live()).count() / REWRITTEN_ROWS_PER_TASK
        )
        if num_partitions <= get_shuffle_partitions(self.spark):
            return rows
        # A repartition would add a second shuffle, because Spark pushes the tombstone join below it.
        return bind_to_session(
            rows,
            clone_session(
                self.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
            ),
        )

    def _narrowed(self, keys: KeySet, column: str) -> tuple[DataFrame, bool]:
        rows = self._current()
        if not (size_bytes := estimate_size_bytes(rows)):
            return rows, True
        if keys.listed is None or len(keys.listed) > max(
            size_bytes // _BYTES_PER_IN_LIST_KEY, _MIN_IN_LIST_LIMIT
        ):
            return rows, False
        return rows.filter(self._has_key(column, keys.listed)), True

    def _has_key(self, column: str, key_values: list[int]) -> Column:
        return is_in_integers(column, key_values)

    def _semi_join(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        return size_aware_join(rows, keys, keys.columns[0], "left_semi")


@dataclass(frozen=True)
class _BucketSpec:
    """A layout of ``count`` buckets by case ID. Null IDs and skewed IDs (``spread``) are salted across all buckets."""

    count: int
    spread: Sequence[int] = ()

    def key_of_row(self, row_key: str) -> Column:
        is_salted = F.col("case_id").isNull() | is_in_integers("case_id", self.spread)
        return F.when(
            is_salted, F.pmod(F.xxhash64(row_key), F.lit(4 * self.count))
        ).otherwise(F.col("case_id"))

    def keys_of_case(self, column: str) -> Column:
        salts = F.sequence(F.lit(0).cast("bigint"), F.lit(4 * self.count - 1))
        return F.when(
            is_in_integers(column, self.spread), F.array_union(F.array(column), salts)
        ).otherwise(F.array(column))


def _in_same_bucket(bucket_col: str, case_id_col: str) -> Column:
    # An equality condition would make case_id a join key, and Spark would shuffle both sides on it.
    return (F.col(_BUCKET_KEY) == F.col(bucket_col)) & F.col("case_id").between(
        F.col(case_id_col), F.col(case_id_col)
    )


class BucketedTable(KeyedTable):
    """A table of case-related rows, bucketed by ``case_id``. The ``row_key`` column identifies each row.

    Tombstones are written to the same buckets as their rows, so reads apply any number of them bucket by bucket. A
    case with more rows than an average bucket is salted, so a mass-action case cannot skew one task. An adopted table
    is unbucketed until it is compacted. Compaction also adjusts the bucket count to the table size.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema, row_key: str):
        keys = list(dict.fromkeys(["case_id", row_key]))
        super().__init__(
            spark, path, TableLayout(schema, sort_by=keys, amended_by="case_id"), keys
        )
        self.row_key = row_key

    def remove_rows(self, rows: DataFrame) -> Version:
        """Delete the stored rows that match ``rows`` on ``row_key``, keeping other rows of the same cases."""
        if self.row_key == "case_id":
            return self.amend(remove=rows)
        tombstones = (
            rows.select(F.col(self.row_key).alias(_REMOVED_ROW)).dropna().distinct()
        )
        return self._settled(
            self._write(
                conform_to_schema(tombstones, self._stored_schema()).drop("version"),
                "amend",
                _REMOVED_ROW,
            )
        )

    def compact(self) -> Version:
        spec = _BucketSpec(min(self._files_needed(), _MAX_BUCKETS))
        amendments = self._amendments()
        can_defer = (
            amendments
            and not self._buckets()
            and all(version.tag != _REMOVED_ROW for version in amendments)
        )
        if can_defer and not fits_in_memory(removals := self._removals(amendments)):
            # read() would shuffle the rows to apply tombstones. Defer them to reuse the bucketing shuffle instead.
            rows = self._written(self.live())
        else:
            rows, removals = self.read(), None
        with self._compacting() as version:
            self._save_in_buckets(
                rows, version, spec, _get_row_group_size(rows.count()), removals
            )
        return version

    def _stored_schema(self) -> Schema:
        return super()._stored_schema() | {
            _BUCKET_KEY: "bigint",
            _REMOVED_ROW: "bigint",
        }

    def _buckets(self, version: Version | None = None) -> _BucketSpec | None:
        """Return the bucket spec of ``version`` (the latest by default), or None if it is unbucketed."""
        for candidate in [version] if version else self.live()[-1:]:
            if filesystem.exists(
                self.spark, metadata_path := f"{candidate.path}/{_BUCKET_METADATA_FILE}"
            ):
                return _BucketSpec(
                    **json.loads(filesystem.read_text_file(self.spark, metadata_path))
                )
        return None

    def _save(self, rows: DataFrame, version: Version) -> None:
        spec = self._buckets()
        if version.mode == "full" or all(
            previous.mode == "empty" for previous in self.live()
        ):
            num_files = min(
                ceil(estimate_size_bytes(rows) / TARGET_FILE_BYTES),
                get_shuffle_partitions(self.spark),
            )
            spec = _BucketSpec(
                min(max(get_default_parallelism(self.spark), num_files), _MAX_BUCKETS)
            )
        if spec:
            self._save_in_buckets(rows, version, spec, _MOST_GROUP_ROWS)
        else:
            super()._save(rows, version)

    def _save_in_buckets(
        self,
        rows: DataFrame,
        version: Version,
        spec: _BucketSpec,
        rows_per_group: int,
        removals: DataFrame | None = None,
    ) -> None:
        if self.row_key != "case_id":
            counts = rows.groupBy("case_id").count()
            threshold = F.greatest(
                counts.agg(F.sum("count") / spec.count).scalar(),
                F.lit(LEAST_SPREAD_ROWS),
            )
            skewed_ids = {
                row.case_id
                for row in counts.filter(F.col("count") > threshold).take(spec.count)
            } - {None}
            spec = _BucketSpec(spec.count, sorted(skewed_ids.union(spec.spread)))
        row_bucket_keys = F.when(
            F.col(REMOVED_KEY).isNull(), F.array(spec.key_of_row(self.row_key))
        )
        bucket_key = F.explode(
            row_bucket_keys.otherwise(spec.keys_of_case(REMOVED_KEY))
        )
        bucketed = conform_to_schema(rows, self._stored_schema()).withColumn(
            _BUCKET_KEY, bucket_key
        )
        bucketed = bucketed.repartition(spec.count, _BUCKET_KEY)
        if removals is not None:
            tombstones = removals.withColumn(
                "at", F.explode(spec.keys_of_case("gone"))
            ).repartition(spec.count, "at")
            is_deleted = _in_same_bucket("at", "gone") & (
                F.col("version") < F.col("gone_in")
            )
            bucketed = bucketed.join(
                tombstones.hint("shuffle_hash"), is_deleted, "left_anti"
            )
        bucketed = bucketed.withColumn("version", F.lit(f"{version.number:012d}"))
        writer = bucketed.write.options(**self._options(rows_per_group))
        location = filesystem.qualify_path(self.spark, version.path)
        with self._catalog_entry() as name:
            writer.bucketBy(spec.count, _BUCKET_KEY).sortBy(*self.keys).saveAsTable(
                name, "parquet", path=location
            )
        filesystem.write_note(
            self.spark,
            f"{version.path}/{_BUCKET_METADATA_FILE}",
            json.dumps(asdict(spec)),
        )

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through its catalog. The table is external, so dropping it keeps its files.
        """
        name = f"docketmill_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _scan(self, versions: list[Version]) -> DataFrame:
        if not (spec := versions and self._buckets(versions[-1])):
            return super()._scan(versions)
        version_dirs = ",".join(basename(version.path) for version in versions)
        location = f"{filesystem.qualify_path(self.spark, self.path)}/{{{version_dirs}}}".replace(
            "'", r"\'"
        )
        with self._catalog_entry() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl(self._stored_schema())}) USING parquet"
                f" CLUSTERED BY ({_BUCKET_KEY}) INTO {spec.count} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    def _removed_rows(self, amendments: list[Version]) -> DataFrame:
        tombstones = self._scan(
            [version for version in amendments if version.tag == _REMOVED_ROW]
        )
        return tombstones.select(_REMOVED_ROW, "version").toDF("gone", "gone_in")

    def _without_removed(self, rows: DataFrame, amendments: list[Version]) -> DataFrame:
        case_amendments = [
            version for version in amendments if version.tag != _REMOVED_ROW
        ]
        is_older = F.col("version") < F.col("gone_in")
        if case_amendments and self._buckets():
            tombstone_rows = self._scan(case_amendments).dropna(subset=REMOVED_KEY)
            tombstones = tombstone_rows.select(
                _BUCKET_KEY, REMOVED_KEY, "version"
            ).toDF("at", "gone", "gone_in")
            tombstones = tombstones.hint(
                "broadcast" if fits_in_memory(tombstones) else "shuffle_hash"
            )
            rows = rows.join(
                tombstones, _in_same_bucket("at", "gone") & is_older, "left_anti"
            )
        elif case_amendments:
            rows = super()._without_removed(rows, case_amendments)
        if case_amendments != amendments:
            is_deleted = (F.col(self.row_key) == F.col("gone")) & is_older
            rows = rows.join(self._removed_rows(amendments), is_deleted, "left_anti")
        return rows

    def _is_row(self) -> Column:
        return super()._is_row() & F.col(_REMOVED_ROW).isNull()

    def _has_many_removals(self) -> bool:
        if self.last_tag() == _REMOVED_ROW:
            return not fits_in_memory(self._removed_rows(self._amendments()))
        return not self._buckets() and not fits_in_memory(
            self._removals(self._amendments())
        )

    def _fold_removals(self) -> Version:
        return self.compact()

    def _has_key(self, column: str, key_values: list[int]) -> Column:
        spec = column == "case_id" and self._buckets()
        can_prune = spec and set(key_values).isdisjoint(spec.spread)
        return is_in_integers(column, key_values) & (
            is_in_integers(_BUCKET_KEY, key_values) if can_prune else F.lit(True)
        )

    def _semi_join(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        if fits_in_memory(keys):
            return rows.join(F.broadcast(keys), keys.columns, "left_semi")
        keys = keys.hint("merge")
        if keys.columns != ["case_id"] or not (spec := self._buckets()):
            return join_salted(rows, keys, keys.columns, "left_semi")
        join_keys = keys.select(
            F.explode(spec.keys_of_case("case_id")).alias("at"),
            F.col("case_id").alias("wanted"),
        )
        return rows.join(
            join_keys.repartition(spec.count, "at"),
            _in_same_bucket("at", "wanted"),
            "left_semi",
        )
