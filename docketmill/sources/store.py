"""The case store: the tables that loads maintain and reports read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill import filesystem, schemas
from docketmill.runtime import create_scratch_dir
from docketmill.sources.dataset import table_path
from docketmill.sources.keyed_tables import BucketedTable, KeyedTable, KeySet
from docketmill.sources.quarantine import Quarantine
from docketmill.sources.versioned import TableLayout, VersionedTable, VersionedFolder

CORE_TABLES = ("cases", "filings", "parties", "outcomes")

# Case lineage: the source file, pull, weekly run or load, and the position in a stream.
_LINEAGE_SCHEMA = {
    "source_file": "string",
    "pull_id": "bigint",
    "run_date": "date",
    "load_no": "int",
}

# Date filters prune year partitions, and court filters skip row groups within them.
CASE_LAYOUT = TableLayout(
    schemas.CASES
    | _LINEAGE_SCHEMA
    | {"arrival": f"struct<{schemas.to_ddl(schemas.ARRIVAL)}>", "filed_year": "int"},
    partition_by="filed_year",
    partition_value=lambda: F.year("filing_date"),
    sort_by=["filed_year", "court_slug", "filing_date", "case_id"],
    amended_by="case_id",
    has_hot_keys=False,
)

_LOAD_LOG_SCHEMA = {
    "load_no": "int",
    "file_name": "string",
    "status": "string",
} | dict.fromkeys(
    ("records", "malformed", "tidy_rows", "rejected", "inserted"), "bigint"
)
_LOADED_FILES_SCHEMA = {
    "file_name": "string",
    "signature": "bigint",
    "is_file": "boolean",
}
_WIN_COUNTS_SCHEMA = schemas.JUDGE_WIN_RATES | {
    "total_cases": "bigint",
    "wins": "bigint",
}
_MERGED_IDS_SCHEMA = {
    "case_id": "bigint",
    "kept_case_id": "bigint",
    "gave_outcome": "boolean",
}


def _clustering_columns() -> list[Column]:
    """Return the columns that reports filter on, used to cluster rows within a year partition."""
    return [
        F.col("nature_of_suit_numeric"),
        F.col("court_slug"),
        F.dayofyear("filing_date"),
    ]


class Store:
    """The tables under one root directory. Stored cases include lineage columns."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.cases = KeyedTable(
            spark, f"{self.path}/cases", CASE_LAYOUT, clustered_by=_clustering_columns
        )
        self.filings = BucketedTable(
            spark, f"{self.path}/filings", schemas.FILINGS, "filing_id"
        )
        self.parties = BucketedTable(
            spark, f"{self.path}/parties", schemas.PARTIES, "party_id"
        )
        self.outcomes = BucketedTable(
            spark, f"{self.path}/outcomes", schemas.OUTCOMES, "case_id"
        )
        self.courts = self.table("courts", TableLayout(schemas.COURTS))
        self.judge_win_rates = self.table(
            "judge_win_rates", TableLayout(schemas.JUDGE_WIN_RATES)
        )
        # The same table, including the underlying counts used to update the rates.
        self.judge_win_counts = self.table(
            "judge_win_rates", TableLayout(_WIN_COUNTS_SCHEMA)
        )
        self.load_log = self.table("load_log", TableLayout(_LOAD_LOG_SCHEMA))
        self.loaded_files = self.table(
            "loaded_files", TableLayout(_LOADED_FILES_SCHEMA)
        )
        self.merged_ids = self.keyed_table(
            "merged_ids",
            TableLayout(_MERGED_IDS_SCHEMA, sort_by=["case_id"]),
            "case_id",
        )

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Store:
        """Open the store at ``path``. Raise if it is missing, so a mistyped path does not read as an empty store."""
        store = cls(spark, path)
        if not store.cases.versions():
            raise FileNotFoundError(f"There is no store at {path}")
        return store

    def table(self, name: str, layout: TableLayout) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{name}", layout)

    def keyed_table(self, name: str, layout: TableLayout, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", layout, keys)

    def known_ids(self, keys: KeySet) -> DataFrame:
        """Return the case ids in ``keys`` that are stored or merged into another case. May include other known ids."""
        return (
            self.cases.near(keys)
            .select("case_id")
            .union(self.merged_ids.near(keys).select("case_id"))
        )

    def quarantine(self, name: str) -> Quarantine:
        """Return the quarantine for rows rejected from table ``name``."""
        return Quarantine(self.spark, f"{self.path}/quarantine/{name}")

    def core_tables(self) -> list[VersionedTable]:
        return [getattr(self, name) for name in CORE_TABLES]

    def superseded(self) -> list[str]:
        """List the superseded version directories of all tables, ledgers and logs."""
        paths = filesystem.glob(self.spark, f"{self.path}/{{*,quarantine/*}}")
        return [
            version_dir
            for path in paths
            for version_dir in VersionedFolder(self.spark, path).superseded()
        ]

    def create_tables(self) -> None:
        """Create the four core tables if they do not exist."""
        for table in self.core_tables():
            table.create()

    def create_views(self) -> None:
        """Register the current table snapshots as Spark SQL temporary views of the same names."""
        for name in (
            *CORE_TABLES,
            "courts",
            "judge_win_rates",
            "load_log",
            "merged_ids",
        ):
            getattr(self, name).read().createOrReplaceTempView(name)

    def adopt(self, data_dir: str, *table_names: str) -> None:
        """Initialise the given tables by linking to those in a dataset directory, without copying data."""
        for name in table_names:
            getattr(self, name).adopt(table_path(data_dir, name))


def create_scratch_store(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Store:
    """Create a store that links to the given dataset tables and writes its changes to a scratch directory."""
    store = Store(spark, create_scratch_dir(spark, "store"))
    store.adopt(data_dir, *table_names)
    return store
