"""JDBC access to the relational copy of the case table that serves the dashboard."""

from __future__ import annotations

import logging
import uuid
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from docketmill.operators.keyed import anti_join_stored
from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.runtime import is_local_mode
from docketmill.schemas import CASES

logger = logging.getLogger(__name__)

URL_CONF = "spark.docketmill.database.url"
ROWS_PER_BATCH = 1000

_REQUIRED_COLUMNS = ("case_id", "url", "court_slug")
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class CaseDatabase:
    """A case table in PostgreSQL, Derby or another database that supports standard SQL.

    ``properties`` are passed to the JDBC connection, and ``connections`` limits the number of concurrent JDBC tasks.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str = "cases"
    connections: int = 8
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> CaseDatabase:
        """Return the database configured by ``spark.docketmill.database.url``, or an embedded one if it is unset."""
        url = spark.conf.get(URL_CONF, None)
        return cls(spark, url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> CaseDatabase:
        """Create an in-memory Derby database. It opens no port, so it is only accessible from this process."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Executors cannot see an embedded database; set {URL_CONF}."
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:cases_{uuid.uuid4().hex};create=true")

    def create_table(self) -> None:
        """Create the table with its primary key and NOT NULL constraints if it does not exist."""
        columns = ", ".join(
            f'"{name}" {self._column_type(name, data_type)}'
            for name, data_type in CASES.items()
        )
        with self._connect() as connection:
            if not self._jdbc.JdbcUtils.tableExists(connection, self._options()):
                statement = (
                    f'CREATE TABLE {self.table} ({columns}, PRIMARY KEY ("case_id"))'
                )
                connection.createStatement().executeUpdate(statement)

    def publish(self, cases: DataFrame) -> int:
        """Insert the cases that are not yet in the database and return the number inserted.

        Each task commits its rows in one transaction. If its executor is lost just after the commit, Spark
        retries the task and hits a primary key violation, so each write attempt recomputes the missing rows.
        """
        self.create_table()
        initial_count = self.count()
        for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
            missing = anti_join_stored(cases.select(*CASES), self.read(), "case_id")
            writer = (
                missing.repartitionByRange(self.connections, "case_id")
                .sortWithinPartitions("case_id")
                .write
            )
            try:
                writer.option("batchsize", ROWS_PER_BATCH).jdbc(
                    self.url, self.table, "append", self.properties
                )
                break
            except (Py4JJavaError, PySparkException):
                if attempt == _MAX_WRITE_ATTEMPTS:
                    raise
                logger.warning(
                    "Attempt %d to append to %s failed; trying the rest again.",
                    attempt,
                    self.table,
                )
        inserted_count = self.count() - initial_count
        logger.info("Inserted %d cases into %s.", inserted_count, self.table)
        return inserted_count

    def count(self) -> int:
        return self._ask(f"SELECT COUNT(*) FROM {self.table}")

    def read(self, case_slice: CaseSlice = ALL_CASES) -> DataFrame:
        """Read a slice of cases. Filters are pushed down to the database, and each connection reads one key range."""
        cases = self.spark.read.jdbc(
            self.url,
            self.table,
            predicates=self._key_ranges(),
            properties=self.properties,
        )
        return case_slice.apply(cases)

    def _column_type(self, name: str, data_type: str) -> str:
        if data_type == "string" and self.url.startswith("jdbc:derby:"):
            # Derby has no unbounded text type that supports comparison, and court_slug is used in filters.
            data_type = "varchar(32672)" if name == "court_slug" else "clob"
        return ("text" if data_type == "string" else data_type) + (
            " NOT NULL" if name in _REQUIRED_COLUMNS else ""
        )

    @property
    def _jdbc(self):
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def _options(self):
        options = self.properties | {"url": self.url, "dbtable": self.table}
        return self._jdbc.JdbcOptionsInWrite(
            self.spark._jvm.PythonUtils.toScalaMap(options)
        )

    def _connect(self):
        """Open a connection through Spark's connection factory so that it resolves the same JDBC driver classes."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return closing(dialect.createConnectionFactory(self._options()).apply(-1))

    def _ask(self, query: str) -> int | None:
        """Execute a scalar query and return its integer result, or None if it returns no rows."""
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(query)
            return result.getLong(1) if result.next() else None

    def _key_ranges(self) -> list[str] | None:
        """Build predicates that split the table into similarly sized partitions, using one primary key index scan.

        IDs are clustered, so Spark's built-in equal-width ranges would assign most rows to one connection.
        """
        partition_size = self.count() // self.connections
        bounds = []
        from_clause = self.table
        offset_clause = (
            f'ORDER BY "case_id" OFFSET {partition_size} ROWS FETCH FIRST 1 ROW ONLY'
        )
        while (
            bound := self._ask(f'SELECT "case_id" FROM {from_clause} {offset_clause}')
        ) is not None:
            bounds.append(bound)
            from_clause = f'{self.table} WHERE "case_id" > {bound}'
        inner_ranges = [
            f'"case_id" > {low} AND "case_id" <= {high}'
            for low, high in pairwise(bounds)
        ]
        return (
            [f'"case_id" <= {bounds[0]}', *inner_ranges, f'"case_id" > {bounds[-1]}']
            if bounds
            else None
        )
