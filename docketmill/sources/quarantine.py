"""Store rejected rows with their rejection reason so that they can be fixed and resubmitted."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill.frames import conform_to_schema
from docketmill.runtime import staged
from docketmill.schemas import LANDING, ORIGIN, Schema, to_ddl
from docketmill.sources.keyed_tables import KeyedTable, KeySet
from docketmill.sources.versioned import TableLayout

logger = logging.getLogger(__name__)

_KEY_SCHEMA = {"file_name": "string", "reason": "string", "record": "string"}
_LAYOUT = TableLayout(
    _KEY_SCHEMA | {"copies": "bigint", "digest": "bigint"}, sort_by=["digest"]
)


def raise_if_rejected(rows: DataFrame) -> None:
    """Fail a strict load with ``ValueError`` if any row has a rejection ``reason``."""
    if (
        rejected := rows.filter(F.col("reason").isNotNull())
        .select("file_name", "reason")
        .first()
    ):
        raise ValueError(
            f"{rejected.file_name} holds a record that cannot be loaded: {rejected.reason}"
        )


class Quarantine(KeyedTable):
    """A table of ``(file_name, reason, record, copies, digest)``, where ``record`` is the rejected row as JSON.

    ``digest`` is a hash of the first three columns, used to skip row groups when a load checks for existing records.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _LAYOUT, ["digest"])

    def records(self, reason: str, schema: Schema) -> DataFrame:
        """Return the rows rejected for ``reason``, parsed back into the columns of ``schema``."""
        rejected = self.read().filter(F.col("reason") == reason)
        return rejected.select(F.inline(F.array(F.from_json("record", to_ddl(schema)))))

    def add(self, rows: DataFrame) -> None:
        """Append the rows with a non-null ``reason``, skipping any already quarantined by an earlier run."""
        data_cols = [
            name
            for name in rows.columns
            if name != "reason" and name not in ORIGIN | LANDING
        ]
        record = F.to_json(F.struct(*data_cols), {"ignoreNullFields": "false"})
        rejected = conform_to_schema(
            rows.filter(F.col("reason").isNotNull()).withColumn("record", record),
            _KEY_SCHEMA,
        )
        record_counts = rejected.groupBy(*_KEY_SCHEMA).agg(F.count("*").alias("copies"))
        record_counts = record_counts.withColumn("digest", F.xxhash64(*_KEY_SCHEMA))
        if not self.versions():
            self._keep(record_counts)
            return
        with staged(record_counts) as batch:
            if (digests := KeySet(batch, "digest")).listed != []:
                existing = self.matching(digests)
                join_conditions = [
                    batch[name].eqNullSafe(existing[name]) for name in _KEY_SCHEMA
                ]
                self._keep(batch.join(existing, join_conditions, "left_anti"))

    def _keep(self, records: DataFrame) -> None:
        version = self.append(records)
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "Quarantined %d new records in %s.",
                self.read_version(version).count(),
                self.path,
            )
