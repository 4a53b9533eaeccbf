"""Small test corpora. All texts, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key document salt size taken left block before score found fingerprint ids word position spans start end "
    "new_text weight target cluster node digest a.b"
).split()


def documents(*rows: tuple) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples, optionally followed by source and language."""
    records = [dict(zip(("doc_id", "text", "source", "lang"), row)) for row in rows]
    records_with_length = [
        record | {"n_chars": None if record["text"] is None else len(record["text"])}
        for record in records
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records_with_length, _DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba ke ri mo nu ta se vo pé ßa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n", None),
    (4, "word", None),
    (5, "Twice the same row", "b"),
    (5, "Twice the same row", "b"),
    (6, "One id for two texts", "b"),
    (6, "The second text of that id", "a"),
    (None, "A row without an id", "b"),
    (
        -(2**63),
        "ΟΔΟΣ İstanbul e\u0301\u00a0nbsp\u3000中文 😀\x00 it's\x0b12<|endoftext|>x  \n\n y ",
        "é",
    ),
    (2**63 - 1, generate_text(0, 80_000), "a"),
    (7, "x" * 20_000, "a"),
]


def read_table_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
