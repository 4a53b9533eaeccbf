"""Corpus reader and document helpers shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill.sources.dataset import table_path

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that names with special characters resolve."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def document_key() -> Column:
    """Return the key used to join results back to their documents.

    The key is never null. It distinguishes rows that have the same or a null ``doc_id`` but different text.
    """
    # Parquet makes every field nullable. A non-nullable hash would make joins cast the key and shuffle again.
    return F.struct(
        F.col("doc_id"),
        F.when(F.col("text") != "", F.xxhash64("text")).alias("text_hash"),
    )


def serialise_non_text_columns(docs: DataFrame) -> Column:
    """Serialise all columns except ``text`` to a single JSON string, regardless of their types."""
    non_text_columns = [
        column
        for name, column in zip(docs.columns, quoted_columns(docs))
        if name != "text"
    ]
    return F.to_json(
        F.array(*(column.cast("string").cast("binary") for column in non_text_columns))
    )


def to_keyed_documents(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Return ``(key, document)``, nesting each row in a struct to avoid name collisions with intermediate columns."""
    return docs.select(
        (document_key() if key is None else key).alias("key"),
        F.struct("*").alias("document"),
    )


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten ``document``. Where ``text`` is not null, replace the text and update ``n_chars`` if present."""
    updates = {"text": F.col("new_text"), "n_chars": F.length("new_text")}

    def resolve_field(name: str) -> Column:
        original = F.col("document")[name]
        return F.coalesce(updates[name], original) if name in updates else original

    fields = df.schema["document"].dataType.names
    return df.select("document", text.alias("new_text")).select(
        [resolve_field(name).alias(name) for name in fields]
    )
