"""Tests for skew handling: heavily duplicated rows are spread across tasks without changing the results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketmill.llm import copies, mixing, queries
from docketmill.llm.bpe import encode_documents
from docketmill.llm.copies import HotKeys
from docketmill.llm.corpus import to_keyed_documents
from docketmill.llm.credentials import redact_credentials
from docketmill.llm.vocabularies import tokenizer_path
from docketmill.runtime import materialize
from tests.helpers import assert_rows, settings
from tests.llm.samples import documents, with_conflicting_columns

# The password is a dummy test value.
DUPLICATE_ROW = (1, "Log in with password=correcthorsebattery today", "a")
ROWS = (
    [DUPLICATE_ROW] * 80
    + [(None, None, "a")] * 20
    + [(1, "Another text of the same id", "a")]
)
ROWS += [(None, f"Text {i} has no id", "b") for i in range(20)]


@pytest.fixture(autouse=True)
def few_copies_per_task(monkeypatch, no_broadcast):
    monkeypatch.setattr(copies, "COPIES_PER_TASK", 10)


@pytest.fixture(scope="module")
def docs() -> DataFrame:
    docs_df = with_conflicting_columns(documents(*ROWS)).withColumn(
        "hash", F.create_map(F.lit("k"), F.lit(1))
    )
    return materialize(docs_df.repartition(8))


def test_hot_keys_require_duplicate_rows_not_just_shared_ids(docs):
    hot_keys = HotKeys(docs)
    assert len(hot_keys) == 2
    assert_rows(
        hot_keys.collapse(docs.select("doc_id", "text")),
        "*",
        *{row[:2] for row in ROWS},
    )
    assert not HotKeys(docs.filter("source = 'b'"))
    assert not HotKeys(documents())


def test_text_column_is_not_read_without_hot_ids(spark):
    assert not HotKeys(
        spark.range(50).select(
            F.col("id").alias("doc_id"), F.raise_error("read").alias("text")
        )
    )


def test_join_spreads_duplicates_across_partitions(docs):
    keyed_df = to_keyed_documents(docs)
    with settings({"spark.sql.adaptive.enabled": "false"}):
        joined_df = HotKeys(docs).join(
            keyed_df, materialize(keyed_df.select("key").distinct())
        )
        with_partition_id_df = materialize(
            joined_df.withColumn("task", F.spark_partition_id())
        )
    partition_counts = (
        with_partition_id_df.filter(F.col("document.text") == DUPLICATE_ROW[1])
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 80
    assert max(row["count"] for row in partition_counts) <= 40


def test_encodes_every_duplicate(docs):
    tokenizer = Tokenizer.from_file(path := tokenizer_path(queries.WORD_TOKENIZER))
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, _ in ROWS
    ]
    encoded_rows = encode_documents(docs, path, common_words=2).collect()
    assert Counter((row.doc_id, *row.ids) for row in encoded_rows) == Counter(expected)


def test_redacts_every_duplicate(docs):
    expected = [
        (doc_id, text and text.replace("correcthorsebattery", "[REDACTED]"))
        for doc_id, text, _ in ROWS
    ]
    assert_rows(redact_credentials(docs), "doc_id text", *expected)


def test_mixing_treats_duplicates_as_separate_documents(docs):
    mixed_df = mixing.mix_documents(
        docs,
        mixing.assign_cyclic_weights(docs, [1]),
        mixing.MixBudget(share=3, max_epochs=2),
    )
    assert_rows(mixed_df, "doc_id text source", *[row for row in ROWS if row[1]] * 2)
