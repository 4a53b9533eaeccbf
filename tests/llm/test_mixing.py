from __future__ import annotations

from collections import Counter
from itertools import cycle
from math import floor

import pytest
from pyspark.sql import functions as F

from docketmill.llm import queries
from docketmill.llm.mixing import (
    MixBudget,
    mix_documents,
    plan_mix,
    assign_cyclic_weights,
)
from docketmill.llm.prefix_sums import with_prefix_sum
from tests.helpers import assert_rows, listed, get_physical_plan, settings, table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle((3, 1, 2)),
        )
    )
    targets, remaining_budget = {}, 1.5 * sizes.total()
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source], remaining_budget = (
                2 * sizes[source],
                remaining_budget - 2 * sizes[source],
            )
            del weights[source]


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return totals


def test_prefix_sums_accumulate_across_blocks(spark):
    df = spark.range(300).withColumn("group", F.least(F.col("id") % 5, F.lit(1)))
    with settings(NO_COALESCE_CONF):
        actual = dict(
            listed(
                with_prefix_sum(df, F.col("id"), ["id"], within=["group"]), "id before"
            )
        )
    assert actual == {
        i: sum(j for j in range(i) if (j % 5 == 0) == (i % 5 == 0)) for i in range(300)
    }


def test_source_mix_meets_budgets_exactly_and_is_deterministic(spark, data_root):
    docs = read_table_rows(data_root / "sf0.01", "documents")
    targets = reference_targets(
        sum_by_key((doc["source"], count_words(doc["text"])) for doc in docs)
    )
    mix_df = queries.source_mix(spark, str(data_root / "sf0.01"))
    rows = mix_df.collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc["doc_id"]: count_words(doc["text"]) for doc in docs
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sum_by_key((row.source, row.taken) for row in rows) == {
        row.source: floor(row.target) for row in rows
    }
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    assert "Python" not in get_physical_plan(
        mix_df
    ) and "Arrow" not in get_physical_plan(mix_df)
    with settings(NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert set(
            queries.source_mix(spark, str(data_root / "sf0.01")).collect()
        ) == set(rows)


def test_repeats_document_per_epoch_and_truncates_last_copy():
    docs_df = documents((1, " one\ttwo\n\nthree four ", "a"), (2, "not wanted", "b"))
    mixed_df = mix_documents(
        docs_df,
        table([("a", 1)], source="string", weight="int"),
        MixBudget(share=11.5 / 6),
    )
    full_row = (" one\ttwo\n\nthree four ", 21)
    assert_rows(
        mixed_df, "text n_chars", full_row, full_row, (" one\ttwo\n\nthree", 15)
    )


def test_mixing_edge_case_rows_preserves_schema_and_meets_budgets():
    docs_df = with_conflicting_columns(
        documents(*EDGE_CASE_ROWS, (8, None, "only empty texts"))
    )
    mixed_df = mix_documents(
        docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), MixBudget(1.5, 2)
    )
    targets = reference_targets(
        sum_by_key(
            (source, count_words(text))
            for text, source in listed(docs_df, "text source")
        )
    )
    assert mixed_df.dtypes == docs_df.dtypes
    actual = sum_by_key(
        (source, count_words(text)) for text, source in listed(mixed_df, "text source")
    )
    assert actual == Counter(
        {source: floor(target) for source, target in targets.items()}
    )


def test_empty_corpus_returns_empty_plan():
    assert plan_mix(documents(), assign_cyclic_weights(documents(), (1,))).isEmpty()


def test_preserves_rows_that_differ_only_in_passthrough_columns():
    rows = [
        (doc_id, "two words", "a", language)
        for doc_id in (1, None)
        for language in ("en", "de")
    ]
    docs_df = documents(*rows).withColumn("notes", F.create_map("lang", "source"))
    assert_rows(
        mix_documents(docs_df, assign_cyclic_weights(docs_df, [1])),
        "doc_id text source lang",
        *rows,
    )
