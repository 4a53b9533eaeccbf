from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from docketmill.llm import queries
from docketmill.llm.vocabularies import tokenizer_path
from docketmill.runtime import materialize
from tests.helpers import listed, table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture
def empty_dataset(tmp_path) -> str:
    documents().write.parquet(str(tmp_path / "documents.parquet"))
    table([], doc_id="bigint", toxic="int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, empty_dataset):
    # The insult and the token are synthetic test data.
    injected_rows = [
        (10, "you w0rthless idiot", "b"),
        (11, generate_text(1, 300), "b"),
        (12, generate_text(1, 300).replace("b", "B"), "b"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            *EDGE_CASE_ROWS, *injected_rows, (13, "my token = abcdefghijklmnop", "b")
        )
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], empty_dataset)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, redacted, mixed = (
        listed(df, "doc_id text") for df in stage_dfs[:-1]
    )
    assert {row[0] for row in set(raw) - set(filtered)} == {10}
    assert {row[0] for row in set(filtered) - set(deduplicated)} == {2, 3, 12} and len(
        deduplicated
    ) == len(set(deduplicated))
    assert set(redacted) - set(deduplicated) == {(13, "my token = [REDACTED]")} and len(
        redacted
    ) == len(deduplicated)
    assert mixed.count((13, "my token = [REDACTED]")) == 2
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for _, text in mixed
    ]
    expected_rows = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in expected_ids
    ]
    assert sorted(listed(stage_dfs[-1], "ids decoded")) == sorted(expected_rows)


def test_handles_empty_corpus_and_keeps_only_final_checkpoint(spark, empty_dataset):
    existing_paths = set(
        (checkpoint_dir := Path(spark.conf.get("spark.checkpoint.dir"))).iterdir()
    )
    result_df = corpus_pipeline.run(spark, empty_dataset)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "decoded"]
        and result_df.isEmpty()
    )


def test_rerun_resumes_after_completed_stages(spark, empty_dataset, monkeypatch):
    first_stage = mock.Mock(return_value=documents((1, "a"), (2, "b")))
    second_stage = mock.Mock(wraps=lambda _, docs_df, __: docs_df.filter("doc_id > 1"))
    second_stage.side_effect = [OSError("stopped"), mock.DEFAULT]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.run(spark, empty_dataset, f"{empty_dataset}/out")
    assert listed(
        corpus_pipeline.run(spark, empty_dataset, f"{empty_dataset}/out"), "text"
    ) == ["b"]
    assert first_stage.call_count == 1
