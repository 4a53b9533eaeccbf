from __future__ import annotations

import hashlib
import json
import struct

import pytest
from tokenizers import Tokenizer

from docketmill.llm import bpe, queries
from docketmill.llm.bpe import decode_token_ids, encode_documents
from docketmill.llm.vocabularies import tokenizer_path
from docketmill.runtime import materialize
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(
    ("name", "common_words"),
    [(queries.WORD_TOKENIZER, 50), (queries.BYTE_TOKENIZER, 0)],
)
def test_round_trip_matches_whole_text_tokenization_on_edge_cases(
    name, common_words, no_broadcast
):
    path = tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    expected_ids = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    encoded_df = materialize(
        encode_documents(
            with_conflicting_columns(documents(*EDGE_CASE_ROWS)), path, common_words
        )
    )
    expected_rows = [
        (doc_id, pack_token_ids(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    ]
    assert_rows(
        encoded_df.withColumn("text", decode_token_ids("ids", path)),
        "doc_id id_bytes text",
        *expected_rows,
    )


def test_round_trip_query_matches_tokenizer(spark, data_root):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc in read_table_rows(data_root / "sf0.001", "documents"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        outputs = (
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(output).hexdigest() for output in outputs),
            )
        )
    assert_rows(
        queries.bpe_round_trip(spark, str(data_root / "sf0.001")), "*", *expected
    )


def test_decoding_skips_unknown_ids_without_a_shuffle(spark):
    ids_df = spark.createDataFrame(
        [([320, None, 10**6, 321],), ([],), (None,)], "ids array<long>"
    )
    decoded_df = ids_df.select(
        decode_token_ids("ids", tokenizer_path(queries.WORD_TOKENIZER)).alias("text")
    )
    assert_rows(decoded_df, "*", "a</w> b</w>", "", "")
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_encoding_empty_corpus_returns_no_rows():
    assert encode_documents(
        documents(), tokenizer_path(queries.WORD_TOKENIZER)
    ).isEmpty()


def test_rejects_tokenizer_with_cross_word_merges(tmp_path):
    model = {"type": "BPE", "vocab": {"f": 0, " ": 1, "f ": 2}, "merges": [["f", " "]]}
    (path := tmp_path / "across.json").write_text(
        json.dumps({"version": "1.0", "model": model})
    )
    with pytest.raises(ValueError, match="each word on its own"):
        encode_documents(documents(), str(path))


def test_salts_join_key_for_frequent_long_word(monkeypatch, no_broadcast):
    monkeypatch.setattr(bpe, "USES_PER_SALT", 10)
    join_results = []
    original_join_words = bpe._join_words
    monkeypatch.setattr(
        bpe,
        "_join_words",
        lambda *args: join_results.append(materialize(original_join_words(*args)))
        or join_results[0],
    )
    path = tokenizer_path(queries.WORD_TOKENIZER)
    texts = [f"{n} https://a.test/{'terms/' * 9}" for n in range(60)]
    encoded_df = encode_documents(documents(*enumerate(texts)), path, 5)
    tokenizer = Tokenizer.from_file(path)
    assert_rows(
        encoded_df,
        "id_bytes",
        *(
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ),
    )
    assert join_results[0].select("salt").distinct().count() == 6
