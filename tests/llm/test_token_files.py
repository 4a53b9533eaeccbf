from __future__ import annotations

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketmill.llm import queries
from docketmill.llm.byte_level import BatchEncoder, packed_token_ids
from docketmill.llm.token_files import (
    ShardLayout,
    ShardReader,
    ShardWriter,
    read_token_files,
    write_token_files,
)
from docketmill.llm.vocabularies import tokenizer_path
from tests import helpers
from tests.helpers import assert_rows, listed
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*" \n\t\u00a0\u2003\x85aé中😀1².,'!", "  ", "The", "'s"]


def pack_token_ids(token_ids) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def serialize_shard(token_ids: list[int], layout: ShardLayout) -> bytes:
    writer = ShardWriter(buffer := io.BytesIO(), layout)
    writer.append(pack_token_ids(token_ids))
    writer.finish()
    return buffer.getvalue()


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def encoders(request) -> tuple[Tokenizer, BatchEncoder]:
    tokenizer_json = Path(tokenizer_path(request.param)).read_text()
    return Tokenizer.from_str(tokenizer_json), BatchEncoder(tokenizer_json)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    expected = [
        pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1)),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_arbitrary_shard_range_round_trips(token_ids, ids_per_chunk, plane_bits, data):
    start, end = sorted(data.draw(st.integers(0, len(token_ids))) for _ in range(2))
    reader = ShardReader(
        pa.BufferReader(
            serialize_shard(token_ids, ShardLayout(ids_per_chunk, plane_bits))
        )
    )
    assert reader.read(start, end - start) == pack_token_ids(token_ids[start:end])


def test_plane_encoding_improves_compression_and_corruption_is_detected():
    token_ids = np.random.default_rng(0).integers(0, 50_000, 200_000).tolist()
    shard = serialize_shard(token_ids, ShardLayout())
    assert len(shard) < 0.85 * len(zstandard.compress(pack_token_ids(token_ids)))
    # Both shards are corrupted on purpose.
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(pa.BufferReader(shard[:-9]))
    with pytest.raises(zstandard.ZstdError):
        ShardReader(pa.BufferReader(shard[:500] + b"oops" + shard[504:])).read(0, 1)


def test_round_trip_query_matches_tokenizer_across_shards(spark, data_root):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    docs = sorted(
        (doc["doc_id"], doc["text"])
        for doc in read_table_rows(data_root / "sf0.001", "documents")
    )
    encoded_docs = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for _, text in docs
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc[0], offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        for doc, token_ids, offset in zip(docs, encoded_docs, offsets)
    ]
    with helpers.settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(
            queries.token_file_round_trip(spark, str(data_root / "sf0.001")),
            "*",
            *expected,
        )


def test_edge_case_rows_round_trip_despite_orphaned_shard(spark, tmp_path):
    tokenizer_file = tokenizer_path(queries.BYTE_TOKENIZER)
    output_dir = tmp_path / "token files"
    docs_df = with_conflicting_columns(documents(*EDGE_CASE_ROWS))
    write_token_files(
        docs_df,
        packed_token_ids("text", tokenizer_file),
        str(output_dir),
        0,
        ShardLayout(1000, plane_bits=1),
    )
    (output_dir / "shards" / "00000000-lost.planes").write_bytes(b"half a shard")
    stored_df = read_token_files(spark, str(output_dir))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (
            doc_id,
            pack_token_ids(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            ),
        )
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(stored_df, "doc_id id_bytes", *expected)
    assert listed(stored_df.orderBy("start"), "doc_id") == [
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        7,
        2**63 - 1,
        None,
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, F.array(F.lit(1)), str(output_dir))


def test_supports_array_columns_filtered_reads_and_empty_input(spark, tmp_path):
    tokens_df = spark.createDataFrame(
        [(2, [7, None, 2**32 - 1]), (1, None), (0, [5])], "doc_id int, ids array<long>"
    )
    write_token_files(tokens_df, F.col("ids"), str(tmp_path / "some"))
    filtered_df = read_token_files(spark, str(tmp_path / "some"), F.col("doc_id") > 0)
    assert_rows(
        filtered_df, "*", (1, 1, 0, b""), (2, 1, 2, pack_token_ids([7, 2**32 - 1]))
    )
    write_token_files(tokens_df.limit(0), F.col("ids"), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()
