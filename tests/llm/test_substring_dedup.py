"""Tests for substring deduplication. All texts are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import batched

import pytest

from docketmill.llm import queries, suffix_array
from docketmill.llm.shared_pieces import find_shared_pieces
from docketmill.llm.substring_dedup import find_repeats, remove_repeats
from docketmill.llm.suffix_array import SENTINEL, BlockText, rank_suffixes
from tests.helpers import listed
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def reference_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    """Compute the expected ``(doc_id, n_bytes, spans, kept)`` rows by indexing every sliding window of bytes."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_by_window = {}
    results = []
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - min_length + 1):
            first_doc_by_window.setdefault(text[offset : offset + min_length], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - min_length + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[offset : offset + min_length]] < doc_id:
                duplicate_mask[offset : offset + min_length] = b"x" * min_length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                kept_bytes,
            )
        )
    return sorted(results, key=repr)


def collect_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    results = listed(
        find_repeats(with_conflicting_columns(documents(*rows)), min_length)
    )
    return sorted(
        (
            (doc_id, n_bytes, list(map(tuple, spans)), bytes(kept_bytes))
            for doc_id, n_bytes, spans, kept_bytes in results
        ),
        key=repr,
    )


@pytest.mark.parametrize("depth", [4, 18, 55])
def test_suffix_ranks_match_lexicographic_prefix_order(spark, monkeypatch, depth):
    monkeypatch.setattr(suffix_array, "SUFFIXES_PER_TASK", 600)
    rng = random.Random(depth)
    fragments = [
        bytes(rng.choices(b"\x00a\xfe", k=rng.randint(1, 40))) for _ in range(6)
    ] + [b"abc" * 30, b"\x00" * 70]
    texts = [
        [b"".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(20)]
        for _ in range(4)
    ] + [[b"ab"]]
    blocks = {
        block_id: bytes([SENTINEL]).join(batch) for block_id, batch in enumerate(texts)
    }
    blocks_df = spark.createDataFrame(blocks.items(), "block int, symbols binary")
    block_text = BlockText(blocks_df, len(blocks), sum(map(len, blocks.values())))
    prefix_rank_pairs = set()
    width = block_text.rank_width
    for block_id, ranks in rank_suffixes(block_text, depth).collect():
        for offset in range(len(blocks[block_id])):
            prefix = blocks[block_id][offset : offset + depth]
            rank = bytes(ranks[offset * width : (offset + 1) * width])
            assert (rank[0] == SENTINEL) == (len(prefix) < depth or SENTINEL in prefix)
            prefix_rank_pairs |= {(prefix, rank)} if rank[0] != SENTINEL else set()
    prefixes, ranks = zip(*sorted(prefix_rank_pairs))
    assert len(set(prefixes)) == len(prefixes) > 30 and list(ranks) == sorted(
        set(ranks)
    )


@pytest.mark.parametrize("length", [1, 9, 50])
def test_find_repeats_matches_reference_on_edge_cases_and_injected_duplicates(length):
    rng = random.Random(length)
    source_text = generate_text(5, 400)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.choice([20, 44, 47, 50, 53, 300])]

    rows = [
        (
            rng.randrange(-50, 400),
            "".join(sample_excerpt() + generate_text(i, i % 3) for _ in range(4)),
        )
        for i in range(120)
    ]
    duplicate_rows = [(500 + i, source_text) for i in range(60)] + [
        (600 + i, f"{i}{'x' * (45 + i)}{'ab' * i}") for i in range(40)
    ]
    boundary_rows = [
        (700, "#" * 25),
        (701, "#" * 25),
        (702, "#" * 50),
        (703, "#" * 49),
        (704, "#" * 50),
        (None, source_text),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *rows,
        *duplicate_rows,
        *boundary_rows,
        *[(800, source_text[:200])] * 5,
    ]
    assert collect_repeats(rows, length) == reference_repeats(rows, length)


def test_repeated_passages_query_matches_reference(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(data_root / "sf0.01", "documents")
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_repeats(rows, 50)
    ]
    assert sorted(
        listed(queries.repeated_passages(spark, str(data_root / "sf0.01")))
    ) == sorted(expected)


def test_unique_text_is_excluded_from_suffix_sort():
    passage = generate_text(9, 40)
    docs_df = documents(
        *((i, generate_text(i, 300) + passage * (i < 2)) for i in range(5))
    )
    pieces = listed(
        find_shared_pieces(
            docs_df.selectExpr("doc_id", "binary(text) AS text"), 50, 32
        ),
        "doc_id piece",
    )
    assert {doc_id for doc_id, _ in pieces} == {0, 1} and sum(
        len(piece) for _, piece in pieces
    ) < 4 * len(passage)


def test_repeats_within_single_document_are_excluded_from_suffix_sort():
    docs_df = documents(*((i, generate_text(i, 40) * 5) for i in range(20)))
    assert find_shared_pieces(
        docs_df.selectExpr("doc_id", "binary(text) AS text"), 50, 32
    ).isEmpty()


def test_remove_repeats_preserves_schema_and_valid_utf8():
    docs_df = with_conflicting_columns(
        documents(
            (1, "one éshared partè", "a"), (2, "two ©shared partà!", "b"), (3, None)
        )
    )
    deduplicated_df = remove_repeats(docs_df, 10)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (1, "one éshared partè", 17, "a"),
        (2, "two !", 5, "b"),
        (3, None, None, None),
    ]
    assert sorted(listed(deduplicated_df, "doc_id text n_chars source")) == expected


def test_span_boundary_inside_multibyte_character_drops_only_that_character():
    # Use 2- to 4-byte characters that share leading or trailing bytes, so that matches end mid-character.
    rng = random.Random(2)
    alphabet = "aéè©€₭Ⴌ😀😁🙀\N{REPLACEMENT CHARACTER}"
    rows = [(i, "".join(rng.choices(alphabet, k=40))) for i in range(30)]
    rows.append((30, "".join(f"{i}{rng.choice(rows)[1][:8]}" for i in range(40_000))))
    texts, expected = dict(rows), {}
    for doc_id, n_bytes, spans, _ in reference_repeats(rows, 9):
        boundaries, encoded = [
            0,
            *(offset for span in spans for offset in span),
            n_bytes,
        ], texts[doc_id].encode()
        expected[doc_id] = "".join(
            encoded[start:end].decode(errors="ignore")
            for start, end in batched(boundaries, 2)
        )
    assert dict(listed(remove_repeats(documents(*rows), 9), "doc_id text")) == expected


def test_handles_empty_input_and_rejects_zero_length():
    assert find_repeats(documents(), 7).isEmpty()
    with pytest.raises(ValueError, match="at least one byte"):
        find_repeats(documents(), 0)
