"""Tests for tokenizer alignment. All texts are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from docketmill.llm import alignment, pair_index, queries
from docketmill.llm.pair_index import PairIndex
from docketmill.llm.vocabularies import tokenizer_path
from tests.helpers import listed, settings
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def get_tokenizer_paths() -> tuple[str, str]:
    return tokenizer_path(queries.BYTE_TOKENIZER), tokenizer_path(queries.PIECE_MODEL)


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(get_tokenizer_paths()[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=get_tokenizer_paths()[1])


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    byte_tokenizer, sp_tokenizer = tokenizers()
    a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace(chr(0x2581), " ").encode()
        )
        for token_id, piece in zip(b_ids, sp_tokenizer.id_to_piece(b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return []
    offset_maps = dict(
        zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids)
    ), dict(zip(accumulate(map(len, b_bytes)), b_ids))
    boundaries = sorted(offset_maps[0].keys() & offset_maps[1].keys())
    return [
        tuple(
            [
                offset_map[offset]
                for offset in range(start + 1, end + 1)
                if offset in offset_map
            ]
            for offset_map in offset_maps
        )
        for start, end in zip([0, *boundaries], boundaries)
    ]


def reference_report(rows: list[tuple]) -> list[tuple]:
    doc_groups = [(row[0], reference_groups(row[1])) for row in rows]
    doc_links = [
        [(a_ids[-1], b_ids[-1]) for a_ids, b_ids in groups] for _, groups in doc_groups
    ]
    counts = Counter(link for links in doc_links for link in links)
    doc_frequencies = Counter(link for links in doc_links for link in set(links))
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    report = []
    for (doc_id, groups), links in zip(doc_groups, doc_links):
        serialized = ";".join(
            "|".join(",".join(map(str, token_ids)) for token_ids in group)
            for group in groups
        )
        report.append(
            (
                doc_id,
                sum(len(a) for a, _ in groups),
                sum(len(b) for _, b in groups),
                len(groups),
                len(links),
                sum(counts[link] == max_counts[link[1]] for link in links),
                sum(counts[link] for link in links),
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
                sum(doc_frequencies[link] == 1 for link in links),
            )
        )
    return sorted(report, key=repr)


def test_alignment_matches_reference_on_sample_corpus(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(data_root / "sf0.001", "documents")
    ]
    actual = listed(queries.tokenizer_alignment(spark, str(data_root / "sf0.001")))
    assert sorted(actual, key=repr) == reference_report(rows)


def test_alignment_matches_reference_on_edge_cases(spark, tmp_path):
    edge_case_texts = [
        " ",
        "  two  spaces ",
        "a\N{LOWER ONE EIGHTH BLOCK}b",
        "<s> <0x41> <unk></s>",
        "ﬁ\r\n\tＡ",
        "中文" * 300,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(edge_case_texts, 20),
        *((100 + n, generate_text(n % 7, n)) for n in range(150)),
    ]
    with_conflicting_columns(documents(*rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(
        listed(queries.tokenizer_alignment(spark, str(tmp_path))), key=repr
    ) == reference_report(rows)


def test_parses_groups_into_token_id_lists():
    aligned_df = alignment.align_tokens(
        documents((1, "Unbelievably 1234"), (2, None)), *get_tokenizer_paths()
    )
    actual = dict(
        aligned_df.select(
            "doc_id", alignment.parse_alignment_groups("groups")
        ).collect()
    )
    assert (
        list(map(tuple, actual[1])) == reference_groups("Unbelievably 1234")
        and actual[2] == []
    )


@pytest.mark.parametrize("most_broadcast", [0, pair_index.MAX_BROADCAST_PAIRS])
def test_merging_bitmaps_across_blocks_gives_exact_counts(
    spark, no_broadcast, monkeypatch, most_broadcast
):
    monkeypatch.setattr(pair_index, "MAX_BROADCAST_PAIRS", most_broadcast)
    rng = np.random.default_rng(0)
    doc_links = [
        np.uint32(rng.integers(0, [5, 3], (rng.choice([0, 1, 9, 700]), 2)))
        for _ in range(400)
    ]
    links_df = spark.createDataFrame(
        [(n, links.tobytes()) for n, links in enumerate(doc_links)],
        "number int, links binary",
    )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        index = PairIndex.build(links_df.coalesce(2), links_per_block=5000)
    doc_counts = [Counter(map(tuple, links.tolist())) for links in doc_links]
    expected_counts = {
        pair: (sum(pair in counts for counts in doc_counts), total)
        for pair, total in sum(doc_counts, Counter()).items()
    }
    assert {
        (a, b): (n, total) for a, b, n, total in listed(index.pair_counts())
    } == expected_counts
    assert dict(listed(index.document_counts("b_id"))) == {
        b: sum(b in links[:, 1] for links in doc_links) for b in range(3)
    }
    weights_df = (
        index.pair_counts()
        .filter("a_id > 0")
        .selectExpr("a_id", "b_id", "a_id - 2 AS sums")
    )
    expected_scores = [
        (n, len(links), sum(a - 2 for a in links[:, 0].tolist() if a))
        for n, links in enumerate(doc_links)
    ]
    assert sorted(listed(index.scores(weights_df))) == expected_scores


def test_scores_handle_empty_corpus_and_empty_text():
    for rows, expected in (([], []), ([(1, "")], [(1, 0, 0)])):
        index = PairIndex.build(
            alignment.align_tokens(documents(*rows), *get_tokenizer_paths())
        )
        assert (
            listed(alignment.score_alignments(index), "doc_id n_links count_sum")
            == expected
        )
