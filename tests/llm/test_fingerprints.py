from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docketmill.llm.fingerprints import (
    BASES,
    MODULI,
    SPAN,
    PowerTable,
    PrefixHashes,
    longest_common_extension,
    compare_documents,
    compare_texts,
    fingerprint,
    estimate_similarity,
    spans_equal,
)
from docketmill.llm.neighbours import with_next_text
from docketmill.runtime import materialize
from tests.helpers import assert_rows, listed, table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

text_strategy = st.text("a\x00😀", max_size=20)


def reference_fingerprint(text: str) -> str:
    parts = [len(text)]
    for base, modulus in zip(BASES, MODULI):
        parts.append(0)
        for character in reversed(text):
            parts[-1] = (parts[-1] * base + ord(character) + 1) % modulus
    return "".join(f"{part:08x}" for part in parts)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(text_strategy, text_strategy, text_strategy, text_strategy),
        min_size=1,
        max_size=5,
    )
)
def test_extension_lengths_match_character_comparison(text_parts):
    powers = PowerTable()
    left_hashes, right_hashes = (
        PrefixHashes([row[i] + row[i + 1] for row in text_parts], powers)
        for i in (0, 2)
    )
    left_offsets, right_offsets = (
        np.array([len(row[i]) for row in text_parts]) for i in (0, 2)
    )
    assert list(
        left_hashes.extension(left_offsets, right_hashes, right_offsets, False)
    ) == [len(commonprefix([b, d])) for _, b, _, d in text_parts]
    expected_backward = [
        len(commonprefix([a[::-1], c[::-1]])) for a, _, c, _ in text_parts
    ]
    assert (
        list(left_hashes.extension(left_offsets, right_hashes, right_offsets, True))
        == expected_backward
    )


def test_fingerprint_starts_with_length_and_full_text_polynomial_hashes():
    result_df = with_conflicting_columns(documents(*EDGE_CASE_ROWS)).select(
        F.left(fingerprint("text"), F.lit(32))
    )
    assert_rows(
        result_df,
        "*",
        *(reference_fingerprint(text or "") for _, text, _ in EDGE_CASE_ROWS),
    )
    assert documents().select(fingerprint("text")).isEmpty()


def test_spans_equal_and_longest_common_extension_as_column_expressions():
    expected = [
        (1, 2, 3, True, 3),
        (1, 2, 4, False, 3),
        (0, 0, 0, True, 0),
        (-1, 0, 1, False, 0),
        (9, 2, 0, False, 0),
    ]
    expected.append((None, 0, 1, None, None))
    spans_df = table([row[:3] for row in expected], a="int", b="int", n="int")
    span_args = F.lit("xé😀cd"), F.col("a"), F.lit("yyé😀ce"), F.col("b")
    assert_rows(
        spans_df.select(
            "*",
            spans_equal(*span_args, F.col("n")),
            longest_common_extension(*span_args),
        ),
        "*",
        *expected,
    )


def test_compare_texts_returns_common_prefix_suffix_and_coverage():
    expected = [
        ("abcde", "abXde", 2, 2, 0.8),
        ("aaa", "aaaa", 3, 0, 0.75),
        ("ab", "ab", 2, 0, 1.0),
    ]
    expected += [("a", "", 0, 0, 0.0), (None, "", 0, 0, 1.0)]
    pairs_df = table([row[:2] for row in expected], text="string", other="string")
    result_df = pairs_df.withColumn(
        "found", compare_texts("text", draft="other")
    ).select("text", "other", "found.draft.*")
    assert_rows(result_df, "text other common_prefix common_suffix covered", *expected)


def span_jaccard_similarity(left: str, right: str) -> float:
    left_spans, right_spans = (
        {text[i : i + SPAN] for i in range(len(text) - SPAN + 1)}
        for text in (left, right)
    )
    return (
        1.0
        if left == right
        else len(left_spans & right_spans) / max(len(left_spans | right_spans), 1)
    )


@settings(deadline=None)
@given(st.lists(st.text("ab😀", max_size=30), min_size=1, max_size=5))
def test_fingerprint_is_independent_of_other_texts_in_batch(batch):
    unbatched = [PrefixHashes([text], PowerTable()).fingerprints()[0] for text in batch]
    assert PrefixHashes(batch, PowerTable()).fingerprints() == unbatched


def test_stored_fingerprints_estimate_jaccard_similarity():
    text = generate_text(1, 9000)
    other_text = generate_text(2, 9000)
    pairs = [
        (text, text[:offset] + other_text[offset:])
        for offset in range(0, len(text), 5000)
    ]
    pairs += [
        (f"a{text}b", f"c{text}d"),
        ("", ""),
        ("short", "other"),
        ("a dozen words", "a dozen wards"),
        (text, ""),
    ]
    pairs_df = with_conflicting_columns(table(pairs, text="string", draft="string"))
    stored_df = materialize(compare_documents(pairs_df, "text", "draft", new="draft"))
    result_df = stored_df.select(
        "text",
        "draft",
        "near_new",
        estimate_similarity("fingerprint", "new_fingerprint"),
    )
    for left, right, similarity, recomputed in result_df.collect():
        assert (
            recomputed
            == similarity
            == pytest.approx(span_jaccard_similarity(left, right), abs=0.17)
        )


@pytest.mark.parametrize("count", [0, 1, 400])
def test_next_text_comes_from_next_lower_doc_id(count):
    rows = [(-(2**63), None), (2**63 - 1, "last"), (2**63 - 2, "")][:count] + [
        (i * i, str(i)) for i in range(3, count)
    ]
    ordered_texts = [text or "" for _, text in sorted(rows, reverse=True)]
    result_df = with_next_text(with_conflicting_columns(documents(*rows)))
    assert_rows(
        result_df,
        "text next_text",
        *zip(ordered_texts, ordered_texts[1:] + ordered_texts[:1]),
    )


def test_next_text_forms_single_cycle_with_duplicate_and_null_ids():
    rows = [([7, None, i][i % 3], str(i)) for i in range(300)]
    successors = dict(listed(with_next_text(documents(*rows)), "text next_text"))
    visited = []
    text = "299"
    for _ in rows:
        visited.append(rows[int(text)])
        text = successors[text]
    ids = [-1 if doc_id is None else doc_id for doc_id, _ in visited]
    assert (
        text == "299" and set(visited) == set(rows) and ids == sorted(ids, reverse=True)
    )
    assert_rows(
        with_next_text(documents((2, "a"), (2, "a"), (1, "c"))),
        "text next_text",
        *zip("aac", "aca"),
    )
