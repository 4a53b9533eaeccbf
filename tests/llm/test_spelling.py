"""Tests for spelling variant grouping. All words are synthetic test data."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies

from docketmill.llm import spelling
from tests.helpers import listed, table
from tests.llm.brute_force import is_one_edit_apart, reference_spellings
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns


def make_vocabulary_df(rows):
    return table(rows, word="string", n="bigint")


@given(
    strategies.sets(
        strategies.text("ab\x00", min_size=4, max_size=5), min_size=1, max_size=150
    )
)
def test_position_index_finds_words_at_edit_distance_one(words):
    words = sorted(words)
    counts, first_neighbours = spelling.PositionIndex(
        [f"{word}$" for word in words], 5, np.zeros(len(words))
    ).neighbours()
    for word, count, first_neighbour in zip(words, counts, first_neighbours):
        expected = [
            i
            for i, other in enumerate(words)
            if is_one_edit_apart(word, other) and len(word + other) < 10
        ]
        assert count == len(expected) and (
            not expected or first_neighbour == expected[0]
        )


@pytest.mark.parametrize("words_per_cell", [5, spelling.WORDS_PER_CELL])
def test_dense_vocabulary_groups_match_brute_force(no_broadcast, words_per_cell):
    rng = random.Random(1)
    short_words = (
        "".join(rng.choices("aab😀", k=rng.randint(0, 9))) for _ in range(900)
    )
    shared_stem_words = (
        f"international{''.join(rng.choices('aéß<>$', k=rng.randint(0, 3)))}ly"
        for _ in range(400)
    )
    words = dict.fromkeys(
        [
            *short_words,
            *shared_stem_words,
            "x" * 3000,
            "x" * 3001,
            f"{'x' * 1500}y{'x' * 1499}",
        ]
    )
    counts = {word: 2 ** rng.randrange(12) + rng.randrange(2) for word in words}
    actual = listed(
        spelling.group_spellings(
            make_vocabulary_df(counts.items()), words_per_cell=words_per_cell
        )
    )
    assert sorted(actual) == reference_spellings(counts)
    assert any(form not in (None, root) for _, form, root, *_ in actual)


def test_ignores_nulls_sums_duplicates_and_breaks_ties_by_code_point():
    rows = [
        ("colour", 2),
        ("colour", 1),
        ("color", 6),
        ("Colour", 6),
        ("colours", None),
        (None, 9),
        ("colon", 0),
    ]
    grouped_df = spelling.group_spellings(
        make_vocabulary_df(rows).selectExpr("*", "1 AS cell", "2 AS form")
    )
    expected = [
        ("Colour", None, "Colour", 6, 1, None),
        ("color", None, "color", 6, 1, None),
    ]
    assert sorted(listed(grouped_df)) == [
        *expected,
        ("colour", "Colour", "Colour", 3, 2, 6),
    ]


def test_counts_words_over_full_texts():
    rows = [
        *EDGE_CASE_ROWS,
        (8, "ÉCOLE École éCOLE Ÿ×÷ÿab STRASSE-strasse_Strasse1strasse"),
    ]
    tokens = (
        token for row in rows for token in re.findall("[A-Za-zÀ-ÿ]{4,}", row[1] or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    result_df = spelling.count_words(
        spelling.word_occurrences(with_conflicting_columns(documents(*rows))), 4, 2
    )
    assert dict(listed(result_df)) == {
        word: count for word, count in counts.items() if count >= 2
    }


def test_handles_empty_vocabulary_and_rejects_low_dominance_ratio():
    assert spelling.group_spellings(make_vocabulary_df([])).isEmpty()
    with pytest.raises(ValueError, match="circle"):
        spelling.group_spellings(make_vocabulary_df([]), dominance=1)
