"""Toxicity scoring with a weighted lexicon.

Text is normalised, so that ``ＳTÜP1D`` matches ``stupid``, and one Aho-Corasick automaton finds all terms and
exception phrases in a single pass. Terms inside an exception phrase are ignored. The score is

    logistic(bias + sum of the weights of the matched terms / sqrt(1 + words / 100))

so one insult in a book scores lower than one in a sentence. Null or empty text scores ``logistic(bias)``. The score
depends only on the text, so no shuffle is needed. Empty input produces empty output, and a long text uses
about 100 bytes of memory per word.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import sqrt

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.llm.corpus import or_empty
from docketmill.llm.execution import map_column
from docketmill.llm.folding import TextNormaliser

THRESHOLD = 0.5

_SHORT_TEXT_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and exception phrases in which they are ignored.

    Entries match whole words or phrases. A leading or trailing ``*`` is a wildcard, as in ``idiot*``, and a trailing
    ``+`` requires at least one more character in the word: ``ass+`` matches neither "ass" nor "class".
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -5.0


# Common abusive English terms by severity, and harmless phrases that contain the same words.
_THREATS = (
    "kill yourself",
    "go die",
    "i will kill you",
    "you deserve to die",
    "piece of shit",
    "fuck you",
)
_INSULTS = (
    "idiot*",
    "moron*",
    "imbecile*",
    "scum",
    "scumbag*",
    "loser",
    "losers",
    "asshole*",
    "bastard*",
    "bitch*",
)
_RUDE_WORDS = (
    "stupid",
    "dumb",
    "pathetic",
    "worthless",
    "disgusting",
    "trash",
    "clown",
    "jerk",
    "shut up",
    "fuck*",
)
_HARMLESS_PHRASES = (
    "trash can",
    "trash bag*",
    "trash bin*",
    "trash collection",
    "take out the trash",
    "clown fish",
    "circus clown",
    "soap scum",
    "pond scum",
    "knee jerk",
    "jerk chicken",
    "dumb waiter",
    "dumb luck",
    "loser pays",
    "worthless check*",
)

ENGLISH_LEXICON = Lexicon(
    dict.fromkeys(_THREATS, 12.0)
    | dict.fromkeys(_INSULTS, 6.0)
    | dict.fromkeys(_RUDE_WORDS, 4.0),
    _HARMLESS_PHRASES,
)


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


class LexiconMatcher:
    """Matches lexicon terms in text.

    If several entries normalise to the same pattern, exceptions take precedence, then the earliest entry.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        self._folder = TextNormaliser()
        self._automaton = ahocorasick.Automaton()
        for term, entry in [
            *((None, phrase) for phrase in lexicon.exceptions),
            *enumerate(lexicon.weights),
        ]:
            if not (words := self._folder.words(entry)):
                raise ValueError(f"The entry {entry!r} has no letters to match.")
            pattern = (
                " " * (entry[0] != "*")
                + " ".join(words)
                + " " * (entry[-1] not in "*+")
            )
            if pattern not in self._automaton:
                self._automaton.add_word(
                    pattern,
                    (
                        term,
                        len(pattern.lstrip()),
                        len(pattern.strip()),
                        entry[-1] == "+",
                    ),
                )
        self._automaton.make_automaton()

    def find(self, text: str) -> tuple[list[int], float]:
        """Return the lexicon index of each matched term, including repeats, and the length normalisation factor."""
        words = self._folder.words(text)
        normalised = f" {' '.join(words)} "
        spans = [
            (last - offset, last - offset + length, term)
            for last, (term, offset, length, needs_suffix) in (
                self._automaton.iter(normalised) if len(self._automaton) else ()
            )
            if not needs_suffix or normalised[last + 1] != " "
        ]
        exceptions = sorted((start, end) for start, end, term in spans if term is None)
        starts = [start for start, _ in exceptions]
        max_ends = [-1, *accumulate((end for _, end in exceptions), max)]
        terms = [
            term
            for start, end, term in spans
            if term is not None and max_ends[bisect_right(starts, start)] < end
        ]
        return terms, 1 / sqrt(1 + len(words) / _SHORT_TEXT_WORDS)


def toxicity(text: Column | str, lexicon: Lexicon = ENGLISH_LEXICON) -> Column:
    """Return a struct of the toxicity ``score``, from 0 to 1, and ``hits``, the number of contributing matches."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        weights = np.array(list(lexicon.weights.values()), float)
        for texts in batches:
            matches = [matcher.find(text) for text in texts.to_pylist()]
            logits = np.array(
                [
                    lexicon.bias + weights[terms].sum() * scale
                    for terms, scale in matches
                ]
            )
            hits = np.array([len(terms) for terms, _ in matches], np.int64)
            yield pa.StructArray.from_arrays(
                [logistic(logits), hits], ["score", "hits"]
            )

    return map_column(score_batches, "score double, hits long", or_empty(text))


def score_documents(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Return ``(doc_id, score, hits)`` for every row of ``docs``, including duplicates."""
    return docs.select("doc_id", toxicity("text", lexicon).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(toxicity("text", lexicon)["score"] < F.lit(threshold))
