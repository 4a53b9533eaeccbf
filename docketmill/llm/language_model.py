"""A naive Bayes language model over byte trigrams, trained on a full labelled corpus."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.llm.corpus import or_empty
from docketmill.llm.execution import map_batches, map_column
from docketmill.runtime import spread

UNDETERMINED = "und"

# Caps the model size (2**16 values per language), so it is safe to collect to the driver and send to every task.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16

# The fraction of trigrams that may come from any language, as in names and quotations. Limits each trigram's influence.
_FOREIGN_SHARE = 0.05

# Each byte appears in three trigrams, which naive Bayes would otherwise count as independent observations.
_OVERLAP = 3

_LETTERS_ONLY = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)))


@dataclass(frozen=True)
class LanguageModel:
    """``log_chances[bucket, language]`` is the log probability of a hashed trigram in a language.

    The last language, ``UNDETERMINED``, represents all languages missing from the corpus and is roughly uniform.
    """

    languages: tuple[str, ...]
    log_chances: np.ndarray


def _hash_trigrams(text: str) -> np.ndarray:
    letters = b" %b " % b" ".join(
        text.lower().encode().translate(_LETTERS_ONLY).split()
    )
    data = np.frombuffer(letters, np.uint8).astype(np.uint32)
    return (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(
        0x9E3779B1
    ) >> 32 - _BUCKET_BITS


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in batches:
        for language, text in zip(
            batch["language"].to_pylist(), batch["text"].to_pylist()
        ):
            np.add.at(totals[language], _hash_trigrams(text), 1)
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(buckets), language),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the trigram counts of rows with ``text`` and ``lang``. With no labelled rows, it is empty."""
    labelled = docs.filter(F.col("lang") != UNDETERMINED)
    languages = [
        row.lang
        for row in labelled.select("lang")
        .distinct()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    counts = np.zeros((1 << _BUCKET_BITS, len(languages)))
    if not languages:
        return LanguageModel((), counts)
    language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    texts = spread(
        labelled.select(
            language_index.alias("language"), or_empty("text").alias("text")
        )
    )
    partial_counts = map_batches(
        texts, _count_trigrams, "language long, bucket long, n long"
    )
    bucket, language, total = (
        partial_counts.groupBy("bucket", "language").sum("n").toArrow().columns
    )
    counts[bucket.to_numpy(), language.to_numpy()] = total.to_numpy()
    raw_probs = np.column_stack(
        [
            counts / np.maximum(counts.sum(axis=0), 1),
            np.full(len(counts), 1 / len(counts)),
        ]
    )
    smoothed_probs = (1 - _FOREIGN_SHARE) * raw_probs + _FOREIGN_SHARE * raw_probs.mean(
        axis=1, keepdims=True
    )
    return LanguageModel(
        (*languages, UNDETERMINED), np.log(smoothed_probs).astype(np.float32)
    )


def log_likelihoods(text: Column | str, model: LanguageModel) -> Column:
    """Return an array of per-language log-likelihoods relative to the maximum. Text without letters gives all zeros."""
    log_probs = model.log_chances

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            trigram_counts = (
                np.unique(_hash_trigrams(text), return_counts=True)
                for text in texts.to_pylist()
            )
            batch_scores = [
                counts @ log_probs[buckets] / _OVERLAP
                for buckets, counts in trigram_counts
            ]
            yield pa.array(
                [scores - scores.max(initial=-np.inf) for scores in batch_scores],
                pa.list_(pa.float64()),
            )

    return map_column(score_batches, "array<double>", or_empty(text))
