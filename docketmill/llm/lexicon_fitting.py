"""Learn the terms and weights of a toxicity lexicon from labelled documents.

Spark counts normalised words and stems per class, plus character n-grams for text without word separators. Terms that
are much more frequent in toxic documents become candidates. A sparse logistic regression with non-negative weights
then selects the few that predict the labels and drops those that merely co-occur with them, such as the words of a
heavily duplicated document. The selected terms are refitted without the lasso penalty to remove its shrinkage bias.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.llm.corpus import or_empty
from docketmill.llm.execution import map_batches
from docketmill.llm.folding import TextNormaliser
from docketmill.llm.toxicity import ENGLISH_LEXICON, Lexicon, LexiconMatcher, logistic
from docketmill.runtime import materialize, spread

_STEM_LENGTHS = range(3, 11)
_MIN_DOCUMENTS = 3
_MIN_LIFT = 8
_COUNT_COLUMNS = ("toxic", "clean", "documents", "votes")

# Thai, Lao, Tibetan, Burmese, Khmer, kana and Han are written without spaces, so one token is a whole clause.
_UNSPACED_SCRIPTS = re.compile(
    r"[\U00000e00-\U0000109f\U00001780-\U000017ff\U00003040-\U00009fff\U00020000-\U0003ffff]"
)
_UNSPACED_NGRAM_SIZES = (2, 3, 4)

# In other scripts, a token over the maximum word length is treated as concatenated words.
_LONGEST_WORD, _RUN_ON_GRAMS = 40, (5, 6)

# The lasso penalty requires a new term to explain about two occurrences that no other term does.
# The ridge penalty only keeps the weights finite.
_LASSO, _RIDGE, _SWEEPS = 1.5, 0.01, 60


def _sample_examples(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Sample up to ``per_class`` ids per class by hash and return ``(text, toxic)``, deduplicated by id and text."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    matched = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    toxic, clean = (
        matched.filter(condition).orderBy(F.xxhash64("doc_id")).limit(per_class)
        for condition in ("toxic", "!toxic")
    )
    sampled = docs.select("doc_id", or_empty("text").alias("text")).join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    return spread(materialize(sampled.distinct().select("text", "toxic")))


def _extract_subword_terms(words: set[str]) -> set[str]:
    """Return character n-gram terms for tokens that may contain several words."""
    unspaced = {
        word: _UNSPACED_NGRAM_SIZES
        for word in words
        if not word.isascii() and _UNSPACED_SCRIPTS.search(word)
    }
    ngram_sizes = {
        word: _RUN_ON_GRAMS for word in words if len(word) > _LONGEST_WORD
    } | unspaced
    return {
        f"*{token[i : i + n]}*"
        for token, sizes in ngram_sizes.items()
        for n in sizes
        for i in range(len(token) - n + 1)
    }


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each document's distinct words that match each entry, summed by batch and class.

    Each toxic document also splits one vote across its entries, so heavy duplication cannot dominate the candidates.
    """
    normaliser = TextNormaliser()
    for batch in batches:
        counters = {name: Counter() for name in _COUNT_COLUMNS}
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            words = set(normaliser.words(text))
            stems = [
                f"{word[:length]}+"
                for length in _STEM_LENGTHS
                for word in words
                if len(word) > length
            ]
            stems += _extract_subword_terms(words)
            counters["toxic" if is_toxic else "clean"].update([*words, *stems])
            if is_toxic and (entries := words.union(stems)):
                counters["documents"].update(entries)
                counters["votes"].update(dict.fromkeys(entries, 10**9 // len(entries)))
        for name, counts in counters.items():
            columns = dict.fromkeys(_COUNT_COLUMNS, np.zeros(len(counts), np.int64))
            columns[name] = np.fromiter(counts.values(), np.int64)
            yield pa.record_batch(
                {"entry": pa.array(list(counts), pa.string())} | columns
            )


def _propose_terms(examples: DataFrame, max_terms: int) -> list[str]:
    num_toxic, num_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    counts = map_batches(
        examples,
        _count_entries,
        ", ".join(["entry string", *(f"{name} long" for name in _COUNT_COLUMNS)]),
    )
    totals = counts.groupBy("entry").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    has_high_lift = F.col("toxic") * num_clean > F.col("clean") * num_toxic * _MIN_LIFT
    ranked = totals.filter(
        has_high_lift & (F.col("documents") >= _MIN_DOCUMENTS)
    ).orderBy(F.desc("votes"), "entry")
    return [row.entry for row in ranked.limit(max_terms).collect()]


def _collect_term_counts(examples: DataFrame, lexicon: Lexicon) -> pa.Table:
    """Collect each example's label, length scaling factor and term counts to the driver."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(lexicon)
        int_list_type = pa.list_(pa.int32())
        for batch in batches:
            matches = [
                (Counter(terms), scale)
                for terms, scale in map(matcher.find, batch["text"].to_pylist())
            ]
            yield pa.record_batch(
                {
                    "order": batch["order"],
                    "toxic": batch["toxic"],
                    "scale": pa.array([scale for _, scale in matches], pa.float64()),
                    "terms": pa.array(
                        [list(counts) for counts, _ in matches], int_list_type
                    ),
                    "counts": pa.array(
                        [list(counts.values()) for counts, _ in matches], int_list_type
                    ),
                }
            )

    schema = (
        "order long, toxic boolean, scale double, terms array<int>, counts array<int>"
    )
    # A deterministic order makes the fit's floating-point sums reproducible.
    with_sort_key = examples.withColumn("order", F.xxhash64("text", "toxic"))
    return map_batches(with_sort_key, count_terms, schema).toArrow().sort_by("order")


def _newton_step(
    values: np.ndarray, logits: np.ndarray, labels: np.ndarray, penalty_gradient: float
) -> float:
    """Return the Newton step for one coefficient, clipped because the Hessian is unreliable far from the optimum."""
    probs = logistic(logits)
    gradient = values @ (probs - labels) + penalty_gradient
    hessian = values**2 @ (probs * (1 - probs)) + _RIDGE
    return min(1.0, max(-1.0, -gradient / hessian))


def _fit_weights(examples: pa.Table, base_lexicon: Lexicon) -> Lexicon:
    """Minimise logistic loss by coordinate descent, regularising towards the base weights (0 for new terms)."""
    labels = examples["toxic"].to_numpy().astype(float)
    rows = pc.list_parent_indices(examples["terms"]).to_numpy()
    terms = pc.list_flatten(examples["terms"]).to_numpy()
    values = (
        pc.list_flatten(examples["counts"]).to_numpy()
        * examples["scale"].to_numpy()[rows]
    )
    term_order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[term_order], return_index=True)
    columns = [
        (term, rows[idx], values[idx])
        for term, idx in zip(unique_terms, np.split(term_order, starts[1:]))
    ]

    prior = np.array(list(base_lexicon.weights.values()), float)
    weights, bias = prior.copy(), base_lexicon.bias
    logits = bias + np.bincount(rows, weights[terms] * values, len(labels))
    for lasso in (_LASSO, 0.0):
        for _ in range(_SWEEPS):
            for term, idx, term_values in columns:
                penalty_gradient = _RIDGE * (weights[term] - prior[term]) + lasso * (
                    prior[term] == 0
                )
                step = max(
                    _newton_step(
                        term_values, logits[idx], labels[idx], penalty_gradient
                    ),
                    -weights[term],
                )
                weights[term] += step
                logits[idx] += step * term_values
            step = _newton_step(
                np.ones(len(labels)),
                logits,
                labels,
                _RIDGE * (bias - base_lexicon.bias),
            )
            bias, logits = bias + step, logits + step
        columns = [column for column in columns if weights[column[0]] > 0]
    selected_weights = {
        term: float(weight)
        for term, weight in zip(base_lexicon.weights, weights)
        if weight > 0
    }
    return replace(base_lexicon, weights=selected_weights, bias=float(bias))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH_LEXICON,
    per_class: int = 20_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` using ``labels``, which has ``doc_id`` and ``toxic`` columns.

    The fit uses the full texts of at most ``per_class`` ids per class and considers at most ``max_terms`` new terms.
    Only the term counts of those texts are collected to the driver. Null labels and ids are ignored, and an id with
    conflicting labels counts as toxic. If either class has no examples, ``base_lexicon`` is returned unchanged.
    """
    examples = _sample_examples(docs, labels, per_class)
    if examples.select("toxic").distinct().count() < 2:
        return base_lexicon
    candidates = {
        term: 0.0
        for term in _propose_terms(examples, max_terms)
        if term not in base_lexicon.weights
    }
    extended_lexicon = replace(
        base_lexicon, weights={**base_lexicon.weights, **candidates}
    )
    return _fit_weights(
        _collect_term_counts(examples, extended_lexicon), extended_lexicon
    )
