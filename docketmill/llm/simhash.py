"""Near-duplicate document detection with SimHash (Charikar, 2002).

Text is tokenised on ASCII whitespace, with A-Z lower-cased. Each shingle of consecutive words, including duplicates,
is hashed with XXH64, and a fingerprint bit is set if it is set in more than half of those hashes. A text with fewer
words than the shingle size is treated as one shingle. A null text, or one without words, has fingerprint zero and is
matched like any other. Fingerprints are deduplicated first, so exact duplicates generate no pairs. Empty input
produces empty output, and a long text needs about 100 bytes of memory per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.llm.corpus import document_key, or_empty, serialise_non_text_columns
from docketmill.llm.execution import map_column
from docketmill.llm.pigeonhole import BITS, hamming_pairs
from docketmill.operators.components import connected_components
from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize, spread

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_HASHES_PER_COUNT = np.iinfo(np.uint16).max


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, i, None) for i in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's 64-bit SimHash fingerprint as a signed integer."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            packed = b"".join(
                _fingerprint(text, shingle_words) for text in texts.to_pylist()
            )
            yield pa.array(np.frombuffer(packed, "<i8"))

    return map_column(fingerprint_batches, "long", or_empty(text).cast("binary"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = spread(docs.select("doc_id", "text"))
    return materialize(
        texts.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(fingerprint, leader)``, mapping each distinct fingerprint to its component's first document key."""
    min_key = F.min(F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(min_key.alias("first"))
    )
    components = connected_components(
        hamming_pairs(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    component_keys = (
        components.join(distinct, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("linked_first"))
    )
    linked = join_lookup(components, component_keys, "component")
    representative = F.coalesce("linked_first", "first")["key"].alias("leader")
    return distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", representative
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``, including duplicates.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and is null only if every ``doc_id`` in the component is null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = join_lookup(
        fingerprints, _find_representatives(fingerprints, max_distance), "fingerprint"
    )
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per ``simhash_groups`` group: the one with the smallest ``doc_id``.

    Ties are broken by row content, so the result does not depend on input order.
    """
    representatives = (
        _find_representatives(_compute_fingerprints(docs, shingle_words), max_distance)
        .select(F.col("leader").alias("key"))
        .distinct()
    )
    keyed_docs = docs.select(
        document_key().alias("key"),
        F.struct("*").alias("document"),
        serialise_non_text_columns(docs).alias("rest"),
    )
    deduplicated = keyed_docs.groupBy("key").agg(
        F.min_by("document", "rest").alias("document")
    )
    return deduplicated.join(representatives, "key").select("document.*")
