"""Exact substring deduplication across documents using a suffix array (Lee et al., 2022).

A byte is removed if it is in a substring of ``min_length`` bytes that also occurs in a document with a smaller
``doc_id``. Matches never cross document boundaries, may overlap, and are evaluated against the original input.

The text is reduced before suffix sorting without affecting the result. Ranges that provably occur in only one document
are filtered out. The remaining pieces are deduplicated, each owned by the smallest id that contains it, and then
filtered again to drop ranges that cannot occur in any other piece.

Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null id
are excluded from matching. Duplicate rows each produce an output row, other columns are unchanged, and empty input
produces empty output. A task holds at least one full text, with about 30 bytes of arrays per potentially shared byte.
"""

from __future__ import annotations

from dataclasses import replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketmill.llm.corpus import (
    document_key,
    to_keyed_documents,
    or_empty,
    unpack_with_text,
)
from docketmill.llm.execution import checkpoint_high_cardinality
from docketmill.llm.packets import group_by_receiver, compute_num_tasks
from docketmill.llm.shared_pieces import find_shared_pieces
from docketmill.llm.suffix_array import SENTINEL, BlockText, find_repeated_ranges
from docketmill.operators.skew import hot_key_condition, join_lookup
from docketmill.runtime import release_materialized

MIN_LENGTH = 50

# The document key's fields. Spark sorts by these much faster than by the struct.
_KEY = ("doc_id", "text_hash")

_ANCHORS_PER_PIECE = 16
_BYTES_PER_BLOCK = 2 * 1024**2

# Patterns over hex-encoded UTF-8: continuation bytes without a lead byte, and a truncated multi-byte sequence.
_LEADING_PARTIAL_CHAR = "^([89AB].)+"
_TRAILING_PARTIAL_CHAR = "([CD].|E.([89AB].)?|F.([89AB].){0,2})$"


def _candidate_texts(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``(doc_id, text_hash, text)`` for documents that could contain a match, deduplicating hot-key rows."""
    docs_with_id = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    hot_key_rows = docs_with_id.filter(
        is_hot := hot_key_condition(docs_with_id, ["doc_id"])
    )
    if not hot_key_rows.groupBy("doc_id").count().filter("count > 1").isEmpty():
        docs_with_id = docs_with_id.filter(~is_hot).union(hot_key_rows.distinct())
    texts = docs_with_id.filter(F.octet_length("text") >= min_length)
    return texts.select(document_key().alias("key"), "text").select(
        "key.*", F.col("text").cast("binary")
    )


def _pack_into_blocks(parts: DataFrame) -> BlockText:
    """Concatenate parts into blocks, recording each part's piece digest, start in the piece and offset in the block."""
    total_bytes = parts.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    num_blocks = compute_num_tasks(parts.sparkSession, total_bytes, _BYTES_PER_BLOCK)

    def concat_parts(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        sizes = pc.binary_length(block["piece"]).to_numpy().astype(np.int64) + 1
        metadata = block.select(["digest", "start"]).append_column(
            "offset", [np.cumsum(sizes) - sizes]
        )
        return pa.table(
            {
                "block": block["block"][:1],
                "symbols": [bytes([SENTINEL]).join(block["piece"].to_pylist())],
                "owners": [block["doc_id"].to_numpy()],
                "parts": pa.ListArray.from_arrays(
                    [0, len(block)], metadata.to_struct_array().combine_chunks()
                ),
            }
        )

    grouped = group_by_receiver(
        parts.withColumn("block", F.pmod(F.hash("digest"), F.lit(num_blocks))),
        "block",
        num_blocks,
    )
    part_type = "struct<digest binary, start long, offset long>"
    schema = f"block int, symbols binary, owners array<long>, parts array<{part_type}>"
    return BlockText(
        checkpoint_high_cardinality(grouped.applyInArrow(concat_parts, schema)),
        num_blocks,
        total_bytes,
    )


def _repeats_in_pieces(text: BlockText, min_length: int) -> DataFrame:
    """Return ``(digest, doc_id, since, until)`` for each range of a piece that also occurs under a smaller owner id."""

    def map_to_pieces(block: pa.Table, ranges: pa.Table) -> pa.Table:
        owners, (digests, starts, offsets) = (
            block["owners"][0].values,
            block["parts"][0].values.flatten(),
        )
        part_ids = offsets.to_numpy().searchsorted(ranges["start"], "right") - 1
        shift = pc.subtract(starts, offsets).take(part_ids)
        start, end = (pc.add(ranges[name], shift) for name in ("start", "end"))
        return pa.table(
            {
                "digest": digests.take(part_ids),
                "doc_id": owners.take(part_ids),
                "since": start,
                "until": end,
            }
        )

    ranges = find_repeated_ranges(
        replace(text, rows=text.rows.drop("parts")), min_length
    )
    cogrouped = group_by_receiver(
        text.rows.drop("symbols"), "block", text.blocks
    ).cogroup(group_by_receiver(ranges, "block", text.blocks))
    return cogrouped.applyInArrow(
        map_to_pieces, "digest binary, doc_id long, since long, until long"
    )


def _repeated_spans(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``(key, spans)`` for each document with duplicate spans to remove."""
    pieces = find_shared_pieces(
        _candidate_texts(docs, min_length),
        min_length,
        max(2 * min_length // 3 - 1, 1),
        _ANCHORS_PER_PIECE,
    )
    occurrences = checkpoint_high_cardinality(
        pieces.withColumn("digest", F.unhex(F.left(F.sha2("piece", 256), F.lit(32))))
    )
    owner = F.min("doc_id").cast("long").alias("doc_id")
    distinct_pieces = checkpoint_high_cardinality(
        occurrences.groupBy("digest", F.col("piece").alias("text")).agg(owner)
    )
    locations = checkpoint_high_cardinality(
        occurrences.withColumn("size", F.octet_length("piece")).drop("piece")
    )
    release_materialized(occurrences)
    parts = checkpoint_high_cardinality(
        find_shared_pieces(distinct_pieces, min_length, ceil(0.8 * min_length))
    )
    text = _pack_into_blocks(parts)
    owners = checkpoint_high_cardinality(distinct_pieces.drop("text"))
    release_materialized(parts)
    release_materialized(distinct_pieces)

    # In the owning document, remove only a piece's repeated ranges, if any. Elsewhere the whole piece is a duplicate.
    owner_ranges = _repeats_in_pieces(text, min_length).union(
        owners.select("digest", "doc_id", F.lit(0), F.lit(0))
    )
    spans = locations.join(owner_ranges, ["digest", "doc_id"], "left").selectExpr(
        *_KEY, "start + nvl(since, 0) AS start", "start + nvl(until, size) AS end"
    )
    merged_spans = checkpoint_high_cardinality(
        _merge_spans(spans.filter("start < end"))
    )
    for df in (owners, locations, text.rows):
        release_materialized(df)
    return merged_spans


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and return ``(key, spans)``."""
    window = Window.partitionBy(*_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(window)).groupBy(
        *_KEY, "run"
    )
    merged = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    spans_by_doc = merged.groupBy(*_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return spans_by_doc.select(F.struct(*_KEY).alias("key"), "spans")


def _with_spans(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``(document, spans)`` for each row."""
    if min_length < 1:
        raise ValueError("A match has at least one byte.")
    joined = join_lookup(
        to_keyed_documents(docs), _repeated_spans(docs, min_length), "key", "left"
    )
    return joined.select("document", F.coalesce("spans", F.array()).alias("spans"))


def _retained_parts() -> Column:
    """Return the text segments outside ``spans``. Each is typed as a string but may start or end mid-character."""
    text = or_empty("document.text").cast("binary")
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.octet_length(text).cast("long"))

    def extract_parts(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # Binding the text as a lambda argument copies it once. A column reference would copy it again for every part.
    return F.transform(F.array(text), extract_parts)[0]


def _trim_partial_characters(part: Column) -> Column:
    """Trim partial UTF-8 characters from both ends of ``part``. Other invalid bytes become U+FFFD."""
    data = part.cast("binary")

    def count_matching_bytes(pattern: str, position: int) -> Column:
        return F.shiftright(
            F.length(
                F.regexp_extract(F.hex(F.substring(data, position, 3)), pattern, 0)
            ),
            1,
        )

    leading = count_matching_bytes(_LEADING_PARTIAL_CHAR, 1)
    trailing = count_matching_bytes(_TRAILING_PARTIAL_CHAR, -3)
    trimmed = F.substring(
        data, leading + 1, F.octet_length(data) - leading - trailing
    ).cast("string")
    return F.coalesce(F.try_validate_utf8(part), F.make_valid_utf8(trimmed))


def find_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` for each row.

    ``spans`` are the maximal ranges of removed UTF-8 bytes, with exclusive ends. ``kept`` holds the remaining bytes.
    """
    return _with_spans(docs.select("doc_id", "text"), min_length).select(
        "document.doc_id",
        F.octet_length(or_empty("document.text")).cast("long").alias("n_bytes"),
        "spans",
        F.array_join(_retained_parts(), "").cast("binary").alias("kept"),
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return all rows of ``docs`` with duplicate passages removed. Characters split by a span boundary are dropped."""
    deduplicated_text = F.when(
        F.size("spans") > 0,
        F.array_join(F.transform(_retained_parts(), _trim_partial_characters), ""),
    )
    return unpack_with_text(_with_spans(docs, min_length), deduplicated_text)
