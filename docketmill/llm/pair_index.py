"""An inverted index from token id pairs to the documents that link them, stored as compressed bitmaps.

Documents are numbered, and document d maps to bit d % 64 of word d // 64. A posting holds one pair's bitmap for one
block of documents, storing only the non-zero words. Each word is split into bit planes: plane k holds bit k of the
pair's link count in each document (a bit-sliced index: O'Neil and Quass, 1997). Therefore:

    documents with the pair = popcount(OR of the planes)        links = sum of popcount(plane k) * 2**k

Postings are built in the task that reads their documents, without a shuffle. A pair that occurs in every document is
therefore split into one posting per block, and only the partial counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketmill.llm.execution import map_batches
from docketmill.llm.packets import find_run_starts, unpack_records
from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize

LINKS_PER_BLOCK = 1 << 20
MAX_BROADCAST_PAIRS = 2_000_000

# Each link is packed into a 64-bit sort key: two token ids and the document's offset within the block.
_ID_BITS, _PLACE_BITS = 24, 16
_DOCUMENTS_PER_BLOCK = 1 << _PLACE_BITS - 2
_LINK = np.dtype([("a", "<u4"), ("b", "<u4")])
_POSTING = (
    "a_id int, b_id int, first_word long, words array<short>, planes array<array<long>>"
)


def _batch_into_blocks(
    batches: Iterator[pa.RecordBatch], links_per_block: int
) -> Iterator[pa.Table]:
    buffered, step = [], _DOCUMENTS_PER_BLOCK
    for batch in (
        source.slice(start, step)
        for source in batches
        for start in range(0, len(source), step)
    ):
        buffered.append(batch)
        num_links = sum(chunk["links"].nbytes for chunk in buffered) // _LINK.itemsize
        if sum(map(len, buffered)) >= step or num_links >= links_per_block:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_postings(block: pa.Table) -> dict[str, pa.Array]:
    (links, row_idx), doc_numbers = (
        unpack_records(block["links"], _LINK),
        block["number"].to_numpy(),
    )
    if links.view("<u4").max(initial=0) >> _ID_BITS:
        raise ValueError(f"Token ids must be below 2**{_ID_BITS}.")
    first_word = doc_numbers[0] >> 6
    keys = (links["a"].astype(np.uint64) << _ID_BITS | links["b"]) << _PLACE_BITS
    keys |= (doc_numbers - 64 * first_word).astype(np.uint16)[row_idx]
    keys.sort()
    run_starts = find_run_starts(keys)
    keys, link_counts = keys[run_starts], np.diff(run_starts, append=len(keys)).astype(
        np.uint64
    )

    word_starts = find_run_starts(keys >> 6)
    bit_depths = np.frexp(np.maximum.reduceat(link_counts, word_starts))[1]
    offsets = np.append(0, np.cumsum(bit_depths))
    bits = np.uint64(1) << (keys & 63)
    planes = np.zeros(offsets[-1], np.uint64)
    base_idx = offsets[:-1].repeat(np.diff(word_starts, append=len(keys)))
    for plane in range(bit_depths.max(initial=0)):
        key_idx = np.flatnonzero(link_counts >> plane & 1)
        group_starts = find_run_starts(base_idx[key_idx])
        planes[base_idx[key_idx[group_starts]] + plane] = np.bitwise_or.reduceat(
            bits[key_idx], group_starts
        )

    word_keys = keys[word_starts]
    pair_offsets = np.append(find_run_starts(word_keys >> _PLACE_BITS), len(word_keys))
    a_ids, b_ids = np.divmod(word_keys[pair_offsets[:-1]] >> _PLACE_BITS, 1 << _ID_BITS)
    return {
        "a_id": pa.array(a_ids, pa.int32()),
        "b_id": pa.array(b_ids, pa.int32()),
        "first_word": pa.repeat(first_word, len(a_ids)),
        "words": pa.ListArray.from_arrays(
            pair_offsets, (word_keys.astype(np.uint16) >> 6).view(np.int16)
        ),
        "planes": pa.ListArray.from_arrays(
            pair_offsets, pa.ListArray.from_arrays(offsets, planes.view(np.int64))
        ),
    }


def _score_postings(postings: pa.RecordBatch) -> pa.RecordBatch:
    """Sum the postings' ``weights``, multiplied by their link counts, per document."""
    words = postings["words"].flatten().to_numpy()
    planes = postings["planes"].flatten()
    posting_idx, word_idx = (
        pc.list_parent_indices(lists).to_numpy()
        for lists in (postings["words"], planes)
    )
    plane_idx = np.arange(len(word_idx)) - find_run_starts(word_idx)[word_idx]
    word_ids, slots = np.unique(
        postings["first_word"].to_numpy()[posting_idx] + words, return_inverse=True
    )
    bits = np.flatnonzero(
        np.unpackbits(
            planes.flatten().to_numpy().view(np.uint8), bitorder="little"
        ).view(bool)
    )
    entry = bits >> 6
    weights = postings["weights"].flatten().to_numpy().reshape(len(postings), -1)
    doc_idx = (64 * slots)[word_idx][entry] + (bits & 63)
    sums = np.zeros((weights.shape[1], 64 * len(word_ids)), np.int64)
    for total, weight in zip(sums, weights.T):
        np.add.at(total, doc_idx, (weight[posting_idx][word_idx] << plane_idx)[entry])
    scored = np.flatnonzero(sums.any(axis=0))
    doc_sums = pa.ListArray.from_arrays(
        len(sums) * np.arange(len(scored) + 1), sums.T[scored].ravel()
    )
    return pa.record_batch(
        {"number": 64 * word_ids[scored >> 6] + (scored & 63), "sums": doc_sums}
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


@dataclass(frozen=True)
class PairIndex:
    """An inverted index of token id pairs.

    ``documents`` holds each row's ``number`` and its columns in the ``document`` struct. ``postings`` holds ``a_id``,
    ``b_id``, the block's ``first_word``, ``words`` as offsets from it, and their bit ``planes``.
    """

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, rows: DataFrame, links_per_block: int = LINKS_PER_BLOCK
    ) -> PairIndex:
        """Index the ``links`` column from ``align_tokens`` in one pass, replacing it with the count ``n_links``."""
        links = F.coalesce("links", F.lit(b""))
        n_links = (F.octet_length(links) / _LINK.itemsize).cast("long")
        document = F.struct("*").withField("n_links", n_links).dropFields("links")
        numbered_df = rows.select(
            F.monotonically_increasing_id().alias("number"),
            document.alias("document"),
            links,
        )
        numbered_df = numbered_df.toDF("number", "document", "links")
        schema = StructType(
            [*numbered_df.drop("links").schema, *StructType.fromDDL(_POSTING)]
        ).toNullable()
        fields = to_arrow_schema(schema)

        def pad_to_schema(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            size = len(next(iter(columns.values())))
            return pa.record_batch(
                [
                    columns.get(field.name, pa.nulls(size, field.type))
                    for field in fields
                ],
                fields,
            )

        def index_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _batch_into_blocks(batches, links_per_block):
                yield pad_to_schema(
                    {
                        name: block[name].combine_chunks()
                        for name in ("number", "document")
                    }
                )
                yield pad_to_schema(_build_postings(block))

        # Materialize documents and postings together so document numbers stay consistent if a task is retried.
        index_df = materialize(map_batches(numbered_df, index_batches, schema))
        docs_df = index_df.where("number IS NOT NULL").select("number", "document")
        return cls(docs_df, index_df.where("a_id IS NOT NULL").drop(*docs_df.columns))

    def pair_counts(self) -> DataFrame:
        """Return the document and link counts of each observed pair as ``(a_id, b_id, documents, links)``."""

        def count_documents(planes: Column) -> Column:
            return F.bit_count(
                F.aggregate(
                    planes,
                    F.lit(0).cast("long"),
                    lambda acc, plane: acc.bitwiseOR(plane),
                )
            )

        def count_links(planes: Column) -> Column:
            return F.aggregate(
                F.reverse(planes),
                F.lit(0).cast("long"),
                lambda acc, x: 2 * acc + F.bit_count(x),
            )

        return self.postings.groupBy("a_id", "b_id").agg(
            F.sum(_array_sum(F.transform("planes", count_documents))).alias(
                "documents"
            ),
            F.sum(_array_sum(F.transform("planes", count_links))).alias("links"),
        )

    def document_counts(self, *keys: Column | str) -> DataFrame:
        """Count distinct ``documents`` grouped by ``keys`` (such as ``b_id``) by OR-merging the pairs' bitmaps."""
        words_df = self.postings.select(
            "*", F.inline(F.arrays_zip("words", "planes")).alias("word", "own_planes")
        )
        planes_df = words_df.select(
            *keys,
            F.expr("first_word + word AS word"),
            F.explode("own_planes").alias("plane"),
        )
        key_cols = planes_df.columns[:-2]
        merged_df = planes_df.groupBy(*key_cols, "word").agg(
            F.bit_or("plane").alias("bitmap")
        )
        return merged_df.groupBy(*key_cols).agg(
            F.sum(F.bit_count("bitmap")).alias("documents")
        )

    def scores(self, weights: DataFrame) -> DataFrame:
        """Return each document's columns, plus the sum of each integer column of ``weights`` over its links.

        ``weights`` must also contain the join keys ``a_id`` and ``b_id``. Missing pairs and null weights count as zero.
        """
        weight_cols = weights.drop("a_id", "b_id").columns
        join_keys = ["a_id", "b_id"]
        weight_array = F.array(
            *(F.coalesce(weights[name].cast("long"), F.lit(0)) for name in weight_cols)
        )
        weights = materialize(weights.select(*join_keys, weight_array.alias("weights")))
        if weights.count() <= MAX_BROADCAST_PAIRS:
            weighted_df = self.postings.join(F.broadcast(weights), join_keys)
        else:
            weighted_df = join_lookup(self.postings, weights, join_keys)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(_score_postings, filter(len, batches))

        partial_df = map_batches(
            weighted_df.drop(*join_keys), score_batches, "number long, sums array<long>"
        )
        totals = F.array(*(F.sum(F.col("sums")[i]) for i in range(len(weight_cols))))
        scored_df = self.documents.join(
            partial_df.groupBy("number").agg(totals.alias("sums")), "number", "left"
        )
        sums = [
            F.coalesce(F.col("sums")[i], F.lit(0)).alias(name)
            for i, name in enumerate(weight_cols)
        ]
        return scored_df.select("document.*", *sums)
