"""BPE encoding using a lookup table of distinct words, and decoding using a lookup table of pieces.

Merges never cross word boundaries, so Spark splits the texts into words, encodes each distinct word once and joins the
ids back to the word positions. The most common words, which would be hot keys in that join, are broadcast. Only rare
word positions are shuffled individually; each document is shuffled once, as a compressed template with placeholders
for those words. Both broadcast lookups work on whole arrays, preserving order without a row per word or id.

A null text is treated as empty and has no ids. Each input row gives one output row, including duplicates and null ids,
so empty input gives empty output. Each task holds the words and ids of at least one full text in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketmill.llm.copies import HotKeys
from docketmill.llm.corpus import document_key, or_empty
from docketmill.llm.execution import map_batches, map_column, settle
from docketmill.llm.vocabularies import (
    broadcast_tokenizer,
    read_tokenizer,
    create_task_tokenizer,
)
from docketmill.runtime import release_materialized, spread

# Limit the number of broadcast words and their byte length, which also roughly bounds the number of ids per word.
MAX_COMMON_WORDS = 500_000
_MAX_COMMON_WORD_LENGTH = 48
USES_PER_SALT = 200_000

# Arrow rehashes the common words on every lookup, so amortize each lookup over several batches.
_BATCHES_PER_LOOKUP = 2
_MAX_TEMPLATE_BATCH_BYTES = 1 << 19
_WORDS_PER_CALL = 512
_PROBE_TEXT = "It's  a\ttest,\nof 12 spaces  \n\nand Wörter. "


def _split_dropping_spaces(text: Column) -> Column:
    return F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")


def _split_keeping_spaces(text: Column) -> Column:
    return F.split(text, r"(?<=[!-~\p{L}])(?=[ \n])")


def _words(spark: SparkSession, tokenizer: Tokenizer) -> Column:
    """Split ``text`` into words, keeping each word's leading whitespace unless the tokenizer drops whitespace."""
    splitters = (_split_dropping_spaces, _split_keeping_spaces)
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    for splitter, words in zip(
        splitters,
        spark.sql("VALUES (0)")
        .select([splitter(F.lit(_PROBE_TEXT)) for splitter in splitters])
        .first(),
    ):
        if expected_ids == [
            id_
            for word in words
            for id_ in tokenizer.encode(word, add_special_tokens=False).ids
        ]:
            return splitter(or_empty("text"))
    raise ValueError(
        "This tokenizer does not encode each word on its own, so it cannot use a table of words."
    )


def _build_word_table(
    texts: DataFrame, words: Column, tokenizer_broadcast: Broadcast
) -> DataFrame:
    """Return ``(word, uses, ids)`` for each distinct word."""

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = create_task_tokenizer(tokenizer_broadcast.value)
        for batch in batches:
            distinct_words = batch["word"].to_pylist()
            encodings = chain.from_iterable(
                tokenizer.encode_batch_fast(
                    distinct_words[start : start + _WORDS_PER_CALL],
                    add_special_tokens=False,
                )
                for start in range(0, len(distinct_words), _WORDS_PER_CALL)
            )
            yield batch.append_column(
                "ids",
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.int32())
                ),
            )

    word_counts = (
        texts.select(F.explode_outer(words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("uses"))
    )
    return settle(
        map_batches(word_counts, encode_words, "word string, uses long, ids array<int>")
    )


def _select_common_words(table: DataFrame, capacity: int) -> DataFrame:
    """Return the short words above the lowest frequency threshold that selects at most ``capacity`` of them."""
    short_words = table.filter(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    for frequency, word_count in (
        short_words.groupBy("uses").count().orderBy(F.desc("uses")).take(capacity + 1)
    ):
        if (capacity := capacity - word_count) < 0:
            return short_words.filter(F.col("uses") > frequency)
    return short_words


def _encode_templates(
    texts: DataFrame,
    words: Column,
    common_df: DataFrame,
    placeholder: np.unsignedinteger,
) -> DataFrame:
    """Return ``(key, outline)``: each document's compressed ids, with one ``placeholder`` per rare word."""
    broadcast = texts.sparkSession.sparkContext.broadcast(
        common_df.select("word", "ids").toArrow().combine_chunks()
    )

    def join_common_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress, (common_words, common_ids) = (
            zstandard.ZstdCompressor().compress,
            broadcast.value.columns,
        )
        list_type = pa.list_(pa.from_numpy_dtype(placeholder.dtype))
        id_lookup = pa.concat_arrays(
            [*common_ids.cast(list_type).chunks, pa.array([[placeholder]], list_type)]
        )
        for documents in map(pa.concat_arrays, batched(batches, _BATCHES_PER_LOOKUP)):
            ids_per_word = id_lookup.take(
                pc.index_in(documents.values, common_words).fill_null(len(common_words))
            )
            ids, bounds = (
                ids_per_word.values.to_numpy(),
                ids_per_word.offsets.take(documents.offsets).to_numpy(),
            )
            yield pa.array(
                [compress(ids[start:end].tobytes()) for start, end in pairwise(bounds)],
                pa.binary(),
            )

    doc_words = texts.select(document_key().alias("key"), words.alias("words"))
    return doc_words.select(
        "key", map_column(join_common_words, "binary", F.col("words")).alias("outline")
    )


def _join_words(
    positions: DataFrame, entries: DataFrame, table: DataFrame
) -> DataFrame:
    """Join on ``word``, salting hot keys that are too long to broadcast in proportion to their frequency."""
    is_long = F.octet_length("word") > _MAX_COMMON_WORD_LENGTH
    hot_words = table.filter(is_long & (F.col("uses") > USES_PER_SALT)).select(
        "word", F.ceil(F.col("uses") / USES_PER_SALT)
    )
    if hot_words.isEmpty():
        return positions.join(entries, "word")
    salt_counts = (
        hot_words.toDF("word", "ways")
        .orderBy(F.desc("ways"), "word")
        .limit(MAX_COMMON_WORDS)
    )
    salt_counts = F.broadcast(
        salt_counts.groupBy(F.xxhash64("word").alias("word_hash")).agg(
            F.max("ways").alias("ways")
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            salt_counts, F.xxhash64("word") == F.col("word_hash"), "left"
        ).fillna(1, "ways")
        return with_salt_counts.withColumn("salt", salt).drop("word_hash", "ways")

    return add_salt(
        positions, F.pmod(F.xxhash64("key", "position"), F.col("ways"))
    ).join(
        add_salt(entries, F.expr("explode(sequence(0L, ways - 1))")), ["word", "salt"]
    )


def _encode_rare_words(
    texts: DataFrame, words: Column, common_df: DataFrame, table: DataFrame
) -> DataFrame:
    """Return ``(key, filling)``: the ids of each document's rare words, ordered by position.

    Each step releases the previous step's materialized output, including ``table``, to limit peak disk usage.
    """
    positions = texts.select(document_key().alias("key"), words.alias("words")).select(
        "key", F.posexplode_outer("words").alias("position", "word")
    )
    common_words = F.broadcast(common_df.select("word"))
    joined = _join_words(
        positions.join(common_words, "word", "left_anti"),
        table.join(common_words, "word", "left_anti"),
        table,
    )
    encoded_positions = settle(joined.select("key", "position", "ids"))
    release_materialized(table)
    sorted_by_position = F.sort_array(F.collect_set(F.struct("position", "ids")))
    rare_word_ids = settle(
        encoded_positions.repartition("key")
        .groupBy("key")
        .agg(sorted_by_position["ids"].alias("filling"))
    )
    release_materialized(encoded_positions)
    return rare_word_ids


def _split_by_uncompressed_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches by uncompressed template size, which may far exceed the compressed size Spark batched them by."""
    for batch in batches:
        cumulative_sizes = np.cumsum(
            [
                zstandard.frame_content_size(template)
                for template in batch["outline"].to_pylist()
            ]
        )
        split_indices = (
            np.flatnonzero(np.diff(cumulative_sizes // _MAX_TEMPLATE_BATCH_BYTES)) + 1
        )
        yield from (
            batch[start:end] for start, end in pairwise([0, *split_indices, len(batch)])
        )


def encode_documents(
    docs: DataFrame, tokenizer_file: str, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return ``(doc_id, ids, id_bytes)`` with the token ids of each full text, without added special tokens.

    ``id_bytes`` holds the ids as little-endian unsigned 32-bit integers. ``common_words`` limits the broadcast size and
    has no effect on the result.
    """
    spark = docs.sparkSession
    texts = spread(docs.select("doc_id", "text"))
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)
    tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
    unused_id = max(tokenizer.get_vocab().values()) + 1
    placeholder = np.min_scalar_type(unused_id).type(unused_id)
    words = _words(spark, tokenizer)

    word_table = _build_word_table(texts, words, tokenizer_broadcast)
    common_df = _select_common_words(word_table, common_words)

    def fill_placeholders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in _split_by_uncompressed_size(batches):
            templates = [
                decompress(template) for template in batch["outline"].to_pylist()
            ]
            template_ids = np.frombuffer(b"".join(templates), placeholder.dtype)
            rare_word_ids = batch["filling"].flatten()
            token_counts = np.ones(len(template_ids), np.int32)
            token_counts[template_ids == placeholder] = (
                rare_word_ids.value_lengths().to_numpy()
            )
            ids = np.repeat(template_ids, token_counts).astype("<i4")
            ids[ids == placeholder] = rare_word_ids.flatten().to_numpy()
            template_offsets = (
                np.cumsum([0, *map(len, templates)]) // placeholder.itemsize
            )
            offsets = np.append(np.int32(0), np.cumsum(token_counts, dtype=np.int32))[
                template_offsets
            ]
            id_bytes = pa.array(
                [ids[start:end].tobytes() for start, end in pairwise(offsets)],
                pa.binary(),
            )
            id_lists = pa.ListArray.from_arrays(offsets, ids)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": id_lists, "id_bytes": id_bytes}
            )

    templates_df = _encode_templates(texts, words, common_df, placeholder)
    hot_keys = HotKeys(docs)
    joined = hot_keys.join(
        templates_df,
        _encode_rare_words(hot_keys.collapse(texts), words, common_df, word_table),
        "left",
    )
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>, id_bytes binary"
    return map_batches(
        joined.select("key.doc_id", "outline", "filling"), fill_placeholders, schema
    )


def decode_token_ids(ids: Column | str, tokenizer_file: str) -> Column:
    """Decode an array of token ``ids`` to text, keeping special tokens.

    Each task looks up its ids in the broadcast vocabulary, so nothing is shuffled. Null and out-of-vocabulary ids
    are skipped. A null or empty array decodes to an empty string.
    """
    spark = SparkSession.active()
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    decoder = tokenizer.decoder
    id_to_piece = {id_: piece for piece, id_ in tokenizer.get_vocab().items()}
    broadcast = spark.sparkContext.broadcast(
        pa.record_batch({"id": list(id_to_piece), "piece": list(id_to_piece.values())})
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = broadcast.value
        for documents in batches:
            vocab_indices = pc.index_in(
                documents.values, vocab["id"].cast(documents.type.value_type)
            )
            unmatched = (
                pc.indices_nonzero(vocab_indices.is_null()).to_numpy().astype(np.int64)
            )
            offsets = documents.offsets.to_numpy() - unmatched.searchsorted(
                documents.offsets
            )
            pieces = pa.ListArray.from_arrays(
                offsets, vocab["piece"].take(vocab_indices.drop_null())
            )
            yield (
                pc.binary_join(pieces, " ")
                if decoder is None
                else pa.array(map(decoder.decode, pieces.to_pylist()))
            )

    return map_column(decode_batches, "string", F.coalesce(ids, F.array()))
