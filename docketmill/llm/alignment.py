"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Both encode the full text with a leading space and treat special token strings as plain text. Tokens are split into
groups at the byte offsets where an A token and a B token both end, and the two tokens ending there form a link.

A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenizer's tokens do not round-trip to its
bytes. Every row gets a result, including duplicates and rows with a null id. Other columns are ignored, and empty
input gives empty output. Each task holds at least one full text in memory, at about 100 bytes per input byte.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from docketmill.llm.byte_level import BatchEncoder
from docketmill.llm.corpus import or_empty
from docketmill.llm.execution import map_batches
from docketmill.llm.packets import find_run_starts
from docketmill.llm.pair_index import PairIndex
from docketmill.llm.vocabularies import read_model_file, read_tokenizer
from docketmill.runtime import spread

_BYTES_PER_CHUNK = 1 << 20

# Byte-level vocabularies map these bytes to the same code point, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
)

_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Separator after an id in the serialized groups: within a side, after A, after B, and at the end of the document.
_SEPARATORS = (",", "|", ";", "")


def _to_list_array(ids: np.ndarray, sizes: Sequence[int]) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), ids)


def _concat_string_ranges(strings: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate an unsliced large string array between consecutive bounds. Zero-copy, as the data is contiguous."""
    _, offsets, data = strings.buffers()
    range_offsets = pa.py_buffer(np.frombuffer(offsets, np.int64)[bounds])
    return pa.Array.from_buffers(
        strings.type, len(bounds) - 1, [None, range_offsets, data]
    )


def _is_shared_boundary(
    end_offsets: np.ndarray, other_end_offsets: np.ndarray
) -> np.ndarray:
    is_boundary = np.zeros(other_end_offsets.max(initial=0) + 1, bool)
    is_boundary[other_end_offsets] = True
    return is_boundary[end_offsets]


class TokenAligner:
    """Aligns the output of both tokenizers using a token id to bytes lookup for each."""

    def __init__(self, tokenizer_json: str, model: bytes) -> None:
        config = json.loads(tokenizer_json)
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        id_to_token = {
            token_id: token.translate(_CODE_POINT_TO_BYTE)
            for token, token_id in config["model"]["vocab"].items()
        }
        a_bytes = {
            token_id: token.encode("latin-1", "replace")
            for token_id, token in id_to_token.items()
        }
        a_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._a = BatchEncoder(json.dumps(config))
        self._b = SentencePieceProcessor(model_proto=model)
        self._a_bytes = pa.array(
            [a_bytes.get(token_id, b"") for token_id in range(max(a_bytes) + 1)],
            pa.large_binary(),
        )
        self._b_bytes = pa.array(
            map(self._piece_bytes, range(self._b.vocab_size())), pa.large_binary()
        )
        ids = range(max(len(self._a_bytes), len(self._b_bytes)))
        self._labels = pa.array(
            [f"{token_id}{sep}" for token_id in ids for sep in _SEPARATORS],
            pa.large_string(),
        )

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._b.is_byte(token_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )

    def _encode(self, texts: pa.Array) -> tuple[pa.LargeListArray, pa.LargeListArray]:
        raw_texts = texts.to_pylist()
        prefixed_texts = pa.array(
            [text and f" {text}" for text in raw_texts], pa.large_string()
        )
        a_packed = self._a.encode(prefixed_texts).to_pylist()
        b_encoded = [np.array(self._b.encode(text), np.uint32) for text in raw_texts]
        a = _to_list_array(
            np.frombuffer(b"".join(a_packed), "<u4"),
            [len(ids) // 4 for ids in a_packed],
        )
        b = _to_list_array(np.concatenate(b_encoded), list(map(len, b_encoded)))
        is_lossless = pc.and_(
            *(
                pc.equal(
                    _concat_string_ranges(
                        token_bytes.take(ids.values), ids.offsets.to_numpy()
                    ),
                    prefixed_texts.cast(pa.large_binary()),
                )
                for ids, token_bytes in ((a, self._a_bytes), (b, self._b_bytes))
            )
        )
        return tuple(
            _to_list_array(
                ids.filter(is_lossless).flatten(),
                pc.if_else(is_lossless, ids.value_lengths(), 0).to_numpy(),
            )
            for ids in (a, b)
        )

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        a, b = self._encode(texts)
        (a_ids, a_bounds), (b_ids, b_bounds) = (
            (ids.values.to_numpy(), ids.offsets.to_numpy()) for ids in (a, b)
        )
        a_ends = np.cumsum(pc.binary_length(self._a_bytes).to_numpy()[a_ids])
        b_ends = np.cumsum(pc.binary_length(self._b_bytes).to_numpy()[b_ids])
        a_is_group_end = _is_shared_boundary(a_ends, b_ends)
        b_is_group_end = _is_shared_boundary(b_ends, a_ends)
        a_link_indices = np.flatnonzero(a_is_group_end)
        b_link_indices = np.flatnonzero(b_is_group_end)

        side_sizes = np.column_stack(
            [np.diff(a_link_indices, prepend=-1), np.diff(b_link_indices, prepend=-1)]
        ).ravel()
        is_a = np.tile([True, False], len(a_link_indices)).repeat(side_sizes)
        label_indices = np.empty(len(is_a), np.uint32)
        bounds = a_bounds + b_bounds
        label_indices[np.flatnonzero(is_a)], label_indices[np.flatnonzero(~is_a)] = (
            4 * a_ids + a_is_group_end,
            4 * b_ids + 2 * b_is_group_end,
        )
        label_indices[bounds[bounds > 0] - 1] |= 3

        link_bounds = a_link_indices.searchsorted(a_bounds)
        links = np.column_stack([a_ids[a_link_indices], b_ids[b_link_indices]])
        buffers = [
            None,
            pa.py_buffer(8 * link_bounds),
            pa.py_buffer(links.astype("<u4").tobytes()),
        ]
        return {
            "n_a": np.diff(a_bounds),
            "n_b": np.diff(b_bounds),
            "n_groups": np.diff(link_bounds),
            "groups": _concat_string_ranges(
                self._labels.take(label_indices), bounds
            ).cast(pa.string()),
            "links": pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
                pa.binary()
            ),
        }


def align_tokens(
    docs: DataFrame, tokenizer_file: str, piece_model_file: str
) -> DataFrame:
    """Return ``(doc_id, n_a, n_b, n_groups, groups, links)`` for each row, without a shuffle.

    ``groups`` is formatted as ``a1,a2|b1;a3|b2,b3``. ``links`` holds each link's ids as little-endian 32-bit integers.
    """
    models = read_tokenizer(tokenizer_file), read_model_file(piece_model_file)
    models_broadcast = docs.sparkSession.sparkContext.broadcast(models)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in filter(len, batches):
            aligner = aligner or TokenAligner(*models_broadcast.value)
            starts = find_run_starts(
                np.cumsum(pc.binary_length(batch["text"])) // _BYTES_PER_CHUNK
            )
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end]}
                    | aligner.align(batch["text"][start:end])
                )

    texts = spread(docs.select("doc_id", "text")).withColumn(
        "text", or_empty(F.try_validate_utf8("text"))
    )
    alignment_schema = "n_a long, n_b long, n_groups long, groups string, links binary"
    return map_batches(
        texts,
        align_batches,
        f"doc_id {dict(texts.dtypes)['doc_id']}, {alignment_schema}",
    )


def parse_alignment_groups(groups: Column | str) -> Column:
    """Parse the serialized ``groups`` into an array of structs with ``a_ids`` and ``b_ids`` arrays."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return F.struct(a_ids.alias("a_ids"), b_ids.alias("b_ids"))

    return F.transform(F.regexp_extract_all(groups, F.lit("[^;]+"), 0), parse_group)


def build_token_map(index: PairIndex) -> DataFrame:
    """Return ``PairIndex.pair_counts`` with ``is_best`` flagging each B id's most frequent A id, including ties.

    In a link, one token is a suffix of the other, so this table's size is bounded by the vocabularies, not the corpus.
    """
    return index.pair_counts().withColumn(
        "is_best", F.col("links") == F.max("links").over(Window.partitionBy("b_id"))
    )


def score_alignments(index: PairIndex) -> DataFrame:
    """Score each indexed document by how frequent its links are across the corpus.

    ``count_sum`` sums the corpus-wide counts of its links, ``n_best`` counts the links that ``build_token_map`` flags
    as best, and ``n_private`` counts those whose id pair appears in no other document.
    """
    weights = {
        "n_best": F.col("is_best"),
        "count_sum": F.col("links"),
        "n_private": F.col("documents") == 1,
    }
    return index.scores(
        build_token_map(index).withColumns(weights).select("a_id", "b_id", *weights)
    )
