"""Tokenize text as a column expression, for jobs where shuffling a corpus-wide word table is too expensive."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from docketmill.llm.corpus import or_empty
from docketmill.llm.execution import map_column
from docketmill.llm.vocabularies import broadcast_tokenizer, create_task_tokenizer

_MAX_CACHE_BYTES = 24 * 1024**2
_WORDS_PER_TEXT = 128


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array(
        [re.match(pattern, bytes([value])) is not None for value in range(256)]
    )


_ALPHANUMERIC = _build_byte_mask(rb"[0-9A-Za-z]")
# In UTF-8, all non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
_NON_SPACE_LEAD_BYTES = _build_byte_mask(rb"[!-~\xc3-\xe0\xe4-\xf4]")


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer splits text using only the standard byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", 1, 0)
        and not any(
            config["model"].get(option)
            for option in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            re.search(r"[^!-~]|[.,]", token["content"])
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _split_words(texts: pa.Array) -> pa.LargeListArray:
    """Split texts at safe token boundaries: before a word's leading space or its trailing period, comma or newline."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _NON_SPACE_LEAD_BYTES[data[spaces + 1]]
    is_boundary[offsets - 1] = False
    delimiters = np.flatnonzero(
        (data[1:] == ord(".")) | (data[1:] == ord(",")) | (data[1:] == ord("\n"))
    )
    is_boundary[delimiters + 1] = _ALPHANUMERIC[data[delimiters]]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(word_offsets, offsets), words)


class BatchEncoder:
    """Encodes batches of text as packed token IDs, using a per-task word cache for plain byte-level tokenizers."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = create_task_tokenizer(tokenizer_json)
        self._by_words = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes_of[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self._words, self._packed = pa.array([], pa.large_string()), pa.array(
            [], pa.binary()
        )

    def _encode_each(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, "<u4").tobytes() for (encoding,) in encodings]

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated groups, then split the IDs back into words using each token's byte length."""
        groups = pa.LargeListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_TEXT), len(words)], words
        )
        packed = b"".join(
            self._encode_each(pc.binary_join(groups, pa.scalar("", words.type)))
        )
        token_ends = np.cumsum(self._bytes_of[np.frombuffer(packed, "<u4")])
        offsets = 4 * np.append(
            0, token_ends.searchsorted(np.cumsum(pc.binary_length(words)), "right")
        )
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(packed)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in bulk to reduce call overhead, except for those that could merge with an adjacent word."""
        can_concat = pc.match_substring_regex(words, r"(?s)\A[ \n].*[\pL!-~]\z")
        encoded_separately = pa.array(
            self._encode_each(words.filter(pc.invert(can_concat))), pa.binary()
        )
        encoded = pa.concat_arrays(
            [encoded_separately, self._encode_together(words.filter(can_concat))]
        )
        return encoded.take(pc.sort_indices(pc.sort_indices(can_concat)))

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_words:
            return pa.array(self._encode_each(texts), pa.binary())
        if self._words.nbytes + self._packed.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        words = _split_words(texts)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words.values]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._packed = pa.concat_arrays(
            [self._packed, self._encode_words(self._words[num_cached:])]
        )
        ids_per_word = self._packed.take(dict_encoded.indices[num_cached:])
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.offsets, ids_per_word), b""
        )


def packed_token_ids(text: Column | str, tokenizer_file: str) -> Column:
    """Return the text's token IDs as little-endian uint32, without adding special tokens. Null is treated as empty."""
    tokenizer_broadcast = broadcast_tokenizer(SparkSession.active(), tokenizer_file)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(BatchEncoder(tokenizer_broadcast.value).encode, batches)

    return map_column(encode, "binary", or_empty(text))
