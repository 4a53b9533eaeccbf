"""Prefilter a corpus to the spans that may share a fixed-length substring across documents, with no false negatives.

Each window of that length has an anchor: a shorter substring selected solely by the window's content (winnowing:
Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window cannot be shared if its anchor
occurs in no other document. Adjacent windows usually share an anchor, so far fewer hashes than windows are shuffled.

The upper 32 bits of a hash select the task that compares it, and only the lower 32 bits are shuffled. The task count
scales with the corpus, which keeps the collision rate constant, and collisions can only cause false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.llm.execution import freeze_modules
from docketmill.llm.packets import (
    group_by_receiver,
    pack_records,
    find_run_starts,
    compute_num_tasks,
    unpack_records,
)
from docketmill.llm.suffix_array import SENTINEL

BYTES_PER_BLOCK = 8 * 1024**2

_CHUNK_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 22


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a mask of the 32-bit ``values`` that are in ``value_set``.

    A prefilter on the leading bits rejects most values much faster than a hash table lookup.
    """
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[value_set >> 32 - _PREFILTER_BITS] = True
    candidates = np.flatnonzero(mask := prefilter.take(values >> 32 - _PREFILTER_BITS))
    mask[candidates] = pc.is_in(values.take(candidates), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
    return mask


class _Anchors:
    """The winnowing anchors of a block's concatenated texts.

    For each run of windows that share an anchor, ``hashes`` holds the anchor's hash, ``places`` its offset, and
    ``firsts`` the offset of the run's first window.
    """

    def __init__(self, texts: pa.ChunkedArray, length: int, size: int) -> None:
        self.data = bytes([SENTINEL]).join(
            [*texts.to_pylist(), bytes([SENTINEL] * (length + 8))]
        )
        self.starts = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy() + 1))
        self._length = length
        self._size = size
        self._choices = length - size + 1
        self._words = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        chunks = [
            self._in_slab(i, min(i + _CHUNK_SIZE, self.starts[-1]))
            for i in range(0, self.starts[-1], _CHUNK_SIZE)
        ]
        run_starts, positions, hashes = map(np.concatenate, zip(*chunks))
        distinct = find_run_starts(positions)
        self.firsts = run_starts[distinct]
        self.hashes = hashes[distinct]
        self.places = positions[distinct]

    def _word(self, positions: np.ndarray | slice, offset: int) -> np.ndarray:
        """Read up to eight bytes of each anchor at ``positions``, starting ``offset`` bytes into the anchor."""
        words = self._words[offset:][positions]
        excess_bytes = offset + 8 - self._size
        return words << np.uint64(8 * excess_bytes) if excess_bytes > 0 else words

    def _in_slab(
        self, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Pack each position into the low bits of its hash, so the sliding minimum tracks it and uses it to break ties.
        pos_mask = np.uint32((1 << (_CHUNK_SIZE + self._choices).bit_length()) - 1)
        minima = (
            self._word(slice(start, end + self._choices - 1), 0) * _HASH_MULTIPLIER
        ).view("<u4")[1::2] & ~pos_mask
        minima |= np.arange(len(minima), dtype=np.uint32)
        width = 1
        while step := min(width, self._choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = find_run_starts(minima)
        positions = start + (minima.take(run_starts) & pos_mask).astype(np.int64)
        hashes = np.zeros(len(run_starts), np.uint64)
        for offset in range(0, self._size, 8):
            hashes = (hashes ^ self._word(positions, offset)) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        return start + run_starts, positions, hashes

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return self.starts.searchsorted(positions, "right") - 1

    def sightings(self) -> np.ndarray:
        """Return deduplicated hashes sorted by their leading bits, keeping two copies of any found in several texts."""
        # Sorting with the index packed into the low bits is much faster than ``argsort`` and keeps runs in text order.
        index_mask = np.uint64((1 << len(self.hashes).bit_length()) - 1)
        sort_keys = self.hashes & ~index_mask | np.arange(
            len(self.hashes), dtype=np.uint64
        )
        sort_keys.sort()
        hashes = self.hashes.take(order := (sort_keys & index_mask).view(np.int64))
        should_emit = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
        run_starts, run_ends = (
            np.flatnonzero(should_emit[1:] != should_emit[:-1]).reshape(-1, 2).T
        )
        anchor_counts = np.diff(
            self.places.searchsorted(self.starts), append=len(self.places)
        )
        text_idx = np.arange(len(anchor_counts), dtype=np.int32).repeat(anchor_counts)
        should_emit[run_ends] = text_idx.take(order.take(run_starts)) != text_idx.take(
            order.take(run_ends)
        )
        return hashes[should_emit[:-1]]

    def pieces(
        self, shared_hashes: np.ndarray, anchors_per_piece: int
    ) -> tuple[np.ndarray, list[bytes]]:
        """Return the offsets and bytes of the runs of windows whose anchors are in ``shared_hashes``.

        Uses content-defined chunking so that duplicate passages are split at the same boundaries.
        """
        hashes32 = self.hashes.astype(np.uint32)
        length = self._length
        is_shared = _is_in(hashes32, shared_hashes)
        splits = np.flatnonzero(hashes32 <= (2**32 - 1) // anchors_per_piece)
        is_boundary = np.append(True, is_shared[1:] != is_shared[:-1])
        is_boundary[splits[np.diff(self.firsts[splits], prepend=-length) >= length]] = (
            True
        )
        cuts = np.flatnonzero(is_boundary)
        bounds = np.append(self.firsts[cuts], self.starts[-1])
        keep_mask = is_shared[cuts]
        positions = []
        pieces = []
        for start, end in zip(
            bounds[:-1][keep_mask].tolist(), bounds[1:][keep_mask].tolist()
        ):
            for piece in self.data[start : end + length - 1].split(bytes([SENTINEL])):
                if len(piece) >= length:
                    positions.append(start)
                    pieces.append(piece)
                start += len(piece) + 1
        return np.array(positions, np.int64), pieces


def find_shared_pieces(
    texts: DataFrame, length: int, anchor_length: int, anchors_per_piece: int = 4096
) -> DataFrame:
    """Replace the binary ``text`` column with one row per potentially shared ``piece`` and its ``start`` offset.

    If two rows share a substring of ``length`` bytes, every occurrence is contained in a piece. Longer anchors
    produce fewer false positives but more hashes to shuffle.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_tasks = compute_num_tasks(texts.sparkSession, total_bytes, BYTES_PER_BLOCK)

    def emit_hashes(block: pa.Table) -> pa.Table:
        freeze_modules()
        hashes = _Anchors(block["text"], length, anchor_length).sightings()
        buckets, packets = pack_records(
            hashes.astype(np.uint32), (hashes >> 32) * np.uint64(num_tasks) >> 32
        )
        return pa.table(
            {
                "block": np.full_like(buckets, block["block"][0].as_py()),
                "packet": packets,
                "to": buckets,
            }
        )

    def find_duplicates(packets: pa.Table) -> pa.Table:
        hashes32, packet_idx = unpack_records(packets["packet"], np.uint32)
        ordered = np.sort(hashes32)
        shared_idx = np.flatnonzero(
            _is_in(hashes32, ordered.take(np.flatnonzero(ordered[1:] == ordered[:-1])))
        )
        matched_idx, shared_packets = pack_records(
            hashes32.take(shared_idx), packet_idx.take(shared_idx)
        )
        return pa.table(
            {"block": packets["block"].take(matched_idx), "packet": shared_packets}
        )

    def extract_pieces(block: pa.Table, shared_packets: pa.Table) -> pa.Table:
        anchors = _Anchors(block["text"], length, anchor_length)
        positions, pieces = anchors.pieces(
            unpack_records(shared_packets["packet"], np.uint32)[0], anchors_per_piece
        )
        rows = anchors.text_at(positions)
        result = (
            block.drop_columns(["text", "block"])
            .take(rows)
            .append_column("start", [positions - anchors.starts[rows]])
        )
        return result.append_column("piece", pa.array(pieces, pa.binary()))

    # Assign blocks by content hash so the assignment is deterministic across both passes and task retries.
    blocks = group_by_receiver(
        texts.withColumn(
            "block", F.pmod(F.xxhash64("*"), F.lit(num_tasks)).cast("int")
        ),
        "block",
        num_tasks,
    )
    hashes_df = blocks.applyInArrow(emit_hashes, "block int, packet binary, to int")
    shared_df = group_by_receiver(hashes_df, "to", num_tasks).applyInArrow(
        find_duplicates, "block int, packet binary"
    )
    schema_df = texts.drop("text").withColumns(
        {"start": F.lit(None).cast("long"), "piece": F.lit(None).cast("binary")}
    )
    return blocks.cogroup(
        group_by_receiver(shared_df, "block", num_tasks)
    ).applyInArrow(extract_pieces, schema_df.schema)
