"""Distributed suffix sorting with the difference cover {1, 2} modulo 3 (DC3; Kärkkäinen and Sanders, 2003).

1. Sort and rank the symbol triples starting at the sampled positions, those not divisible by 3. Triples no wider than
   a rank are used directly.
2. The results form a text two thirds as long, whose suffixes are ranked recursively.
3. Any two positions both reach the sample within two steps, so a few symbols and one rank are enough to compare any
   two suffixes. Use this to merge the remaining suffixes with the sampled ones.
4. Compare adjacent suffixes, starting a new run wherever their prefixes differ.

Suffixes are ordered by their first ``depth`` symbols, exactly and without hashing, so the recursion has log3(depth)
levels. The text is stored in blocks, one per row. Each sort range-partitions by sampled splitters. Equal prefixes are
further partitioned by ``owner`` to handle skew, so even a prefix shared by a third of all suffixes spans many tasks.

A large merge shuffles half of its ranges at a time to limit disk usage.

Texts are separated by the ``SENTINEL`` byte, which never occurs in valid UTF-8. Suffixes that contain it within their
first ``depth`` symbols are excluded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docketmill.llm.execution import (
    freeze_modules,
    map_batches,
    checkpoint_high_cardinality,
)
from docketmill.llm.packets import (
    group_by_receiver,
    pack_records,
    compute_num_tasks,
    unpack_records,
)
from docketmill.runtime import release_materialized, get_shuffle_partitions

SENTINEL = 0xFF
SUFFIXES_PER_TASK = 750_000

_SAMPLES_PER_TASK = 64
_PACKET_SCHEMA = "block int, size int, packet binary"
_SIGN_BIT = np.uint64(1 << 63)


@dataclass(frozen=True)
class BlockText:
    """A distributed text of about ``length`` symbols, each ``width`` bytes wide.

    ``rows`` holds ``(block, symbols)``, with block ids below ``blocks``. Texts should be assigned to blocks at random,
    because only some blocks are sampled. Rows may include ``owners``, with one integer per text. The logical text is
    the result of applying triple sampling to ``symbols``, ``samplings`` times.
    """

    rows: DataFrame
    blocks: int
    length: float
    width: int = 1
    samplings: int = 0

    @property
    def buckets(self) -> int:
        return compute_num_tasks(self.rows.sparkSession, self.length, SUFFIXES_PER_TASK)

    @property
    def rank_width(self) -> int:
        """Bytes per rank: a bucket id plus a four-byte rank within the bucket. No rank starts with ``SENTINEL``."""
        return self.buckets.bit_length() // 8 + 1 + 4


def _record_dtype(fields: list[tuple]) -> np.dtype:
    """Build a packed structured dtype with an item size of at least eight bytes."""
    names, formats = zip(*fields)
    return np.dtype(
        {
            "names": names,
            "formats": formats,
            "itemsize": max(np.dtype(fields).itemsize, 8),
        }
    )


def _word(records: np.ndarray, start: int, size: int) -> np.ndarray:
    """Read ``size`` bytes (at most eight) at ``start`` in each record into the high-order bytes of an integer."""
    offset = min(start, records.itemsize - 8)
    words = np.ndarray(
        len(records), ">u8", records, offset * bool(len(records)), records.itemsize
    ).astype(np.uint64)
    words <<= np.uint64(8 * (start - offset))
    words &= ~np.uint64((1 << 8 * max(8 - size, 0)) - 1)
    return words


def _approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort by roughly the first ten bytes. Integers packed with their index sort much faster than strings."""
    indices = np.arange(len(keys), dtype=np.uint64)
    size = (63 - len(keys).bit_length()) // 8
    order = indices.view(np.int64)
    for start in (size, 0):
        digits = _word(keys, start, size).take(order) | indices
        digits.sort()
        order = order.take(digits.view(np.int64) & (1 << 64 - 8 * size) - 1)
    return order


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


@dataclass(frozen=True)
class _SuffixLayout:
    """Record layout of the suffixes in one sort.

    If ``rank_width`` is zero, ``head`` is the full prefix. Otherwise ``one`` and ``two`` are the ranks of the next
    positions with remainders 1 and 2, and ``head`` and ``tail`` are the symbols before and after the ranked ranges.
    """

    width: int
    depth: int
    rank_width: int = 0
    has_owners: bool = False

    @property
    def sample_depth(self) -> int:
        return (self.depth - 2) // 3

    @property
    def spans(self) -> dict[str, range]:
        if self.rank_width:
            return {"head": range(2), "tail": range(3 * self.sample_depth, self.depth)}
        return {"head": range(self.depth)}

    @property
    def kind(self) -> np.dtype:
        symbol_fields = [
            (name, f"V{self.width * len(span)}") for name, span in self.spans.items()
        ]
        rank_fields = [
            (name, f"V{self.rank_width}") for name in ("one", "two") if self.rank_width
        ]
        return _record_dtype(
            [
                *symbol_fields,
                *rank_fields,
                *[("owner", "<i8")] * self.has_owners,
                ("position", "<u4"),
            ]
        )

    def positions(self, block: dict) -> np.ndarray:
        """Return a mask of the block positions that start a full-length prefix with no sentinel."""
        is_valid = np.frombuffer(block["symbols"], np.uint8)[:: self.width] != SENTINEL
        covered = 1
        while step := min(covered, self.depth - covered):
            is_valid = is_valid[:-step] & is_valid[step:]
            covered = covered + step
        return is_valid

    def at(self, block: dict, positions: np.ndarray) -> np.ndarray:
        """Build suffix records for the block's ``positions``, which must be in ascending order."""
        dtype, symbols = self.kind, block["symbols"]
        suffixes = np.zeros(len(positions), dtype)
        suffixes["position"] = positions
        for name, span in self.spans.items():
            count = max(len(symbols) // self.width - len(span) + 1, 0)
            suffixes[name] = np.ndarray(
                count, dtype[name], symbols, strides=self.width
            )[positions + span.start]
        if self.rank_width:
            mod1_ranks, mod2_ranks = np.frombuffer(
                block["ranks"], dtype["one"]
            ).reshape(2, -1)
            suffixes["one"], suffixes["two"] = mod1_ranks.take(
                (positions + 1) // 3
            ), mod2_ranks.take(positions // 3)
        if self.has_owners:
            ends = positions.searchsorted(
                np.flatnonzero(
                    np.frombuffer(symbols, np.uint8)[:: self.width] == SENTINEL
                )
            )
            suffixes["owner"] = np.repeat(
                block["owners"], np.diff(ends, prepend=0, append=len(positions))
            )
        return suffixes

    def owners(self, block: dict, suffixes: np.ndarray) -> np.ndarray:
        """Return each suffix's owner, falling back to the block id if the texts have no owners."""
        return (
            suffixes["owner"].copy()
            if self.has_owners
            else np.full(len(suffixes), block["block"], np.int64)
        )

    def by_remainder(self, positions: np.ndarray) -> list[np.ndarray]:
        """Group indices by position modulo 3. Full prefixes are directly comparable, so all count as remainder 1."""
        remainders = (
            positions - positions // 3 * 3
            if self.rank_width
            else np.ones(len(positions), np.int8)
        )
        return [np.flatnonzero(remainders == remainder) for remainder in range(3)]

    def keys(
        self, suffixes: np.ndarray, rank_field: str, owners: np.ndarray | None = None
    ) -> np.ndarray:
        """Build byte-string sort keys for the prefixes. ``one`` keys compare with the next remainder's ``two`` keys."""
        parts = {
            name: suffixes[name]
            for name in ("head", rank_field, "tail")
            if name in self.kind.names
        }
        if owners is not None:
            parts["owner"] = (owners.view(np.uint64) ^ _SIGN_BIT).astype(">u8")
        keys = np.zeros(
            len(suffixes),
            _record_dtype([(name, part.dtype) for name, part in parts.items()]),
        )
        for name, part in parts.items():
            keys[name] = part
        return keys.view(f"S{keys.itemsize}")

    def leads(self, suffixes: np.ndarray, rank_field: str) -> np.ndarray:
        """Return the leading bytes of ``keys`` as integers, which are enough for most comparisons."""
        size = self.kind["head"].itemsize
        key_prefixes = _word(suffixes, 0, size)
        if self.rank_width:
            key_prefixes |= _word(
                suffixes, self.kind.fields[rank_field][1], self.rank_width
            ) >> np.uint64(8 * size)
        return key_prefixes

    def _merge(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix sort order and a mask of where each prefix differs from the next."""
        groups, keys = [], []
        for group in self.by_remainder(suffixes["position"].copy()):
            group_keys = self.keys(suffixes.take(group), "one")
            order = _approximate_argsort(group_keys)
            groups.append(group.take(order))
            keys.append(group_keys.take(order))
        keys += [self.keys(suffixes.take(group), "two") for group in groups]

        # A suffix's rank is its index when merged with the next group, plus the third group's suffixes that precede it.
        ranks = [np.zeros(len(group), np.int64) for group in groups]
        for current, following in enumerate([1, 2, 0]):
            sides = sorted(
                [(current, keys[current]), (following, keys[3 + following])],
                key=itemgetter(0),
            )
            order = np.concatenate([side for _, side in sides]).argsort(kind="stable")
            is_second = order >= len(sides[0][1])
            order -= is_second * len(sides[0][1])
            for (remainder, _), indices in zip(
                sides, map(np.flatnonzero, (~is_second, is_second))
            ):
                ranks[remainder][order[indices]] += (
                    indices
                    if remainder == current
                    else indices - np.arange(len(indices))
                )
        order = _invert_permutation(np.concatenate(ranks))
        keys = np.concatenate(keys)

        step = np.diff(np.repeat(np.int8([0, 1, 2]), list(map(len, groups)))[order])
        forward = (step == 1) | (step == -2)
        backward = (step == -1) | (step == 2)
        differs = keys.take(order[:-1] + backward * len(order)) != keys.take(
            order[1:] + forward * len(order)
        )
        return np.concatenate(groups)[order], differs

    def _sort(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self.keys(suffixes, "one")
        order = _approximate_argsort(keys)
        order = order[keys.take(order).argsort(kind="stable")]
        keys = keys.take(order)
        return order, keys[:-1] != keys[1:]

    def runs(self, suffixes: np.ndarray) -> np.ndarray:
        """Return each suffix's run id, which is the zero-based dense rank of its prefix."""
        order, differs = (
            self._merge(suffixes) if self.rank_width else self._sort(suffixes)
        )
        run_ids = np.zeros(len(order), np.int64)
        run_ids[order[1:]] = np.cumsum(differs)
        return run_ids


class _Bucket(NamedTuple):
    """One range partition of the suffix array, with run ids for its suffixes and its boundary splitters."""

    number: int
    suffixes: np.ndarray
    runs: np.ndarray
    border_runs: np.ndarray
    border_owners: np.ndarray
    border_buckets: np.ndarray


def _encode_triples(symbols: bytes, width: int) -> bytes:
    """Encode the triples at positions 1, 4, 7, ... followed by those at 2, 5, 8, ... as one symbol each."""
    count = len(symbols) // width // 3 + 1
    padded = np.frombuffer(
        symbols.ljust((3 * count + 2) * width, bytes([SENTINEL])), np.uint8
    )
    triples = np.concatenate([padded[width:-width], padded[2 * width :]]).reshape(
        -1, 3 * width
    )
    triples[
        (triples[:, width] == SENTINEL) | (triples[:, 2 * width] == SENTINEL), 0
    ] = SENTINEL
    return triples.tobytes()


def _map_blocks(
    text: BlockText, func: Callable[[dict], dict], schema: str
) -> DataFrame:
    widths = [text.width // 3**level for level in range(text.samplings, 0, -1)]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_modules()
        for batch in batches:
            for block in batch.to_pylist():
                yield pa.record_batch(
                    func(
                        block
                        | {"symbols": reduce(_encode_triples, widths, block["symbols"])}
                    )
                )

    return map_batches(text.rows, process_batches, schema)


def _sample_splitters(
    text: BlockText, form: _SuffixLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return evenly spaced splitters from a sample, their owners, and the first bucket containing each one's prefix."""
    num_buckets = text.buckets
    num_blocks = ceil(text.blocks / 4)
    fraction = (
        _SAMPLES_PER_TASK
        * num_buckets
        * (3 if form.rank_width else 1)
        / max(text.length * num_blocks / text.blocks, 1)
    )

    def sample_block(block: dict) -> dict:
        rng = np.random.default_rng(block["block"])
        positions = np.flatnonzero(form.positions(block))
        positions = np.unique(
            rng.choice(positions, rng.binomial(len(positions), min(fraction, 1)))
        )
        suffixes = form.at(block, positions[form.by_remainder(positions)[1]])
        return {
            "suffixes": [suffixes.tobytes()],
            "owners": [form.owners(block, suffixes).tobytes()],
        }

    subset = replace(text, rows=text.rows.filter(f"block < {num_blocks}"))
    sampled = _map_blocks(
        subset, sample_block, "suffixes binary, owners binary"
    ).toArrow()
    suffixes = unpack_records(sampled["suffixes"], form.kind)[0]
    owners = unpack_records(sampled["owners"], np.int64)[0]
    order = form.keys(suffixes, "one", owners).argsort()
    splitter_indices = (
        order[np.arange(1, num_buckets) * len(order) // num_buckets]
        if len(order)
        else order
    )
    prefixes = form.keys(suffixes[splitter_indices], "one")
    return (
        suffixes[splitter_indices],
        owners[splitter_indices],
        prefixes.searchsorted(prefixes),
    )


def _buckets(
    form: _SuffixLayout,
    block: dict,
    suffixes: np.ndarray,
    splitters: np.ndarray,
    owners: np.ndarray,
) -> np.ndarray:
    """Return each suffix's bucket id, the number of splitters that precede it. All splitters have remainder 1."""
    bucket_ids = np.empty(len(suffixes), np.int32)
    rank_fields = [("one", "two"), ("one", "one"), ("two", "one")]
    for indices, (suffix_field, splitter_field) in zip(
        form.by_remainder(suffixes["position"].copy()), rank_fields
    ):
        key_prefixes = form.leads(suffixes.take(indices), suffix_field)
        bounds = form.leads(splitters, splitter_field)
        bucket_ids[indices] = insertion_points = bounds.searchsorted(key_prefixes)
        tied = suffixes.take(
            indices := indices[
                np.append(bounds, np.uint64(0))[insertion_points] == key_prefixes
            ]
        )
        bucket_ids[indices] = form.keys(splitters, splitter_field, owners).searchsorted(
            form.keys(tied, suffix_field, form.owners(block, tied))
        )
    return bucket_ids


def _sort(
    text: BlockText,
    form: _SuffixLayout,
    process_bucket: Callable[[_Bucket], tuple[np.ndarray, np.ndarray]],
    gather_block: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Sort the suffixes into buckets, process each bucket, and regroup the results by source block.

    ``process_bucket`` returns the indices of selected suffixes and a record for each. ``gather_block`` receives the
    packed records for one block.
    """
    spark = text.rows.sparkSession
    num_buckets = text.buckets
    broadcast_splitters = spark.sparkContext.broadcast(_sample_splitters(text, form))

    def partition_block(start: int, end: int, block: dict) -> dict:
        """Build the block's packets for the buckets in ``[start, end)``."""
        splitters, splitter_owners, _ = broadcast_splitters.value
        first_bytes = np.frombuffer(block["symbols"], np.uint8)[:: form.width]
        bounds = np.concatenate(
            [[0], splitters.view(np.uint8)[:: form.kind.itemsize], [SENTINEL]]
        )
        min_byte, max_byte = bounds.take([start, end], mode="clip").tolist()
        is_valid = form.positions(block)
        in_range = (
            first_bytes[: len(is_valid)] - np.uint8(min_byte)
        ) <= max_byte - min_byte
        suffixes = form.at(block, np.flatnonzero(is_valid & in_range))
        bucket_ids, packets = pack_records(
            suffixes, _buckets(form, block, suffixes, splitters, splitter_owners)
        )
        selected = slice(*bucket_ids.searchsorted([start, end]).tolist())
        source = {"block": block["block"], "size": len(first_bytes)}
        packet_columns = {"packet": packets[selected], "bucket": bucket_ids[selected]}
        return {
            name: np.full_like(bucket_ids[selected], source[name]) for name in source
        } | packet_columns

    def merge_bucket(packets: pa.Table) -> pa.Table:
        bucket_id, (suffixes, sources) = packets["bucket"][0].as_py(), unpack_records(
            packets["packet"], form.kind
        )
        boundaries, *metadata = (
            part[max(bucket_id - 1, 0) : bucket_id + 1]
            for part in broadcast_splitters.value
        )
        run_ids = form.runs(np.frombuffer(b"".join([suffixes, boundaries]), form.kind))
        selected, records = process_bucket(
            _Bucket(
                bucket_id,
                suffixes,
                run_ids[: len(suffixes)],
                run_ids[len(suffixes) :],
                *metadata,
            )
        )
        source_rows, result_packets = pack_records(records, sources[selected])
        return (
            packets.select(["block", "size"])
            .take(source_rows)
            .append_column("packet", result_packets)
        )

    def sort_buckets(start: int, end: int) -> DataFrame:
        partitioned = _map_blocks(
            text, partial(partition_block, start, end), f"{_PACKET_SCHEMA}, bucket int"
        )
        return group_by_receiver(partitioned, "bucket", end - start).applyInArrow(
            merge_bucket, _PACKET_SCHEMA
        )

    is_large = form.rank_width and num_buckets > get_shuffle_partitions(spark)
    halves = (
        [
            checkpoint_high_cardinality(sort_buckets(*half))
            for half in pairwise([0, num_buckets // 2, num_buckets])
        ]
        if is_large
        else []
    )
    bucket_results = (
        DataFrame.union(*halves) if halves else sort_buckets(0, num_buckets)
    )
    result = checkpoint_high_cardinality(
        group_by_receiver(bucket_results, "block", text.blocks).applyInArrow(
            gather_block, schema
        )
    )
    for half in halves:
        release_materialized(half)
    return result


def _compute_ranks(text: BlockText, form: _SuffixLayout) -> DataFrame:
    """Return ``(block, ranks)``. Ranks compare like their prefixes, and excluded positions hold sentinel bytes."""
    width = text.rank_width
    dtype = np.dtype([("position", "<u4"), ("rank", f"V{width}")])

    def rank_bucket(bucket: _Bucket) -> tuple[np.ndarray, np.ndarray]:
        run_ranks = (bucket.number << 32) + np.arange(
            len(bucket.runs) + len(bucket.border_runs)
        )
        # A run containing a splitter may span buckets, so they all assign it the last rank of the first such bucket.
        run_ranks[bucket.border_runs] = (bucket.border_buckets + 1 << 32) - 1
        records = np.empty(len(bucket.runs), dtype)
        records["position"] = bucket.suffixes["position"]
        records["rank"] = np.ndarray(
            len(run_ranks), dtype["rank"], run_ranks.astype(">u8"), 8 - width, 8
        )[bucket.runs]
        return np.arange(len(records)), records

    def gather_ranks(packets: pa.Table) -> pa.Table:
        records, _ = unpack_records(packets["packet"], dtype)
        ranks = np.full(packets["size"][0].as_py() * width, SENTINEL, np.uint8)
        ranks.view(dtype["rank"])[records["position"]] = records["rank"]
        return pa.table({"block": packets["block"][:1], "ranks": [ranks.tobytes()]})

    return _sort(text, form, rank_bucket, gather_ranks, "block int, ranks binary")


def _sampled_triples(text: BlockText) -> BlockText:
    """Return the next level's text. Triples are encoded on read, since a separate step would need another worker."""
    rows = text.rows.select("block", "symbols")
    return replace(
        text,
        rows=rows,
        length=text.length * 2 / 3,
        width=3 * text.width,
        samplings=text.samplings + 1,
    )


def _with_sample_ranks(text: BlockText, depth: int) -> tuple[BlockText, _SuffixLayout]:
    """Return a temporary copy of ``text`` with the ranks of its sampled positions, and the matching layout.

    If ``depth`` is too small to need ranks, ``text`` itself is returned in place of a copy.
    """
    form = _SuffixLayout(text.width, depth, has_owners="owners" in text.rows.columns)
    sample = _sampled_triples(text)
    if form.sample_depth < 1:
        return text, form
    intermediates = []
    if sample.width > sample.rank_width:
        intermediates.append(rank_suffixes(sample, 1))
        triple_ranks = intermediates[0].withColumnRenamed("ranks", "symbols")
        sample = BlockText(
            triple_ranks, sample.blocks, sample.length, sample.rank_width
        )
    intermediates.append(rank_suffixes(sample, form.sample_depth))
    rows = checkpoint_high_cardinality(
        text.rows.join(intermediates[-1].hint("merge"), "block")
    )
    for df in intermediates:
        release_materialized(df)
    return replace(text, rows=rows), replace(form, rank_width=sample.rank_width)


def _settled(
    text: BlockText, depth: int, func: Callable[[BlockText, _SuffixLayout], DataFrame]
) -> DataFrame:
    ranked, form = _with_sample_ranks(text, depth)
    result = func(ranked, form)
    if ranked is not text:
        release_materialized(ranked.rows)
    return result


def rank_suffixes(text: BlockText, depth: int) -> DataFrame:
    """Return the inverse suffix array as ``(block, ranks)``, with ``text.rank_width`` bytes per position.

    Ranks are ordered by the first ``depth`` symbols and are equal if and only if those symbols are. Shorter suffixes
    get sentinel ranks, and blocks containing only such suffixes are omitted.
    """
    return _settled(text, depth, _compute_ranks)


def _find_duplicate_ranges(text: BlockText, form: _SuffixLayout) -> DataFrame:
    def select_duplicates(bucket: _Bucket) -> tuple[np.ndarray, np.ndarray]:
        # Owners ascend within a run, so if it began in an earlier bucket, the splitter alone reveals a smaller owner.
        min_owners = np.full(
            len(bucket.runs) + len(bucket.border_runs), np.iinfo(np.int64).max
        )
        np.minimum.at(min_owners, bucket.border_runs, bucket.border_owners)
        np.minimum.at(
            min_owners, bucket.runs, owners := bucket.suffixes["owner"].copy()
        )
        duplicate_indices = np.flatnonzero(owners > min_owners[bucket.runs])
        return duplicate_indices, bucket.suffixes["position"][duplicate_indices]

    def gather_ranges(packets: pa.Table) -> pa.Table:
        is_duplicate = np.zeros(packets["size"][0].as_py() + 2, bool)
        is_duplicate[1:][unpack_records(packets["packet"], np.uint32)[0]] = True
        boundaries = np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1])
        block = np.full(len(boundaries) // 2, packets["block"][0].as_py(), np.int32)
        return pa.table(
            {
                "block": block,
                "start": boundaries[::2],
                "end": boundaries[1::2] + form.depth - 1,
            }
        )

    return _sort(
        text, form, select_duplicates, gather_ranges, "block int, start long, end long"
    )


def find_repeated_ranges(text: BlockText, depth: int) -> DataFrame:
    """Return ``(block, start, end)`` ranges in which every ``depth``-symbol substring also has a smaller owner id."""
    return _settled(text, depth, _find_duplicate_ranges)
