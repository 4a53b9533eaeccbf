"""Document fingerprints from prefix polynomial hashes (Karp and Rabin, 1987).

A text with code points c hashes to the sum of (c[i] + 1) * base**i, modulo a prime. Prefix sums give the hash of any
span with one subtraction, so two spans can be compared in constant time, and the longest common extension of two
positions is found by binary search. Three primes give a combined 93-bit hash. The bases are fixed so that fingerprints
can be persisted, which means they resist accidental collisions but not adversarial ones.

A fingerprint contains the text's length, its hashes, and a one-permutation MinHash sketch: shingle hashes are split
into bins, and each bin keeps its minimum (Li, Owen and Zhang, 2012). Two fingerprints suffice to estimate similarity.

No operation here shuffles. Positions are zero-based code point offsets. Null text is treated as empty, a null position
or length returns null, and empty input gives empty output. A task needs about 25 bytes per code point in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.llm.corpus import or_empty
from docketmill.llm.execution import map_column

# The three largest primes below 2**31, and an arbitrary base for each.
MODULI = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_181_783_497, 1_664_525_039, 1_566_083_941)

SPAN, BINS = 10, 64

_IDENTITY_DIGITS, _EMPTY_BIN = 32, "ffff"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MODULI_ARRAY = np.array(MODULI, np.uint64)[:, None]
_CHUNK_SIZE = 1 << 15


def _mod_in_place(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute ``values % modulus`` in place. NumPy's division by a constant is several times faster than its modulo."""
    values -= values // np.uint64(modulus) * np.uint64(modulus)
    return values


def _powers(bases: tuple[int, ...], exponents: np.ndarray) -> np.ndarray:
    """Raise each base to all ``exponents`` by modular exponentiation, returning one row per modulus."""
    result = np.ones((len(MODULI), len(exponents)), np.uint64)
    square = np.array(bases, np.uint64)[:, None]
    for bit in range(int(exponents.max(initial=0)).bit_length()):
        result = np.where(exponents >> bit & 1, result * square % _MODULI_ARRAY, result)
        square = square * square % _MODULI_ARRAY
    return result


class PowerTable:
    """Cache of the powers of each base from exponent 0, extended as a task processes longer batches."""

    def __init__(self) -> None:
        self._table = np.ones((len(MODULI), 1), np.uint32)

    def up_to(self, exponent: int) -> np.ndarray:
        while (size := self._table.shape[1]) <= exponent:
            new_powers = (
                self._table[:, : exponent + 1 - size]
                * _powers(BASES, np.array([size]))
                % _MODULI_ARRAY
            )
            self._table = np.hstack([self._table, new_powers.astype(np.uint32)])
        return self._table


class PrefixHashes:
    """Prefix hash arrays for a batch of concatenated texts. Every query takes one position per text."""

    def __init__(self, texts: list[str], powers: PowerTable) -> None:
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        self._powers = powers.up_to(len(code_points))
        self._sums = np.zeros((len(MODULI), len(code_points) + 1), np.uint32)
        for start in range(0, len(code_points), _CHUNK_SIZE):
            coefficients = code_points[start : start + _CHUNK_SIZE] + np.uint64(1)
            end = start + len(coefficients)
            for sums, power, modulus in zip(self._sums, self._powers, MODULI):
                terms = _mod_in_place(coefficients * power[start:end], modulus)
                terms[0] += sums[start]
                sums[start + 1 : end + 1] = _mod_in_place(np.cumsum(terms), modulus)

    def _span(
        self, start: np.ndarray, length: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span's hash scaled by ``base**offset``, along with that scale factor."""
        offset = self._starts + start
        return (
            self._sums[:, offset + length] + _MODULI_ARRAY - self._sums[:, offset]
        ) % _MODULI_ARRAY, self._powers[:, offset]

    def fingerprints(self) -> list[str]:
        inverses = tuple(pow(base, -1, modulus) for base, modulus in zip(BASES, MODULI))
        hashes = (
            self._span(0, self.lengths)[0]
            * _powers(inverses, self._starts)
            % _MODULI_ARRAY
        )
        identities = np.vstack([self.lengths.astype(np.uint64), hashes]).T.astype(">u4")
        return [
            (identity.tobytes() + sketch.tobytes()).hex()
            for identity, sketch in zip(identities, self._sketches())
        ]

    def _sketches(self) -> np.ndarray:
        """Return the low 16 bits of the minimum shingle hash per text and bin. An empty bin has all bits set."""
        sums = self._sums[0]
        modulus = MODULI[0]
        total = int(self.lengths.sum())
        min_hashes = np.full((len(self.lengths) + 1) * BINS, np.iinfo(np.uint64).max)
        ends = self._starts + self.lengths
        inverse = np.uint64(pow(BASES[0], -total, modulus))
        for start in range(0, total - SPAN + 1, _CHUNK_SIZE):
            end = min(start + _CHUNK_SIZE, total - SPAN + 1)
            hashes = (
                sums[start + SPAN : end + SPAN] + np.uint64(modulus) - sums[start:end]
            )
            # Reversed powers scale all shingles to the same exponent, so a single modular inverse cancels it.
            hashes = _mod_in_place(
                hashes * self._powers[0, total - start : total - end : -1], modulus
            )
            hashes = _mod_in_place(hashes * inverse, modulus)
            hashes *= _HASH_MULTIPLIER
            hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
            text_ids = ends.searchsorted(positions := np.arange(start, end), "right")
            text_ids[positions + SPAN > ends[text_ids]] = len(ends)
            np.minimum.at(
                min_hashes,
                text_ids * BINS + (hashes // np.uint64(2**64 // BINS)).view(np.int64),
                hashes,
            )
        return min_hashes.reshape(-1, BINS)[:-1].astype(">u2")

    def equal(
        self,
        start: np.ndarray,
        other: PrefixHashes,
        other_start: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Return whether both spans are in bounds and equal."""
        max_length = np.minimum(self.lengths - start, other.lengths - other_start)
        in_bounds = (
            (start >= 0) & (other_start >= 0) & (length >= 0) & (length <= max_length)
        )
        span_hash, power = self._span(start * in_bounds, length * in_bounds)
        other_hash, other_power = other._span(
            other_start * in_bounds, length * in_bounds
        )
        return in_bounds & (
            span_hash * other_power % _MODULI_ARRAY
            == other_hash * power % _MODULI_ARRAY
        ).all(axis=0)

    def extension(
        self,
        start: np.ndarray,
        other: PrefixHashes,
        other_start: np.ndarray,
        backward: bool,
    ) -> np.ndarray:
        """Find the longest common extension of two positions by binary search, from the highest bit down."""
        length = np.zeros_like(self.lengths)
        for bit in reversed(range(int(self.lengths.max(initial=0)).bit_length())):
            candidate = length + (1 << bit)
            shift = candidate if backward else 0
            length = np.where(
                self.equal(start - shift, other, other_start - shift, candidate),
                candidate,
                length,
            )
        return length


def _map_prefix_hashes(
    func: Callable, result_type: str, texts: list[Column | str], int_cols: list[Column]
) -> Column:
    """Build a column by calling ``func`` on each batch with the prefix hashes of ``texts``, then ``int_cols``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        powers = PowerTable()
        for batch in batches:
            yield func(
                *(
                    (
                        field.to_numpy()
                        if pa.types.is_integer(field.type)
                        else PrefixHashes(field.to_pylist(), powers)
                    )
                    for field in batch.flatten()
                )
            )

    filled_cols = [F.coalesce(int_col.cast("long"), F.lit(0)) for int_col in int_cols]
    result = map_column(
        process_batches, result_type, F.struct(*map(or_empty, texts), *filled_cols)
    )
    for int_col in int_cols:
        result = F.when(int_col.isNotNull(), result)
    return result


def fingerprint(text: Column | str) -> Column:
    """Return the text's length, three hashes and sketch as a hex string. Equal texts have equal fingerprints."""
    return _map_prefix_hashes(
        lambda hashes: pa.array(hashes.fingerprints(), pa.string()),
        "string",
        [text],
        [],
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles from their fingerprints. Equal texts score 1."""

    def parse_bins(hex_col: Column | str) -> Column:
        return F.regexp_extract_all(
            F.substr(hex_col, F.lit(_IDENTITY_DIGITS + 1)), F.lit("...."), 0
        )

    matches = F.zip_with(
        parse_bins(left),
        parse_bins(right),
        lambda a, b: F.when((a != _EMPTY_BIN) | (b != _EMPTY_BIN), a == b),
    )
    initial_counts = F.struct(F.lit(0).alias("same"), F.lit(0).alias("used"))
    similarity = F.aggregate(
        F.array_compact(matches),
        initial_counts,
        lambda acc, match: F.struct(
            (acc["same"] + match.cast("int")).alias("same"),
            (acc["used"] + 1).alias("used"),
        ),
        lambda acc: acc["same"] / F.greatest(acc["used"], F.lit(1)),
    )
    return F.when(F.equal_null(left, right), 1.0).otherwise(similarity)


def spans_equal(
    text: Column | str,
    start: Column,
    other: Column | str,
    other_start: Column,
    length: Column,
) -> Column:
    """Return whether two spans of ``length`` code points are equal. An out-of-bounds span never matches."""

    def compare_spans(
        left: PrefixHashes,
        right: PrefixHashes,
        left_start: np.ndarray,
        right_start: np.ndarray,
        lengths: np.ndarray,
    ):
        return pa.array(left.equal(left_start, right, right_start, lengths))

    return _map_prefix_hashes(
        compare_spans, "boolean", [text, other], [start, other_start, length]
    )


def longest_common_extension(
    text: Column | str,
    start: Column,
    other: Column | str,
    other_start: Column,
    backward: bool = False,
) -> Column:
    """Return the match length in code points from two positions (before them if ``backward``); 0 if out of bounds."""

    def compute_extension(
        left: PrefixHashes,
        right: PrefixHashes,
        left_start: np.ndarray,
        right_start: np.ndarray,
    ):
        return pa.array(left.extension(left_start, right, right_start, backward))

    return _map_prefix_hashes(
        compute_extension, "long", [text, other], [start, other_start]
    )


def _compare_prefix_hashes(left: PrefixHashes, right: PrefixHashes) -> pa.StructArray:
    starts = np.zeros_like(left.lengths)
    min_length = np.minimum(left.lengths, right.lengths)
    max_length = np.maximum(left.lengths, right.lengths)
    prefix = left.extension(starts, right, starts, backward=False)
    suffix = np.minimum(
        left.extension(left.lengths, right, right.lengths, backward=True),
        min_length - prefix,
    )
    coverage = np.where(
        max_length > 0, (prefix + suffix) / np.maximum(max_length, 1), 1.0
    )
    return pa.StructArray.from_arrays(
        [pa.array(right.fingerprints(), pa.string()), prefix, suffix, coverage],
        ["fingerprint", "common_prefix", "common_suffix", "covered"],
    )


def compare_texts(text: Column | str, **others: Column | str) -> Column:
    """Return a struct with the text's ``fingerprint`` and a named comparison for each of ``others``.

    Each comparison has the other text's ``fingerprint``, the non-overlapping ``common_prefix`` and ``common_suffix``
    lengths (all differences lie between them), and the fraction of the longer text ``covered`` by the two.
    """
    names = list(others)

    def compare_batch(
        hashes: PrefixHashes, *other_hashes: PrefixHashes
    ) -> pa.StructArray:
        fields = [
            pa.array(hashes.fingerprints(), pa.string()),
            *(_compare_prefix_hashes(hashes, other) for other in other_hashes),
        ]
        return pa.StructArray.from_arrays(fields, ["fingerprint", *names])

    comparison_type = "struct<fingerprint string, common_prefix long, common_suffix long, covered double>"
    result_type = ", ".join(
        ["fingerprint string", *(f"`{name}` {comparison_type}" for name in names)]
    )
    return _map_prefix_hashes(
        compare_batch, f"struct<{result_type}>", [text, *others.values()], []
    )


def compare_documents(
    docs: DataFrame, *passthrough_cols: Column | str, **others: str
) -> DataFrame:
    """Return ``passthrough_cols``, the ``fingerprint`` of ``text``, and its comparison with each column in ``others``.

    Each name adds ``NAME_fingerprint``, ``near_NAME`` (from ``estimate_similarity``) and ``NAME_common_prefix``.
    """
    compared = docs.select(
        F.struct(*passthrough_cols).alias("kept"),
        compare_texts("text", **others).alias("found"),
    )
    columns = []
    for name in others:
        columns += [
            F.col(f"found.{name}.fingerprint").alias(f"{name}_fingerprint"),
            estimate_similarity("found.fingerprint", f"found.{name}.fingerprint").alias(
                f"near_{name}"
            ),
            F.col(f"found.{name}.common_prefix").alias(f"{name}_common_prefix"),
        ]
    return compared.select("kept.*", "found.fingerprint", *columns)
