"""Group spelling variants in a vocabulary that differ by one inserted, deleted or substituted code point.

Words are compared through a bit-sliced position index: one bitset over the vocabulary for each position and letter.
While a word is scanned letter by letter, a few bitwise operations track 64 candidates at once, both those that match
exactly so far and those with one edit. Popcounts and lowest set bits give the results without enumerating pairs.

The vocabulary is partitioned into cells to avoid quadratic work. A cell holds words of a given length, and those one
letter longer, that share a prefix and a suffix. A single edit leaves one half of the remaining letters unchanged, so
an oversized cell is repeatedly split on each half until it is small. Each neighbour pair counts in exactly one cell.

Null words, words without a positive count and extra columns are ignored. Counts of duplicate words are summed, and
empty input produces empty output. Processing time is linear in word length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.llm.execution import settle
from docketmill.llm.packets import group_by_receiver, find_run_starts, compute_num_tasks
from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize, release_materialized, spread

LETTERS = r"[A-Za-zÀ-ÿ]"
WORDS_PER_CELL = 4096

_ROWS_PER_TASK = 250_000
_LANES_PER_STEP = 1 << 17
_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ONE = np.uint64(1)


def word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` Latin-1 letters, lower-casing A-Z."""
    token = F.explode(
        F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), 0)
    ).alias("run")
    is_ascii = F.octet_length("run") == F.length("run")
    word = F.when(is_ascii, F.lower("run")).otherwise(
        F.translate("run", _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower())
    )
    return (
        spread(docs.select("doc_id", "text"))
        .select("doc_id", token)
        .select("doc_id", word.alias("word"))
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return ``(word, n)`` for words with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate stops Catalyst from pushing the filter below the aggregation and computing each word twice.
    return counts.filter(
        F.least(F.length("word") - min_length, F.col("n") - min_count) >= 0
    )


class PositionIndex:
    """Bit-sliced index over words of ``span`` or ``span + 1`` letters, grouped by cell.

    Word w is bit w % 64 of block w // 64 in every bitset.
    """

    def __init__(self, words: list[str], span: int, cells: np.ndarray) -> None:
        code_points = (
            np.array(words, f"<U{span + 1}").view(np.uint32).reshape(len(words), -1)
        )
        alphabet, letters = np.unique(code_points.T, return_inverse=True)
        self._span = span
        self._alphabet = len(alphabet)
        self._letters = letters.reshape(span + 1, -1)
        self._is_long = np.fromiter(map(len, words), np.int64, len(words)) > span
        bounds = np.append(find_run_starts(cells), len(words))
        self._firsts = bounds[:-1].repeat(np.diff(bounds))
        self._ends = bounds[1:].repeat(np.diff(bounds))

    @staticmethod
    def _bitsets(values: np.ndarray, cardinality: int) -> np.ndarray:
        """Build a bitset of the matching words for each value below ``cardinality``."""
        word_ids = np.arange(len(values))
        num_blocks = -(-len(values) // 64)
        bitsets = np.zeros(cardinality * num_blocks, np.uint64)
        np.add.at(
            bitsets,
            values * num_blocks + (word_ids >> 6),
            _ONE << (word_ids & 63).astype(np.uint64),
        )
        return bitsets.reshape(cardinality, num_blocks)

    def _one_edit(self, query: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Return a bitset of same-cell words at edit distance 1 for each lane, a (query word, block) pair.

        An edit is assigned to the first mismatching position. Edits beyond the span belong to another cell.
        """
        masks = [
            (_ONE << np.clip(bound[query] - 64 * block, 0, 64).astype(np.uint64)) - _ONE
            for bound in (self._firsts, self._ends)
        ]
        word_slice, block = slice(64 * block[0], 64 * block[-1] + 64), block - block[0]
        exact = masks[0] ^ masks[1]
        replaced, inserted, deleted = np.zeros((3, len(query)), np.uint64)
        prev_bitsets = current_bitsets = self._bitsets(
            self._letters[0, word_slice], self._alphabet
        )
        for position in range(self._span):
            next_bitsets = self._bitsets(
                self._letters[position + 1, word_slice], self._alphabet
            )
            indices = (
                self._letters[position].take(query) * current_bitsets.shape[1] + block
            )
            matches = current_bitsets.take(indices)
            first_mismatch = exact & ~matches
            replaced = replaced & matches | first_mismatch
            inserted = (inserted | first_mismatch) & next_bitsets.take(indices)
            deleted = deleted & prev_bitsets.take(indices) | first_mismatch
            exact &= matches
            prev_bitsets = current_bitsets
            current_bitsets = next_bitsets
        deleted &= prev_bitsets[self._letters[self._span].take(query), block]
        short_mask, long_mask = self._bitsets(self._is_long[word_slice], 2)[:, block]
        return np.where(
            self._is_long[query],
            deleted & short_mask,
            replaced & short_mask | inserted & long_mask,
        )

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's number of same-cell neighbours at edit distance 1, and the index of the first, if any."""
        first_blocks = self._firsts >> 6
        num_lanes = (self._ends - 1 >> 6) - first_blocks + 1
        counts, first_neighbours = np.zeros((2, len(num_lanes)), np.int64)
        for batch in np.split(
            np.arange(len(num_lanes)),
            find_run_starts(np.cumsum(num_lanes) // _LANES_PER_STEP)[1:],
        ):
            query = batch.repeat(num_lanes[batch])
            starts = np.cumsum(num_lanes[batch]) - num_lanes[batch]
            block = np.arange(len(query)) + (first_blocks[batch] - starts).repeat(
                num_lanes[batch]
            )
            matches = self._one_edit(query, block)
            first_match = np.where(
                matches != 0,
                64 * block + np.bitwise_count(~matches & matches - _ONE),
                len(num_lanes),
            )
            counts[batch] = np.add.reduceat(
                np.bitwise_count(matches), starts, dtype=np.int64
            )
            first_neighbours[batch] = np.minimum.reduceat(first_match, starts)
        return counts, first_neighbours


def _search_shard(shard: pa.Table) -> pa.Table:
    """Find each word's neighbour count and best neighbour within each cell of the shard.

    Cells are sorted by descending count, then by word, so the lowest set bit identifies the best neighbour.
    """
    shard = shard.sort_by(
        [
            ("span", "ascending"),
            ("cell", "ascending"),
            ("n", "descending"),
            ("word", "ascending"),
        ]
    )
    cells = shard["cell"].combine_chunks().dictionary_encode().indices.to_numpy()
    results = []
    for rows in np.split(
        np.arange(len(shard)), find_run_starts(shard["span"].to_numpy())[1:]
    ):
        words = shard.slice(rows[0], len(rows))
        counts, best_indices = PositionIndex(
            words["middle"].to_pylist(), words["span"][0].as_py(), cells[rows]
        ).neighbours()
        matched = np.flatnonzero(counts)
        best = words.take(best_indices[counts > 0])
        word_columns = {"word": words["word"].take(matched), "n_near": counts[matched]}
        results.append(
            pa.table(word_columns | {"best": best["word"], "best_n": best["n"]})
        )
    return pa.concat_tables(results)


def _split_cells(members: DataFrame) -> DataFrame:
    """Assign each word to two child cells, keyed by the first and second half of its ``middle``."""
    prefix_len = F.shiftright("span", 1)
    suffix_len = F.col("span") - prefix_len
    extra_len = F.length("middle") - F.col("span")

    def build_cell(side: str, affix: Column, middle: Column, span: Column) -> Column:
        return F.struct(
            F.concat("cell", F.lit(side), affix).alias("cell"),
            middle.alias("middle"),
            span.alias("span"),
        )

    by_prefix = build_cell(
        "<",
        F.left("middle", prefix_len),
        F.right("middle", suffix_len + extra_len),
        suffix_len,
    )
    by_suffix = build_cell(
        ">",
        F.right("middle", suffix_len),
        F.left("middle", prefix_len + extra_len),
        prefix_len,
    )
    return members.select("word", "n", F.inline(F.array(by_prefix, by_suffix))).filter(
        "span > 0"
    )


def _partition_into_cells(words: DataFrame, words_per_cell: int) -> Iterator[DataFrame]:
    """Yield DataFrames of ``(word, n, cell, middle, span)``, where ``middle`` is the part that may vary within a cell.

    A cell with a span of one letter cannot be split. Its size is bounded by the number of letter pairs.
    """
    # Append a Unicode noncharacter as a terminator, so even an insertion at the end of a word precedes a character.
    terminated = F.concat("word", F.lit(chr(0xFFFF))).alias("middle")
    length = F.length("word")
    members = words.select(
        "word", "n", terminated, F.explode(F.array(length + 1, length)).alias("span")
    )
    members = _split_cells(members.withColumn("cell", F.col("span").cast("string")))
    while True:
        cell_sizes = members.filter("span > 1").groupBy("cell").count()
        oversized_cells = settle(
            cell_sizes.filter(F.col("count") > words_per_cell).select("cell")
        )
        if oversized_cells.isEmpty():
            yield members
            return
        yield join_lookup(members, oversized_cells, "cell", "left_anti")
        members = materialize(
            _split_cells(join_lookup(members, oversized_cells, "cell", "left_semi"))
        )


def _find_roots(forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for words with a non-null ``form``, using pointer jumping."""
    links = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        next_links = join_lookup(links, links.toDF("root", "further"), "root", "left")
        next_links = materialize(
            next_links.select(
                "word", F.coalesce("further", "root").alias("root"), "further"
            )
        )
        links = next_links.drop("further")
        if next_links.filter("further IS NOT NULL").isEmpty():
            return links


def group_spellings(
    words: DataFrame, dominance: float = 2, words_per_cell: int = WORDS_PER_CELL
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for a vocabulary of ``(word, n)``.

    ``n_near`` counts the neighbours at edit distance 1. The most frequent one, with ties broken by code point order,
    is the word's ``form`` if its count ``form_n`` is at least ``dominance`` times the word's own. ``root`` is the last
    word in the chain of forms. ``words_per_cell`` controls partitioning only and does not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            "The dominance must exceed 1, or forms could lead in a circle."
        )
    valid_words = words.select("word", F.col("n").cast("long")).filter(
        "word IS NOT NULL AND n > 0"
    )
    words = settle(valid_words.groupBy("word").agg(F.sum("n").alias("n")))
    members = reduce(
        DataFrame.unionByName, _partition_into_cells(words, words_per_cell)
    )
    num_tasks = compute_num_tasks(words.sparkSession, members.count(), _ROWS_PER_TASK)
    shards = group_by_receiver(
        members.withColumn("shard", F.pmod(F.hash("cell"), F.lit(num_tasks))),
        "shard",
        num_tasks,
    )
    matches = shards.applyInArrow(
        _search_shard, "word string, n_near long, best string, best_n long"
    )

    best_neighbour = F.min(
        F.when(
            F.col("best").isNotNull(),
            F.struct((-F.col("best_n")).alias("rarity"), "best"),
        )
    )
    word_stats = (
        matches.unionByName(words, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
            best_neighbour.alias("near"),
        )
    )
    form = F.when(-F.col("near.rarity") >= dominance * F.col("n"), F.col("near"))
    forms = settle(
        word_stats.withColumns({"form": form["best"], "form_n": -form["rarity"]}).drop(
            "near"
        )
    )
    release_materialized(words)
    with_roots = forms.join(_find_roots(forms), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
