"""Exact Hamming self-join of 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign each a threshold of at least -1, so that the thresholds sum to d - m + 1.
Two fingerprints within distance d then meet the threshold of at least one partition. Any such allocation finds every
neighbour, so each fingerprint uses its cheapest one: dynamic programming assigns lower thresholds to the partitions
where it falls in a heavy bucket. Correlated bits are grouped together to limit the number of skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.llm.execution import map_batches

BITS = 64

# Shuffling a row costs about as much as verifying this many candidates.
_ROW_COST = 8
_MAX_PROBES = 50_000
_PROBES_PER_BATCH = 1 << 21
_MAX_HEAVY_BUCKETS = 200_000


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, num_flips) for num_flips in range(radius + 1))


def _hamming_ball_masks(bits: list[int], radius: int) -> np.ndarray:
    """Return all masks that flip at most ``radius`` of the given ``bits``."""
    subsets = (
        subset
        for num_flips in range(radius + 1)
        for subset in combinations(bits, num_flips)
    )
    return np.array([_bit_mask(subset) for subset in subsets], np.int64)


def _bit_mask(bits) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds, indexed by ``[partition, fingerprint]``, and their cost per fingerprint.

    ``costs[partition, threshold + 1, fingerprint]`` covers thresholds from -1 to the maximum Hamming distance.
    """
    num_partitions, num_thresholds, num_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        totals = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_thresholds)
        ]
        backpointers.append(np.array([total.argmin(axis=0) for total in totals]))
        min_costs = np.array([total.min(axis=0) for total in totals])
    allocation = np.zeros((num_partitions, num_fingerprints), np.int64)
    allocation[0] = num_thresholds - 1
    for partition in range(num_partitions - 1, 0, -1):
        allocation[partition] = backpointers[partition - 1][
            allocation[0], np.arange(num_fingerprints)
        ]
        allocation[0] -= allocation[partition]
    return allocation - 1, min_costs[-1]


def _uniform_costs(num_fingerprints: int, width: int, distance: int) -> np.ndarray:
    """Estimate the cost of each threshold for a partition, assuming uniform bucket sizes."""
    probe_counts = np.array(
        [_hamming_ball_size(width, threshold) for threshold in range(-1, distance + 1)],
        float,
    )
    return np.where(
        probe_counts <= _MAX_PROBES,
        probe_counts * (_ROW_COST + num_fingerprints / 2**width),
        np.inf,
    )


def choose_partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Small inputs favour many partitions and few probes; large inputs favour wide partitions with sparse buckets.
    """

    def estimate_cost(num_partitions: int) -> float:
        costs = _uniform_costs(num_fingerprints, BITS // num_partitions, distance)
        return (
            num_partitions * _ROW_COST
            + allocate_thresholds(np.tile(costs[:, None], (num_partitions, 1, 1)))[1][0]
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_bits(agreement: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Fill each partition greedily, adding the unassigned bit most correlated with the bits it already contains."""
    correlation = np.abs(agreement)
    unassigned = list(range(BITS))
    groups = []
    for remaining in range(num_partitions, 0, -1):
        group = []
        for _ in range(-(-len(unassigned) // remaining)):
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(sorted(group))
    return groups


@dataclass(frozen=True)
class Partitioning:
    """The bits in each partition, plus the sorted keys and the sizes of any heavy buckets."""

    groups: list[list[int]]
    count: int
    distance: int
    crowded: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    @property
    def indexed(self) -> list[list[int]]:
        """The bit partitions, then a full-width fallback for fingerprints that hit heavy buckets in all of them."""
        return [*self.groups, list(range(BITS))]

    def _costs(self, fingerprints: np.ndarray, partition: int) -> np.ndarray:
        bits = self.groups[partition]
        costs = np.tile(
            _uniform_costs(self.count, len(bits), self.distance)[:, None],
            len(fingerprints),
        )
        if partition in self.crowded:
            keys, sizes = self.crowded[partition]
            for threshold in np.flatnonzero(np.isfinite(costs[1:, 0])):
                for mask in _hamming_ball_masks(bits, threshold):
                    probes = fingerprints & _bit_mask(bits) ^ mask
                    idx = keys.searchsorted(probes).clip(max=len(keys) - 1)
                    costs[threshold + 1] += sizes[idx] * (keys[idx] == probes)
        return costs

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's threshold for each partition in ``indexed``.

        Falls back to looking up every possible neighbour directly when that is cheaper than the best allocation.
        This bounds the work per fingerprint, even in an arbitrarily large cluster of near duplicates.
        """
        allocated, cost = allocate_thresholds(
            np.array([self._costs(fingerprints, i) for i in range(len(self.groups))])
        )
        use_direct_lookup = (
            cost > _uniform_costs(self.count, BITS, self.distance)[-1] / 2
        )
        return np.vstack(
            [
                np.where(use_direct_lookup, -1, allocated),
                np.where(use_direct_lookup, self.distance, -1),
            ]
        )

    def probes(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        for partition, (bits, thresholds) in enumerate(
            zip(self.indexed, self.thresholds(fingerprints))
        ):
            for threshold in np.unique(thresholds[thresholds >= 0]):
                masks = _hamming_ball_masks(bits, threshold)
                queries = fingerprints[thresholds == threshold]
                for chunk in np.array_split(
                    queries, len(queries) * len(masks) // _PROBES_PER_BATCH + 1
                ):
                    keys = (chunk[:, None] & _bit_mask(bits) ^ masks).ravel()
                    a = chunk.repeat(len(masks))
                    if len(bits) == BITS:
                        keys, a = keys[keys > a], a[keys > a]
                    yield pa.record_batch(
                        {
                            "partition": np.full(len(a), partition, np.int32),
                            "key": keys,
                            "a": a,
                        }
                    )


def _bit_agreement_matrix(df: DataFrame) -> np.ndarray:
    """Count agreements minus disagreements for each bit pair over all fingerprints. The diagonal is the row count."""

    def sum_agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            signs = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            ) * 2.0 - 1
            total += (signs.T @ signs).astype(np.int64)
        yield pa.record_batch(
            {"cell": np.arange(BITS * BITS), "balance": total.ravel()}
        )

    cells = (
        map_batches(df, sum_agreement, "cell long, balance long")
        .groupBy("cell")
        .sum("balance")
        .toArrow()
    )
    agreement = np.zeros(BITS * BITS, np.int64)
    agreement[cells[0].to_numpy()] = cells[1].to_numpy()
    return agreement.reshape(BITS, BITS)


def _build_index(df: DataFrame, groups: list[list[int]]) -> DataFrame:
    keys = F.array(
        [F.col("fingerprint").bitwiseAND(int(_bit_mask(bits))) for bits in groups]
    )
    return df.select(
        F.posexplode(keys).alias("partition", "key"), F.col("fingerprint").alias("b")
    )


def plan_partitions(
    df: DataFrame, distance: int, num_partitions: int | None = None
) -> Partitioning:
    """Partition the bits and compute bucket sizes over all fingerprints, collecting at most the 200,000 largest."""
    if not 0 <= distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1}.")
    agreement = _bit_agreement_matrix(df)
    count = int(agreement[0, 0])
    plan = Partitioning(
        group_bits(
            agreement, num_partitions or choose_partition_count(count, distance)
        ),
        count,
        distance,
    )
    if not np.isfinite(
        allocate_thresholds(
            np.array(
                [
                    _uniform_costs(0, len(bits), distance)[:, None]
                    for bits in plan.groups
                ]
            )
        )[1]
    ):
        raise ValueError(
            f"A distance of {distance} needs more than {num_partitions} partitions."
        )
    sizes_df = _build_index(df, plan.groups).groupBy("partition", "key").count()
    heavy_df = sizes_df.filter(
        F.col("count") > _ROW_COST + 2 * count / 2 ** len(plan.groups[-1])
    )
    largest_buckets = (
        heavy_df.orderBy(F.desc("count"))
        .limit(_MAX_HEAVY_BUCKETS)
        .toArrow()
        .sort_by("key")
    )
    partition, keys, counts = (column.to_numpy() for column in largest_buckets.columns)
    return replace(
        plan,
        crowded={
            int(i): (keys[partition == i], counts[partition == i])
            for i in set(partition)
        },
    )


def hamming_pairs(
    df: DataFrame, distance: int, num_partitions: int | None = None
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``(a, b)`` with ``a < b`` that differ in at most ``distance`` bits.

    Fingerprints must be distinct and non-null. The input is scanned four times, so it should be cheap to read.
    ``num_partitions`` is derived from the row count by default and does not affect the result.
    """
    plan = plan_partitions(df.select("fingerprint"), distance, num_partitions)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.probes(batch["fingerprint"].to_numpy())

    probes_df = map_batches(
        df.select("fingerprint"), generate_probes, "partition int, key long, a long"
    )
    candidates_df = probes_df.join(_build_index(df, plan.indexed), ["partition", "key"])
    return (
        candidates_df.filter(f"a < b AND bit_count(a ^ b) <= {int(distance)}")
        .select("a", "b")
        .distinct()
    )
