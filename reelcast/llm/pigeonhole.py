"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
``max_distance - m + 1``. For any such allocation, two fingerprints within ``max_distance`` are within the
threshold in at least one partition. Each fingerprint therefore uses the thresholds that minimise its estimated
candidate count. The statistics behind that estimate affect only performance, never the result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.tasks import Batches, map_batches
from reelcast.operators.joins import join_skewed
from reelcast.sources.tables import materialize

BITS = 64
HISTOGRAM_BITS = 11
MAX_BUCKET_SIZE = 64
PROBES_PER_BATCH = 2**20

_BUCKET_KEY = ["part", "value"]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct longs in the ``fingerprint`` column.

    Each edge joins fingerprints that differ in at most ``max_distance`` bits, and any two such fingerprints are
    connected by a path. A probe is compared with its bucket's members only if there are at most
    ``max_bucket_size`` of them. Fingerprints in larger buckets are linked through their Hamming neighbourhoods
    instead, which is exact and takes linear time.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be between 0 and {BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    plan = ProbePlan.fit(fingerprints, max_distance)
    entries = map_batches(
        fingerprints,
        plan.entries,
        "part int, value long, fingerprint long, is_probe boolean",
    )
    entries = materialize(entries, "probes")

    is_probe = F.col("is_probe")
    fingerprint = F.col("fingerprint")
    buckets = entries.groupBy(_BUCKET_KEY).agg(
        F.count("*").alias("n_rows"),
        (F.count_if(~is_probe) > max_bucket_size).alias("is_crowded"),
        (
            F.min(F.when(is_probe, fingerprint)) < F.max(F.when(~is_probe, fingerprint))
        ).alias("has_candidates"),
    )
    buckets = materialize(buckets.where("n_rows > 2 OR has_candidates"), "buckets")
    candidate_buckets = buckets.where("has_candidates").select(
        *_BUCKET_KEY, "is_crowded"
    )
    salting_options = {"spread_by": ["fingerprint"], "key_counts": buckets}
    candidates = materialize(
        join_skewed(
            entries, candidate_buckets, _BUCKET_KEY, "inner", **salting_options
        ),
        "candidates",
    )

    probes = candidates.where("is_probe AND NOT is_crowded")
    members = candidates.where("NOT is_probe AND NOT is_crowded").select(
        *_BUCKET_KEY, fingerprint.alias("b")
    )
    verified_edges = (
        join_skewed(probes, members, _BUCKET_KEY, "inner", **salting_options)
        .select(fingerprint.alias("a"), "b")
        .where(f"a < b AND bit_count(a ^ b) <= {max_distance}")
    )
    return verified_edges.union(
        _find_midpoint_edges(
            candidates.where("is_crowded").select("fingerprint").distinct(),
            max_distance,
        )
    )


def _find_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link the fingerprints around each midpoint to the smallest fingerprint near that midpoint.

    Any two fingerprints within ``max_distance`` share a midpoint, a value halfway between them.
    """

    def explode_midpoints(radius: int) -> DataFrame:
        masks = F.split(F.lit(",".join(map(str, flip_masks(BITS, radius)))), ",").cast(
            "array<long>"
        )
        exploded = fingerprints.select("fingerprint", F.explode(masks).alias("flip"))
        return exploded.selectExpr("fingerprint", "fingerprint ^ flip AS midpoint")

    representatives = (
        explode_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("a"))
    )
    neighbours = explode_midpoints(max_distance - max_distance // 2).withColumnRenamed(
        "fingerprint", "b"
    )
    return (
        neighbours.join(representatives.hint("merge"), "midpoint")
        .where("a != b")
        .select("a", "b")
    )


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the statistics used to estimate a fingerprint's candidate count in each.

    Each partition is split into chunks of at most ``HISTOGRAM_BITS`` bits. ``shares[c, v, d]`` is the fraction
    of all fingerprints at distance ``d`` from the value ``v`` in chunk ``c``.
    """

    max_distance: int
    n_fingerprints: int
    partitions: list[list[int]]
    shares: np.ndarray

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> "ProbePlan":
        """Build a plan by computing bit correlations and then per-chunk histograms over all fingerprints."""
        moments = _aggregate_counts(
            fingerprints, _count_bit_cooccurrences, (BITS + 1, BITS + 1)
        )
        n = max(int(moments[BITS, BITS]), 1)
        means = moments[BITS, :BITS] / n
        covariance = moments[:BITS, :BITS] / n - np.outer(means, means)
        partitions = group_correlated_bits(
            covariance, _choose_partition_count(n, max_distance)
        )
        chunks = [chunk for partition in partitions for chunk in _chunk_bits(partition)]

        def compute_histograms(values: np.ndarray) -> np.ndarray:
            values_by_chunk = (extract_bits(values, bits) for bits in chunks)
            return np.array(
                [
                    np.bincount(chunk_values, minlength=2**HISTOGRAM_BITS)
                    for chunk_values in values_by_chunk
                ]
            )

        counts = _aggregate_counts(
            fingerprints, compute_histograms, (len(chunks), 2**HISTOGRAM_BITS)
        )
        shares = np.zeros((*counts.shape, max_distance + 1))
        for mask in flip_masks(HISTOGRAM_BITS, max_distance):
            shares[:, :, mask.bit_count()] += (
                counts[:, np.arange(2**HISTOGRAM_BITS) ^ mask] / n
            )
        return cls(max_distance, n, partitions, shares)

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Return probe count plus estimated candidates, indexed by partition, fingerprint and threshold + 1."""
        costs = np.zeros((len(self.partitions), len(values), self.max_distance + 2))
        distances = range(self.max_distance + 1)
        shares = iter(self.shares)
        for part, bits in enumerate(self.partitions):
            # Chunks are assumed to be independent, so their distance distributions are convolved.
            distance_pmf = [float(distance == 0) for distance in distances]
            for chunk in _chunk_bits(bits):
                chunk_pmf = next(shares)[extract_bits(values, chunk)]
                distance_pmf = [
                    sum(distance_pmf[d - k] * chunk_pmf[:, k] for k in range(d + 1))
                    for d in distances
                ]
            n_probes = [
                _hamming_ball_size(len(bits), distance) for distance in distances
            ]
            costs[part, :, 1:] = (
                n_probes + self.n_fingerprints * np.cumsum(distance_pmf, axis=0).T
            )
        return costs

    def entries(self, batches: Batches) -> Iterator[list]:
        """For each bit partition, yield each fingerprint's index entry and a probe per key within its threshold."""

        def build_columns(
            part: int, keys: np.ndarray, fingerprints: np.ndarray, is_probe: bool
        ) -> list:
            return [
                np.full(len(keys), part),
                keys,
                fingerprints,
                np.full(len(keys), is_probe),
            ]

        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(self.costs(values))
            for part, bits in enumerate(self.partitions):
                keys = extract_bits(values, bits)
                yield build_columns(part, keys, values, False)
                for threshold in set(thresholds[part].tolist()) - {-1}:
                    masks = flip_masks(len(bits), threshold)
                    probe_idx = np.flatnonzero(thresholds[part] == threshold)
                    for idx in np.array_split(
                        probe_idx, len(probe_idx) * len(masks) // PROBES_PER_BATCH + 1
                    ):
                        yield build_columns(
                            part,
                            (keys[idx, None] ^ masks).ravel(),
                            values[idx].repeat(len(masks)),
                            True,
                        )


def group_correlated_bits(covariance: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Build bit partitions of near-equal size by greedily adding the bit most correlated with each partition.

    A value that is frequent in one partition then says little about the others, so threshold allocation can
    favour the more selective partitions.
    """
    std_devs = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(std_devs, std_devs)
    np.fill_diagonal(abs_corr, 0)
    unassigned = list(range(len(abs_corr)))
    partitions = []
    for n_remaining in range(n_partitions, 0, -1):
        size = len(unassigned) // n_remaining
        partition = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(partition) < size:
            partition.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, partition)].sum(axis=1).argmax()
                )
            )
        partitions.append(partition)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and fingerprint by dynamic programming over the partitions.

    A threshold of t uses t + 1 units of a budget of ``max_distance + 1``, which must be fully allocated.
    """
    n_partitions, n_rows, n_budgets = costs.shape
    min_costs = costs[0]
    choices = [np.broadcast_to(np.arange(n_budgets), (n_rows, n_budgets))]
    for partition_costs in costs[1:]:
        candidate_costs = np.full((n_budgets, n_rows, n_budgets), np.inf)
        for units in range(n_budgets):
            candidate_costs[units, :, units:] = (
                min_costs[:, : n_budgets - units] + partition_costs[:, units, None]
            )
        min_costs = candidate_costs.min(axis=0)
        choices.append(candidate_costs.argmin(axis=0))
    thresholds = np.empty((n_partitions, n_rows), np.int64)
    remaining_budget = np.full(n_rows, n_budgets - 1)
    for part in reversed(range(n_partitions)):
        units = choices[part][np.arange(n_rows), remaining_budget]
        thresholds[part], remaining_budget = units - 1, remaining_budget - units
    return thresholds


def extract_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """Extract the given bits of each value and pack them into the low-order positions."""
    return np.bitwise_or.reduce(
        [(values >> bit & 1) << position for position, bit in enumerate(bits)]
    )


@cache
def flip_masks(n_bits: int, radius: int) -> np.ndarray:
    """Return every mask with at most ``radius`` of the lowest ``n_bits`` bits set."""
    bit_sets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(n_bits), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, distance) for distance in range(radius + 1))


def _choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Wider partitions need more probes but have smaller buckets, which pays off as the fingerprint count grows.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        n_probes = sum(
            _hamming_ball_size(width, (max_distance - part) // n_partitions)
            for part in range(n_partitions)
        )
        return n_probes * (1 + n_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def _chunk_bits(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + HISTOGRAM_BITS]
        for start in range(0, len(bits), HISTOGRAM_BITS)
    ]


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set together. An extra always-set bit provides the per-bit counts."""
    bits = np.column_stack(
        [values[:, None] >> np.arange(BITS) & 1, np.ones(len(values))]
    )
    return (bits.T @ bits).astype(np.int64)


def _aggregate_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting fixed-shape count matrices."""

    def sum_partition(batches: Batches) -> Iterator[list]:
        total = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(shape, np.int64),
        ).ravel()
        yield [np.flatnonzero(total), total[total != 0]]

    cells = (
        map_batches(fingerprints, sum_partition, "cell int, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    total = np.zeros(shape, np.int64)
    total.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return total
