"""Per-shard counts stored as one prefix tree per context, with a node for each code prefix seen after that context.

The trees are built once. A lookup then costs one step per nibble, regardless of how many words follow the context.
Nodes are numbered breadth first, roots first, so each node stores only its count and a 16-bit child bitmask.
Most prefixes occur only once. These singleton nodes store the code suffix instead of the bitmask, if it fits.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from reelcast.llm.words import lengths_to_offsets, pick, assign_run_ids, is_run_start

PATH_BITS = 60

_LONE, _LARGE_COUNT = 0, 255
_NIBBLES = np.arange(16)
# For each bit of each nibble, a bitmask of the branches that precede that bit's split point.
_BEFORE_SPLIT = np.array(
    [2 ** (_NIBBLES & -2 * half | half) - 1 for half in (8, 4, 2, 1)], np.uint16
)
_AGREEING_BELOW = 2**16 >> np.arange(5)[:, None]


@dataclass(frozen=True)
class CountTrees:
    """Sorted contexts plus per-node arrays: singleton flags, child bitmasks, child offsets and cumulative counts.

    The index of a node's first child is the offset of its eight-node block plus its offset within that block.
    """

    contexts: np.ndarray
    is_lone: np.ndarray
    branches: np.ndarray
    n_children: np.ndarray
    first_children: np.ndarray
    children_before: np.ndarray
    counted_before: np.ndarray

    @classmethod
    def of(cls, columns: Sequence[np.ndarray]) -> "CountTrees":
        """Decode the trees from the columns returned by :func:`build_count_trees`."""
        upper_deltas, lower_deltas, branches, counts, large_nodes, large_counts = (
            columns
        )
        contexts = upper_deltas.astype(np.uint64) << 32 | lower_deltas
        is_singleton = counts == _LONE
        n_children = _popcount(branches).astype(np.uint8) * (~is_singleton).view(
            np.uint8
        )
        block_offsets, children_before = _blocked_prefix_sums(n_children)
        first_children = (block_offsets + len(contexts)).astype(np.uint32)
        prefix_sums = np.empty(len(counts) + 1, large_counts.dtype)
        prefix_sums[0], prefix_sums[1:] = 0, counts + is_singleton.view(np.uint8)
        prefix_sums[1:][large_nodes] = large_counts
        for column in (contexts, prefix_sums):
            np.cumsum(column, dtype=column.dtype, out=column)
        return cls(
            contexts,
            is_singleton,
            branches,
            n_children,
            first_children,
            children_before,
            prefix_sums,
        )

    def roots(self, contexts: np.ndarray) -> np.ndarray:
        """Return the root node of each context, or -1 if it is not found. The input must be sorted."""
        if not len(self.contexts):
            return np.full(len(contexts), -1)
        starts = is_run_start(contexts)
        indices = np.searchsorted(self.contexts, distinct := pick(contexts, starts))
        indices[pick(self.contexts, indices) != distinct] = -1
        return pick(indices, assign_run_ids(starts))

    def walk(
        self, nodes: np.ndarray, paths: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Traverse from the given roots until each code ends, leaves its tree, or matches a singleton node.

        Yields one tuple per depth: the indices of codes that match a singleton, the indices of active codes, the
        start of each run of active codes with the same node and nibble, the run id of each active code, and the
        per-run counts from :meth:`_step`.
        """
        indices, is_active, depth = np.arange(len(nodes)), np.ones(len(nodes), bool), 0
        diffs = np.zeros(len(nodes), np.uint16)
        while is_active.any():
            suffixes, is_singleton = _extract_four_nibbles(
                pick(paths, indices), depth
            ), pick(self.is_lone, nodes)
            reached_singleton = is_active & is_singleton & (diffs == 0)
            diffs = (
                diffs << 4 | (pick(self.branches, nodes) ^ suffixes) * reached_singleton
            )
            is_match = reached_singleton & (diffs == 0)
            matched, active = pick(indices, is_match), np.flatnonzero(
                is_active & ~is_match
            )
            indices, nodes, suffixes, diffs = (
                pick(column, active) for column in (indices, nodes, suffixes, diffs)
            )
            is_start = is_run_start(nodes) | is_run_start(nibbles := suffixes >> 12)
            run_nodes, run_diffs = pick(
                nodes, run_starts := np.flatnonzero(is_start)
            ), pick(diffs, run_starts)
            counts, children = self._step(run_nodes, pick(nibbles, run_starts))

            # A mismatched code stays at its singleton node, with a count of 1 up to the first differing bit.
            mismatched = np.flatnonzero(run_diffs != 0)
            counts[:, mismatched], children[mismatched] = (
                run_diffs[mismatched] < _AGREEING_BELOW,
                run_nodes[mismatched],
            )
            run_ids = assign_run_ids(is_start)
            yield matched, indices, run_starts, run_ids, counts
            depth += 1
            nodes, is_active = pick(children, run_ids), pick(counts[4] > 0, run_ids) & (
                pick(lengths, indices) > depth
            )

    def _step(
        self, nodes: np.ndarray, nibbles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's counts matching the first 0 to 4 bits of its nibble, and the child for a full match."""
        first = pick(
            self.first_children, (nodes.view(np.uintp) >> 3).view(np.intp)
        ) + pick(self.children_before, nodes)
        end = first + pick(self.n_children, nodes)
        splits = first + _popcount(
            pick(_BEFORE_SPLIT, nibbles) & pick(self.branches, nodes)
        )
        low = pick(self.counted_before, first)
        high = pick(self.counted_before, end)
        counts = np.empty((5, len(nodes)), low.dtype)
        nibbles = nibbles.astype(low.dtype)
        np.subtract(high, low, out=counts[0])
        for bit, middle in enumerate(pick(self.counted_before, splits)):
            is_set = nibbles >> 3 - bit & 1
            low = np.maximum(low, middle * is_set)
            high = np.maximum(middle, high * is_set)
            np.subtract(high, low, out=counts[bit + 1])
        return counts, splits[3].astype(np.intp) + (nibbles & 1) - 1


def build_count_trees(
    contexts: np.ndarray, paths: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Build the trees as compressible columns. Codes must have positive counts and be sorted by context, then path."""
    is_start, counts = is_run_start(contexts), counts.astype(
        np.int32 if counts.sum() < 2**31 else np.int64
    )
    context_deltas = np.diff(pick(contexts, is_start), prepend=np.uint64(0))
    branches = []
    totals = []
    for depth in range(lengths.max(initial=0) + 1):
        starts = np.flatnonzero(is_start)
        suffixes = _extract_four_nibbles(paths, depth)
        sums = _sum_segments(starts, counts)
        is_singleton = (
            is_start
            & np.append(is_start[1:], True)
            & (counts == 1)
            & (lengths <= depth + 4)
        )
        totals.append(sums * ~pick(is_singleton, starts))
        nibbles = suffixes >> 12
        is_active = (lengths > depth) & ~is_singleton
        is_start |= is_run_start(nibbles)
        branches.append(
            _sum_segments(
                starts,
                (is_start & is_active).astype(np.uint16) << nibbles
                | suffixes * is_singleton,
            )
        )
        active = np.flatnonzero(is_active)
        is_start, paths, lengths, counts = (
            pick(column, active) for column in (is_start, paths, lengths, counts)
        )
    branches = np.concatenate(branches)
    totals = np.concatenate(totals)
    # Only the upper 32 bits of the deltas compress. Store the lower bits separately so they need no decoding on read.
    deltas = (context_deltas >> 32).astype(np.uint32), context_deltas.astype(np.uint32)
    large_nodes = np.flatnonzero(totals >= _LARGE_COUNT)
    return [
        *deltas,
        branches,
        np.minimum(totals, _LARGE_COUNT).astype(np.uint8),
        large_nodes,
        totals[large_nodes],
    ]


def _blocked_prefix_sums(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split ``lengths_to_offsets(sizes)[i]`` into ``block_offsets[i // 8] + local_offsets[i]``, for sizes below 32.

    One multiplication computes the prefix sums of the eight bytes in a 64-bit word, many times faster than ``cumsum``.
    """
    blocks = np.zeros(len(sizes) // 8 + 1, "<u8")
    blocks.view(np.uint8)[: len(sizes)] = sizes
    blocks *= 0x0101010101010101
    return lengths_to_offsets(blocks[:-1] >> 56), (blocks << 8).view(np.uint8)


def _popcount(masks: np.ndarray) -> np.ndarray:
    """Count the set bits in each 16-bit mask. Counts per byte, which is much faster in NumPy."""
    return np.bitwise_count(masks.view(np.uint8)).view(np.uint16) * 0x0101 >> 8


def _extract_four_nibbles(paths: np.ndarray, depth: int) -> np.ndarray:
    """Return four nibbles (the capacity of a singleton node) from each path, starting at ``depth``."""
    return (paths.view(np.uint64) << 64 - PATH_BITS + 4 * depth >> 48).astype(np.uint16)


def _sum_segments(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the values from each start to the next. The prefix sums may overflow, but their differences stay correct."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, dtype=values.dtype, out=prefix_sums[1:])
    return np.diff(pick(prefix_sums, starts), append=prefix_sums[-1])
