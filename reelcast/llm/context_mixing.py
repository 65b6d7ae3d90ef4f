"""Bit prediction by logistic context mixing (Mahoney, 2005), vectorized over the documents of a batch.

Each symbol has a nibble-aligned Huffman code, and the model predicts the code bit by bit:

1. Several predictors each count what followed a context of preceding words and the current code prefix.
2. A mixer computes a weighted sum of their log-odds. A gate, the depth in the code, selects the weight set.
3. A calibration stage corrects the mixed log-odds using the outcomes seen so far at that confidence level.

Weights and corrections are learned online. They are reset for every document and updated after blocks
of doubling length, so a bit is predicted only from the counts and from what precedes it in its own document.
Counts are stored per (context, target) pair. A prefix's count is the sum over the targets with that prefix.
Several words may share the last symbol, the escape symbol. Contexts and targets still distinguish them by hash.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np

from reelcast.llm.count_trees import PATH_BITS, CountTrees, build_count_trees
from reelcast.llm.pair_packets import Answers
from reelcast.llm.words import (
    CACHE_BLOCK_SIZE,
    lengths_to_offsets,
    iter_cache_blocks,
    pick,
    assign_run_ids,
    is_run_start,
)

# Each predictor's context, as distances to earlier symbols, and its weight at the start of a document.
CONTEXTS = ((), (1,), (2,), (1, 2))
INITIAL_WEIGHTS = (1.0, 0.6, 0.4, 0.1)
SMOOTHING = 16.0
# Subtracted from the count of each escaped word, since a single occurrence is weak evidence that it will recur.
DISCOUNT = 0.9
STEPS_PER_NAT = 16

FIRST_BLOCK_SIZE = 8
MIXER_INERTIA = 30.0
CORRECTION_INERTIA = 100.0
N_CONFIDENCES = 8
MAX_LOG_ODDS = 12.0

# Enough leading bits to distinguish most targets. This only affects performance.
_LEADING_TARGET_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Code:
    """A prefix code: each symbol's nibbles (first nibble in the lowest bits) and its code length in nibbles."""

    nibbles: np.ndarray
    lengths: np.ndarray

    @classmethod
    def huffman(cls, weights: np.ndarray) -> "Code":
        """Build a 16-ary Huffman code from the symbol weights."""
        n_leaves = max(len(weights) + -(len(weights) - 1) % 15, 16)
        # Apply a minimum weight so that no code exceeds 64 bits.
        floored = np.maximum(
            np.pad(weights, (0, n_leaves - len(weights))), weights.sum() / 2**24
        )
        heap = sorted(zip(floored.tolist(), range(n_leaves)))
        internal_nodes = []
        while len(heap) > 1:
            child_weights, children = zip(*(heapq.heappop(heap) for _ in range(16)))
            heapq.heappush(heap, (sum(child_weights), n_leaves + len(internal_nodes)))
            internal_nodes.append(list(children))
        nibbles = np.zeros(n_leaves + len(internal_nodes), np.uint64)
        lengths = np.zeros(n_leaves + len(internal_nodes), np.uint8)
        for parent, children in reversed(list(enumerate(internal_nodes, n_leaves))):
            nibbles[children] = nibbles[parent] | np.arange(
                16, dtype=np.uint64
            ) << 4 * int(lengths[parent])
            lengths[children] = lengths[parent] + 1
        return cls(nibbles[: len(weights)], lengths[: len(weights)])


@dataclass(frozen=True)
class _Priors:
    """Context-independent statistics. A branch ID is 16 times the index of a code prefix plus the next nibble.

    ``expected`` holds, per branch, the pseudocounts of each bit's actual and opposite value. ``branches`` and ``odds``
    are indexed by depth and rank. ``branches`` holds the branch the code takes. ``odds`` holds the bits' log-odds,
    followed by the evidence from a context seen exactly once with the code prefix, and with this symbol as its target.
    """

    expected: np.ndarray
    branches: np.ndarray
    odds: np.ndarray

    @classmethod
    def of(
        cls, paths: np.ndarray, lengths: np.ndarray, weights: np.ndarray
    ) -> "_Priors":
        odds = np.zeros((lengths.max(), len(paths), 2), np.uint32)
        active, expected, branch_table = (
            np.arange(len(paths)),
            [],
            np.zeros(odds.shape[:2], np.int32),
        )
        for depth in range(lengths.max()):
            active = active[lengths[active] > depth]
            prefixes = paths[active] >> PATH_BITS - 4 - 4 * depth
            branches = np.cumsum(is_run_start(prefixes >> 4)) - 1 << 4 | prefixes & 15
            branch_table[depth, active] = sum(map(len, expected)) + branches
            all_branches = np.arange((branches[-1] | 15) + 1)
            sums = np.array(
                [
                    np.bincount(branches >> n, weights[active], len(all_branches))[
                        all_branches >> n
                    ]
                    for n in range(5)
                ]
            )
            # Unused codes get a near-zero probability.
            probs = np.maximum(
                np.array([sums[:-1], np.diff(sums, axis=0)])[:, ::-1] / sums[-1], 1e-12
            )
            expected.append(
                probs.reshape(8, -1).T.astype(np.float32, order="C") * SMOOTHING
            )
            odds[depth, active, 0] = _quantize_log_odds(probs[0] / probs[1])[branches]
            odds[depth, active, 1] = _quantize_log_odds(
                1 + 1 / expected[-1].T[:4].astype(float)
            )[branches]
        return cls(np.concatenate(expected), branch_table, odds)


@dataclass(frozen=True)
class Predictors:
    """Predictors over the code tree. ``ranks`` orders the symbols by code, and all other arrays are indexed by rank."""

    ranks: np.ndarray
    paths: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray) -> "Predictors":
        """Build the predictors from smoothed symbol counts."""
        code = Code.huffman(weights)
        n_depths = int(code.lengths.max())
        paths = sum(
            (code.nibbles >> 4 * depth & 15) << PATH_BITS - 4 - 4 * depth
            for depth in range(n_depths)
        )
        order = np.argsort(paths)
        return cls(
            np.argsort(order),
            paths[order].view(np.int64),
            code.lengths[order],
            weights[order],
        )

    @cached_property
    def _priors(self) -> _Priors:
        """Compute the priors lazily on each worker, since they are many times larger than the code."""
        return _Priors.of(self.paths, self.lengths, self.weights)

    @property
    def _rank_shift(self) -> int:
        return 64 - len(self.ranks).bit_length()

    def pairs(
        self,
        symbols: np.ndarray,
        doc_offsets: np.ndarray,
        word_hashes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a row of contexts and a row of targets, covering all symbols once per predictor with a context.

        ``word_hashes`` holds a 64-bit hash per position. If omitted, each symbol represents exactly one word.
        """
        word_hashes = (
            symbols.astype(np.uint64) + 2 if word_hashes is None else word_hashes
        )
        pairs = np.empty((2, len(CONTEXTS) - 1, len(symbols)), np.uint64)
        lagged = [word_hashes]
        doc_starts = doc_offsets[doc_offsets < len(symbols)]
        for _ in range(max(map(max, CONTEXTS[1:]))):
            lagged.append(np.roll(lagged[-1], 1))
            lagged[-1][doc_starts] = 1
        for chunk in iter_cache_blocks(len(symbols)):
            pairs[1, :, chunk] = (
                pick(self.ranks, symbols[chunk]).view(np.uint64) << self._rank_shift
            )
            for predictor, (context, lags) in enumerate(
                zip(pairs[0, :, chunk], CONTEXTS[1:]), 1
            ):
                np.add(
                    lagged[lags[0]][chunk],
                    predictor * int(_HASH_MULTIPLIER) % 2**64,
                    out=context,
                )
                context *= _HASH_MULTIPLIER
                for lag in lags[1:]:
                    context ^= context >> 29
                    context += lagged[lag][chunk]
                    context *= _HASH_MULTIPLIER
        # Add hashes only for escaped words: the rank identifies all other words, and hashes do not compress.
        escaped = np.flatnonzero(symbols == len(self.ranks) - 1)
        pairs[1][:, escaped] = (
            int(self.ranks[-1]) << self._rank_shift
            | word_hashes[escaped] >> 64 - self._rank_shift
        )
        return pairs.reshape(2, -1)

    def summarize(self, pairs: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """Convert sorted pairs and their counts into arrays for :meth:`answerer`: count trees and escaped words."""
        if not counts.all():
            pairs, counts = pairs[:, counts > 0], counts[counts > 0]
        ranks = (pairs[1] >> self._rank_shift).view(np.int64)
        trees = build_count_trees(
            pairs[0], pick(self.paths, ranks), pick(self.lengths, ranks), counts
        )
        escaped = np.flatnonzero(ranks == self.ranks[-1])
        root_deltas = np.diff(
            np.searchsorted(np.flatnonzero(is_run_start(pairs[0])), escaped, "right"),
            prepend=1,
        )
        downcast = (
            arr.astype(np.min_scalar_type(arr.max(initial=0)))
            for arr in (root_deltas, counts[escaped])
        )
        return [*trees, *downcast, pairs[1, escaped] << 64 - self._rank_shift]

    def answerer(
        self, summary: Sequence[np.ndarray] | None
    ) -> Callable[[np.ndarray], Answers]:
        """Return a function mapping sorted pairs to their :meth:`evidence`, given a count summary or ``None``."""
        *trees, root_deltas, counts, word_hashes = summary or self.summarize(
            np.empty((2, 0), np.uint64), np.empty(0, int)
        )
        word_lookup = _build_word_probability_lookup(
            np.cumsum(root_deltas, dtype=np.intp), word_hashes, counts.astype(float)
        )
        return partial(self._evidence, CountTrees.of(trees), word_lookup)

    def evidence(
        self,
        pairs: np.ndarray,
        counts: np.ndarray,
        query_pairs: np.ndarray | None = None,
    ) -> Answers:
        """Return what each query pair's context adds to the log-odds of its target's four bits at each depth.

        Each value packs four signed bytes. The values stop at the depth where the context was seen at most once with
        the code prefix. The flag is set if that one occurrence was this symbol, in which case the priors supply the
        remaining values. The escape symbol has two extra values for :func:`compute_escape_shares`. All pairs must be
        sorted. ``query_pairs`` defaults to ``pairs``.
        """
        return self.answerer(self.summarize(pairs, counts))(
            pairs if query_pairs is None else query_pairs
        )

    def _evidence(
        self, trees: CountTrees, word_lookup: Callable, query_pairs: np.ndarray
    ) -> Answers:
        ranks = (query_pairs[1] >> self._rank_shift).view(np.int64)
        roots = trees.roots(query_pairs[0])
        headers = np.zeros(len(ranks), np.uint8)
        matched = np.flatnonzero(roots >= 0)
        results = []
        # Use larger chunks: codes share prefixes and most end early, so a traversal works on a fraction of its input.
        for chunk in iter_cache_blocks(len(matched), 3 * CACHE_BLOCK_SIZE):
            indices = matched[chunk]
            for depth, (singletons, active, log_odds) in enumerate(
                self._bit_evidence(trees, roots[indices], ranks[indices])
            ):
                (
                    headers[indices[singletons]],
                    headers[active_indices := pick(indices, active)],
                ) = (2 * depth + 1, 2 * depth + 2)
                results.append((depth, active_indices, log_odds))
        escaped = np.flatnonzero(ranks == self.ranks[-1])
        headers[escaped] += 4
        offsets = lengths_to_offsets(headers >> 1)
        values = np.empty(offsets[-1], np.uint32)
        for depth, indices, log_odds in results:
            values[depth:][pick(offsets, indices)] = log_odds
        escape_shares = word_lookup(
            roots[escaped], query_pairs[1, escaped] << 64 - self._rank_shift
        )
        values.view(np.float32)[offsets[escaped + 1] - [[2], [1]]] = escape_shares
        return Answers(headers, values)

    def _bit_evidence(
        self, trees: CountTrees, roots: np.ndarray, ranks: np.ndarray
    ) -> Iterator[tuple]:
        """Yield per depth the indices of ranks matching a singleton node, those still active, and their log-odds."""
        paths = pick(self.paths, ranks)
        lengths = pick(self.lengths, ranks)
        for depth, (singletons, active, run_starts, run_ids, counts) in enumerate(
            trees.walk(roots, paths, lengths)
        ):
            branches = pick(
                self._priors.branches[depth], pick(ranks, pick(active, run_starts))
            )
            yield singletons, active, pick(
                _quantize_count_odds(
                    counts, pick(self._priors.expected, branches, axis=0).T
                ),
                run_ids,
            )

    def log_probabilities(
        self,
        evidence: Answers,
        pair_indices: np.ndarray,
        symbols: np.ndarray,
        doc_offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the natural log probability of each document's symbols.

        ``pair_indices`` maps each of the documents' :meth:`pairs` to its index in ``evidence``.
        """
        ranks = pick(self.ranks, symbols)
        by_predictor = pair_indices.reshape(-1, len(symbols))
        log_probs, lengths = np.zeros(len(doc_offsets) - 1), pick(self.lengths, ranks)
        entries = (
            evidence.bounds[:-1].astype(
                np.min_scalar_type(len(evidence.values) << 8 | 2**16 - 1)
            )
            << 8
        )
        entries |= evidence.heads
        gates = [[] for _ in range(lengths.max())]
        for chunk in iter_cache_blocks(len(symbols)):
            inputs = self._inputs(
                evidence.values,
                pick(entries, by_predictor[:, chunk]),
                ranks[chunk],
                lengths[chunk],
            )
            for gate_inputs, chunk_inputs in zip(gates, inputs):
                gate_inputs.append(chunk_inputs)
        for depth, gate_inputs in enumerate(gates, 1):
            log_probs += _mix_online(gate_inputs, doc_offsets)
            active = np.flatnonzero(lengths > depth)
            lengths, doc_offsets = pick(lengths, active), np.searchsorted(
                active, doc_offsets
            )
        return log_probs

    def _inputs(
        self,
        values: np.ndarray,
        entries: np.ndarray,
        ranks: np.ndarray,
        lengths: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield each depth's log-odds, indexed by predictor and by symbol, for codes that reach that depth.

        Each entry packs the start offset of a pair's values, with the pair's header in the lowest byte.
        """
        # Exclude the escape symbol's two extra values, which are not log-odds.
        entries -= 4 * (ranks == self.ranks[-1]).astype(entries.dtype)
        for depth, odds in enumerate(self._priors.odds[: lengths.max()]):
            inputs = np.empty((len(CONTEXTS), len(ranks)), np.uint32)
            headers = entries.astype(np.uint32, copy=False)
            inputs[0] = packed_priors = pick(odds.view("<u8").ravel(), ranks)
            np.multiply(
                headers & 1, (packed_priors >> 32).astype(np.uint32), out=inputs[1:]
            )
            if depth < len(values):
                has_value = headers & 255 > 2 * depth + 1
                inputs[1:] ^= (
                    inputs[1:] ^ pick(values[depth:], (entries >> 8).astype(np.intp))
                ) * has_value
            yield inputs
            active = np.flatnonzero(lengths > depth + 1)
            entries, ranks, lengths = (
                pick(column, active) for column in (entries, ranks, lengths)
            )


def compute_escape_shares(
    evidence: Answers, pair_indices: np.ndarray, positions: np.ndarray
) -> list[np.ndarray]:
    """Return ``prob`` and ``backoff`` for the escape symbols at ``positions``, given their contexts.

    A word with context-independent probability ``p`` within that symbol has ``prob + backoff * p`` in context. Each
    predictor backs off to the earlier ones by absolute discounting (Ney, Essen and Kneser, 1994), so these sum to one.
    """
    prob = np.zeros(len(positions))
    backoff = np.ones(len(positions))
    for indices in pair_indices.reshape(len(CONTEXTS) - 1, -1):
        discounted, weight = evidence.values[
            evidence.bounds[indices[positions] + 1] - [[2], [1]]
        ].view(np.float32)
        prob = discounted + weight * prob
        backoff = weight * backoff
    return [prob, backoff]


def deduplicate_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs, sorted by context and then target, and each input pair's index into them."""
    distinct, order, is_first = _sort_pairs(pairs)
    inverse_indices = np.empty(len(order), np.int32 if len(order) < 2**31 else np.intp)
    inverse_indices[order] = assign_run_ids(is_first, inverse_indices.dtype)
    return distinct, inverse_indices


def aggregate_pair_counts(
    pairs: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and the total count of each. ``counts`` defaults to one per input pair."""
    distinct, order, is_first = _sort_pairs(pairs)
    offsets = np.flatnonzero(np.append(is_first, True))
    return distinct, np.diff(
        offsets
        if counts is None
        else pick(lengths_to_offsets(pick(counts, order)), offsets)
    )


def _sort_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs, the indices that sort all pairs, and a mask of first occurrences in sorted order."""
    if not pairs.size:
        return pairs, np.empty(0, np.intp), np.empty(0, bool)
    # Sorting plain integers is by far the fastest, so each key packs the leading context and target bits and the index.
    index_bits = pairs.shape[1].bit_length()
    min_context = pairs[0].min()
    lower_bits = index_bits + _LEADING_TARGET_BITS
    shift = 64 - int(pairs[0].max() - min_context | 1).bit_length()
    keys = np.arange(pairs.shape[1], dtype=np.uint64)
    for chunk in iter_cache_blocks(len(keys)):
        keys[chunk] |= pairs[0, chunk] - min_context << shift & 2**64 - 2**lower_bits
        keys[chunk] |= pairs[1, chunk] >> 64 - _LEADING_TARGET_BITS << index_bits
    keys.sort()
    contexts, targets = sorted_pairs = np.empty(pairs.shape, np.uint64)
    for source, row in zip(map(np.ascontiguousarray, pairs), sorted_pairs):
        for chunk in iter_cache_blocks(len(keys)):
            source.take(
                (keys[chunk] & 2**index_bits - 1).view(np.int64),
                out=row[chunk],
                mode="wrap",
            )

    # Where tied leading bits left pairs out of order, re-sort the whole tied group by its full values.
    same_context = contexts[1:] == contexts[:-1]
    inversions = np.flatnonzero(
        (contexts[1:] < contexts[:-1]) | same_context & (targets[1:] < targets[:-1])
    )
    is_tied = np.zeros(len(keys), bool)
    for n_bits, mask in (
        (lower_bits, ~same_context[inversions]),
        (index_bits, same_context[inversions]),
    ):
        prefixes = keys[inversions[mask]] >> n_bits << n_bits
        prefixes = prefixes[is_run_start(prefixes)]
        low = np.searchsorted(keys, prefixes)
        high = np.searchsorted(keys, prefixes | 2**n_bits - 1, "right")
        is_tied[
            np.arange(np.sum(high - low))
            + np.repeat(high - np.cumsum(high - low), high - low)
        ] = True
    tied = np.flatnonzero(is_tied)
    tied_order = tied[_argsort_pairs(contexts[tied], targets[tied])]
    order = np.bitwise_and(keys, 2**index_bits - 1, out=keys).view(np.int64)
    for column in (order, contexts, targets):
        column[tied] = pick(column, tied_order)

    # Deduplicate in place, since allocating an array of this size costs more than the work itself.
    is_first = is_run_start(contexts) | is_run_start(targets)
    n_distinct = 0
    for chunk in iter_cache_blocks(len(order)):
        first_indices = np.flatnonzero(is_first[chunk])
        for row in sorted_pairs:
            row[n_distinct : n_distinct + len(first_indices)] = pick(
                row[chunk], first_indices
            )
        n_distinct += len(first_indices)
    return sorted_pairs[:, :n_distinct], order, is_first


def _argsort_pairs(contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices that sort by context and then target. Optimized for nearly sorted contexts."""
    by_context = np.argsort(contexts, kind="stable")
    by_target = np.argsort(targets)
    ranks = np.empty(len(contexts), np.intp)
    n_bits = len(contexts).bit_length()
    ranks[by_context] = assign_run_ids(is_run_start(pick(contexts, by_context)))
    return pick(
        by_target,
        np.sort(pick(ranks, by_target) << n_bits | np.arange(len(ranks)))
        & 2**n_bits - 1,
    )


def _build_word_probability_lookup(
    known_roots: np.ndarray, known_hashes: np.ndarray, counts: np.ndarray
) -> Callable:
    """Build a lookup from (root, word hash) to discounted probability and backoff weight. Inputs must be sorted."""
    probs = np.maximum(counts - DISCOUNT, 0) / (
        np.bincount(known_roots, counts)[known_roots] + SMOOTHING
    )
    known_keys = known_roots << 32 | (known_hashes >> 32).view(np.int64)
    # Append sentinel entries for unknown roots and words.
    backoff_weights = np.append(1 - np.bincount(known_roots, probs), 1)
    probs, known_hashes = np.append(probs, 0), np.append(known_hashes, np.uint64(0))

    def look_up_words(roots: np.ndarray, word_hashes: np.ndarray) -> list[np.ndarray]:
        keys = roots << 32 | (word_hashes >> 32).view(np.int64)
        low, high = (
            np.searchsorted(known_keys, keys, side) for side in ("left", "right")
        )
        indices = _searchsorted_in_ranges(known_hashes, word_hashes, low, high)
        is_known = (indices < high) & (known_hashes[indices] == word_hashes)
        return [
            probs[indices] * is_known,
            backoff_weights[np.minimum(roots, len(backoff_weights) - 1)],
        ]

    return look_up_words


def _searchsorted_in_ranges(
    values: np.ndarray, queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Binary-search each query's insertion point within its own sorted range ``values[low:high]``."""
    low = low.copy()
    high = high.copy()
    active = np.arange(len(queries))
    while len(active := active[low[active] < high[active]]):
        middle = (low[active] + high[active]) // 2
        go_right = values[middle] < queries[active]
        low[active[go_right]], high[active[~go_right]] = (
            middle[go_right] + 1,
            middle[~go_right],
        )
    return low


def _quantize_count_odds(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Compute :func:`_quantize_log_odds` for a nibble from the counts matching its first zero to four bits."""

    def compute_odds(
        counts: np.ndarray, expected: np.ndarray, dtype: type
    ) -> np.ndarray:
        ratios = np.empty(expected.shape, dtype)
        ratios[:4], ratios[4:] = counts[1:], counts[:-1] - counts[1:]
        ratios /= np.ascontiguousarray(expected)
        ratios += 1
        return ratios[:4] / ratios[4:]

    # The float32 error is below 1e-4 of a quantization step, so only values near a rounding boundary need float64.
    steps = np.log(compute_odds(counts, expected, np.float32))
    steps *= STEPS_PER_NAT
    rounded = np.rint(steps)
    steps -= rounded
    values = _pack_signed_bytes(rounded)
    near_ties = np.flatnonzero(np.abs(steps, out=steps).max(axis=0) > 0.499)
    values[near_ties] = _quantize_log_odds(
        compute_odds(counts[:, near_ties], expected[:, near_ties], np.float64)
    )
    return values


def _quantize_log_odds(odds: np.ndarray) -> np.ndarray:
    """Quantize the logarithms of four rows of odds, packing each column into one value of four signed bytes."""
    return _pack_signed_bytes(np.rint(np.log(odds, dtype=np.float32) * STEPS_PER_NAT))


def _pack_signed_bytes(values: np.ndarray) -> np.ndarray:
    values = (
        values.clip(-127, 127, out=values)
        .astype(np.int8)
        .view(np.uint8)
        .astype(np.uint32)
    )
    return values[0] | values[1] << 8 | values[2] << 16 | values[3] << 24


def _mix_online(
    gate_inputs: Sequence[np.ndarray], doc_offsets: np.ndarray
) -> np.ndarray:
    """Mix and calibrate one gate's predictions for all documents in lockstep, and sum log probabilities per document.

    All log-odds are in favour of the observed bit. Every step is symmetric in the bit's value, so the
    probabilities of the two values sum to one.
    """
    n_docs = len(doc_offsets) - 1
    lengths = np.diff(doc_offsets)
    inputs = np.hstack(
        [*gate_inputs, np.zeros((len(CONTEXTS), CACHE_BLOCK_SIZE), np.uint32)]
    )
    weights = np.tile(np.array(INITIAL_WEIGHTS, np.float32)[:, None], n_docs)
    inertia = np.full_like(weights, MIXER_INERTIA)
    corrections = np.zeros((n_docs, N_CONFIDENCES), np.float32)
    correction_inertia = np.full_like(corrections, CORRECTION_INERTIA)
    log_probs = np.zeros(n_docs)
    for docs, offset, sizes, is_last_block in _iter_blocks(lengths):
        # Indexed by predictor, document and bit. Shorter blocks are padded with bits that are excluded from the sum.
        features = (
            _gather_windows(inputs, doc_offsets[docs] + offset, sizes[-1])
            .view(np.int8)
            .astype(np.float32)
        )
        logits = np.einsum("pd,pdb->db", weights[:, docs] / STEPS_PER_NAT, features)
        logits.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS, out=logits)
        signs = ((logits > 0).view(np.int8) - (logits < 0).view(np.int8)).astype(
            np.float32
        )
        n_bins = len(docs) * N_CONFIDENCES
        bins = (2 * np.abs(logits)).clip(0, N_CONFIDENCES - 1).astype(np.int32)
        bins += np.arange(0, n_bins, N_CONFIDENCES, np.int32)[:, None]
        bins = bins.astype(np.intp)
        odds_against = pick(corrections[docs].ravel(), bins)
        odds_against *= signs
        odds_against += logits
        np.exp(np.negative(odds_against, out=odds_against), out=odds_against)
        inverse_probs = 1 + odds_against
        ranges = np.arange(0, logits.size, logits.shape[1]).repeat(2)
        ranges[1::2] += 4 * sizes
        log_probs[docs] -= np.add.reduceat(np.log(inverse_probs).ravel(), ranges[:-1])[
            ::2
        ]
        if is_last_block:
            continue

        # Both updates are gradient steps on the log loss, scaled by a bound on its accumulated curvature.
        inertia[:, docs] += _sums_of_squares(features) / STEPS_PER_NAT**2 / 4
        features /= np.add(np.exp(logits, out=logits), 1, out=logits)
        weights[:, docs] += _row_sums(features) / STEPS_PER_NAT / inertia[:, docs]
        correction_inertia[docs] += (
            np.bincount(bins.ravel(), minlength=n_bins).reshape(len(docs), -1) / 4
        )
        odds_against *= signs
        odds_against /= inverse_probs
        errors = np.bincount(bins.ravel(), odds_against.ravel(), n_bins).reshape(
            len(docs), -1
        )
        corrections[docs] += errors / correction_inertia[docs]
    return log_probs


def _gather_windows(rows: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Gather ``width`` values from each start offset of each row. Each window is copied as a single item."""
    windows = np.ndarray(
        rows.size - width + 1, f"V{width * rows.itemsize}", rows, strides=rows.itemsize
    )
    return windows[np.arange(0, rows.size, rows.shape[1])[:, None] + starts][
        ..., None
    ].view(rows.dtype)


def _row_sums(values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, [0], axis=-1)[..., 0]


def _sums_of_squares(values: np.ndarray) -> np.ndarray:
    """Sum squares per row. Small integer sums are exact in any order; large ones avoid BLAS to stay reproducible."""
    sums = np.vecdot(values, values)
    if (is_large := sums >= 2**24).any():
        sums[is_large] = _row_sums(np.square(values[is_large]))
    return sums


def _iter_blocks(
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, int, np.ndarray, bool]]:
    """Yield batches of (document indices, nibble offset, ascending block sizes, whether these are the last blocks)."""
    offset, docs = 0, np.argsort(lengths)
    while len(docs := docs[lengths[docs] > offset]):
        block_size = max(offset, FIRST_BLOCK_SIZE)
        for is_last_block in (False, True):
            group = docs[(lengths[docs] <= offset + block_size) == is_last_block]
            sizes = np.minimum(lengths[group] - offset, block_size)
            end = len(group)
            while end:
                start = max(end - max(CACHE_BLOCK_SIZE // sizes[end - 1], 1), 0)
                yield group[start:end], offset, sizes[start:end], is_last_block
                end = start
        offset += block_size
