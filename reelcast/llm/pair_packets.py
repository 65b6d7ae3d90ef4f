"""Compact binary serialization of sorted (context, target) pairs, their counts and their lookup results.

Each pair is encoded as a 24-bit header: the top 19 bits of its target, two flags and a small count. Extra
columns hold only what does not fit in the header: context deltas, the low bits (tail) of targets, and large
counts. These are mostly incompressible hashes, so they are just trimmed to the required byte width.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import zstandard

from reelcast.llm.words import (
    lengths_to_offsets,
    iter_cache_blocks,
    pick,
    assign_run_ids,
    is_run_start,
)

_TAIL_BITS = 45
_FLAG_BITS = 5
_NEW_CONTEXT = 16
_HAS_TAIL = 8
_LARGE_COUNT = 7
_LARGE_DELTA = 2**48 - 1
# Column widths in bytes: three header bytes, delta, tail, large delta and large count. Headers are split by byte
# because whole headers often repeat, which slows Spark's shuffle compression considerably for little gain.
_WIDTHS = (1, 1, 1, 6, 6, 8, 8)
_SIZES = struct.Struct(f"<{len(_WIDTHS)}I")
_ARRAY_HEADER = struct.Struct("<cI")
# Hashes and log-odds rarely repeat, so keep the match search short. The savings come from entropy coding.
_ZSTD_PARAMS = {"strategy": zstandard.STRATEGY_FAST, "hash_log": 6, "min_match": 7}


@dataclass(frozen=True)
class Answers:
    """Lookup results: a flag and a few 32-bit values per pair. ``heads`` stores ``2 * n_values + flag``."""

    heads: np.ndarray
    values: np.ndarray

    @classmethod
    def unpack(cls, packets: Iterable[bytes]) -> "Answers":
        """Deserialize one or more packets and concatenate their results."""
        return cls(*map(np.concatenate, zip(*unpack_arrays(packets))))

    @cached_property
    def bounds(self) -> np.ndarray:
        """The start offset of each pair's values, followed by the final end offset."""
        return lengths_to_offsets(self.heads >> 1)

    def pack(self, indices: np.ndarray, packet_sizes: Sequence[int]) -> list[bytes]:
        """Serialize the results at ``indices``. ``packet_sizes`` gives the number of results in each packet."""
        headers = pick(self.heads, indices)
        offsets = lengths_to_offsets(headers >> 1)
        shifts = np.repeat(pick(self.bounds, indices) - offsets[:-1], headers >> 1)
        values = pick(self.values, np.arange(offsets[-1]) + shifts)
        ranges = pairwise(lengths_to_offsets(packet_sizes).tolist())
        return list(
            pack_arrays(
                (headers[start:end], values[offsets[start] : offsets[end]])
                for start, end in ranges
            )
        )


def pack_pairs(
    pairs: np.ndarray, counts: np.ndarray, starts: Sequence[int] = (0,)
) -> list[bytes]:
    """Serialize pairs and their counts, beginning a new packet at each index in ``starts``."""
    contexts, targets = pairs
    starts = np.asarray(starts)
    is_new_context = is_run_start(contexts)
    is_new_context[starts] = True
    header_bytes = np.empty((3, len(targets)), np.uint8)
    has_tail = np.empty(len(targets), bool)
    for block in iter_cache_blocks(len(targets)):
        has_tail[block] = targets[block] << 64 - _TAIL_BITS != 0
        flags = (
            is_new_context[block].view(np.uint8) * _NEW_CONTEXT
            | has_tail[block].view(np.uint8) * _HAS_TAIL
        )
        flags |= counts[block].clip(0, _LARGE_COUNT).astype(np.uint8)
        headers = (targets[block] >> _TAIL_BITS).astype(np.uint32) << _FLAG_BITS | flags
        header_bytes[0, block], header_bytes[1, block], header_bytes[2, block] = (
            headers,
            headers >> 8,
            headers >> 16,
        )
    context_idx, tail_idx, large_count_idx = (
        np.flatnonzero(mask)
        for mask in (is_new_context, has_tail, counts >= _LARGE_COUNT)
    )
    bounds = np.append(starts, len(targets))
    deltas = pick(contexts, context_idx)
    deltas[1:] = deltas[1:] - deltas[:-1]
    deltas[np.searchsorted(context_idx, starts)] = contexts[starts]
    large_delta_idx = np.flatnonzero(deltas >= _LARGE_DELTA)
    large_deltas, deltas[large_delta_idx] = deltas[large_delta_idx], _LARGE_DELTA

    columns = (
        *header_bytes,
        _pack_uint48(deltas),
        _pack_uint48(targets[tail_idx] & 2**_TAIL_BITS - 1),
        large_deltas,
    )
    columns = [
        column.view(np.uint8).data
        for column in (*columns, counts[large_count_idx].astype(np.uint64))
    ]
    offsets = np.column_stack(
        [bounds] * 3
        + [
            np.searchsorted(idx, bounds)
            for idx in (
                context_idx,
                tail_idx,
                context_idx[large_delta_idx],
                large_count_idx,
            )
        ]
    )
    return [
        b"".join(
            [
                _SIZES.pack(*sizes),
                *(
                    column[start:end]
                    for column, start, end in zip(columns, *byte_bounds)
                ),
            ]
        )
        for sizes, byte_bounds in zip(
            np.diff(offsets, axis=0).tolist(), pairwise((offsets * _WIDTHS).tolist())
        )
    ]


def pair_count(packet: bytes) -> int:
    """Return the number of pairs in a packet."""
    return _SIZES.unpack_from(packet)[0]


def unpack_pairs(packets: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize any number of packets and return their concatenated pairs and counts."""
    columns = [[] for _ in _WIDTHS]
    for packet in map(memoryview, packets):
        start = _SIZES.size
        for column, width, size in zip(columns, _WIDTHS, _SIZES.unpack_from(packet)):
            column.append(packet[start : start + width * size])
            start += width * size
    *headers, deltas, tails, large_deltas, large_counts = map(b"".join, columns)
    flags, middle_bytes, high_bytes = (
        np.frombuffer(buffer, np.uint8) for buffer in headers
    )
    headers = (high_bytes.astype(np.uint32) << 8 | middle_bytes) << 8 | flags
    deltas = _unpack_uint48(deltas)
    tails = _unpack_uint48(tails)
    deltas[np.flatnonzero(deltas == _LARGE_DELTA)] = np.frombuffer(
        large_deltas, np.uint64
    )

    # Delta encoding restarts from zero in each packet, so subtract the previous packet's total from the
    # first delta. The sums wrap around on overflow.
    packet_starts = lengths_to_offsets(
        [len(buffer) // _WIDTHS[3] for buffer in columns[3] if buffer]
    )[:-1]
    deltas[packet_starts[1:]] -= np.add.reduceat(deltas, packet_starts)[:-1]
    pairs = np.empty((2, len(headers)), np.uint64)
    deltas.cumsum(out=deltas).take(
        assign_run_ids(flags & _NEW_CONTEXT != 0), out=pairs[0], mode="wrap"
    )
    np.left_shift(headers >> _FLAG_BITS, np.uint64(_TAIL_BITS), out=pairs[1])
    pairs[1][np.flatnonzero(flags & _HAS_TAIL != 0)] |= tails
    counts = (flags & _LARGE_COUNT).astype(np.int64)
    counts[np.flatnonzero(flags & _LARGE_COUNT == _LARGE_COUNT)] = np.frombuffer(
        large_counts, np.uint64
    )
    return pairs, counts


def pack_arrays(groups: Iterable[Sequence[np.ndarray]]) -> Iterator[bytes]:
    """Yield one compressed packet for each group of 1-D numeric arrays."""
    compress = _create_compressor().compress
    for arrays in groups:
        compressed = (
            (array.dtype.char.encode(), compress(array.data)) for array in arrays
        )
        yield b"".join(
            _ARRAY_HEADER.pack(dtype_code, len(payload)) + payload
            for dtype_code, payload in compressed
        )


def unpack_arrays(packets: Iterable[bytes]) -> Iterator[list[np.ndarray]]:
    """Yield the decompressed arrays of each packet."""
    decompress = zstandard.ZstdDecompressor().decompress
    for packet in map(memoryview, packets):
        arrays = []
        while packet:
            (dtype_code, size), packet = (
                _ARRAY_HEADER.unpack_from(packet),
                packet[_ARRAY_HEADER.size :],
            )
            arrays.append(np.frombuffer(decompress(packet[:size]), dtype_code))
            packet = packet[size:]
        yield arrays


def _pack_uint48(values: np.ndarray) -> np.ndarray:
    """Pack the low six bytes of each 64-bit value."""
    packed = np.empty(3 * len(values), "<u2")
    for word_idx in range(3):
        packed[word_idx::3] = values.view("<u2")[word_idx::4]
    return packed


def _unpack_uint48(buffer: bytes) -> np.ndarray:
    return np.ndarray(len(buffer) // 6, "<u8", buffer + bytes(8), strides=6) & 2**48 - 1


def _create_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    )
