"""A wavelet matrix over token ids, and the shard file format that stores it.

Bit plane 0 holds the most significant bit of every token. For each subsequent plane, the tokens are stably
sorted by the previous bit. Rank and select queries then map a position to its token and back, in one step
per plane and without unpacking the data.
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard

# File header: magic bytes, followed by the token, document and plane counts.
_MAGIC = b"WAVELET1"
_HEADER = struct.Struct("<8sQQQ")

# Permute tokens in blocks so that the working arrays fit in the CPU cache.
_BLOCK_SIZE = 2**15


class BitPlane:
    """A bit vector packed into 64-bit words, least significant bit first, with at least one trailing padding bit."""

    def __init__(self, words: np.ndarray, length: int):
        self.words = words
        self.length = length

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack an array of booleans."""
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, 8 * (len(bits) // 64 + 1) - len(packed))).view("<u8"),
            len(bits),
        )

    @cached_property
    def _ones_before_word(self) -> np.ndarray:
        """The rank directory. It is not serialized because it can be rebuilt in one pass."""
        popcounts = np.bitwise_count(self.words)
        return np.cumsum(popcounts, dtype=np.min_scalar_type(self.length)) - popcounts

    @cached_property
    def n_zeros(self) -> int:
        """The number of unset bits."""
        return self.length - int(self.rank(np.array([self.length]))[0])

    def unpacked(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(
            self.words.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        rank_in_word = np.bitwise_count(self.words[positions >> 6] & low_mask)
        return self._ones_before_word[positions >> 6].astype(np.int64) + rank_in_word

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        ones_before = self._ones_before_word.astype(np.int64)
        word_ranks = (
            ones_before if bit else 64 * np.arange(len(self.words)) - ones_before
        )
        word_indices = np.searchsorted(word_ranks, ranks, "right") - 1
        words = self.words[word_indices] if bit else ~self.words[word_indices]
        ranks = ranks - word_ranks[word_indices]
        bit_offsets = np.zeros(len(ranks), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            lower_counts = np.bitwise_count(
                words >> bit_offsets & np.uint64(2**width - 1)
            )
            in_upper_half = ranks >= lower_counts
            ranks = ranks - lower_counts * in_upper_half
            bit_offsets = bit_offsets + np.uint64(width) * in_upper_half
        return 64 * word_indices + bit_offsets.astype(np.int64)

    def descend(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, following the zero or one branch given by ``bits``."""
        ones_before = self.rank(positions)
        return np.where(bits, self.n_zeros + ones_before, positions - ones_before)


class WaveletMatrix:
    """A sequence of token ids that supports random access, counting and search."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from unsigned ids, with one plane per bit of the largest id."""
        planes = []
        for shift in reversed(range(int(ids.max(initial=1)).bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate(
                [
                    ids[block].compress(mask[block])
                    for mask in (~bits, bits)
                    for block in _get_block_slices(ids)
                ]
            )
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting each plane's sort."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            ids[plane.n_zeros :] |= 1 << shift
            bits = plane.unpacked()
            unsorted = np.empty_like(ids)
            offset = 0
            for mask, block in product((~bits, bits), _get_block_slices(ids)):
                (indices,) = mask[block].nonzero()
                unsorted[block][indices] = ids[offset : offset + len(indices)]
                offset += len(indices)
            ids = unsorted
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ids = 2 * ids + bits
            positions = plane.descend(bits, positions)
        return ids

    def count(
        self, tokens: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Count the occurrences of each token in the range ``[start, stop)``."""
        counts = self._sorted_place(
            tokens, self.length if stop is None else stop
        ) - self._sorted_place(tokens, start)
        return np.where(tokens >> len(self.planes) == 0, counts, 0)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        tokens = np.array([token])
        positions = self._sorted_place(tokens, 0) + np.arange(self.count(tokens)[0])
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _sorted_place(self, tokens: np.ndarray, position: int) -> np.ndarray:
        """Return the index each token would have after the final sort if it started at ``position``."""
        indices = np.full(len(tokens), position)
        for level, plane in enumerate(self.planes, 1):
            indices = plane.descend(tokens >> (len(self.planes) - level) & 1, indices)
        return indices


def _get_block_slices(ids: np.ndarray) -> list[slice]:
    return [
        slice(start, start + _BLOCK_SIZE) for start in range(0, len(ids), _BLOCK_SIZE)
    ]


@dataclass(frozen=True)
class Shard:
    """A group of complete documents: their ids, their token offsets and the token sequence.

    A shard file is a header followed by one checksummed Zstandard frame. The frame holds the planes, offsets
    and document ids as little-endian 64-bit words, then a null mask with one byte per document (1 for a null id).
    """

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize to the shard file format."""
        sections = [plane.words for plane in self.tokens.planes] + [
            self.bounds.astype("<i8"),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        header = _HEADER.pack(
            _MAGIC, self.tokens.length, len(self.doc_ids), len(self.tokens.planes)
        )
        return header + zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join(sections)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard file. Raise an error if it is corrupt or in another format."""
        magic, n_tokens, n_docs, n_planes = _HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        body = np.frombuffer(zstandard.decompress(content[_HEADER.size :]), np.uint8)
        section_ends = 8 * np.cumsum(
            [n_planes * (n_tokens // 64 + 1), n_docs + 1, n_docs]
        )
        planes, offsets, doc_ids, is_null = np.split(body, section_ends)
        tokens = WaveletMatrix(
            [
                BitPlane(words, n_tokens)
                for words in planes.view("<u8").reshape(n_planes, -1)
            ]
        )
        return cls(
            pa.array(doc_ids.view("<i8"), mask=is_null.view(bool)),
            offsets.view("<i8"),
            tokens,
        )
