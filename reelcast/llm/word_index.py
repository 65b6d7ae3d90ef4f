"""Vectorized word lookup in a fixed vocabulary, using a hash table that is built once.

Arrow rebuilds its hash table on every call, which would rehash the whole vocabulary for each slice of text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelcast.llm.words import iter_cache_blocks, pick, utf8_bytes

# A key is a word's first 15 bytes plus its length, capped at this value, so all shorter words have unique keys.
_LONG_WORD_BYTES = 16
_KEY_MASKS = (
    np.tri(_LONG_WORD_BYTES + 1, _LONG_WORD_BYTES, -1, np.uint8)
    * np.uint8([255] * (_LONG_WORD_BYTES - 1) + [0])
).view(np.uint64)
_SLOTS_PER_WORD = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordIndex:
    """A hash index of distinct words. Slots hold the indices of short words, with linear probing on collisions.

    Empty slots hold the vocabulary size, which indexes a sentinel key that matches no word.
    """

    keys: np.ndarray
    slots: np.ndarray
    long_words: pa.Array
    long_places: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "WordIndex":
        """Build an index from an array of distinct words."""
        windows, offsets = _get_byte_windows(words)
        keys = _build_keys(windows, offsets[:-1], offsets[1:])
        is_long = np.diff(offsets) >= _LONG_WORD_BYTES
        slots = np.full(
            2 ** (_SLOTS_PER_WORD * max(len(words), 1) - 1).bit_length(),
            len(words),
            np.int32,
        )
        pending = np.flatnonzero(~is_long)
        target_slots = _hash_to_slots(keys[~is_long], len(slots))
        while len(pending):
            is_free = slots[target_slots] == len(words)
            slots[target_slots[is_free]] = pending[is_free]
            has_collision = slots[target_slots] != pending
            pending = pending[has_collision]
            target_slots = (target_slots[has_collision] + 1) % len(slots)
        keys = np.vstack([keys, np.full(2, 2**64 - 1, np.uint64)])
        return cls(
            keys,
            slots,
            words.filter(is_long),
            np.append(np.flatnonzero(is_long), len(words)),
        )

    def places_of(self, words: pa.Array, step: int = 1) -> np.ndarray:
        """Return the vocabulary index of every ``step``-th element, or the vocabulary size if it is not found."""
        windows, offsets = _get_byte_windows(words)
        starts, ends = offsets[:-1:step], offsets[1::step]
        indices = np.empty(len(starts), np.int32)
        for block in iter_cache_blocks(len(indices)):
            indices[block] = self._find(
                _build_keys(windows, starts[block], ends[block])
            )
        if len(long_positions := np.flatnonzero(ends - starts >= _LONG_WORD_BYTES)):
            matches = pc.index_in(
                words.take(step * long_positions), value_set=self.long_words
            )
            indices[long_positions] = self.long_places[matches.fill_null(-1).to_numpy()]
        return indices

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots = _hash_to_slots(keys, len(self.slots))
        indices, pending = self._probe(keys, slots)
        while len(pending):
            slots[pending] += 1
            indices[pending], collisions = self._probe(
                pick(keys, pending, axis=0), pick(slots, pending)
            )
            pending = pick(pending, collisions)
        return indices

    def _probe(
        self, keys: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index stored in each slot, and the positions of the keys that collide with another word."""
        indices = pick(self.slots, slots)
        is_mismatch = (pick(self.keys, indices, axis=0) != keys).view(np.uint16)[
            :, 0
        ] != 0
        return indices, np.flatnonzero(is_mismatch & (indices != len(self.keys) - 1))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. Hashing is vectorized except for long words."""
    windows, offsets = _get_byte_windows(words)
    keys = _build_keys(windows, offsets[:-1], offsets[1:])
    long_positions = np.flatnonzero(np.diff(offsets) >= _LONG_WORD_BYTES)
    hashes = _splitmix64(_splitmix64(keys[:, 0]) ^ keys[:, 1])
    long_words = (
        words.take(long_positions)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes[long_positions] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(long_words)
    )
    return hashes


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step (Steele, Lea and Flood, 2014), a bijective mixer with full avalanche."""
    values = values + _HASH_MULTIPLIER
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _get_byte_windows(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 16-byte sliding windows over the concatenated words, and the byte offsets of each word."""
    data, offsets = utf8_bytes(words)
    padded = np.append(data, np.zeros(_LONG_WORD_BYTES, np.uint8))
    return np.ndarray(len(data) + 1, f"V{_LONG_WORD_BYTES}", padded, strides=1), offsets


def _build_keys(
    windows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    keys = windows[starts].view(np.uint64).reshape(-1, 2)
    lengths = np.minimum(ends - starts, _LONG_WORD_BYTES)
    keys &= pick(_KEY_MASKS, lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def _hash_to_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    return (
        (keys[:, 0] * _HASH_MULTIPLIER + keys[:, 1]) * _HASH_MULTIPLIER
        >> 65 - n_slots.bit_length()
    ).view(np.int64)
