"""Vectorized word splitting and flat-array helpers for batches of text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Items per block, sized so that the working arrays fit in the CPU cache. This affects performance only.
CACHE_BLOCK_SIZE = 2**14


@dataclass(frozen=True)
class Parts:
    """A ragged array of text parts. The parts of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Parts":
        """Build from an array with one list per text. Null lists are treated as empty."""
        return cls(
            lists.flatten(),
            lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of parts in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each part belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the parts, returning the distinct values and each part's index into them."""
        encoded = pc.dictionary_encode(self.values)
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array) -> Parts:
    """Split each text into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return Parts.of_lists(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def split_words_and_whitespace(texts: pa.Array) -> Parts:
    """Split like :func:`split_words`, but follow each word with its trailing whitespace. Avoids per-word copies."""
    data, text_offsets = utf8_bytes(
        pc.binary_join_element_wise(texts, *pa.array(["", " "], texts.type))
    )
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    part_offsets = np.append(np.flatnonzero(np.diff(in_word, prepend=False)), len(data))
    parts = pa.LargeStringArray.from_buffers(
        len(part_offsets) - 1, pa.py_buffer(part_offsets), pa.py_buffer(data)
    )
    return Parts(parts, np.searchsorted(part_offsets, text_offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at zero and ending with the total length."""
    offsets = np.empty(len(lengths) + 1, np.int64)
    offsets[0], offsets[1:] = 0, lengths
    return offsets.cumsum(out=offsets)


def iter_cache_blocks(
    length: int, block_size: int = CACHE_BLOCK_SIZE
) -> Iterator[slice]:
    """Yield consecutive slices of ``block_size`` that cover ``length`` items."""
    return (slice(start, start + block_size) for start in range(0, length, block_size))


def pick(values: np.ndarray, indexer: np.ndarray, axis: int = -1) -> np.ndarray:
    """Select values by index or boolean mask. Indices wrap around, which is faster than bounds checking."""
    return values.take(
        np.flatnonzero(indexer) if indexer.dtype == bool else indexer, axis, mode="wrap"
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def assign_run_ids(is_start: np.ndarray, dtype: type = np.intp) -> np.ndarray:
    """Assign each item a zero-based run id, given a mask of run starts."""
    run_ids = is_start.astype(dtype)
    run_ids[:1] = 0
    return run_ids.cumsum(dtype=dtype, out=run_ids)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def find_indices(values: pa.Array, dictionary: pa.Array) -> np.ndarray:
    """Return each value's index in the larger ``dictionary`` array, or -1 if absent. ``values`` must be distinct."""
    # Arrow builds its hash table from the value set, so pass the smaller array as ``value_set``.
    value_indices = pc.index_in(dictionary, value_set=values).fill_null(-1).to_numpy()
    hits = np.flatnonzero(value_indices >= 0)
    indices = np.full(len(values), -1)
    indices[value_indices[hits]] = hits
    return indices


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and the byte offsets of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))
