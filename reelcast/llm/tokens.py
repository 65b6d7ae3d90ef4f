"""Exact tokenization with a cache, so that repeated words are encoded only once.

The supported tokenizers never merge a word with the whitespace that follows it. Text can therefore be split
into chunks at those boundaries and tokenized chunk by chunk. Most chunks repeat, so each worker caches the results.
"""

import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelcast.llm.words import (
    Parts,
    lengths_to_offsets,
    make_byte_lookup,
    find_indices,
    utf8_bytes,
)

CACHE_BYTES = 48 * 2**20
CHUNKS_PER_CALL = 128

_IS_SPACE = make_byte_lookup(string.whitespace.encode())
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
_PROBE_CHUNKS = (
    "It's",
    "  a",
    "\tprobe,",
    "\n\nwith",
    " 12",
    " cafés\xa0 and",
    " \u0301marks.",
    " ",
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """Read a ``tokenizers`` file to send to tasks. Raise ``ValueError`` if chunking changes the tokenizer's output."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(definition)
    unchunked, *chunks = tokenizer.encode_batch(
        ["".join(_PROBE_CHUNKS), *_PROBE_CHUNKS], add_special_tokens=False
    )
    if unchunked.ids != [token for chunk in chunks for token in chunk.ids]:
        raise ValueError(
            f"the tokenizer in {path} does not treat words independently of each other"
        )
    return definition


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is off by default because a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_chunks(texts: pa.Array) -> Parts:
    """Split texts wherever ASCII whitespace follows a non-whitespace character."""
    data, text_offsets = utf8_bytes(texts)
    candidates = np.flatnonzero((data[1:] <= 32) & (data[:-1] > 32)) + 1
    suffixes = (
        data[np.maximum(candidates - 2, 0)].astype(np.uint16) << 8
        | data[candidates - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = _IS_SPACE[data[candidates]] & ~np.isin(
        suffixes, _UNICODE_SPACE_SUFFIXES
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return Parts(chunks, np.searchsorted(chunk_offsets, text_offsets))


class ChunkCache:
    """Caches numeric results per chunk. On a miss, ``compute`` returns the flat values and their count per chunk."""

    def __init__(
        self,
        compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        value_type: pa.DataType,
    ):
        self.compute = compute
        self.chunks = pa.array([], pa.large_string())
        self.results = pa.array([], pa.large_list(value_type))
        self.uses = np.zeros(0, np.int32)

    def expand(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for all texts as a flat array, along with the offsets of each text."""
        chunks = split_chunks(texts)
        unique_chunks, chunk_ids = chunks.numbered()
        cache_indices = find_indices(unique_chunks, self.chunks)
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self.chunks) + np.arange(len(misses))
            self._add(unique_chunks.take(misses))
        self.uses[cache_indices] += 1
        results = self.results.take(cache_indices).take(chunk_ids)
        while self.chunks.nbytes + self.results.nbytes > CACHE_BYTES:
            self._forget_rare_chunks()
        return results.values.to_numpy(), results.offsets.to_numpy()[chunks.bounds]

    def _add(self, chunks: pa.Array) -> None:
        values, lengths = self.compute(chunks.to_numpy(zero_copy_only=False).tolist())
        self.chunks = pa.concat_arrays([self.chunks, chunks])
        self.results = pa.concat_arrays(
            [
                self.results,
                pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), values),
            ]
        )
        self.uses = np.concatenate([self.uses, np.zeros(len(chunks), np.int32)])

    def _forget_rare_chunks(self) -> None:
        keep_mask = self.uses > 1
        self.chunks, self.results = self.chunks.filter(keep_mask), self.results.filter(
            keep_mask
        )
        self.uses = self.uses[keep_mask] // 2


class Encoder:
    """A caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.id_type = np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        self.cache = ChunkCache(self._encode_chunks, pa.from_numpy_dtype(self.id_type))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and the offsets of each text, appending ``end_id`` to each text if given."""
        ids, offsets = self.cache.expand(texts)
        if end_id is None:
            return ids, offsets
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and the token count per chunk.

        Chunks whose boundaries survive concatenation are batched into one tokenizer call, which is much
        cheaper. Character offsets map each token back to its chunk.
        """
        batch_starts = [
            i
            for i, chunk in enumerate(chunks)
            if i % CHUNKS_PER_CALL == 0
            or chunk[0] not in string.whitespace
            or chunks[i - 1][-1].isspace()
        ]
        ids, token_offsets, token_counts = [], [], []
        for start, end in pairwise([*batch_starts, len(chunks)]):
            encoding = self.tokenizer.encode(
                "".join(chunks[start:end]), add_special_tokens=False
            )
            ids += encoding.ids
            token_offsets += map(itemgetter(0), encoding.offsets)
            token_counts.append(len(encoding))
        chunk_offsets = lengths_to_offsets(np.fromiter(map(len, chunks), np.int64))
        chunk_ids = (
            np.searchsorted(
                chunk_offsets,
                np.repeat(chunk_offsets[batch_starts], token_counts) + token_offsets,
                "right",
            )
            - 1
        )
        return np.array(ids, self.id_type), np.bincount(
            chunk_ids, minlength=len(chunks)
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the cached encoder shared by all tasks on a worker."""
    return Encoder(definition)


def ids_as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between consecutive offsets as one binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
