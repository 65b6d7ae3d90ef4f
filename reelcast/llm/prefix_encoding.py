"""Compute the byte-level BPE token count of every prefix of a text by dynamic programming.

Counts are not monotonic: appending a character can merge several tokens into one. However, a token sequence is
the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes (Berglund and
van der Merwe, 2023). So exactly one of the tokens ending at a given byte can follow the last token of the
preceding prefix, and the count at that byte is that prefix's count plus one.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from reelcast.llm.tokens import ChunkCache, load_tokenizer
from reelcast.llm.words import lengths_to_offsets

PAIR_CACHE_SIZE = 2**18

# Prefix endings that pre-tokenize differently from the full text: the last character of a whitespace run,
# which would otherwise attach to the next word, and the middle of a contraction such as 're.
_IRREGULAR_ENDS = r"\s\s(?=\S)|\s[\x1c-\x1f]|'[rvl]"


def check_supported(definition: str) -> None:
    """Raise ``ValueError`` unless the tokenizer is a plain BPE with byte-level pre-tokenization and no normalizer."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        config["normalizer"]
        or (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
            model["type"],
        )
        != ("ByteLevel", True, "BPE")
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")


class PrefixCounter:
    """Compute prefix token counts that match the tokenizer's ``encode(prefix, add_special_tokens=False)``.

    A piece is a segment that the pre-tokenizer passes to the BPE model, represented with one character per byte.
    """

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._irregular = re.compile(f"({self._special.pattern})|{_IRREGULAR_ENDS}")
        vocab = set(tokenizer.get_vocab(with_added_tokens=False)) - set(special_tokens)
        # Map each token prefix to its suffixes that are in the vocabulary, longest first.
        self._endings = {
            prefix: tuple(
                prefix[start:]
                for start in range(len(prefix))
                if prefix[start:] in vocab
            )
            for prefix in {
                token[:length] for token in vocab for length in range(len(token) + 1)
            }
        }
        self._can_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._cache = ChunkCache(self._chunk_changes, pa.int16())

    def changes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the change in prefix token count at each character, and the offsets of each text."""
        return self._cache.expand(texts)

    def _chunk_changes(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, chunks), np.int64)
        offsets = lengths_to_offsets(lengths)
        splits = [self._split(chunk) for chunk in chunks]
        pieces = [piece for split in splits for piece, _ in split]
        counts = self._piece_counts(pieces)

        counts_by_byte = np.fromiter(
            chain.from_iterable(map(counts.__getitem__, pieces)), np.int64
        )
        piece_offsets = lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))
        counts_by_byte += np.repeat(
            lengths_to_offsets(counts_by_byte[piece_offsets[1:] - 1])[:-1],
            np.diff(piece_offsets),
        )
        utf8_bytes = np.frombuffer("".join(chunks).encode() + b" ", np.uint8)
        prefix_counts = np.concatenate(
            [[0], counts_by_byte[utf8_bytes[1:] & 0xC0 != 0x80]]
        )

        for i, chunk in enumerate(chunks):
            if self._irregular.search(chunk):
                self._recount_irregular(
                    chunk, splits[i], prefix_counts[offsets[i] : offsets[i + 1] + 1]
                )
        return np.diff(prefix_counts).astype(np.int16), lengths

    def _recount_irregular(
        self, chunk: str, split: list, prefix_counts: np.ndarray
    ) -> None:
        """Correct ``prefix_counts`` in place for prefixes that pre-tokenize differently from the full chunk.

        The trailing pieces are recounted and added to the count of the pieces shared with the full chunk.
        """
        piece_starts = [start for _, (start, _) in split]
        original_counts = prefix_counts.copy()
        for match in self._irregular.finditer(chunk):
            for end in range(match.start() + 1, match.end() + 1):
                recount_start = piece_starts[max(bisect_left(piece_starts, end) - 2, 0)]
                pieces = [piece for piece, _ in self._split(chunk[recount_start:end])]
                counts = self._piece_counts(pieces)
                prefix_counts[end] = original_counts[recount_start] + sum(
                    counts[piece][-1] for piece in pieces
                )

    def _split(self, text: str) -> list[tuple[str | bytes, tuple[int, int]]]:
        """Pre-tokenize the text into pieces with their character ranges. Special tokens are returned as bytes."""
        pieces, offset = [], 0
        for match in self._special.finditer(text):
            pieces += self._split_plain(text[offset : match.start()], offset)
            pieces.append((match[0].encode(), match.span()))
            offset = match.end()
        return pieces + self._split_plain(text[offset:], offset)

    def _split_plain(self, text: str, offset: int) -> list[tuple[str, tuple[int, int]]]:
        pieces = self._splitter.pre_tokenize_str(text)
        return (
            [(piece, (offset + start, offset + end)) for piece, (start, end) in pieces]
            if offset
            else pieces
        )

    def _piece_counts(
        self, pieces: Iterable[str | bytes]
    ) -> dict[str | bytes, list[int]]:
        """Return the token count after each byte of each piece.

        Pieces are processed in sorted order to reuse the DP table for the prefix shared with the previous piece.
        """
        unique_pieces = set(pieces)
        results = {
            piece: [1] * len(piece)
            for piece in unique_pieces
            if isinstance(piece, bytes)
        }
        suffix_tokens = self._endings
        can_follow = self._can_follow
        # DP state by prefix length: the longest suffix that starts a token, the last token, and the token count.
        previous_piece = ""
        suffixes = [""]
        last_tokens = [""]
        counts = [0]
        for piece in sorted(unique_pieces - results.keys()):
            common_len = 0
            max_common_len = min(len(piece), len(previous_piece))
            while (
                common_len < max_common_len
                and piece[common_len] == previous_piece[common_len]
            ):
                common_len += 1
            del (
                suffixes[common_len + 1 :],
                last_tokens[common_len + 1 :],
                counts[common_len + 1 :],
            )
            for byte in piece[common_len:]:
                suffix = suffixes[-1] + byte
                while suffix not in suffix_tokens:
                    suffix = suffix[1:]
                for token in suffix_tokens[suffix]:
                    if can_follow(last_tokens[-len(token)], token):
                        break
                else:
                    raise ValueError(
                        f"the tokenizer's merges give no encoding of {piece!r}"
                    )
                suffixes.append(suffix)
                counts.append(counts[-len(token)] + 1)
                last_tokens.append(token)
            previous_piece, results[piece] = piece, counts[1:]
        return results

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether ``left + right`` encodes back to the same tokens. ``left`` is empty at the start of a piece."""
        encoded = self._model.tokenize(left + right)
        return len(encoded) == 1 + bool(left) and encoded[-1].value == right


@lru_cache(maxsize=1)
def worker_counter(definition: str) -> PrefixCounter:
    """Return the cached ``PrefixCounter`` shared by a worker's tasks."""
    return PrefixCounter(definition)
