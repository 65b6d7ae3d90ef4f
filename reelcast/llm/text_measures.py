"""Per-text metrics for quality rules, computed lazily and cached."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelcast.llm.words import (
    Parts,
    lengths_to_offsets,
    make_byte_lookup,
    count_per_segment,
    split_words,
    utf8_bytes,
)

_IS_SYMBOL = make_byte_lookup(b"#*$%&|<>")
_IS_CAPITAL = make_byte_lookup(string.ascii_uppercase.encode())


class Texts:
    """A batch of non-null texts. Each metric is an array with one value per text.

    Words are split on ASCII whitespace and compared without normalization.
    """

    def __init__(self, values: pa.Array):
        self.values = values

    def __len__(self) -> int:
        return len(self.values)

    def where(self, mask: np.ndarray) -> "Texts":
        """Filter the texts by a boolean mask, preserving their cached metrics, words and lines."""
        subset = Texts(self.values.filter(mask))
        for name, cached in vars(self).items():
            if isinstance(cached, np.ndarray):
                setattr(subset, name, cached[mask])
            elif isinstance(cached, Parts):
                setattr(
                    subset,
                    name,
                    Parts(
                        cached.values.filter(mask[cached.owners]),
                        lengths_to_offsets(cached.counts[mask]),
                    ),
                )
        return subset

    @cached_property
    def words(self) -> Parts:
        """The words, dictionary-encoded."""
        words = split_words(self.values)
        return Parts(pc.dictionary_encode(words.values), words.bounds)

    @cached_property
    def lines(self) -> Parts:
        """The non-blank lines."""
        lines = Parts.of_lists(pc.split_pattern(self.values, "\n"))
        has_word = (
            pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
        )
        return Parts(
            lines.values.filter(has_word),
            lengths_to_offsets(count_per_segment(has_word, lines.bounds)),
        )

    @cached_property
    def n_words(self) -> np.ndarray:
        """Number of words, including duplicates."""
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total length of all words, in code points."""
        return self.sum_over_words(pc.utf8_length(self.words.values.dictionary))

    @cached_property
    def n_lettered_words(self) -> np.ndarray:
        """Number of words containing at least one Unicode letter."""
        return self.sum_over_words(
            pc.match_substring_regex(self.words.values.dictionary, r"\pL")
        )

    @cached_property
    def n_bytes(self) -> np.ndarray:
        """Text length in UTF-8 bytes."""
        return pc.binary_length(self.values).to_numpy().astype(np.int64)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of symbols typical of markup and spam."""
        return self._count_bytes(_IS_SYMBOL)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        """Number of uppercase ASCII letters."""
        return self._count_bytes(_IS_CAPITAL)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        distinct_lines, line_ids = self.lines.numbered()
        text_idx = self.lines.owners
        _, first_occurrences = np.unique(
            text_idx * len(distinct_lines) + line_ids, return_index=True
        )
        return self.lines.counts - np.bincount(
            text_idx[first_occurrences], minlength=len(self)
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a trigram that repeats within the text, including its first occurrence."""
        word_ids = self.words.values.indices.to_numpy()
        vocab_size = len(self.words.values.dictionary)
        text_idx = self.words.owners
        starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
        # Group trigrams one word at a time, pruning those whose prefix is already unique.
        groups = text_idx[starts]
        for offset in range(3):
            keys = groups * vocab_size + word_ids[starts + offset]
            _, groups, group_sizes = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            is_repeated = group_sizes[groups] > 1
            starts = starts[is_repeated]
            groups = groups[is_repeated]
        is_covered = np.zeros(len(word_ids), bool)
        is_covered[starts[:, None] + np.arange(3)] = True
        return count_per_segment(is_covered, self.words.bounds)

    def sum_over_words(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum a number or flag over each text's words, given one value per entry in the word dictionary."""
        word_values = vocab_values.to_numpy(zero_copy_only=False)[
            self.words.values.indices.to_numpy()
        ]
        return np.diff(lengths_to_offsets(word_values)[self.words.bounds])

    def _count_bytes(self, byte_lookup: np.ndarray) -> np.ndarray:
        content, offsets = utf8_bytes(self.values)
        return count_per_segment(byte_lookup[content], offsets)
