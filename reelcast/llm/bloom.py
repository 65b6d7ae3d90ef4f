"""A DataFrame-based Bloom filter for pruning non-matching rows before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of words in a filter. Each word is broadcast as a row of two longs.
MAX_WORDS = 2**22
KEYS_PER_WORD = 2
# Above this key count, even the largest filter has a false positive rate of about one in six or worse.
MAX_USEFUL_KEYS = 16 * MAX_WORDS


class BloomFilter:
    """Blocked Bloom filter on the 64-bit ``key_hash`` of about ``n_keys`` keys. Each sets four bits in one word."""

    def __init__(self, members_df: DataFrame, key_hash: Column, n_keys: int):
        # All-zero words are not stored, so a small filter can be sparse at little cost.
        n_words = min(max(n_keys // KEYS_PER_WORD, MAX_WORDS // 16), MAX_WORDS)
        word_index = F.pmod(F.shiftrightunsigned(key_hash, 24), F.lit(n_words))
        bitmask = F.lit(0)
        for shift in (0, 6, 12, 18):
            bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            bitmask = bitmask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            )
        self._words = F.broadcast(
            members_df.groupBy(word_index.alias("filter_word")).agg(
                F.bit_or(bitmask).alias("filter_bits")
            )
        )
        self._is_set = (word_index == F.col("filter_word")) & (
            bitmask.bitwiseAND(F.bitwise_not("filter_bits")) == 0
        )

    def possible_members(self, df: DataFrame) -> DataFrame:
        """Return rows that match the filter: all members plus any false positives."""
        return df.join(self._words, self._is_set, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return rows that do not match the filter, which are guaranteed non-members."""
        return df.join(self._words, self._is_set, "left_anti")
