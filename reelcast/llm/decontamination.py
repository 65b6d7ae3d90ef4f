"""Detect benchmark passages in training documents, tolerating word substitutions, using only DataFrame operations.

A spaced seed is a mask such as ``110111``: tokens at its ones are hashed and tokens at its zeros are ignored.
Both sides are hashed at every position with every mask and joined on the hash. Each hit is then verified by
comparing the surrounding tokens. The masks form a lossless family (Kucherov, Noé and Roytberg, 2005): for any
placement of substitutions in a window, at least one mask avoids them all, so there are no false negatives.
"""

from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.bloom import BloomFilter
from reelcast.llm.corpus import document_key, apply_decisions
from reelcast.operators.joins import join_skewed
from reelcast.sources.tables import materialize, materialize_with_cleanup

TOKEN = r"[\p{L}\p{M}\p{N}]+"
# A seed with more benchmark occurrences than this is a hot key, and its join key is extended by one token.
MAX_PLAIN_PARTNERS = 32


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed masks that detect ``window`` aligned tokens with at most ``max_substitutions`` mismatches.

    Shorter items allow proportionally fewer mismatches. Items below ``min_tolerant_tokens`` must match exactly.
    """

    masks: tuple[str, ...] = ("111011", "110111", "1100001011")
    window: int = 13
    max_substitutions: int = 3
    min_tolerant_tokens: int = 8

    def __post_init__(self):
        if not 0 <= self.max_substitutions < self.window <= 31:
            raise ValueError(
                "a window has up to 31 tokens, and more than its substitutions"
            )
        for mask in self.masks:
            if (
                not set(mask) <= {"0", "1"}
                or mask.strip("0") != mask
                or not 1 <= len(mask) <= self.window
            ):
                raise ValueError(
                    f"a mask consists of 0 and 1, starts and ends with 1 and fits the window: {mask!r}"
                )
        if (positions := self._missed(self.window, self.max_substitutions)) is not None:
            raise ValueError(
                f"the masks miss a window with substitutions at {positions}"
            )

    def _missed(self, length: int, n_substitutions: int) -> tuple[int, ...] | None:
        """Return substitution positions within ``length`` tokens that no mask can avoid, or None if there are none."""
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        for positions in combinations(range(length), n_substitutions):
            substitution_bits = sum(
                1 << (length - 1 - position) for position in positions
            )
            if all(mask & substitution_bits for mask in shifted_masks):
                return positions
        return None

    def substitutions_in(self, length: int) -> int:
        """Return the number of substitutions allowed in ``length`` tokens, for lengths up to the window size."""
        is_tolerant = length >= min(self.min_tolerant_tokens, self.window)
        return length * self.max_substitutions // self.window if is_tolerant else 0

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return these masks if lossless for ``length`` tokens, else a mask for the longest guaranteed exact run."""
        n_substitutions = self.substitutions_in(length)
        if self._missed(length, n_substitutions) is None:
            return self.masks
        return ("1" * (length // (n_substitutions + 1)),)

    @property
    def reach(self) -> int:
        """Maximum offset, in tokens, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    min_item_tokens: int = 1,
) -> DataFrame:
    """Return one row per overlap between a document and an item of ``benchmark`` (``item_id``, ``text``).

    Tokens are lowercased runs of letters and digits, so whitespace and punctuation are ignored. Each row has
    ``doc_id``, ``item_id``, the overlap's ``doc_start``, ``item_start`` and length ``n_tokens``, and ``n_equal``,
    the number of matching tokens in its best window. Items shorter than a window are compared as a whole.
    Items of any length are checked by default; raise ``min_item_tokens`` to exclude short ones such as "yes".

    Null and empty texts on either side never match. Null ids are preserved, duplicate rows are reported
    once, and the result is empty if either input is empty.
    """
    return (
        _compute_overlaps(docs, benchmark, family, min_item_tokens)
        .select("key.doc_id", "*")
        .drop("key")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    min_item_tokens: int = 1,
) -> DataFrame:
    """Drop rows that overlap the benchmark, keeping all columns. Each row is checked on its text, regardless of id."""

    def find_contaminated_keys() -> DataFrame:
        return (
            _compute_overlaps(docs, benchmark, family, min_item_tokens)
            .select("key")
            .distinct()
        )

    contaminated = materialize_with_cleanup(
        docs.sparkSession, find_contaminated_keys, "contaminated"
    )
    return apply_decisions(
        docs, contaminated, lambda df: df.join(contaminated, "key", "left_anti")
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily, min_item_tokens: int
) -> DataFrame:
    items = (
        benchmark.select("item_id", _hash_tokens())
        .distinct()
        .where(F.size("tokens") >= max(min_item_tokens, 1))
    )
    length = F.least(F.size("tokens"), F.lit(family.window))
    lengths = sorted(
        {family.window, *(row[0] for row in items.select(length).distinct().collect())}
    )
    # Lower-weight masks apply only to the items that need them, and to documents only if such items exist.
    masks = tuple(dict.fromkeys(mask for n in lengths for mask in family.masks_for(n)))
    mask_filters = {
        mask: length.isin([n for n in lengths if mask in family.masks_for(n)])
        for mask in masks
    }
    min_matches = F.lit(
        [n - family.substitutions_in(n) for n in range(family.window + 1)]
    )[length]
    family = replace(family, masks=masks)
    item_seeds = _generate_seeds(items, family, mask_filters).select(
        "seed",
        "item_id",
        F.col("position").alias("item_position"),
        _get_seed_context(family).alias("item_context"),
        min_matches.alias("n_needed"),
    )
    item_seeds = materialize(item_seeds, "benchmark-seeds")

    # The Bloom filter drops nearly all document seeds before anything is materialized or shuffled.
    bloom_filter = BloomFilter(item_seeds, F.col("seed"), item_seeds.count())
    doc_seeds = bloom_filter.possible_members(
        _generate_seeds(docs.select(document_key(), _hash_tokens()), family)
    )
    doc_seeds = materialize(
        doc_seeds.select(
            "seed", "key", "position", _get_seed_context(family).alias("context")
        ),
        "seed-hits",
    )
    doc_seeds, item_seeds = _split_hot_seeds(doc_seeds, item_seeds)
    hits = join_skewed(
        doc_seeds, item_seeds, ["seed"], "inner", spread_by=["key", "position"]
    )
    return (
        _verified(hits, family)
        .groupBy(
            "key",
            "item_id",
            (F.col("position") - F.col("item_position")).alias("shift"),
        )
        .agg(
            F.min("start").alias("doc_start"),
            F.max("end").alias("doc_end"),
            F.max("n_equal").alias("n_equal"),
        )
        .withColumns(
            {
                "item_start": F.expr("doc_start - shift"),
                "n_tokens": F.expr("doc_end - doc_start"),
            }
        )
        .select("key", "item_id", "doc_start", "item_start", "n_tokens", "n_equal")
    )


def _split_hot_seeds(
    doc_seeds: DataFrame, item_seeds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace seeds shared by many items, such as "which of the following is", with extended seeds on both sides.

    This avoids a Cartesian product of the documents and items that contain a common phrase. It uses prefix
    filtering (Chaudhuri, Ganti and Kaushik, 2006): an overlap has ``n_needed`` matching tokens around its seed, so
    at least one is not among the ``n_needed - 1`` most frequent tokens in the item's context. Item seeds are
    extended with each remaining token and document seeds with every context token, so no overlap is lost.
    """
    hot_seeds = materialize(
        item_seeds.groupBy("seed").count().where(F.col("count") > MAX_PLAIN_PARTNERS),
        "stock-phrases",
    )
    if hot_seeds.isEmpty():
        return doc_seeds, item_seeds
    hashes = F.transform(
        "context",
        lambda token, index: F.when(
            token.isNotNull(), F.xxhash64("seed", index, token)
        ),
    )
    extended_seeds = F.array_compact(hashes)

    flagged = join_skewed(
        doc_seeds, hot_seeds, ["seed"], "left", spread_by=["key", "position"]
    )
    probes = flagged.withColumn(
        "seed", F.explode(F.nvl2("count", extended_seeds, F.array("seed")))
    ).drop("count")

    hot_items = (
        item_seeds.join(hot_seeds, "seed", "left_semi")
        .distinct()
        .withColumn("context", F.col("item_context"))
    )
    candidates = hot_items.withColumn("longer", F.explode(extended_seeds)).drop(
        "context"
    )
    frequency_window = Window.partitionBy(item_seeds.columns).orderBy(
        F.desc("count"), "longer"
    )
    selective_seeds = (
        candidates.join(candidates.groupBy("longer").count(), "longer")
        .withColumn("rank", F.row_number().over(frequency_window))
        .where("rank >= n_needed")
        .withColumn("seed", F.col("longer"))
    )
    entries = item_seeds.join(hot_seeds, "seed", "left_anti").unionByName(
        selective_seeds.select(item_seeds.columns)
    )
    return probes, materialize(entries, "benchmark-seeds")


def _hash_tokens() -> Column:
    """Tokenize the ``text`` column and return a 64-bit hash for each token."""
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(TOKEN), 0)
    return F.transform(tokens, lambda token: F.xxhash64(token)).alias("tokens")


def _token_at(offset: int) -> Column:
    return F.get("tokens", F.col("position") + offset)


def _get_seed_context(family: SeedFamily) -> Column:
    """Return the null-padded tokens of all windows that can contain a seed. Hits carry these instead of the text."""
    return F.array(
        [_token_at(offset) for offset in range(-family.reach, family.window)]
    )


def _generate_seeds(
    df: DataFrame, family: SeedFamily, mask_filters: dict[str, Column] | None = None
) -> DataFrame:
    """Return one row per ``position`` and mask that fits there and passes its filter, with the hash in ``seed``."""

    def hash_seed(mask_id: int, mask: str) -> Column:
        tokens = [_token_at(offset) for offset, bit in enumerate(mask) if bit == "1"]
        fits = tokens[-1].isNotNull()
        return F.when(
            fits & mask_filters[mask] if mask_filters else fits,
            F.xxhash64(F.lit(mask_id), *tokens),
        )

    positions = df.select("*", F.posexplode_outer("tokens").alias("position", "token"))
    seeds = F.array(
        [hash_seed(mask_id, mask) for mask_id, mask in enumerate(family.masks)]
    )
    return positions.withColumn("seed", F.explode(seeds)).where("seed IS NOT NULL")


def _verified(hits: DataFrame, family: SeedFamily) -> DataFrame:
    """Keep hits in a window with enough matching tokens, and add the ``start`` and ``end`` of the matching span."""
    indices = range(family.reach + family.window)
    match_mask_sql = " | ".join(
        f"if(context[{i}] = item_context[{i}], {1 << i}L, 0L)" for i in indices
    )
    windows = [
        F.col("agreement").bitwiseAND(2**family.window - 1 << shift)
        for shift in range(family.reach + 1)
    ]
    valid_windows = [
        F.when(F.bit_count(window) >= F.col("n_needed"), window).otherwise(0)
        for window in windows
    ]
    context_start = F.col("position") - family.reach
    return (
        hits.withColumn("agreement", F.explode(F.array(F.expr(match_mask_sql))))
        .withColumn(
            "n_equal", F.array_max(F.array([F.bit_count(window) for window in windows]))
        )
        .withColumn("equal", reduce(lambda acc, x: acc.bitwiseOR(x), valid_windows))
        .where("equal != 0")
        .withColumn("start", context_start + F.expr("bit_count((equal & -equal) - 1)"))
        .withColumn("end", context_start + F.length(F.bin("equal")))
    )
