"""Near-duplicate detection by SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelcast.llm.components import connected_components
from reelcast.llm.corpus import select_id_and_text, apply_decisions, text_hash
from reelcast.llm.pigeonhole import find_hamming_edges
from reelcast.llm.tasks import Batches, map_batches, iter_text_batches
from reelcast.llm.words import lengths_to_offsets, split_words
from reelcast.operators.joins import join_skewed
from reelcast.sources.tables import materialize, materialize_with_cleanup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id`` (the smallest id in its group).

    Groups are the connected components of documents whose fingerprints are within Hamming distance
    ``max_distance``. Null texts and texts with no words have fingerprint 0 and are grouped like any other. Rows
    with null or duplicate ids are all returned; a group with only null ids has a null ``component_id``.
    """
    fingerprints, groups = _compute_fingerprints_and_groups(
        docs, shingle_words, max_distance
    )
    components = groups.select(
        "fingerprint", F.col("first.doc_id").alias("component_id")
    )
    labelled = join_skewed(
        fingerprints,
        components,
        ["fingerprint"],
        "inner",
        spread_by=["doc_id"],
        key_counts=groups,
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, with all its columns.

    Ties, such as duplicate rows, are broken by hashes of the text and the other columns.
    """
    fingerprints, groups = _compute_fingerprints_and_groups(
        docs, shingle_words, max_distance
    )
    dup_groups = groups.where("group_rows > 1")
    dups = join_skewed(
        fingerprints,
        dup_groups,
        ["fingerprint"],
        "inner",
        spread_by=["doc_id"],
        key_counts=dup_groups,
    )
    is_first = F.equal_null("doc_id", "first.doc_id") & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    decisions = dups.select(
        F.struct("doc_id", "text_hash").alias("key"), is_first.alias("is_first")
    ).distinct()
    decisions = materialize(decisions, "copies")

    def keep_representatives(df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy("key").orderBy(
            F.xxhash64(F.to_json(F.col("row").dropFields("text")))
        )
        deduplicated = df.withColumn("repeat", F.row_number().over(key_window)).where(
            "repeat = 1"
        )
        return deduplicated.join(decisions.where("NOT is_first"), "key", "left_anti")

    return apply_decisions(docs, decisions, keep_representatives)


def _compute_fingerprints_and_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document fingerprints and their near-duplicate groups.

    The groups table has one row per distinct fingerprint, with ``n_rows``, ``group_rows`` and the group's
    representative in ``first``. Fingerprints are deduplicated before the search, so a group of exact
    duplicates costs the same as one document.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def hash_batches(batches: Batches) -> Iterator[list]:
        for batch in iter_text_batches(batches):
            yield [
                batch["doc_id"],
                batch["text_hash"],
                simhash(batch["text"], shingle_words),
            ]

    fingerprints = map_batches(
        select_id_and_text(docs, text_hash()),
        hash_batches,
        "doc_id long, text_hash long, fingerprint long",
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    return fingerprints, materialize_with_cleanup(
        docs.sparkSession,
        lambda: _group_fingerprints(fingerprints, max_distance),
        "groups",
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("n_rows"), F.min(sort_key).alias("rank")
    )
    distinct = materialize(distinct, "distinct-fingerprints")

    roots = connected_components(
        find_hamming_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    members = materialize(members, "members")
    representatives = members.groupBy("root").agg(
        F.min("rank").alias("first"), F.sum("n_rows").alias("group_rows")
    )
    return join_skewed(
        members.drop("rank"),
        representatives,
        ["root"],
        "inner",
        spread_by=["fingerprint"],
    )


def simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's fingerprint, setting the bits that are set in over half of its shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased. Every occurrence of a shingle counts,
    and a text with fewer than ``shingle_words`` words is a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_list = pa.ListArray.from_arrays(
        [0, len(words.values)], words.values.cast(pa.binary())
    )
    content = pc.binary_join(word_list, b" ")[0].as_py()
    offsets = lengths_to_offsets(pc.binary_length(words.values).to_numpy() + 1)

    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    word_idx = (
        np.arange(len(text_idx))
        + (words.bounds - lengths_to_offsets(n_shingles))[text_idx]
    )
    starts = offsets[word_idx]
    ends = offsets[np.minimum(word_idx + shingle_words, words.bounds[text_idx + 1])] - 1
    hashes = (
        xxh64_intdigest(content[start:end], HASH_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(text_idx)).view(np.uint8).reshape(-1, 8)

    bin_offsets = 256 * text_idx
    histograms = (
        np.bincount(bin_offsets + col, minlength=256 * len(texts)).reshape(-1, 256)
        for col in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
