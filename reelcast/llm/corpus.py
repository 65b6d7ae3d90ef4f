"""Helpers for reading corpus tables and building the keys that identify documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.bloom import MAX_USEFUL_KEYS, BloomFilter
from reelcast.sources.catalog import table_path

# Fields are nullable to match the schema read back from storage. Otherwise a join would add a cast and a shuffle.
_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark`` or ``pages`` from a directory of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the columns operators read: ``doc_id`` as a long, a non-null ``text``, and any ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols
    )


def text_hash() -> Column:
    """Hash the text to distinguish documents with null or duplicate IDs."""
    return F.xxhash64("text").alias("text_hash")


def document_key() -> Column:
    """Return the key for joining results back to their documents. Only duplicate rows share a key."""
    return (
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash())
        .cast(_KEY_TYPE)
        .alias("key")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with all its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def apply_decisions(
    docs: DataFrame, decisions: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Update documents with ``transform``, which joins their :func:`to_keyed_rows` with materialized ``decisions``.

    Most documents have no decision, so a Bloom filter lets them bypass the shuffle. ``transform`` must leave
    rows without a decision unchanged; it receives all rows if there are too many keys for a filter.
    """
    keyed_df = to_keyed_rows(docs)
    n_keys = decisions.count()
    if n_keys > MAX_USEFUL_KEYS:
        return transform(keyed_df).select("row.*")
    bloom = BloomFilter(decisions, F.xxhash64("key"), n_keys)
    return (
        bloom.others(keyed_df)
        .select("row.*")
        .union(transform(bloom.possible_members(keyed_df)).select("row.*"))
    )
