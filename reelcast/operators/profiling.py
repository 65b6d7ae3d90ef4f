"""Column profiling: referential integrity, key skew and non-ASCII characters."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def audit_foreign_key(
    keys_df: DataFrame,
    referenced_df: DataFrame,
    convert_key: Callable[[Column], Column] = lambda key: key,
) -> DataFrame:
    """Return a one-row referential integrity summary of ``keys_df`` against the unique keys in ``referenced_df``.

    Both inputs must have a single column. ``convert_key`` must map keys one-to-one to the referenced format.
    Keys are aggregated before the join, so a hot key is joined only once.
    """
    key_counts = (
        keys_df.toDF("key")
        .groupBy("key")
        .count()
        .withColumn("key", convert_key(F.col("key")))
    )
    joined_df = key_counts.join(
        referenced_df.toDF("target"), F.col("key") == F.col("target"), "left"
    )
    is_unmatched = "key IS NOT NULL AND target IS NULL"
    return joined_df.selectExpr(
        "coalesce(sum(count), 0) AS n_rows",
        "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS n_null",
        f"coalesce(sum(count) FILTER (WHERE {is_unmatched}), 0) AS n_unmatched",
        f"count_if({is_unmatched}) AS n_unmatched_keys",
        "coalesce(max(count) FILTER (WHERE key IS NOT NULL), 0) AS max_rows_per_key",
    )


def find_frequent_keys(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return ``key``, ``n_rows`` and ``n_values`` for keys that make up at least ``min_support`` of non-null values.

    The first pass finds at most ``2 / min_support`` candidates using a fixed-size sketch with no false negatives.
    The second counts them exactly, with all other keys in one group. The full set of distinct keys is never shuffled.
    """
    keys_df = df.select(F.col(column).alias("key")).dropna()
    candidates = keys_df.freqItems(["key"], min_support / 2).select(
        F.explode("key_freqItems").alias("candidate")
    )
    key_counts = (
        keys_df.join(
            F.broadcast(candidates), F.col("key") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("key"))
        .agg(F.count("*").alias("n_rows"))
    )
    summary = key_counts.agg(
        F.collect_list(F.struct("key", "n_rows")).alias("keys"),
        F.sum("n_rows").alias("n_values"),
    )
    return summary.select(F.inline("keys"), "n_values").where(
        F.col("key").isNotNull() & (F.col("n_rows") / F.col("n_values") >= min_support)
    )


def collect_non_ascii_chars(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Collect the distinct non-ASCII characters in string columns. The result is bounded by Unicode, not data size."""
    characters = F.regexp_extract_all(
        F.concat_ws("", *columns), F.lit(r"[^\x00-\x7F]"), 0
    )
    return [row[0] for row in df.select(F.explode(characters)).distinct().collect()]
