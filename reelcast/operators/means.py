"""Means stored as a count and a sum, so they can be rolled up and incrementally updated exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.numbers import nan_to_null
from reelcast.sources.tables import KeyedTable


def count_and_sum_aggs(value_col: str) -> list[Column]:
    """Return the ``n_values`` and ``total`` aggregate expressions, ignoring nulls and NaNs."""
    cleaned_col = nan_to_null(F.col(value_col))
    return [
        F.count(cleaned_col).alias("n_values"),
        F.coalesce(F.sum(cleaned_col), F.lit(0.0)).alias("total"),
    ]


def mean() -> Column:
    """Return ``total`` divided by ``n_values``, or null if there are no values."""
    return F.try_divide("total", "n_values")


def aggregate_totals_by_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Aggregate ``n_values`` and ``total`` for each non-null key."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*count_and_sum_aggs(value_col))
    )


def build_weighted_bridge(
    links_df: DataFrame, source_key: str, target_key: str
) -> DataFrame:
    """Build a bridge table of distinct non-null key pairs, with each pair's occurrence count in ``n_links``."""
    valid_df = links_df.where(F.isnotnull(source_key) & F.isnotnull(target_key))
    return valid_df.groupBy(source_key, target_key).agg(F.count("*").alias("n_links"))


def rollup_totals(
    totals_df: DataFrame, bridge_df: DataFrame, source_key: str, target_key: str
) -> DataFrame:
    """Roll up totals from ``source_key`` to ``target_key`` through a bridge from :func:`build_weighted_bridge`.

    The result equals joining the raw rows and then aggregating, so it is not a mean of means.
    Only one pre-aggregated row per key is joined to the bridge, however many raw rows that key has.
    """
    weight = F.col("n_links")
    weighted_sums = [
        F.sum(F.col(column) * weight).alias(column) for column in ("n_values", "total")
    ]
    return totals_df.join(bridge_df, source_key).groupBy(target_key).agg(*weighted_sums)


def add_stored_totals(
    increments_df: DataFrame, table: KeyedTable, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the table's current values to a batch's ``sum_cols``, returning rows ready to upsert.

    ``increments_df`` is read twice, so it should be materialized.
    """
    stored_df = table.look_up(increments_df).select(
        *table.key, F.struct(*sum_cols).alias("_stored")
    )
    updated_cols = {
        column: F.expr(f"`{column}` + coalesce(_stored.`{column}`, 0)")
        for column in sum_cols
    }
    return (
        increments_df.join(stored_df, table.key, "left")
        .withColumns(updated_cols)
        .drop("_stored")
    )
