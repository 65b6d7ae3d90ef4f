"""Target encoding: represent each category by the mean of a numeric target over its rows.

Missing targets are imputed with the mean of the known ones. There is no smoothing, each row contributes
to its own category's mean, and null is treated as a regular category.
"""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.numbers import nan_to_null
from reelcast.operators.joins import GroupStatistics, join_null_safe, join_skewed
from reelcast.operators.means import count_and_sum_aggs
from reelcast.sources.tables import materialize

_HELPER_COLUMNS = ("n_rows", "n_values", "total", "_fill")


def aggregate_category_totals(
    df: DataFrame, category: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the encoding statistics per group and category: ``n_rows``, ``n_values`` and ``total``."""
    return df.groupBy(*by, *category).agg(
        F.count("*").alias("n_rows"), *count_and_sum_aggs(target)
    )


def aggregate_linked_category_totals(
    links_df: DataFrame,
    joined_df: DataFrame,
    *,
    category: str,
    target: str,
    by: Sequence[str]
) -> DataFrame:
    """Aggregate totals for a many-to-many category, such as the writers of titles.

    ``joined_df`` holds the links joined to their entities. Every link counts toward every group. A link's
    target is known only if it references an entity in that group with a known target; all other links,
    including unmatched ones and those to other groups, count as missing. This lets the links be counted
    and joined once instead of being replicated per group.
    """
    target_totals_df = joined_df.groupBy(*by, category).agg(*count_and_sum_aggs(target))
    link_counts_df = links_df.groupBy(category).agg(F.count("*").alias("n_rows"))
    return join_null_safe(target_totals_df, link_counts_df, [category], "inner")


class TargetEncoding:
    """A fitted target encoding. ``totals_df`` is read several times, so it should be materialized."""

    def __init__(
        self, totals_df: DataFrame, category: Sequence[str], by: Sequence[str] = ()
    ):
        self.totals = totals_df
        self.key = [*by, *category]
        overall_mean = F.try_divide(F.sum("total"), F.sum("n_values"))
        self.fill_values = GroupStatistics(
            totals_df.groupBy(*by).agg(overall_mean.alias("_fill")), by
        )

    def limited_to(self, totals_df: DataFrame) -> "TargetEncoding":
        """Return a copy restricted to a subset of the category totals, keeping the original overall means."""
        encoding = copy(self)
        encoding.totals = totals_df
        return encoding

    def encode(self, df: DataFrame, output_col: str, *, row_id: str) -> DataFrame:
        """Add the encoding as ``output_col`` to the data it was fitted on."""
        return (
            self._look_up(df, row_id, self.totals)
            .withColumn(output_col, _target_encoding_expr())
            .drop(*_HELPER_COLUMNS)
        )

    def encode_new(self, df: DataFrame, output_col: str, *, row_id: str) -> DataFrame:
        """Add the encoding and a ``seen`` flag to new data. Unseen categories fall back to the overall mean."""
        new_cols = {
            "seen": F.col("n_rows").isNotNull(),
            output_col: _target_encoding_expr(),
        }
        return (
            self._look_up(df, row_id, None).withColumns(new_cols).drop(*_HELPER_COLUMNS)
        )

    def fill_target(self, df: DataFrame, target: str, output_col: str) -> DataFrame:
        """Add the target as ``output_col``, imputing missing values with the overall mean as the encoding does."""
        imputed_target = F.coalesce(nan_to_null(F.col(target)), "_fill")
        return (
            self.fill_values.attach(df)
            .withColumn(output_col, imputed_target)
            .drop("_fill")
        )

    def _look_up(
        self, df: DataFrame, row_id: str, key_counts: DataFrame | None
    ) -> DataFrame:
        joined_df = join_skewed(
            df,
            self.totals,
            self.key,
            "left",
            spread_by=[row_id],
            match_nulls=True,
            key_counts=key_counts,
        )
        return self.fill_values.attach(joined_df)


def _target_encoding_expr() -> Column:
    return F.expr(
        "CASE WHEN n_values > 0 THEN (total + (n_rows - n_values) * _fill) / n_rows ELSE _fill END"
    )


def fit_target_encoding(
    df: DataFrame, category: Sequence[str], target: str, by: Sequence[str] = ()
) -> TargetEncoding:
    """Fit a target encoding for a category of one or more columns, separately for each ``by`` group."""
    return TargetEncoding(
        materialize(aggregate_category_totals(df, category, target, by), "encoding"),
        category,
        by,
    )
