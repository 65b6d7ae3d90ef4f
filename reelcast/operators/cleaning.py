"""Column cleaning: user-defined cleaners and group mean imputation."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.operators.joins import GroupStatistics

Cleaner = Callable[[Column], Column]

_FILL_SUFFIX = "_fill"


def clean_column(
    df: DataFrame,
    column: str,
    cleaner: Cleaner | None = None,
    *,
    key: str,
    splits: Sequence[str] | None = None,
    name: str | None = None,
) -> DataFrame:
    """Select the key, the split and one cleaned column, optionally filtered to ``splits``.

    The cleaner also receives nulls. Without a cleaner, the column is copied unchanged.
    """
    if splits is not None:
        df = df.where(F.col("split").isin(list(splits)))
    cleaned_col = cleaner(F.col(column)) if cleaner else F.col(column)
    return df.select(key, "split", cleaned_col.alias(name or column))


def make_udf_cleaner(func: Callable[[Any], Any], return_type: str) -> Cleaner:
    """Wrap a scalar Python function as a UDF cleaner, for logic that Spark's built-in functions do not cover.

    Values are sent to Python in Arrow batches, and nulls are passed as ``None``.
    """
    return F.udf(func, return_type, useArrow=True)


def fit_fill_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> GroupStatistics:
    """Compute the per-group mean of each column's non-null values in a single pass."""
    # Clamp the mean to [min, max], or floating-point error could make a constant column vary after imputation.
    means = [
        F.least(F.greatest(F.avg(name), F.min(name)), F.max(name)).alias(
            name + _FILL_SUFFIX
        )
        for name in columns
    ]
    return GroupStatistics(df.groupBy(*by).agg(*means), by)


def fill_missing(df: DataFrame, fill_values: GroupStatistics) -> DataFrame:
    """Replace nulls with the group's fill value. Nulls remain if the group has no fill value."""
    fill_cols = {
        name.removesuffix(_FILL_SUFFIX): name for name in fill_values.value_columns
    }
    imputed_cols = {
        column: F.coalesce(column, fill_col) for column, fill_col in fill_cols.items()
    }
    return fill_values.attach(df).withColumns(imputed_cols).drop(*fill_cols.values())


def impute_means(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls in numeric columns with the unrounded group mean."""
    return fill_missing(df, fit_fill_values(df, columns, by))
