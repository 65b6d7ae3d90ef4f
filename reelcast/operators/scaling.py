"""Per-group standardization to zero mean and unit population standard deviation.

Fitting and applying are separate steps, so statistics can be stored and reused on other data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.numbers import has_variance
from reelcast.operators.joins import GroupStatistics

_MEAN, _DEVIATION = "_mean", "_deviation"
_SCALE_EXPR_TEMPLATE = (
    "nvl2(`{0}`, coalesce(try_divide(`{0}` - `{0}_mean`, `{0}_deviation`), 0), NULL)"
)


def fit_scaler(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    computed_means: Sequence[str] = (),
) -> GroupStatistics:
    """Compute the mean and population standard deviation of each column's non-null values.

    The standard deviation is null if all values are equal. Values are compared exactly, except in
    ``computed_means`` columns, where floating-point rounding depends on summation order.
    """
    agg_exprs = []
    for column in columns:
        value = F.col(column)
        agg_exprs.append(F.avg(value).alias(column + _MEAN))
        is_varying = (
            has_variance(value)
            if column in computed_means
            else F.min(value) < F.max(value)
        )
        agg_exprs.append(
            F.when(is_varying, F.stddev_pop(value)).alias(column + _DEVIATION)
        )
    return GroupStatistics(df.groupBy(*by).agg(*agg_exprs), by)


def apply_scaler(df: DataFrame, scaler: GroupStatistics) -> DataFrame:
    """Scale the fitted columns. Nulls are preserved; values in a constant or unseen group become 0."""
    columns = (
        name.removesuffix(_MEAN)
        for name in scaler.value_columns
        if name.endswith(_MEAN)
    )
    scaled_cols = {
        column: F.expr(_SCALE_EXPR_TEMPLATE.format(column)) for column in columns
    }
    return scaler.attach(df).withColumns(scaled_cols).drop(*scaler.value_columns)


def standardize(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    computed_means: Sequence[str] = (),
) -> DataFrame:
    """Fit and apply a scaler to standardize the columns within each group."""
    return apply_scaler(df, fit_scaler(df, columns, by, computed_means))
