"""Pivot numbered list entries into one column per position, and convert those columns back to arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_by_position(
    df: DataFrame,
    *,
    key: Sequence[str],
    place: str,
    value: str,
    prefix: str,
    width: int,
) -> DataFrame:
    """Pivot each key's values into the columns ``prefix1`` to ``prefix<width>``, padded with nulls.

    The ``place`` column must hold consecutive 1-based positions per key. ``n_places`` is the number of entries
    in an output row. Lists longer than ``width`` overflow into additional rows with a 0-based ``page`` index,
    so no entries are lost and group size stays bounded. Padding is added after the shuffle.
    """
    page = F.expr(f"(`{place}` - 1) DIV {width} AS page")
    entries = F.sort_array(F.collect_list(F.struct(place, value)))[value]
    pages_df = df.groupBy(*key, page).agg(entries.alias("_entries"))
    pivot_exprs = (
        f"get(_entries, {index}) AS `{prefix}{index + 1}`" for index in range(width)
    )
    return pages_df.selectExpr(
        "* EXCEPT (_entries)", "size(_entries) AS n_places", *pivot_exprs
    )


def pivoted_to_array(df: DataFrame, array_col: str, *, paged: bool) -> DataFrame:
    """Convert :func:`pivot_by_position` output to one array per key. Set ``paged`` if any list spans multiple rows."""
    key_cols = df.columns[: df.columns.index("page")]
    value_cols = df.columns[df.columns.index("n_places") + 1 :]
    entries = F.slice(F.array(value_cols), 1, "n_places").alias(array_col)
    if not paged:
        return df.select(*key_cols, entries)
    pages = F.sort_array(F.collect_list(F.struct("page", array_col)))
    return (
        df.select(*key_cols, "page", entries)
        .groupBy(key_cols)
        .agg(F.flatten(pages[array_col]).alias(array_col))
    )
