"""Order-dependent operators. Row order is always defined by explicit columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.sources.tables import materialize

# A block spans at least 2**10 sequence values, and at most 2**20 values or blocks of the next level.
MIN_BLOCK_BITS = 10
MAX_BLOCK_BITS = 20


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    *,
    by: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each ``by`` group, without shuffling a whole group to one task.

    ``blocks`` split the sort order into ranges of bounded size, from coarse to fine, and must be non-decreasing
    with respect to ``order``. Rows are numbered within their finest block, then shifted by an offset
    computed from the block sizes alone. ``df`` is read twice. Null keys form a group.
    """
    block_cols = {f"_block_{depth}": block for depth, block in enumerate(blocks)}
    # Nulls compare equal inside a struct, so the window and the join share one shuffle.
    group_cols = {"_group": F.struct(*by)} if by else {}
    with_blocks_df = df.withColumns(block_cols | group_cols)
    block_key = [*block_cols, *group_cols]

    sizes_df = with_blocks_df.groupBy(block_key).agg(F.count("*").alias("_size"))
    offsets_df = _compute_block_offsets(
        sizes_df, list(group_cols), list(block_cols)
    ).where("_before > 0")
    block_row_number = F.row_number().over(
        Window.partitionBy(block_key).orderBy(*order)
    )
    return (
        with_blocks_df.withColumn("_in_block", block_row_number)
        .join(offsets_df, block_key, "left")
        .withColumn(
            output_col,
            F.coalesce("_before", F.lit(0)) + F.col("_in_block") + (start - 1),
        )
        .drop(*block_key, "_before", "_in_block")
    )


def _compute_block_offsets(
    sizes_df: DataFrame, group_cols: list[str], block_cols: list[str]
) -> DataFrame:
    """Compute each block's offset: the number of rows in the preceding blocks of its group."""
    *coarser_cols, finest_col = block_cols
    parent_key = [*coarser_cols, *group_cols]
    running_total = F.sum("_size").over(
        Window.partitionBy(parent_key).orderBy(finest_col)
    )
    offsets_df = sizes_df.select(
        *parent_key, finest_col, (running_total - F.col("_size")).alias("_before")
    )
    if not coarser_cols:
        return offsets_df
    parent_sizes_df = sizes_df.groupBy(parent_key).agg(F.sum("_size").alias("_size"))
    parent_offsets_df = _compute_block_offsets(
        parent_sizes_df, group_cols, coarser_cols
    ).withColumnRenamed("_before", "_before_parent")
    return offsets_df.join(parent_offsets_df, parent_key).selectExpr(
        *parent_key, finest_col, "_before + _before_parent AS _before"
    )


def sequence_blocks(df: DataFrame, sequence: str) -> list[Column]:
    """Build block ID expressions for an integer column that is unique within a group.

    A block spans about the square root of the column's range, which keeps both block size and block
    count small. Ranges larger than 2**40 use additional levels.
    """
    min_value, max_value = df.agg(F.min(sequence), F.max(sequence)).first()
    range_bits = 0 if min_value is None else (max_value - min_value).bit_length()
    finest_bits = min(max((range_bits + 1) // 2, MIN_BLOCK_BITS), MAX_BLOCK_BITS)
    shifts = range(finest_bits, max(range_bits, finest_bits + 1), MAX_BLOCK_BITS)
    return [F.shiftright(sequence, shift) for shift in reversed(shifts)]


def add_row_numbers_by_sequence(
    df: DataFrame, output_col: str, *, by: Sequence[str], sequence: str, start: int = 0
) -> DataFrame:
    """Add row numbers within each group, ordered by a non-null integer column that may have gaps."""
    return add_row_numbers(
        df,
        output_col,
        by=by,
        order=[sequence],
        blocks=sequence_blocks(df, sequence),
        start=start,
    )


def quantiles(
    df: DataFrame, value_col: str, *, by: Sequence[str], percentages: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` per group.

    Each output row holds ``pct``, ``n_values`` and the smallest value with at least ``pct`` percent at or below it.
    Duplicate values are counted before the shuffle. Distinct values are range-partitioned and their counts summed
    per range, so a group's task receives only one total per range. Null values are ignored, and null keys form a group.
    """
    non_null_df = df.select(F.struct(*by).alias("_group"), value_col).where(
        F.isnotnull(value_col)
    )
    value_counts_df = non_null_df.groupBy("_group", value_col).agg(
        F.count("*").alias("_size")
    )
    partitioned_df = value_counts_df.repartitionByRange("_group", value_col).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, "value-counts")
    range_key = ["_group", "_range"]

    size_sum = F.sum("_size")
    window = Window.partitionBy("_group")
    totals = {
        "_before": size_sum.over(window.orderBy("_range")) - F.col("_size"),
        "n_values": size_sum.over(window),
    }
    range_offsets_df = (
        materialized_df.groupBy(range_key)
        .agg(size_sum.alias("_size"))
        .withColumns(totals)
        .drop("_size")
    )
    return (
        materialized_df.join(range_offsets_df, range_key)
        .withColumn(
            "_last",
            F.col("_before")
            + size_sum.over(Window.partitionBy(range_key).orderBy(value_col)),
        )
        .withColumn("pct", F.explode(F.lit(list(percentages))))
        .where(
            "greatest((n_values * pct + 99) div 100, 1) BETWEEN _last - _size + 1 AND _last"
        )
        .select("_group.*", "pct", "n_values", value_col)
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order`` and optionally adding the key's row count.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    return _deduplicate_by_key(F.min_by, df, key, order, count_as)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row in ``order``."""
    return _deduplicate_by_key(F.max_by, df, key, order, None)


def _deduplicate_by_key(
    agg_fn,
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    values = F.struct([column for column in df.columns if column not in key])
    sort_key = order[0] if len(order) == 1 else F.struct(*order)
    deduplicated_df = df.groupBy(*key).agg(
        agg_fn(values, sort_key).alias("_picked"), F.count("*").alias("_count")
    )
    count_cols = [F.col("_count").alias(count_as)] if count_as else []
    return deduplicated_df.select(*key, "_picked.*", *count_cols)
