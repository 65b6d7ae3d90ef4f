"""Small DataFrame and column helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation in Spark array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, *, size: str, block: str, order: str
) -> DataFrame:
    """Add a column with the sum of ``size`` over all preceding rows, ordered by ``block`` and then ``order``.

    The row-level window is partitioned by block, so only the per-block totals are shuffled to a single task.
    """
    block_totals = df.groupBy(block).agg(F.sum(size).alias("_size"))
    block_offset = F.sum("_size").over(Window.orderBy(block)) - F.col("_size")
    local_offset = F.sum(size).over(Window.partitionBy(block).orderBy(order)) - F.col(
        size
    )
    return (
        df.join(block_totals.select(block, block_offset.alias("_before_block")), block)
        .withColumn(output_col, F.col("_before_block") + local_offset)
        .drop("_before_block")
    )
