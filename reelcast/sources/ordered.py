"""Helpers for writing globally sorted output: reading the part files in name order preserves the sort order."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from reelcast.sources import files

# Spark zero-pads part numbers to five digits; beyond that, file name order no longer matches partition order.
MAX_ORDERED_PARTS = 100_000


def range_partition(df: DataFrame, *sort_columns: Column | str) -> DataFrame:
    """Range-partition by ``sort_columns``, with one partition per part file."""
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > MAX_ORDERED_PARTS
    ):
        return df.repartitionByRange(MAX_ORDERED_PARTS, *sort_columns)
    return df.repartitionByRange(*sort_columns)


def sort_for_ordered_write(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition and sort for an ordered write. Any partition column must come first in ``sort_columns``."""
    return range_partition(df, *sort_columns).sortWithinPartitions(*sort_columns)


def list_partition_values(
    spark: SparkSession, folder: str, column: str
) -> dict[str, str]:
    """Map each value of the partition ``column`` to the name of its partition folder."""
    prefix = f"{column}="
    names = (
        name for name in files.list_names(spark, folder) if name.startswith(prefix)
    )
    return {unquote(name.removeprefix(prefix)): name for name in names}


def rename_partition_folders(
    spark: SparkSession, source: str, column: str, target: str
) -> None:
    """Move the ``source/column=value`` folders of a just-completed write to ``target/value``."""
    for name in list_partition_values(spark, source, column).values():
        files.rename(spark, f"{source}/{name}", f"{target}/{name.partition('=')[2]}")
