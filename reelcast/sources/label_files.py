"""Label files with one ``True`` or ``False`` per line. There is no key, so rows are identified by position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.labels import format_label, predicted_label
from reelcast.sources.lines import TextFolder
from reelcast.sources.ordered import sort_for_ordered_write, rename_partition_folders
from reelcast.sources.versions import VersionedFolder


def write_labels(df: DataFrame, folder: str, *, score: str, order: str) -> None:
    """Write ``SPLIT_predictions`` for each split to a new folder, with lines sorted by ``order``.

    Each output is a folder of part files, written in parallel and ordered by file name.
    """
    output_name = F.concat("split", F.lit("_predictions")).alias("output")
    line = format_label(predicted_label(F.col(score))).alias("line")
    sorted_df = sort_for_ordered_write(
        df.select(output_name, order, line), "output", order
    )
    sorted_df.drop(order).write.partitionBy("output").text(folder)
    rename_partition_folders(df.sparkSession, folder, "output", folder)


def replace_labels(df: DataFrame, output_dir: str, *, score: str, order: str) -> str:
    """Atomically replace all label files in an output folder and return the new version's path."""
    with VersionedFolder(df.sparkSession, output_dir).publish() as version:
        write_labels(df, version.path, score=score, order=order)
    return version.path


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's label files as ``output_name``, ``line_no`` (1-based) and ``line_text``."""
    return (
        TextFolder(spark, folder).lines().withColumnRenamed("file_name", "output_name")
    )
