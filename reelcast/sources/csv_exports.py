"""CSV feature exports for tools outside Spark. Each ``SPLIT_FEATURE.csv`` export is a folder of part files."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.sources import files
from reelcast.sources.ordered import rename_partition_folders
from reelcast.sources.tables import union_all

NULL_TEXT = "NA"

_OPTIONS = {
    "header": True,
    "nullValue": NULL_TEXT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_exports(rows: DataFrame, folder: str, *, key: str, feature: str) -> None:
    """Export the key and one numeric feature for every split, in a single pass over the rows."""
    staging_dir = f"{folder}/_{feature}"
    export_name = F.concat("split", F.lit(f"_{feature}.csv")).alias("export")
    rows.select(export_name, key, feature).write.options(**_OPTIONS).partitionBy(
        "export"
    ).csv(staging_dir)
    rename_partition_folders(rows.sparkSession, staging_dir, "export", folder)


def read_exports(
    spark: SparkSession, folder: str, *, key: str, features: Sequence[str]
) -> DataFrame:
    """Load the exports whose names end in ``FEATURE.csv``, ignoring everything else in the folder.

    Returns ``split``, ``feature``, the key and ``number_value``.
    """
    dfs = []
    for name in files.list_names(spark, folder):
        feature = next(
            (feature for feature in features if name.endswith(f"{feature}.csv")), None
        )
        if feature is None:
            continue
        split = unquote(name).removesuffix(f"{feature}.csv").removesuffix("_")
        df = (
            spark.read.schema(f"`{key}` string, `{feature}` double")
            .options(**_OPTIONS)
            .csv(f"{folder}/{name}")
        )
        # Keys are never null, so a key read as null must be the literal string "NA".
        dfs.append(
            df.select(
                F.lit(split), F.lit(feature), F.coalesce(key, F.lit(NULL_TEXT)), feature
            )
        )
    return union_all(
        spark, f"split string, feature string, `{key}` string, number_value double", dfs
    )
