"""Incremental loads of title deliveries into existing tables: append, upsert or refresh a split."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.concurrency import run_concurrently
from reelcast.functions.numbers import nan_to_null
from reelcast.operators.joins import GroupStatistics
from reelcast.operators.ordering import first_per_key, last_per_key
from reelcast.plans.ingest import build_title_rows
from reelcast.plans.layouts import TITLE_FIELDS, TITLES, filter_valid_rows
from reelcast.plans.titles import NUMERIC_COLUMNS, clean_numbers, with_row_pos
from reelcast.sources import files
from reelcast.sources.catalog import SCORED_SPLITS, TRAIN, Catalog
from reelcast.sources.scratch import resolve_output_folder
from reelcast.sources.tables import KeyedTable, VersionedTable, materialized, union_all

_DELIVERY_ORDER = ("file_name", "line_no")


def read_delivered_titles(catalog: Catalog) -> DataFrame:
    """Read the valid title rows from the archived delivery."""
    return filter_valid_rows(TITLES.from_lines(catalog.dump_lines))


def append_titles(table: VersionedTable, lines_df: DataFrame) -> None:
    """Append a delivery's titles without deduplicating, continuing each split's ``row_pos`` sequence."""
    split_counts = GroupStatistics(
        table.read().groupBy("split").agg(F.count("*").alias("n_stored")), by=["split"]
    )
    row_pos = F.col("row_pos") + F.zeroifnull("n_stored")
    incoming_df = build_title_rows(TITLES.from_lines(lines_df))
    table.append(
        split_counts.attach(incoming_df).select(
            "split", row_pos, *TITLE_FIELDS, "file_name"
        )
    )


def upsert_titles(table: KeyedTable, incoming_df: DataFrame) -> None:
    """Upsert incoming titles, keeping the last record per key in delivery order."""
    with materialized(
        last_per_key(incoming_df, ["tconst"], _DELIVERY_ORDER).drop(*_DELIVERY_ORDER)
    ) as latest_df:
        matched_df = table.look_up(latest_df).select(
            "tconst", F.lit("replaced").alias("status")
        )
        table.merge(
            latest_df.join(matched_df, "tconst", "left").fillna({"status": "inserted"})
        )


def rebuild_numeric_features(
    titles: DataFrame, folder: str, splits: Sequence[str], build_no: int
) -> None:
    """Overwrite the cleaned numeric features for ``splits`` only. A listed split with no input rows becomes empty."""
    cleaned_df = clean_numbers(titles.where(F.col("split").isin(*splits))).withColumn(
        "build_no", F.lit(build_no)
    )

    def rebuild_split(split: str) -> None:
        table = VersionedTable(titles.sparkSession, f"{folder}/{quote(split, safe='')}")
        table.replace(cleaned_df.where(F.col("split") == split))

    run_concurrently(
        titles.sparkSession, (partial(rebuild_split, split) for split in splits)
    )


def read_numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of every split written to ``folder`` by :func:`rebuild_numeric_features`."""
    dtypes = {
        "split": "string",
        "tconst": "string",
        **dict.fromkeys(NUMERIC_COLUMNS, "double"),
        "build_no": "int",
    }
    split_dfs = (
        VersionedTable(spark, f"{folder}/{split}").read()
        for split in files.list_names(spark, folder)
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    return union_all(spark, schema, (df.select(*dtypes) for df in split_dfs))


def append_title_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the existing titles, then append the delivery's title shards by column position, in input order."""
    catalog = Catalog(spark, data_dir)
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/appended_titles",
        partition_by=["split"],
    )
    existing_df = with_row_pos(catalog.titles)
    table.replace(
        existing_df.select(
            "split", "row_pos", *TITLE_FIELDS, F.lit("stored").alias("origin")
        )
    )
    append_titles(table, catalog.dump_lines)
    result_df = table.read().withColumn("num_votes", nan_to_null(F.col("num_votes")))
    return result_df.select(
        "split", "row_pos", "tconst", "primary_title", "num_votes", "label", "origin"
    )


def upsert_title_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the existing titles, then upsert the delivery: replace matching titles and insert new ones."""
    catalog = Catalog(spark, data_dir)
    titles = catalog.titles.drop("row_seq").withColumn("status", F.lit("kept"))
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/merged_titles",
        titles.schema,
        key=["tconst"],
    )
    table.replace(titles)
    upsert_titles(table, read_delivered_titles(catalog))
    return table.read().withColumn("num_votes", nan_to_null(F.col("num_votes")))


def refresh_one_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splits: Sequence[str] = ("test",),
) -> DataFrame:
    """Build the cleaned numeric features for all splits, then rebuild only ``splits`` from the delivery."""
    catalog = Catalog(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/numeric_features"
    all_splits = [
        split for (split,) in catalog.titles.select("split").distinct().collect()
    ]
    rebuild_numeric_features(catalog.titles, folder, all_splits, build_no=1)
    incoming_df = first_per_key(
        read_delivered_titles(catalog), ["split", "tconst"], _DELIVERY_ORDER
    )
    rebuild_numeric_features(incoming_df, folder, splits, build_no=2)
    return read_numeric_features(spark, folder)


def repeated_title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be duplicated after an append, causing join fan-out or data leakage between splits."""
    catalog = Catalog(spark, data_dir)
    split = F.col("split")
    existing_df = catalog.titles.select(
        "tconst", "split", F.lit(True).alias("is_stored")
    )
    incoming_df = read_delivered_titles(catalog).select("tconst", "split", F.lit(False))
    return (
        existing_df.union(incoming_df)
        .groupBy("tconst")
        .agg(
            F.count_if("is_stored").alias("n_stored"),
            F.count_if(~F.col("is_stored")).alias("n_delivered"),
            F.count_distinct(split).cast("int").alias("n_splits"),
            (F.bool_or(split == TRAIN) & F.bool_or(split.isin(*SCORED_SPLITS))).alias(
                "in_train_and_scored"
            ),
        )
        .where("n_stored + n_delivered > 1")
    )
