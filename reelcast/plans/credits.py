"""Credit features: directors and writers, target-encoded by the vote counts of their titles.

The two features are aggregated differently. ``directors`` selects each title's first director, then
averages over the titles in the split. ``writers`` averages over all of a writer's credits, regardless
of position or split, then selects each title's first writer.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.concurrency import run_concurrently
from reelcast.operators.encoding import (
    TargetEncoding,
    aggregate_category_totals,
    fit_target_encoding,
    aggregate_linked_category_totals,
)
from reelcast.operators.joins import join_skewed
from reelcast.operators.ordering import first_per_key, add_row_numbers_by_sequence
from reelcast.operators.reshaping import pivot_by_position
from reelcast.plans.titles import with_row_pos
from reelcast.sources.catalog import SCORED_SPLITS, TRAIN, Catalog
from reelcast.sources.csv_exports import read_exports, write_exports
from reelcast.sources.feature_store import FeatureStore
from reelcast.sources.ordered import sort_for_ordered_write
from reelcast.sources.scratch import resolve_output_folder, scratch_scope
from reelcast.sources.tables import MAX_COLUMNS, materialize, store, store_by_split
from reelcast.sources.versions import VersionedFolder


def get_first_credits(credits: DataFrame) -> DataFrame:
    """Return each movie's first credit and credit count (``n_credits``), keyed by ``tconst``."""
    return first_per_key(
        credits, ["movie"], ["credit_pos"], count_as="n_credits"
    ).withColumnRenamed("movie", "tconst")


def first_directors(directing: DataFrame) -> DataFrame:
    """Return each movie's first ``director``. Once joined, uncredited titles share the null director category."""
    return get_first_credits(directing).select("tconst", "director")


def get_first_writers(writing: DataFrame) -> DataFrame:
    """Return each movie's first ``writer`` and ``n_writers``, which distinguishes a null writer from no credits."""
    return get_first_credits(writing).selectExpr(
        "tconst", "writer", "n_credits AS n_writers"
    )


def with_director(titles: DataFrame, directing: DataFrame) -> DataFrame:
    """Add the ``director`` column from :func:`first_directors`."""
    return titles.join(first_directors(directing), "tconst", "left")


def fit_director_encoding(
    titles: DataFrame, votes: str = "num_votes"
) -> TargetEncoding:
    """Fit the mean vote count per split and first director. ``titles`` must have a ``director`` column."""
    return fit_target_encoding(titles, ["director"], votes, by=["split"])


def encode_directors(titles: DataFrame, encoding: TargetEncoding) -> DataFrame:
    """Add the target-encoded ``directors`` feature. ``titles`` must have a ``director`` column."""
    return encoding.encode(titles, "directors", row_id="tconst")


def fit_writer_encoding(
    titles: DataFrame, writing: DataFrame, votes: str = "num_votes"
) -> TargetEncoding:
    """Fit the mean vote count over each writer's credits, per split.

    If ``titles`` has ``n_writers``, it is used to detect skewed keys without an extra scan of the credits.
    """
    credits = writing.withColumnRenamed("movie", "tconst")
    key_counts = (
        titles.selectExpr("tconst", "n_writers AS n_rows")
        if "n_writers" in titles.columns
        else None
    )
    title_votes = titles.select("tconst", "split", votes)
    joined_df = join_skewed(
        credits,
        title_votes,
        ["tconst"],
        "inner",
        spread_by=["credit_pos"],
        key_counts=key_counts,
    )
    totals = aggregate_linked_category_totals(
        credits, joined_df, category="writer", target=votes, by=["split"]
    )
    return TargetEncoding(materialize(totals, "encoding"), ["writer"], by=["split"])


def encode_writers(titles: DataFrame, encoding: TargetEncoding) -> DataFrame:
    """Add the ``writers`` feature, null for uncredited titles. Requires the columns from :func:`get_first_writers`."""
    has_credits = F.isnotnull("n_writers")
    # Use tconst as a dummy join key for uncredited titles to avoid skew on the null writer; the result is discarded.
    df = titles.withColumn(
        "writer", F.when(has_credits, F.col("writer")).otherwise(F.col("tconst"))
    )
    return encoding.encode(df, "writers", row_id="tconst").withColumn(
        "writers", F.when(has_credits, F.col("writers"))
    )


def build_director_feature(titles: DataFrame, directing: DataFrame) -> DataFrame:
    """Return each title's key and split with its first ``director`` and the ``directors`` feature."""
    joined_df = materialize(
        with_director(titles.select("tconst", "split", "num_votes"), directing),
        "directed",
    )
    return encode_directors(joined_df, fit_director_encoding(joined_df))


def build_writer_feature(titles: DataFrame, writing: DataFrame) -> DataFrame:
    """Return the titles with the ``writers`` feature added."""
    return encode_writers(
        titles.join(get_first_writers(writing), "tconst", "left"),
        fit_writer_encoding(titles, writing),
    )


def export_features(
    spark: SparkSession, features: Mapping[str, DataFrame], export_dir: str
) -> DataFrame:
    """Overwrite the CSV exports in ``export_dir`` with the given features and read them back."""
    with VersionedFolder(spark, export_dir).publish() as version:
        write_feature = partial(write_exports, folder=version.path, key="tconst")
        run_concurrently(
            spark,
            (partial(write_feature, df, feature=name) for name, df in features.items()),
        )
    return read_exports(spark, version.path, key="tconst", features=list(features))


def _export_and_reload(
    titles: DataFrame, feature: str, output_dir: str | None
) -> DataFrame:
    spark = titles.sparkSession
    reloaded_df = export_features(
        spark,
        {feature: titles},
        f"{resolve_output_folder(spark, output_dir)}/{feature}",
    )
    return reloaded_df.select("tconst", "split", F.col("number_value").alias(feature))


def director_feature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each title's first director by that director's mean vote count in the split; export as CSV."""
    catalog = Catalog(spark, data_dir)
    with scratch_scope(spark):
        return _export_and_reload(
            build_director_feature(catalog.titles, catalog.directing),
            "directors",
            output_dir,
        )


def writer_feature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each title's first writer by the mean vote count over all their credits; export as CSV."""
    catalog = Catalog(spark, data_dir)
    with scratch_scope(spark):
        return _export_and_reload(
            build_writer_feature(catalog.titles, catalog.writing), "writers", output_dir
        )


def feature_csv_handoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both credit features as CSV, discover the exports by name and load them into a feature store."""
    catalog = Catalog(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    directors, writers = run_concurrently(
        spark,
        [
            lambda: build_director_feature(catalog.titles, catalog.directing),
            lambda: build_writer_feature(catalog.titles, catalog.writing),
        ],
    )
    reloaded_df = export_features(
        spark, {"directors": directors, "writers": writers}, f"{output_dir}/exports"
    )
    feature_store = FeatureStore.build(
        reloaded_df, f"{output_dir}/credit_features", key="tconst"
    )
    return feature_store.values.select(
        "table_name", "tconst", F.col("number_value").alias("feature_value")
    )


def first_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's first-listed director and director credit count, including uncredited titles."""
    catalog = Catalog(spark, data_dir)
    joined_df = catalog.titles.select("tconst").join(
        get_first_credits(catalog.directing), "tconst", "left"
    )
    return joined_df.fillna({"n_credits": 0})


def with_slot(credits: DataFrame) -> DataFrame:
    """Add ``slot``, the 1-based position of each credit within its movie."""
    return add_row_numbers_by_sequence(
        credits, "slot", by=["movie"], sequence="credit_pos", start=1
    )


def number_writer_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each movie's writer credits in list order."""
    return with_slot(Catalog(spark, data_dir).writing)


def pivot_writer_encodings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_width: int | None = None,
) -> DataFrame:
    """Write each title's writer encodings to a wide table with one column per credit position.

    The longest credit list sets the table width. If ``max_width`` is given, longer lists overflow into additional
    rows. The returned DataFrame has columns for the first three positions and an array for the rest.
    """
    catalog = Catalog(spark, data_dir)
    encoding, ranked_df = run_concurrently(
        spark,
        [
            partial(fit_writer_encoding, catalog.titles, catalog.writing),
            partial(with_slot, catalog.writing),
        ],
    )
    titles = catalog.titles.select("tconst", "split")
    credits = join_skewed(
        ranked_df.withColumnRenamed("movie", "tconst"),
        titles,
        ["tconst"],
        "inner",
        spread_by=["slot"],
    )
    encoded_df = encoding.encode(credits, "encoding", row_id="credit_pos")
    long_df = materialize(
        encoded_df.select("tconst", "split", "slot", "encoding"), "places"
    )

    max_writers = long_df.agg(F.max("slot")).first()[0] or 1
    width = min(max_writers, max_width or max_writers)
    if width > MAX_COLUMNS:
        raise ValueError(
            f"Spark cannot plan {width} columns; pass max_width to continue long lists on further rows"
        )
    wide_df = pivot_by_position(
        long_df,
        key=["tconst", "split"],
        place="slot",
        value="encoding",
        prefix="writer",
        width=width,
    )
    store_by_split(wide_df, output_dir, "writer_encodings")
    ordered_encodings = F.sort_array(F.collect_list(F.struct("slot", "encoding")))[
        "encoding"
    ]
    grouped_df = long_df.groupBy("tconst", "split").agg(
        ordered_encodings.alias("writers")
    )
    return grouped_df.selectExpr(
        "tconst",
        "split",
        "CAST(size(writers) AS bigint) AS n_writers",
        *(f"get(writers, {index}) AS writer{index + 1}" for index in range(3)),
        "slice(writers, 4, size(writers)) AS later_writers",
    )


def encode_directors_from_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the director encoding on the train split, save it, and apply the saved copy to validation and test."""
    catalog = Catalog(spark, data_dir)
    train_df = with_director(catalog.only_splits(TRAIN).titles, catalog.directing)
    totals = store(
        aggregate_category_totals(train_df, ["director"], "num_votes"),
        output_dir,
        "director_encoding",
    )

    scoring_df = with_director(
        catalog.only_splits(*SCORED_SPLITS).titles, catalog.directing
    )
    encoded_df = TargetEncoding(totals, ["director"]).encode_new(
        scoring_df, "directors", row_id="tconst"
    )
    return encoded_df.select("tconst", "split", "seen", "directors")


def restore_input_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join titles to their writer counts and write each split in its original input order."""
    catalog = Catalog(spark, data_dir)
    writer_counts = catalog.writing.groupBy(F.col("movie").alias("tconst")).agg(
        F.count("*").alias("n_writers")
    )
    joined_df = (
        with_row_pos(catalog.titles)
        .join(writer_counts, "tconst", "left")
        .fillna({"n_writers": 0})
    )
    sorted_df = sort_for_ordered_write(
        joined_df.select("split", "row_pos", "tconst", "n_writers"), "split", "row_pos"
    )
    return store_by_split(sorted_df, output_dir, "titles_in_order")
