"""Feature stage: build the feature store and the model inputs table from the raw tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.concurrency import run_concurrently
from reelcast.functions.numbers import nan_to_null
from reelcast.operators.cleaning import fill_missing, fit_fill_values
from reelcast.operators.encoding import TargetEncoding
from reelcast.operators.joins import GroupStatistics, join_features
from reelcast.plans import credits
from reelcast.plans.ratings import coalesce_ratings, with_ratings
from reelcast.plans.titles import (
    FOLD,
    NAME_COLUMNS,
    NUMERIC_COLUMNS,
    fold_names,
    apply_name_cleaning,
    numeric_parse_exprs,
    with_renamed,
    with_row_pos,
)
from reelcast.sources.catalog import TRAIN, Catalog
from reelcast.sources.feature_store import FeatureStore, unpivot_features
from reelcast.sources.scratch import resolve_output_folder, scratch_scope
from reelcast.sources.tables import VersionedTable, materialize

# Model input columns, in the order the models expect.
INPUTS = (
    "directors",
    "end_year",
    "rating",
    "num_votes",
    "runtime_minutes",
    "start_year",
    "writers",
    "renamed",
)
INPUT_TABLE_COLUMNS = ("tconst", "split", "row_pos", *INPUTS, "label")
# Inputs computed as means, whose floating-point values depend on summation order.
MEAN_INPUTS = ("directors", "rating", "writers")

# Map feature names in the store to column names.
NUMBER_FEATURES = {
    "startYear": "start_year",
    "endYear": "end_year",
    "runtimeMinutes": "runtime_minutes",
    "numVotes": "num_votes",
    "directors": "directors",
    "writers": "writers",
    "mtRatings": "mt_rating",
    "mlRatings": "ml_rating",
    "label": "label",
}
TEXT_FEATURES = {"primaryTitle": "primary_title", "originalTitle": "original_title"}
ANCHOR_FEATURE = "endYear"


@dataclass(frozen=True)
class Lookups:
    """Per-split imputation values and target encodings for directors and writers."""

    fill_values: GroupStatistics
    directors: TargetEncoding
    writers: TargetEncoding

    @classmethod
    def fit(cls, enriched: DataFrame, writing: DataFrame) -> "Lookups":
        """Fit the three lookups concurrently on materialized titles, such as those from :func:`build_enriched_titles`."""
        fit_tasks = [
            lambda: fit_fill_values(enriched, NUMERIC_COLUMNS, by=["split"]),
            lambda: credits.fit_director_encoding(enriched, "exact_votes"),
            lambda: credits.fit_writer_encoding(enriched, writing, "exact_votes"),
        ]
        return cls(*run_concurrently(enriched.sparkSession, fit_tasks))

    def apply(self, enriched: DataFrame) -> DataFrame:
        """Encode credits and impute missing numeric values in the output of :func:`build_enriched_titles`."""
        encoded = credits.encode_writers(
            credits.encode_directors(enriched, self.directors), self.writers
        )
        return fill_missing(encoded, self.fill_values)


def add_base_features(titles: DataFrame) -> DataFrame:
    """Parse numeric columns, ASCII-fold names, add ``renamed`` and null out labels outside the train split.

    ``exact_votes`` keeps the untruncated vote counts, which the target encodings average.
    """
    target_exprs = {
        "label": F.when(F.col("split") == TRAIN, F.col("label")),
        "exact_votes": F.col("num_votes"),
    }
    return with_renamed(fold_names(titles)).withColumns(
        numeric_parse_exprs() | target_exprs
    )


def build_enriched_titles(
    catalog: Catalog,
    *,
    positions: bool = True,
    ratings: bool = True,
    names: bool = False,
) -> DataFrame:
    """Materialize the titles with their base features, ``row_pos``, ratings and first credits.

    All joins share one shuffle of the titles. ``positions=False`` omits ``row_pos`` and saves another
    shuffle. ``ratings=False`` avoids scanning the largest tables and leaves ``rating`` null.
    The ASCII-folded names make up most of the row size, so they are only included with ``names=True``.
    """
    df = add_base_features(catalog.titles)
    if not names:
        df = df.drop(*NAME_COLUMNS)
    if positions:
        df = with_row_pos(df)
    df = (
        with_ratings(df, catalog)
        if ratings
        else df.withColumn("rating", F.lit(None).cast("double"))
    )
    first_credits = [
        credits.first_directors(catalog.directing),
        credits.get_first_writers(catalog.writing),
    ]
    return materialize(join_features(df, "tconst", optional=first_credits), "titles")


def with_lookup_features(enriched: DataFrame, catalog: Catalog) -> DataFrame:
    """Fit and apply imputation values and target encodings per split, dropping the name columns."""
    return Lookups.fit(enriched, catalog.writing).apply(enriched.drop(*NAME_COLUMNS))


def build_title_features(
    catalog: Catalog, *, positions: bool = True, ratings: bool = True
) -> DataFrame:
    """Return one row per title with all its numeric features."""
    return with_lookup_features(
        build_enriched_titles(catalog, positions=positions, ratings=ratings), catalog
    )


def materialize_model_inputs(
    catalog: Catalog, *, positions: bool = True, ratings: bool = True
) -> DataFrame:
    """Materialize the model inputs and the rating ``source`` for jobs that read them repeatedly."""
    features = build_title_features(catalog, positions=positions, ratings=ratings)
    columns = [
        column
        for column in (*INPUT_TABLE_COLUMNS, "source")
        if column in features.columns
    ]
    return materialize(features.select(columns), "inputs")


def write_feature_store(
    numbers: DataFrame, names: DataFrame, output_dir: str, cleaning: str = FOLD
) -> FeatureStore:
    """Overwrite the feature store with one table per split and feature, preserving ``row_pos``."""
    id_columns = ["split", "tconst", "row_pos"]
    row_filters = {
        "mtRatings": F.isnotnull("n_mt"),
        "mlRatings": F.isnotnull("n_ml"),
        "label": F.col("split") == TRAIN,
    }
    numeric_columns = {name: F.col(column) for name, column in NUMBER_FEATURES.items()}
    text_values = unpivot_features(
        names,
        id_columns,
        {},
        {name: F.col(column) for name, column in TEXT_FEATURES.items()},
    )
    return FeatureStore.build(
        unpivot_features(numbers, id_columns, numeric_columns, {}, row_filters).union(
            text_values
        ),
        f"{output_dir}/feature_store",
        key="tconst",
        text_features=TEXT_FEATURES,
        in_every_split=(NUMBER_FEATURES | TEXT_FEATURES).keys() - {"label"},
        cleaning=cleaning,
    )


def model_inputs_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the model inputs table in ``output_dir``. Its metadata records the ``cleaning`` mode used to build it."""
    return VersionedTable(spark, f"{output_dir}/model_inputs", partition_by=["split"])


def write_model_inputs(
    features: DataFrame, output_dir: str, cleaning: str = FOLD
) -> DataFrame:
    """Overwrite the model inputs table and return the stored rows."""
    table = model_inputs_table(features.sparkSession, output_dir)
    return table.replace(features.select(*INPUT_TABLE_COLUMNS), cleaning=cleaning)


def read_model_inputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest table that :func:`write_model_inputs` wrote to ``output_dir``."""
    return model_inputs_table(spark, output_dir).read()


def build_features(catalog: Catalog, output_dir: str, cleaning: str = FOLD) -> None:
    """Run the feature stage: compute the features once, then write the feature store and the model inputs."""
    with scratch_scope(catalog.spark):
        enriched = build_enriched_titles(
            apply_name_cleaning(catalog, cleaning), names=True
        )
        numeric_features = materialize(
            with_lookup_features(enriched, catalog), "features"
        )
        write_tasks = (
            partial(write_feature_store, numeric_features, enriched),
            partial(write_model_inputs, numeric_features),
        )
        run_concurrently(
            catalog.spark,
            (partial(write, output_dir, cleaning) for write in write_tasks),
        )


def build_store(catalog: Catalog, output_dir: str) -> FeatureStore:
    """Compute the features and write only the feature store."""
    with scratch_scope(catalog.spark):
        enriched = build_enriched_titles(catalog, names=True)
        return write_feature_store(
            with_lookup_features(enriched, catalog), enriched, output_dir
        )


def assemble_features(
    store: FeatureStore,
    *anchor_columns: str,
    anchor: str = ANCHOR_FEATURE,
    splits: Sequence[str] | None = None,
) -> DataFrame:
    """Assemble the stored features of ``splits`` (default: all) into a wide table with the jobs' column names.

    Splits without the anchor feature are skipped. Standard numeric features missing from the store become null columns.
    """
    splits_with_anchor = [
        split for split in splits or store.splits() if anchor in store.features(split)
    ]
    wide = store.assemble(
        splits_with_anchor, anchor, *anchor_columns
    ).withColumnsRenamed(NUMBER_FEATURES | TEXT_FEATURES)
    missing_columns = [
        column for column in NUMBER_FEATURES.values() if column not in wide.columns
    ]
    return wide.withColumns(dict.fromkeys(missing_columns, F.lit(None).cast("double")))


def get_input_columns(store: FeatureStore, splits: Sequence[str]) -> tuple[str, ...]:
    """Return ``INPUTS`` followed by the extra numeric features shared by all non-empty ``splits``."""
    extra_features = (
        store.types.keys() - NUMBER_FEATURES.keys() - set(store.text_features)
    )
    return (
        *INPUTS,
        *sorted(
            extra_features.intersection(*filter(None, map(store.features, splits)))
        ),
    )


def build_inputs_from_store(
    store: FeatureStore, splits: Sequence[str] | None = None
) -> DataFrame:
    """Build the model inputs, including extra features, for ``splits`` (default: all) from the feature store alone."""
    wide = with_renamed(
        coalesce_ratings(assemble_features(store, "row_pos", splits=splits))
    )
    extra_features = get_input_columns(store, splits or store.splits())[len(INPUTS) :]
    extra_columns = (
        nan_to_null(F.col(name).cast("double")).alias(name) for name in extra_features
    )
    return wide.withColumn("label", F.col("label").cast("boolean")).select(
        *INPUT_TABLE_COLUMNS, *extra_columns
    )


def model_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the eight model inputs for every title to the table shared by training and scoring."""
    with scratch_scope(spark):
        return write_model_inputs(
            build_title_features(Catalog(spark, data_dir)),
            resolve_output_folder(spark, output_dir),
        )


def build_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one keyed table per split and feature, and return all stored values."""
    store = build_store(
        Catalog(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    return store.values.select(
        "split", "feature", "tconst", "number_value", "text_value"
    )


def inputs_from_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature store, then look up its tables by name and join them into the model inputs."""
    return build_inputs_from_store(
        build_store(Catalog(spark, data_dir), resolve_output_folder(spark, output_dir))
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train titles with no missing label or inputs, used to train the model that includes ratings."""
    train_catalog = Catalog(spark, data_dir).only_splits(TRAIN)
    return (
        build_title_features(train_catalog, positions=False)
        .select("tconst", *INPUTS, "label")
        .dropna()
    )
