"""Add custom features to an existing feature store and use them in training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.models.training import NetworkTrainer
from reelcast.operators.cleaning import Cleaner, clean_column
from reelcast.plans.features import (
    INPUT_TABLE_COLUMNS,
    NUMBER_FEATURES,
    TEXT_FEATURES,
    assemble_features,
    build_store,
    get_input_columns,
    build_inputs_from_store,
)
from reelcast.plans.ratings import RATERS_PER_TITLE, build_sql_feature
from reelcast.plans.scoring import PREDICTION_COLUMNS, by_name, score_and_write
from reelcast.plans.titles import tidy_name
from reelcast.plans.training import (
    Trainer,
    holdout_accuracy,
    load_trained_models,
    train_models,
)
from reelcast.sources.catalog import SCORED_SPLITS, TRAIN, Catalog
from reelcast.sources.feature_store import FeatureStore
from reelcast.sources.scratch import resolve_output_folder, scratch_scope
from reelcast.sources.tables import materialize

_DERIVED_COLUMNS = {
    *INPUT_TABLE_COLUMNS,
    *NUMBER_FEATURES.values(),
    *TEXT_FEATURES.values(),
} - NUMBER_FEATURES.keys()
_WORKING_COLUMNS = {
    "source",
    "model_name",
    "features",
    "is_holdout",
    "is_rated",
    "probability",
    "prediction",
}


def add_feature(
    store: FeatureStore, feature: str, splits: Sequence[str], df: DataFrame
) -> FeatureStore:
    """Add or replace a feature in ``splits``. ``df`` must contain ``tconst``, ``split`` and the feature column."""
    if feature.lower() in _DERIVED_COLUMNS | _WORKING_COLUMNS:
        raise ValueError(
            f"the name {feature} is taken by a column that the jobs derive"
        )
    return store.add(df, feature, splits)


def add_sql_feature(
    store: FeatureStore, feature: str, splits: Sequence[str], sql: str, catalog: Catalog
) -> FeatureStore:
    """Add a feature from a query over the raw tables. The query must return ``title_no`` and the feature column."""
    return add_feature(
        store,
        feature,
        splits,
        build_sql_feature(sql, feature, catalog.named_in(sql), catalog.titles),
    )


def add_cleaned_column(
    store: FeatureStore,
    feature: str,
    splits: Sequence[str],
    column: str,
    cleaner: Cleaner | None,
    catalog: Catalog,
) -> FeatureStore:
    """Apply ``cleaner`` to a column of the raw titles and add the result as a feature."""
    return add_feature(
        store,
        feature,
        splits,
        clean_column(catalog.titles, column, cleaner, key="tconst", name=feature),
    )


def train_from_store(
    store: FeatureStore, model_dir: str, trainer: Trainer = NetworkTrainer()
) -> None:
    """Train and save both models using the standard inputs and every numeric feature added to the store."""
    with scratch_scope(store.spark):
        inputs_df = materialize(build_inputs_from_store(store, [TRAIN]), "inputs")
        train_models(
            inputs_df,
            model_dir,
            trainer,
            get_input_columns(store, [TRAIN]),
            store.notes["cleaning"],
        )


def score_from_store(store: FeatureStore, model_dir: str, output_dir: str) -> DataFrame:
    """Score the store's validation and test titles. Fails if a split is missing an input the saved models require."""
    models = load_trained_models(store.spark, model_dir, store.notes["cleaning"])
    with scratch_scope(store.spark):
        inputs_df = materialize(build_inputs_from_store(store, SCORED_SPLITS), "inputs")
        predictions = score_and_write(inputs_df, models, output_dir)
    n_inputs = by_name(
        "model_name", {name: len(columns) for name, columns in models.inputs.items()}
    ).alias("n_inputs")
    *id_cols, probability, prediction = PREDICTION_COLUMNS
    return predictions.select(
        *id_cols,
        n_inputs,
        probability,
        prediction,
        holdout_accuracy(store.spark, model_dir),
    )


def train_and_score(store: FeatureStore, model_dir: str, output_dir: str) -> DataFrame:
    """Train and save models from a feature store, then reload them to score titles and write the label files."""
    train_from_store(store, model_dir)
    return score_from_store(store, model_dir, output_dir)


def extend_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a feature store, add a SQL feature and a cleaned column, and return all features in one table."""
    catalog = Catalog(spark, data_dir)
    store = build_store(catalog, resolve_output_folder(spark, output_dir))
    rater_count_sql = (
        f"SELECT title_no, n_raters AS userRatings FROM ({RATERS_PER_TITLE})"
    )
    store = add_sql_feature(
        store, "userRatings", store.splits(), rater_count_sql, catalog
    )
    store = add_cleaned_column(
        store, "tidyTitle", [TRAIN, "validation"], "original_title", tidy_name, catalog
    )
    n_features = by_name(
        "split", {split: len(store.features(split)) for split in store.splits()}
    )
    return assemble_features(store, "row_pos").select(
        "tconst",
        "split",
        "row_pos",
        n_features.cast("int").alias("n_features"),
        F.col("userRatings").alias("n_raters"),
        F.col("tidyTitle").alias("tidy_title"),
        *TEXT_FEATURES.values(),
        *(
            F.col(column).cast("boolean") if column == "label" else column
            for column in NUMBER_FEATURES.values()
        ),
    )


def retrain_with_added_feature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add each title's writer count to the feature store, then train and score with the new feature."""
    catalog = Catalog(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    writer_counts = catalog.writing.groupBy(F.col("movie").alias("tconst")).agg(
        F.count("*").alias("numWriters")
    )
    feature_df = (
        catalog.titles.select("tconst", "split")
        .join(writer_counts, "tconst", "left")
        .fillna(0)
    )
    store = build_store(catalog, output_dir)
    store = add_feature(store, "numWriters", store.splits(), feature_df)
    return train_and_score(store, f"{output_dir}/models", f"{output_dir}/scores")
