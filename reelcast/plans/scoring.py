"""The scoring stage: score each title with its cohort's model, and write the labels in input order."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.concurrency import run_concurrently
from reelcast.functions.labels import predicted_label
from reelcast.models.networks import Networks
from reelcast.models.storage import Models, load_models, save_models, load_cleaning_mode
from reelcast.operators.evaluation import class_counts, classification_metrics
from reelcast.operators.scaling import apply_scaler
from reelcast.plans.features import INPUTS, materialize_model_inputs
from reelcast.plans.titles import CLEANINGS, apply_name_cleaning
from reelcast.plans.vectors import (
    MODEL_INPUTS,
    WITH_RATING,
    WITHOUT_RATING,
    get_model_columns,
    fit_training_scaler,
    scale_by_cohort,
    assign_scoring_cohorts,
    assemble_vectors,
    build_train_inputs,
    training_sets,
    build_training_vectors,
)
from reelcast.sources.catalog import SCORED_SPLITS, SPLITS, Catalog
from reelcast.sources.label_files import write_labels
from reelcast.sources.scratch import resolve_output_folder, scratch_scope
from reelcast.sources.tables import write_parquet
from reelcast.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

PREDICTION_COLUMNS = (
    "split",
    "row_pos",
    "tconst",
    "model_name",
    "probability",
    "prediction",
)


def load_imported_networks(catalog: Catalog) -> Networks:
    """Load both networks from the ``model_weights`` table."""
    return Networks.from_weights(catalog.model_weights, MODEL_INPUTS)


def by_name(key_column: str, values: Mapping[str, object]) -> Column:
    """Look up each row's ``key_column`` in ``values``, returning null for unmatched keys."""
    return F.coalesce(
        *(F.when(F.col(key_column) == key, value) for key, value in values.items()),
        F.lit(None),
    )


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add the ``prediction`` label by thresholding ``probability``."""
    return scored.withColumn("prediction", predicted_label(F.col("probability")))


def predict(inputs: DataFrame, models: Models) -> DataFrame:
    """Route, standardise and score the validation and test rows; each gets exactly one ``prediction``.

    Rows are standardised within their own cohort, so a score depends on the rest of its batch;
    :func:`scaling_label_flips` measures the effect. ``is_rated`` replaces the input columns.
    """
    cohorts = assign_scoring_cohorts(inputs, models.inputs).withColumn(
        "is_rated", F.isnotnull("rating")
    )
    scaled = scale_by_cohort(cohorts, get_model_columns(models.inputs))
    return with_prediction(models.score(assemble_vectors(scaled, models.inputs)))


def score_and_write(
    inputs: DataFrame,
    models: Models,
    output_dir: str,
    on_progress: Callable[[str], None] = log.info,
) -> DataFrame:
    """Run the scoring stage and return the stored predictions. Non-feature columns are passed through.

    The ``predictions`` table, the ``labels/SPLIT_predictions`` files and a report of cohort sizes and
    class counts atomically replace the previous version in ``output_dir``.
    """
    spark = inputs.sparkSession
    with VersionedFolder(spark, output_dir).publish() as output:
        predictions = write_parquet(
            predict(inputs, models), f"{output.path}/predictions"
        )
        on_progress("predictions written")
        _, output.notes["report"] = run_concurrently(
            spark,
            [
                lambda: write_labels(
                    predictions,
                    f"{output.path}/labels",
                    score="probability",
                    order="row_pos",
                ),
                lambda: _summarize_predictions(predictions),
            ],
        )
        on_progress("labels written")
    log.info("scored into %s: %s", output.path, output.notes["report"])
    return predictions


def score_tables(catalog: Catalog, model_dir: str, output_dir: str) -> DataFrame:
    """Score the validation and test titles in the raw tables using saved models and their cleaning mode.

    The stored predictions also include the ``cleaning`` mode and the resulting ``is_renamed`` flag.
    """
    spark = catalog.spark
    models = load_models(spark, model_dir)
    cleaning = load_cleaning_mode(spark, model_dir)
    with scratch_scope(spark):
        inputs = materialize_model_inputs(
            apply_name_cleaning(catalog.only_splits(*SCORED_SPLITS), cleaning)
        )
        annotated_inputs = inputs.withColumns(
            {"cleaning": F.lit(cleaning), "is_renamed": F.col("renamed") == 1}
        )
        return score_and_write(annotated_inputs, models, output_dir)


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest predictions that :func:`score_and_write` published to ``output_dir``."""
    return spark.read.parquet(
        f"{VersionedFolder(spark, output_dir).current().path}/predictions"
    )


def labels_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the latest label files that :func:`score_and_write` published to ``output_dir``."""
    return f"{VersionedFolder(spark, output_dir).current().path}/labels"


def _summarize_predictions(predictions: DataFrame) -> list[dict]:
    counts = predictions.groupBy("split").agg(
        F.count_if("is_rated").alias("n_rated"),
        F.count_if(~F.col("is_rated")).alias("n_unrated"),
        F.count("*").alias("n_total"),
        F.count_if("prediction").alias("n_true"),
        F.count_if(~F.col("prediction")).alias("n_false"),
    )
    return [row.asDict() for row in sorted(counts.collect())]


def predict_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the validation and test titles with the saved networks, and write one label file per split."""
    catalog = Catalog(spark, data_dir)
    scores_dir = f"{resolve_output_folder(spark, output_dir)}/scores"
    with scratch_scope(spark):
        inputs = materialize_model_inputs(catalog.only_splits(*SCORED_SPLITS))
        return score_and_write(
            inputs, load_imported_networks(catalog), scores_dir
        ).select(*PREDICTION_COLUMNS)


def score_with_saved_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the networks once per cleaning mode, then score with each copy using the mode saved with it."""
    catalog, output_dir = Catalog(spark, data_dir), resolve_output_folder(
        spark, output_dir
    )
    networks = load_imported_networks(catalog)
    folders = [f"{output_dir}/{cleaning}" for cleaning in CLEANINGS]
    for cleaning, folder in zip(CLEANINGS, folders):
        save_models(spark, networks, f"{folder}/models", cleaning)
    scoring_jobs = (
        partial(score_tables, catalog, f"{folder}/models", f"{folder}/scores")
        for folder in folders
    )
    scored = reduce(DataFrame.union, run_concurrently(spark, scoring_jobs))
    renamed = F.col("is_renamed").cast("int").alias("renamed")
    return scored.select(
        "cleaning",
        "split",
        "row_pos",
        "tconst",
        renamed,
        "model_name",
        "probability",
        "prediction",
    )


def predicted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the predicted class distribution per split, ranked by descending frequency."""
    catalog = Catalog(spark, data_dir)
    inputs = materialize_model_inputs(
        catalog.only_splits(*SCORED_SPLITS), positions=False
    )
    predictions = predict(inputs, load_imported_networks(catalog))
    return class_counts(predictions, "prediction", by=["split"], count_as="n_titles")


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure loss, accuracy and confusion counts of both saved networks on all labelled titles."""
    catalog = Catalog(spark, data_dir)
    scored = load_imported_networks(catalog).score(
        build_training_vectors(build_train_inputs(catalog))
    )
    return classification_metrics(scored, by=["model_name"])


def model_save_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save both networks to a model folder, reload them and score the training sets."""
    catalog = Catalog(spark, data_dir)
    model_dir = f"{resolve_output_folder(spark, output_dir)}/models"
    save_models(spark, load_imported_networks(catalog), model_dir)
    scored = load_models(spark, model_dir).score(
        build_training_vectors(build_train_inputs(catalog))
    )
    return scored.select("model_name", "tconst", "probability")


def rating_model_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gain from routing: compare both networks' accuracy on the same labelled titles, by rating source."""
    catalog = Catalog(spark, data_dir)
    rated_vectors = build_training_vectors(build_train_inputs(catalog)).where(
        F.isnotnull("source")
    )
    scored = with_prediction(load_imported_networks(catalog).score(rated_vectors))
    pivot_exprs = [
        F.max(F.when(F.col("model_name") == name, F.col("prediction"))).alias(name)
        for name in MODEL_INPUTS
    ]
    full_prediction = F.col(WITH_RATING)
    fallback_prediction = F.col(WITHOUT_RATING)
    label = F.col("label")
    return (
        scored.groupBy("tconst", "source", "label")
        .agg(*pivot_exprs)
        .dropna()
        .groupBy("source")
        .agg(
            F.count("*").alias("n_titles"),
            F.avg((full_prediction == label).cast("int")).alias("accuracy_with"),
            F.avg((fallback_prediction == label).cast("int")).alias("accuracy_without"),
            F.count_if(full_prediction != fallback_prediction).alias("n_disagree"),
        )
    )


def scaling_label_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag predictions that change when features are scaled with batch statistics instead of training statistics."""
    catalog = Catalog(spark, data_dir)
    inputs = materialize_model_inputs(catalog.only_splits(*SPLITS), positions=False)
    probability = load_imported_networks(catalog).probability()
    training_scaler = fit_training_scaler(training_sets(inputs))

    # Keep the unscaled inputs in a struct to compute both scores in one pass, without a join.
    cohorts = assign_scoring_cohorts(inputs).withColumn("unscaled", F.struct(*INPUTS))
    batch_scored = assemble_vectors(scale_by_cohort(cohorts)).withColumn(
        "batch_probability", probability
    )
    train_scaled = assemble_vectors(
        apply_scaler(batch_scored.select("*", "unscaled.*"), training_scaler)
    )
    scored = train_scaled.withColumn("train_probability", probability)
    is_flipped = predicted_label(F.col("batch_probability")) != predicted_label(
        F.col("train_probability")
    )
    columns = (
        "tconst",
        "split",
        "model_name",
        "batch_probability",
        "train_probability",
    )
    return scored.select(*columns, is_flipped.alias("flipped"))
