"""The training stage: fit, evaluate and save the pair of models, as neural networks or as boosted trees."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.concurrency import run_concurrently
from reelcast.models.storage import Models, load_models, save_models, load_cleaning_mode
from reelcast.models.training import NetworkTrainer, train_full_batch
from reelcast.models.trees import TreeTrainer
from reelcast.operators.evaluation import classification_metrics, is_holdout_key
from reelcast.operators.scaling import apply_scaler
from reelcast.plans.features import INPUTS, materialize_model_inputs
from reelcast.plans.scoring import (
    PREDICTION_COLUMNS,
    by_name,
    load_imported_networks,
    score_and_write,
    with_prediction,
)
from reelcast.plans.titles import FOLD
from reelcast.plans.vectors import (
    fit_training_scaler,
    inputs_by_model,
    assemble_vectors,
    build_train_inputs,
    training_sets,
    build_training_vectors,
)
from reelcast.sources.catalog import SPLITS, TRAIN, Catalog
from reelcast.sources.scratch import resolve_output_folder
from reelcast.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

Trainer = NetworkTrainer | TreeTrainer

HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 1

_STEP_REPORT_SCHEMA = pa.schema(
    {"model_name": "string", "step": "int32", "loss": "double", "weight_norm": "double"}
)


@dataclass(frozen=True)
class TrainingData:
    """Feature vectors of the non-empty training sets, flagged with ``is_holdout``, and each set's input columns."""

    vectors: DataFrame
    inputs: dict[str, tuple[str, ...]]

    @classmethod
    def prepare(
        cls,
        inputs: DataFrame,
        columns: Sequence[str] = INPUTS,
        share: float = HOLDOUT_FRACTION,
        seed: int = HOLDOUT_SEED,
    ) -> "TrainingData":
        """Build both training sets from the model inputs, standardise them and flag the holdout rows."""
        training_df = training_sets(inputs, columns)
        model_inputs = inputs_by_model(columns)
        scaler = fit_training_scaler(training_df, columns)
        model_names = sorted(
            name for (name,) in scaler.rows.select("model_name").collect()
        )
        is_holdout = is_holdout_key("tconst", share, seed).alias("is_holdout")
        vectors = assemble_vectors(apply_scaler(training_df, scaler), model_inputs)
        flagged_vectors = vectors.select(
            "model_name", "tconst", "label", is_holdout, "features"
        )
        return cls(flagged_vectors, {name: model_inputs[name] for name in model_names})

    @property
    def fitting_rows(self) -> DataFrame:
        """The non-holdout vectors. Only these may be used for training."""
        return self.vectors.where("NOT is_holdout")

    def fit(self, trainer: Trainer) -> Models:
        """Train one model per training set."""
        return trainer.fit(self.fitting_rows, "tconst", self.inputs)

    def holdout_metrics(self, models: Models) -> DataFrame:
        """Compute each model's loss, accuracy and confusion counts on its holdout rows."""
        return classification_metrics(
            models.score(self.vectors.where("is_holdout")), by=["model_name"]
        )


def train_models(
    inputs: DataFrame,
    model_dir: str,
    trainer: Trainer = NetworkTrainer(),
    columns: Sequence[str] = INPUTS,
    cleaning: str = FOLD,
) -> DataFrame:
    """Fit both models on ``columns`` and save them with their holdout metrics and the title cleaning mode.

    Returns every row of the training sets with ``is_holdout``, ``probability`` and ``prediction``.
    """
    data = TrainingData.prepare(inputs, columns)
    models = data.fit(trainer)
    metrics_by_model = {
        row["model_name"]: row.asDict()
        for row in data.holdout_metrics(models).collect()
    }
    for name, metrics in metrics_by_model.items():
        log.info(
            "%s %s: holdout loss %.4f, accuracy %.4f",
            models.family,
            name,
            metrics["loss"],
            metrics["accuracy"],
        )
    save_models(
        inputs.sparkSession, models, model_dir, cleaning, holdout=metrics_by_model
    )
    return with_prediction(models.score(data.vectors)).drop("features")


def load_trained_models(
    spark: SparkSession, model_dir: str, cleaning: str = FOLD
) -> Models:
    """Load the models saved by :func:`train_models`. Raises if there are none or the cleaning mode differs."""
    models = load_models(spark, model_dir)
    if not models.by_name:
        raise ValueError(
            f"no model in {model_dir}: there were no labelled train titles"
        )
    if (expected := load_cleaning_mode(spark, model_dir)) != cleaning:
        raise ValueError(
            f"the models in {model_dir} expect titles cleaned by {expected}, not by {cleaning}"
        )
    return models


def holdout_accuracy(spark: SparkSession, model_dir: str) -> Column:
    """Look up the holdout accuracy that :func:`train_models` recorded for each row's ``model_name``."""
    metrics_by_model = VersionedFolder(spark, model_dir).current().notes["holdout"]
    accuracies = {
        name: metrics["accuracy"] for name, metrics in metrics_by_model.items()
    }
    return by_name("model_name", accuracies).cast("double").alias("holdout_accuracy")


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    share: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Mark a random, repeatable share of the labelled train titles as held out for evaluation."""
    labelled_df = (
        Catalog(spark, data_dir).only_splits(TRAIN).titles.where(F.isnotnull("label"))
    )
    return labelled_df.select(
        "tconst", "label", is_holdout_key("tconst", share, seed).alias("is_holdout")
    )


def train_model_pair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save two networks: one for rated titles and a fallback for unrated titles."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/models"
    return train_models(
        build_train_inputs(Catalog(spark, data_dir)), model_dir, NetworkTrainer()
    )


def train_boosted_pair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save the pair of models as gradient-boosted trees."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/models"
    return train_models(
        build_train_inputs(Catalog(spark, data_dir)), model_dir, TreeTrainer()
    )


def predict_with_boosted_pair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save boosted trees, then reload them and score the validation and test titles."""
    inputs = materialize_model_inputs(Catalog(spark, data_dir).only_splits(*SPLITS))
    output_dir = resolve_output_folder(spark, output_dir)
    train_models(inputs, f"{output_dir}/models", TreeTrainer())
    models = load_trained_models(spark, f"{output_dir}/models")
    return score_and_write(inputs, models, f"{output_dir}/scores").select(
        *PREDICTION_COLUMNS
    )


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit networks and trees on the same rows, and select the better family for each model by holdout metrics."""
    data = TrainingData.prepare(build_train_inputs(Catalog(spark, data_dir)))
    row_counts = data.vectors.groupBy("model_name").agg(
        F.count("*").alias("n_rows"), F.count_if("is_holdout").alias("n_holdout")
    )

    def evaluate(trainer: Trainer) -> DataFrame:
        models = data.fit(trainer)
        metrics = data.holdout_metrics(models).select("model_name", "loss", "accuracy")
        return row_counts.join(metrics, "model_name", "left").withColumn(
            "family", F.lit(models.family)
        )

    network_df, tree_df = run_concurrently(
        spark, [partial(evaluate, NetworkTrainer()), partial(evaluate, TreeTrainer())]
    )
    rank_window = Window.partitionBy("model_name").orderBy(
        F.desc("accuracy"), "loss", "family"
    )
    is_best = (F.row_number().over(rank_window) == 1).alias("chosen")
    return network_df.union(tree_df).select(
        "model_name", "family", "n_rows", "n_holdout", "loss", "accuracy", is_best
    )


def continue_network_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, steps: int = 10
) -> DataFrame:
    """Continue training the saved networks on all labelled titles; report loss and weight norm per step."""
    catalog = Catalog(spark, data_dir)
    vectors = build_training_vectors(build_train_inputs(catalog))
    history = list(
        train_full_batch(load_imported_networks(catalog), vectors, "tconst", steps)
    )
    save_models(
        spark,
        history[-1].networks,
        f"{resolve_output_folder(spark, output_dir)}/models",
    )
    report = [
        {
            "model_name": name,
            "step": state.step,
            "loss": loss,
            "weight_norm": state.networks.by_name[name].norm,
        }
        for state in history
        for name, loss in state.loss.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(report, _STEP_REPORT_SCHEMA))


def network_learning_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: int = 5,
) -> DataFrame:
    """Train the fallback network in two runs, and report loss and accuracy after every epoch.

    The first run stops after epoch ``pause_after``; the second resumes from the checkpoint alone.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    catalog = Catalog(spark, data_dir).only_splits(TRAIN)
    data = TrainingData.prepare(
        materialize_model_inputs(catalog, positions=False, ratings=False)
    )
    trainer = NetworkTrainer()
    for run_trainer in (replace(trainer, epochs=pause_after), trainer):
        history = run_trainer.fit_by_epoch(
            data.fitting_rows, "tconst", data.inputs, f"{output_dir}/training_state"
        )
    save_models(spark, history[-1], f"{output_dir}/models")

    # Score every row with each epoch's network in a single pass.
    outputs_df = data.vectors.withColumn(
        "outputs", F.array([networks.probability() for networks in history[1:]])
    )
    scored_df = outputs_df.select(
        "label", "is_holdout", F.posexplode("outputs").alias("place", "probability")
    )
    metrics = classification_metrics(
        scored_df.withColumn("epoch", F.col("place") + 1), by=["epoch", "is_holdout"]
    )
    return metrics.groupBy("epoch").agg(
        F.sum("n_rows").alias("n_rows"),
        F.expr("sum(if(is_holdout, n_rows, 0)) AS n_holdout"),
        F.expr("max(loss) FILTER (WHERE NOT is_holdout) AS fit_loss"),
        F.expr("max(loss) FILTER (WHERE is_holdout) AS holdout_loss"),
        F.expr("max(accuracy) FILTER (WHERE is_holdout) AS holdout_accuracy"),
    )
