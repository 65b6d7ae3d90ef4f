"""End-to-end pipeline runs, from a delivery to label files, with all stages sharing one output folder."""

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.models.storage import Models, save_models
from reelcast.models.training import NetworkTrainer
from reelcast.operators.ordering import first_per_key
from reelcast.plans.features import (
    INPUT_TABLE_COLUMNS,
    build_features,
    model_inputs_table,
    build_title_features,
)
from reelcast.plans.ingest import (
    IngestResult,
    ingest,
    open_raw_catalog,
    unpack_delivery,
)
from reelcast.plans.scoring import (
    PREDICTION_COLUMNS,
    load_imported_networks,
    read_predictions,
    score_and_write,
    score_tables,
)
from reelcast.plans.titles import FOLD, ROMANIZE
from reelcast.plans.training import (
    Trainer,
    holdout_accuracy,
    load_trained_models,
    train_models,
)
from reelcast.sources.catalog import SCORED_SPLITS, Catalog
from reelcast.sources.lines import LINE_FEED
from reelcast.sources.scratch import (
    resolve_output_folder,
    make_scratch_folder,
    scratch_scope,
)
from reelcast.sources.tables import VersionedTable, materialize
from reelcast.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def deduplicate_catalog(catalog: Catalog) -> Catalog:
    """Deduplicate titles by ``split`` and ``tconst``, keeping the first row, to prevent join fan-out."""
    return catalog.with_titles(
        materialize(
            first_per_key(catalog.titles, ["split", "tconst"], ["row_seq"]), "titles"
        )
    )


@dataclass(frozen=True)
class PipelineRun:
    """A four-stage pipeline in one output folder. Each stage reads only the persisted upstream output."""

    spark: SparkSession
    folder: str

    def ingest(self, input_dir: str, **reading: Any) -> IngestResult:
        """Load a delivery folder into ``raw``. The options in ``reading`` are passed to :func:`ingest`."""
        return ingest(self.spark, input_dir, f"{self.folder}/raw", **reading)

    def build_features(self, romanize: bool = False) -> None:
        """Build ``feature_store`` and ``model_inputs`` from ``raw``.

        With ``romanize``, non-Latin names are transliterated, so they can affect ``renamed``. The cleaning mode
        is saved with the features and then with the models, and is reused for scoring.
        """
        with scratch_scope(self.spark):
            catalog = deduplicate_catalog(
                open_raw_catalog(self.spark, f"{self.folder}/raw")
            )
            build_features(catalog, self.folder, ROMANIZE if romanize else FOLD)

    def train(self, trainer: Trainer = NetworkTrainer()) -> DataFrame:
        """Fit ``models`` on ``model_inputs`` and return the scored training sets."""
        inputs, cleaning = self._inputs()
        return train_models(inputs, f"{self.folder}/models", trainer, cleaning=cleaning)

    def score(self) -> DataFrame:
        """Score ``model_inputs`` with ``models``, write ``scores`` and return the predictions."""
        model_dir, (inputs, cleaning) = f"{self.folder}/models", self._inputs()
        models = load_trained_models(self.spark, model_dir, cleaning)
        predictions = score_and_write(inputs, models, f"{self.folder}/scores")
        return predictions.select(
            *PREDICTION_COLUMNS, holdout_accuracy(self.spark, model_dir)
        )

    def all_stages(
        self,
        input_dir: str,
        trainer: Trainer = NetworkTrainer(),
        romanize: bool = False,
        **reading: Any,
    ) -> DataFrame:
        """Run all stages on a delivery folder, write the label files and return the predictions."""
        self.ingest(input_dir, **reading)
        self.build_features(romanize)
        self.train(trainer)
        return self.score()

    def _inputs(self) -> tuple[DataFrame, str]:
        table = model_inputs_table(self.spark, self.folder)
        return table.read(), table.versions.current().notes["cleaning"]


def score_delivery(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str, **reading: Any
) -> DataFrame:
    """Ingest a delivery and score its validation and test titles using saved models and their cleaning mode."""
    ingest(spark, input_dir, f"{output_dir}/raw", **reading)
    with scratch_scope(spark):
        catalog = deduplicate_catalog(
            open_raw_catalog(spark, f"{output_dir}/raw").only_splits(*SCORED_SPLITS)
        )
        return score_tables(catalog, model_dir, f"{output_dir}/scores").select(
            *PREDICTION_COLUMNS
        )


class RunStopped(Exception):
    """Raised by a progress callback to abort an attempt, for example when a maintenance window ends."""


def attempt_run(
    catalog: Catalog,
    models: Models,
    run_dir: str,
    on_progress: Callable[[str], None] = log.info,
) -> DataFrame:
    """Build features and score them, skipping stages that a previous attempt completed in ``run_dir``.

    A stage is complete only once all its output is published, so partial output from an interrupted
    attempt is never visible. Each stage tags its rows with the number of the attempt that ran it.
    """
    spark = catalog.spark
    features = VersionedTable(spark, f"{run_dir}/model_inputs", partition_by=["split"])
    scores_dir = f"{run_dir}/scores"
    if VersionedFolder(spark, scores_dir).latest() is None:
        with VersionedFolder(spark, f"{run_dir}/attempts").publish() as attempt:
            attempt_no = F.lit(attempt.number)
        if features.versions.latest() is None:
            with scratch_scope(spark):
                features.replace(
                    build_title_features(catalog).select(
                        *INPUT_TABLE_COLUMNS, attempt_no.alias("features_attempt")
                    )
                )
            on_progress("features written")
        score_and_write(
            features.read().withColumn("scoring_attempt", attempt_no),
            models,
            scores_dir,
            on_progress,
        )
    return read_predictions(spark, scores_dir)


def stop_at(milestone: str) -> Callable[[str], None]:
    """Return a progress callback that raises :class:`RunStopped` when the attempt reaches ``milestone``."""

    def on_progress(event: str) -> None:
        if event == milestone:
            raise RunStopped(event)

    return on_progress


def dump_to_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all four stages on the delivery folder: ingest, build features, train and score."""
    with scratch_scope(spark):
        input_dir = unpack_delivery(Catalog(spark, data_dir))
        return PipelineRun(spark, resolve_output_folder(spark, output_dir)).all_stages(
            input_dir, line_separator=LINE_FEED
        )


def score_new_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the delivery with the saved networks and write the label files, without retraining."""
    catalog = Catalog(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    with scratch_scope(spark):
        model_dir = make_scratch_folder(spark, "models")
        save_models(spark, load_imported_networks(catalog), model_dir)
        return score_delivery(
            spark,
            unpack_delivery(catalog),
            model_dir,
            output_dir,
            line_separator=LINE_FEED,
        )


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery: interrupt a run during scoring, then resume it from its output folder."""
    catalog = Catalog(spark, data_dir)
    run_dir = resolve_output_folder(spark, output_dir)
    models = load_imported_networks(catalog)
    with suppress(RunStopped):
        attempt_run(catalog, models, run_dir, stop_at("predictions written"))
    predictions = attempt_run(catalog, models, run_dir)
    return predictions.select(
        "split",
        "row_pos",
        "tconst",
        "prediction",
        "features_attempt",
        "scoring_attempt",
    )
