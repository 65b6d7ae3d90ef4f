"""Save and load trained models across runs."""

from typing import Any

from pyspark.sql import SparkSession

from reelcast.models.networks import Networks
from reelcast.models.trees import BoostedTrees
from reelcast.sources.versions import VersionedFolder

Models = Networks | BoostedTrees

_FAMILIES = {model_cls.family: model_cls for model_cls in (Networks, BoostedTrees)}


def save_models(
    spark: SparkSession,
    models: Models,
    model_dir: str,
    cleaning: str = "fold",
    **metadata: Any
) -> None:
    """Atomically replace the models in ``model_dir``, so readers never see a mix of two training runs.

    ``cleaning`` records the title cleaning mode used for the training features, so scoring can use the same mode.
    """
    metadata |= {"family": models.family, "inputs": models.inputs, "cleaning": cleaning}
    with VersionedFolder(spark, model_dir).publish(**metadata) as version:
        models.save(spark, version.path)


def load_cleaning_mode(spark: SparkSession, model_dir: str) -> str:
    """Return the title cleaning mode expected by the latest models in ``model_dir``."""
    return VersionedFolder(spark, model_dir).current().notes["cleaning"]


def load_models(spark: SparkSession, model_dir: str) -> Models:
    """Load the latest models in ``model_dir``, using the model family recorded when they were saved."""
    version = VersionedFolder(spark, model_dir).current()
    return _FAMILIES[version.notes["family"]].load(
        spark, version.path, version.notes["inputs"]
    )
