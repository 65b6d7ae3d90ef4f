"""MLlib gradient-boosted trees, an alternative to the neural networks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.concurrency import run_concurrently

ROWS_PER_PARTITION = 200_000
MIN_PARTITIONS = 4


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensembles and their input feature names, keyed by model name."""

    by_name: Mapping[str, GBTClassificationModel]
    inputs: Mapping[str, Sequence[str]]

    family = "trees"

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a ``probability`` column from the ensemble selected by ``model_name``. Unknown names fail the query."""
        is_known_model = F.coalesce(
            F.col("model_name").isin(*self.by_name), F.lit(False)
        )
        unknown_model_error = F.raise_error(
            F.format_string("there are no trees named %s", "model_name")
        )
        unknown_model_df = features_df.where(
            F.when(is_known_model, False).otherwise(unknown_model_error)
        )
        scored_dfs = [
            unknown_model_df.withColumn("probability", F.lit(None).cast("double"))
        ]
        for name, model in self.by_name.items():
            model_df = features_df.where(F.col("model_name") == name).withColumn(
                "_vector", array_to_vector("features")
            )
            probability = vector_to_array("_probabilities")[1].alias("probability")
            scored_dfs.append(
                model.transform(model_df).select(*features_df.columns, probability)
            )
        return reduce(DataFrame.union, scored_dfs)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write each ensemble in MLlib's format."""
        run_concurrently(
            spark,
            (
                partial(model.save, f"{folder}/{name}")
                for name, model in self.by_name.items()
            ),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, inputs: Mapping[str, Sequence[str]]
    ) -> "BoostedTrees":
        """Load the models named in ``inputs`` from the files written by :meth:`save`."""
        models = run_concurrently(
            spark,
            (
                partial(GBTClassificationModel.load, f"{folder}/{name}")
                for name in inputs
            ),
        )
        return cls(dict(zip(inputs, models)), inputs)


@dataclass(frozen=True)
class TreeTrainer:
    """Trains gradient-boosted trees with logistic loss. Each level of each tree costs one pass over the data."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.3
    seed: int = 1

    def fit(
        self, features_df: DataFrame, key: str, inputs: Mapping[str, Sequence[str]]
    ) -> BoostedTrees:
        """Fit one ensemble per model in ``inputs`` concurrently. A model with no training rows always predicts 0.5."""
        fit_tasks = [
            partial(
                self._fit_one,
                features_df.where(F.col("model_name") == name),
                key,
                len(columns),
            )
            for name, columns in inputs.items()
        ]
        return BoostedTrees(
            dict(zip(inputs, run_concurrently(features_df.sparkSession, fit_tasks))),
            inputs,
        )

    def _fit_one(
        self, features_df: DataFrame, key: str, n_features: int
    ) -> GBTClassificationModel:
        n_rows = features_df.count()
        if n_rows:
            # MLlib samples split candidates per partition, so partition and sort by key for reproducibility.
            n_partitions = max(MIN_PARTITIONS, ceil(n_rows / ROWS_PER_PARTITION))
            df = (
                features_df.select(key, "features", "label")
                .repartition(n_partitions, key)
                .sortWithinPartitions(key)
            )
        else:
            placeholder_rows = [([0.0] * n_features, label) for label in (False, True)]
            df = features_df.sparkSession.createDataFrame(
                placeholder_rows, "features array<double>, label boolean"
            )
        classifier = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            seed=self.seed,
            featuresCol="_vector",
        )
        model = classifier.fit(
            df.select(
                array_to_vector("features").alias("_vector"),
                F.col("label").cast("double"),
            )
        )
        return (
            model.setProbabilityCol("_probabilities")
            .setRawPredictionCol("")
            .setPredictionCol("")
        )
