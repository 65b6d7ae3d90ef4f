"""Named neural networks that score DataFrames and can be saved and loaded across runs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.models.network import Network, to_feature_matrix
from reelcast.sources import files

# Row limit for a weights table, because the weights are copied to every task.
MAX_WEIGHTS = 1_000_000


@dataclass(frozen=True)
class Networks:
    """A collection of networks keyed by model name."""

    by_name: Mapping[str, Network]

    family = "network"

    @property
    def inputs(self) -> dict[str, tuple[str, ...]]:
        """The ordered input feature names of each model."""
        return {name: network.inputs for name, network in self.by_name.items()}

    def probability(self) -> Column:
        """Return a column that scores each row's ``features`` with the network selected by ``model_name``."""
        by_name = dict(self.by_name)

        @F.arrow_udf("double")
        def network_output(model_names: pa.Array, vectors: pa.Array) -> pa.Array:
            output = np.empty(len(model_names))
            for name in model_names.unique().to_pylist():
                if name not in by_name:
                    raise ValueError(f"there is no network named {name}")
                network = by_name[name]
                mask = pc.equal(model_names, name)
                features = to_feature_matrix(vectors.filter(mask), len(network.inputs))
                output[mask.to_numpy(zero_copy_only=False)] = network.probabilities(
                    features
                )
            return pa.array(output)

        return network_output("model_name", "features")

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a ``probability`` column, scoring all models in a single pass without a shuffle."""
        return features_df.withColumn("probability", self.probability())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write one JSON file per network, with its input order and layers."""
        for name, network in self.by_name.items():
            layers = [layer.tolist() for layer in network.layers]
            files.write_json(
                spark,
                f"{folder}/{name}.json",
                {"inputs": network.inputs, "layers": layers},
            )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, inputs: Mapping[str, Sequence[str]]
    ) -> "Networks":
        """Load the models named in ``inputs`` from the files written by :meth:`save`."""
        saved = {
            name: files.read_json(spark, f"{folder}/{name}.json") for name in inputs
        }
        return cls(
            {
                name: _build_network_from_layers(model["inputs"], model["layers"])
                for name, model in saved.items()
            }
        )

    @classmethod
    def from_weights(
        cls, weights_df: DataFrame, inputs: Mapping[str, Sequence[str]]
    ) -> "Networks":
        """Import networks from rows of ``model_name``, ``layer_no``, ``unit_no``, ``input_no`` and ``weight``.

        Indices are 1-based, and input 0 is the bias. ``inputs`` maps each model to its input feature names.
        """
        pdf = (
            weights_df.where(F.col("model_name").isin(*inputs))
            .limit(MAX_WEIGHTS + 1)
            .toArrow()
            .to_pandas()
        )
        if len(pdf) > MAX_WEIGHTS:
            raise ValueError(f"a table of weights may have at most {MAX_WEIGHTS} rows")
        networks = {}
        for name, model_weights in pdf.groupby("model_name"):
            by_layer = model_weights.groupby("layer_no")
            layers = [
                layer.pivot(index="input_no", columns="unit_no", values="weight")
                for _, layer in by_layer
            ]
            networks[name] = _build_network_from_layers(inputs[name], layers)
        return cls(networks)


def _build_network_from_layers(inputs: Sequence[str], layers: Sequence) -> Network:
    matrices = [np.asarray(layer, dtype=float) for layer in layers]
    units = tuple(matrix.shape[1] for matrix in matrices)
    parameters = np.concatenate([matrix.ravel() for matrix in matrices])
    fan_ins = tuple(matrix.shape[0] - 1 for matrix in matrices)
    if (*fan_ins, 1) != (len(inputs), *units) or not np.isfinite(parameters).all():
        raise ValueError(
            f"the weights do not form a complete network over {len(inputs)} inputs with one output"
        )
    return Network(tuple(inputs), units, parameters)
