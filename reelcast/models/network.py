"""Forward pass, backpropagation and Adam updates for a small dense network, run by a task on one batch of rows."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Three ReLU layers, then one sigmoid unit.
LAYER_UNITS = (16, 32, 16, 1)

# Adam hyperparameters (Kingma and Ba, 2015).
LEARNING_RATE = 0.001
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-7


@dataclass(frozen=True, eq=False)
class Network:
    """A feedforward network with named inputs, ReLU hidden layers and a sigmoid output.

    ``parameters`` concatenates the flattened layer matrices, each of which has one column per unit. Row 0
    of a matrix is the bias, and row ``i`` holds the weights for input ``i``.

    If ``parameters`` is 2-D, it is a stack of networks, one per row, each with its own features and targets.
    """

    inputs: tuple[str, ...]
    units: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def fresh(
        cls, inputs: tuple[str, ...], seed: int, units: tuple[int, ...] = LAYER_UNITS
    ) -> "Network":
        """Initialize a network with zero biases and Glorot uniform weights (Glorot and Bengio, 2010)."""
        rng = np.random.default_rng(seed)
        layers = []
        for fan_in, fan_out in zip((len(inputs), *units), units):
            limit = np.sqrt(6 / (fan_in + fan_out))
            layers += [np.zeros(fan_out), rng.uniform(-limit, limit, fan_in * fan_out)]
        return cls(inputs, units, np.concatenate(layers))

    @cached_property
    def layers(self) -> list[np.ndarray]:
        """The parameter matrix of each layer."""
        layers, start = [], 0
        for fan_in, fan_out in zip((len(self.inputs), *self.units), self.units):
            end = start + (fan_in + 1) * fan_out
            layers.append(
                self.parameters[..., start:end].reshape(
                    *self.parameters.shape[:-1], fan_in + 1, fan_out
                )
            )
            start = end
        return layers

    @property
    def norm(self) -> float:
        """The Euclidean norm of all weights and biases."""
        return float(np.linalg.norm(self.parameters))

    def with_parameters(self, parameters: np.ndarray) -> "Network":
        """Return a network with the same architecture and the given parameters."""
        return Network(self.inputs, self.units, parameters)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row of a feature matrix."""
        return self._activations(features)[-1][..., 0]

    def gradient_sum(self, features: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the binary cross-entropy gradient, summed over rows. The ReLU derivative at 0 is taken as 0."""
        *layer_inputs, output = self._activations(features)
        delta = output - targets[..., None]
        gradient = self.with_parameters(np.empty_like(self.parameters))
        for layer_index, activations in reversed(list(enumerate(layer_inputs))):
            np.matmul(
                activations.swapaxes(-1, -2),
                delta,
                out=gradient.layers[layer_index][..., 1:, :],
            )
            gradient.layers[layer_index][..., 0, :] = delta.sum(axis=-2)
            if layer_index:
                delta = (
                    delta @ self.layers[layer_index][..., 1:, :].swapaxes(-1, -2)
                ) * (activations > 0)
        return gradient.parameters

    def _activations(self, features: np.ndarray) -> list[np.ndarray]:
        activations = [features]
        *hidden_layers, output_layer = self.layers
        for layer in hidden_layers:
            activations.append(
                np.maximum(activations[-1] @ layer[..., 1:, :] + layer[..., :1, :], 0)
            )
        logits = activations[-1] @ output_layer[..., 1:, :] + output_layer[..., :1, :]
        return [*activations, np.exp(-np.logaddexp(0, -logits))]


@dataclass(frozen=True, eq=False)
class Learner:
    """A network and its Adam optimizer state."""

    network: Network
    gradient_mean: np.ndarray
    gradient_square: np.ndarray
    steps: float

    @classmethod
    def start(cls, network: Network) -> "Learner":
        """Create a learner with zero-initialized optimizer state."""
        return cls(
            network,
            np.zeros_like(network.parameters),
            np.zeros_like(network.parameters),
            0,
        )

    @classmethod
    def from_vector(cls, template: Network, vector: np.ndarray) -> "Learner":
        """Restore a learner from the output of :meth:`to_vector`, using the architecture of ``template``."""
        parameters, m, v = np.split(vector[:-1], 3)
        return cls(template.with_parameters(parameters), m, v, float(vector[-1]))

    def to_vector(self) -> np.ndarray:
        """Flatten the parameters and optimizer state into one vector that can be averaged and stored."""
        return np.concatenate(
            [
                self.network.parameters,
                self.gradient_mean,
                self.gradient_square,
                [self.steps],
            ]
        )

    def stacked(self, n_copies: int) -> "Learner":
        """Replicate the learner into a stack of copies that are updated together, each with its own gradient."""
        state = (self.network.parameters, self.gradient_mean, self.gradient_square)
        parameters, m, v = (np.tile(array, (n_copies, 1)) for array in state)
        return Learner(self.network.with_parameters(parameters), m, v, self.steps)

    def unstacked(self) -> list["Learner"]:
        """Split a stack into individual learners."""
        states = zip(self.network.parameters, self.gradient_mean, self.gradient_square)
        return [
            Learner(self.network.with_parameters(parameters), m, v, self.steps)
            for parameters, m, v in states
        ]

    def step(
        self, gradient: np.ndarray, learning_rate: float = LEARNING_RATE
    ) -> "Learner":
        """Return a new learner with one Adam update applied."""
        steps = self.steps + 1
        m = ADAM_BETA1 * self.gradient_mean + (1 - ADAM_BETA1) * gradient
        v = ADAM_BETA2 * self.gradient_square + (1 - ADAM_BETA2) * gradient**2
        direction = (m / (1 - ADAM_BETA1**steps)) / (
            np.sqrt(v / (1 - ADAM_BETA2**steps)) + ADAM_EPSILON
        )
        updated_network = self.network.with_parameters(
            self.network.parameters - learning_rate * direction
        )
        return Learner(updated_network, m, v, steps)


def to_feature_matrix(
    vectors: pa.Array | pa.ChunkedArray, n_features: int
) -> np.ndarray:
    """Convert an Arrow list column to a feature matrix.

    Raise ``ValueError`` if a vector has the wrong length or contains a null, NaN or infinite value.
    """
    lengths = set(pc.unique(pc.list_value_length(vectors)).to_pylist())
    if lengths - {n_features}:
        raise ValueError(
            f"the model takes vectors of length {n_features}, not {(lengths - {n_features}).pop()}"
        )
    matrix = (
        pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, n_features)
    )
    if not np.isfinite(matrix).all():
        raise ValueError("a feature vector holds a missing or infinite value")
    return matrix
