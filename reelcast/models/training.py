"""Distributed neural network training.

Mini-batch gradient descent is sequential, so it is distributed by model averaging (McMahan et al., 2017): in
each epoch every shard runs Adam over its own rows from the shared state, and the states are then averaged,
weighted by row count. One Spark job per epoch trains all models at once, and tasks return only weights.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.labels import PROBABILITY_EPSILON
from reelcast.models.network import LEARNING_RATE, Learner, Network
from reelcast.models.networks import Networks
from reelcast.models.shards import SHARD_ROWS, ShardGroupFunction, Shard, Shards
from reelcast.sources import files


@dataclass(frozen=True)
class NetworkTrainer:
    """Trains networks from scratch with Adam on binary cross-entropy. The same settings apply at any data size."""

    epochs: int = 10
    seed: int = 1
    learning_rate: float = LEARNING_RATE
    batch_rows: int = 16
    shard_rows: int = SHARD_ROWS

    def fit(
        self, features_df: DataFrame, key: str, inputs: Mapping[str, Sequence[str]]
    ) -> Networks:
        """Train one network per model in ``inputs``. A model with no training rows keeps its initial weights."""
        return self.fit_by_epoch(features_df, key, inputs)[-1]

    def fit_by_epoch(
        self,
        features_df: DataFrame,
        key: str,
        inputs: Mapping[str, Sequence[str]],
        checkpoint_dir: str | None = None,
    ) -> list[Networks]:
        """Return the networks before training and after each epoch. An epoch uses every row once.

        If ``checkpoint_dir`` is set, a checkpoint is saved after each epoch, and checkpointed epochs are skipped.
        The result is bit-for-bit identical to an uninterrupted run. Checkpoints from different data are rejected.
        """
        initial = {
            name: Learner.start(Network.fresh(tuple(columns), self.seed))
            for name, columns in inputs.items()
        }
        with Shards(features_df, key, self.shard_rows) as shards:
            run_config = asdict(self) | {"epochs": None, "n_rows": shards.n_rows}
            checkpoints = (
                _EpochStates.of(features_df, key, checkpoint_dir, run_config)
                if checkpoint_dir
                else None
            )
            history = [initial]
            for epoch in range(1, self.epochs + 1):
                learners = checkpoints.load(epoch, initial) if checkpoints else None
                if learners is None:
                    learners = self._run_epoch(shards, history[-1], epoch)
                    if checkpoints:
                        checkpoints.save(epoch, learners)
                history.append(learners)
        return [_extract_networks(learners) for learners in history]

    def _run_epoch(
        self, shards: Shards, learners: dict[str, Learner], epoch: int
    ) -> dict[str, Learner]:
        train_fn = partial(
            _train_shards,
            learners,
            (self.seed, epoch),
            self.batch_rows,
            self.learning_rate,
        )
        weighted_sums = shards.sum(ShardGroupFunction(train_fn))
        return learners | {
            name: Learner.from_vector(
                learners[name].network, weighted_sum / shards.n_rows[name]
            )
            for name, weighted_sum in weighted_sums.items()
        }


def _train_shards(
    learners: dict[str, Learner],
    seed: tuple[int, int],
    batch_rows: int,
    learning_rate: float,
    shards: Sequence[Shard],
) -> list[np.ndarray]:
    """Train one pass over each shard of a model in random row order, and return the states weighted by row count.

    Call overhead dominates for small batches, so shards are stacked and updated together while all have full batches.
    """

    def train_batches(
        learner: Learner, features: np.ndarray, targets: np.ndarray
    ) -> Learner:
        for start in range(0, targets.shape[-1], batch_rows):
            batch = slice(start, start + batch_rows)
            gradient = learner.network.gradient_sum(
                features[..., batch, :], targets[..., batch]
            )
            learner = learner.step(
                gradient / targets[..., batch].shape[-1], learning_rate
            )
        return learner

    permutations = [
        np.random.default_rng([*seed, shard.number]).permutation(len(shard.targets))
        for shard in shards
    ]
    n_common = min(map(len, permutations)) // batch_rows * batch_rows
    stacked_learner = train_batches(
        learners[shards[0].model_name].stacked(len(shards)),
        np.stack(
            [
                shard.features[perm[:n_common]]
                for shard, perm in zip(shards, permutations)
            ]
        ),
        np.stack(
            [
                shard.targets[perm[:n_common]]
                for shard, perm in zip(shards, permutations)
            ]
        ),
    )
    return [
        train_batches(
            learner, shard.features[perm[n_common:]], shard.targets[perm[n_common:]]
        ).to_vector()
        * len(perm)
        for learner, shard, perm in zip(
            stacked_learner.unstacked(), shards, permutations
        )
    ]


@dataclass(frozen=True)
class _EpochStates:
    """One small checkpoint file per completed epoch, fingerprinted to prevent resuming with other settings or data.

    ``run`` holds the settings and a hash of the keys and labels. ``projection`` is a randomly weighted sum of all
    features, because recomputed features may differ in their least significant bits, which would change any hash.
    """

    spark: SparkSession
    folder: str
    run: dict
    projection: float

    @classmethod
    def of(
        cls, features_df: DataFrame, key: str, folder: str, run_config: dict
    ) -> "_EpochStates":
        weighted = F.transform(
            "features",
            lambda value, index: value * F.xxhash64("model_name", key, index) / 2.0**63,
        )
        row_sum = F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)
        label_hash, projection = features_df.agg(
            F.bit_xor(F.xxhash64("model_name", key, "label")), F.sum(row_sum)
        ).first()
        return cls(
            features_df.sparkSession,
            folder,
            run_config | {"labels": label_hash},
            projection or 0.0,
        )

    def save(self, epoch: int, learners: dict[str, Learner]) -> None:
        state_vectors = {
            name: learner.to_vector().tolist() for name, learner in learners.items()
        }
        state = {
            "run": self.run,
            "projection": self.projection,
            "learners": state_vectors,
        }
        files.write_json(self.spark, self._path(epoch), state)

    def load(
        self, epoch: int, templates: dict[str, Learner]
    ) -> dict[str, Learner] | None:
        if not files.exists(self.spark, self._path(epoch)):
            return None
        state = files.read_json(self.spark, self._path(epoch))
        if state["run"] != self.run or not np.isclose(
            state["projection"], self.projection, rtol=1e-9
        ):
            raise ValueError(
                f"{self.folder} holds the state of another training run: {state['run']}"
            )
        return {
            name: Learner.from_vector(
                templates[name].network, np.array(state["learners"][name])
            )
            for name in templates
        }

    def _path(self, epoch: int) -> str:
        return f"{self.folder}/epoch-{epoch:04d}.json"


@dataclass(frozen=True)
class TrainingProgress:
    """The networks after a training step, and the mean loss of each model that has training rows."""

    step: int
    networks: Networks
    loss: dict[str, float]


def train_full_batch(
    networks: Networks, features_df: DataFrame, key: str, steps: int
) -> Iterator[TrainingProgress]:
    """Continue training existing networks, taking each Adam step on the exact gradient over all rows.

    Yields the state before the first step and after each one. A single pass computes both the current loss
    and the gradient for the next step.
    """
    learners = {
        name: Learner.start(network) for name, network in networks.by_name.items()
    }
    with Shards(features_df, key) as shards:
        for step in range(steps + 1):
            current_networks = _extract_networks(learners)
            totals = shards.sum(
                partial(_compute_gradient_and_loss, current_networks.by_name)
            )
            means = {
                name: total / shards.n_rows[name] for name, total in totals.items()
            }
            yield TrainingProgress(
                step,
                current_networks,
                {name: float(mean[-1]) for name, mean in means.items()},
            )
            learners |= {
                name: learners[name].step(mean[:-1]) for name, mean in means.items()
            }


def _compute_gradient_and_loss(
    networks: Mapping[str, Network], shard: Shard
) -> np.ndarray:
    network = networks[shard.model_name]
    probabilities = np.clip(
        network.probabilities(shard.features),
        PROBABILITY_EPSILON,
        1 - PROBABILITY_EPSILON,
    )
    loss = -np.log(np.where(shard.targets == 1, probabilities, 1 - probabilities)).sum()
    return np.append(network.gradient_sum(shard.features, shard.targets), loss)


def _extract_networks(learners: dict[str, Learner]) -> Networks:
    return Networks({name: learner.network for name, learner in learners.items()})
