"""Tests for network and tree models: numerical correctness, reproducible training and persistence."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from reelcast.models import shards as shards_module
from reelcast.models.network import Network
from reelcast.models.networks import Networks
from reelcast.models.shards import Shards
from reelcast.models.storage import load_models, save_models
from reelcast.models.training import NetworkTrainer, train_full_batch
from reelcast.models.trees import TreeTrainer
from reelcast.plans.vectors import MODEL_INPUTS
from reelcast.sources.catalog import Catalog
from tests.support import make_df, get_file_mtimes, collect_tuples

VECTOR_SCHEMA = "model_name string, id int, features array<double>, label boolean"
INPUTS = {"ring": ("x", "y"), "plane": ("x", "y", "z")}


def generate_training_rows(n_rows, seed=0):
    """Generate two classification datasets with different feature counts; the first is not linearly separable."""
    points = np.random.default_rng(seed).normal(size=(n_rows, 3)).tolist()
    ring_rows = [
        ("ring", row_id, [x, y], x * x + y * y > 1.4)
        for row_id, (x, y, _) in enumerate(points)
    ]
    return ring_rows + [
        ("plane", row_id, [x, y, z], x > z) for row_id, (x, y, z) in enumerate(points)
    ]


def weights(networks):
    return {
        name: network.parameters.tolist() for name, network in networks.by_name.items()
    }


def mean_loss(network, features, targets):
    probabilities = network.probabilities(features)
    return -np.log(np.where(targets, probabilities, 1 - probabilities)).mean()


def numeric_gradient(network, features, targets, step=1e-6):
    def loss_at(delta):
        return mean_loss(
            network.with_parameters(network.parameters + delta), features, targets
        )

    return np.array(
        [
            (loss_at(delta) - loss_at(-delta)) / (2 * step)
            for delta in np.eye(len(network.parameters)) * step
        ]
    )


def make_random_network(inputs, units=(16, 32, 16, 1)):
    network = Network.fresh(inputs, seed=4, units=units)
    return network.with_parameters(
        network.parameters
        + np.random.default_rng(5).normal(0, 0.1, len(network.parameters))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20, 3))
    targets = rng.integers(0, 2, 20)
    network = make_random_network(INPUTS["plane"])
    assert network.gradient_sum(features, targets) / 20 == pytest.approx(
        numeric_gradient(network, features, targets), abs=1e-8
    )


def test_extreme_inputs_give_probabilities_without_overflow():
    with np.errstate(over="raise", invalid="raise"):
        output = make_random_network(INPUTS["ring"]).probabilities(
            np.array([[1e9, -1e9], [-1e9, 1e9], [1e9, 1e9]])
        )
    assert ((output >= 0) & (output <= 1)).all()


def test_shard_tree_aggregation_counts_each_row_once(spark, monkeypatch):
    monkeypatch.setattr(shards_module, "FAN_IN", 3)
    rows = generate_training_rows(200)
    with Shards(make_df(spark, rows, VECTOR_SCHEMA), "id", shard_rows=20) as shards:
        sums = shards.sum(
            lambda shard: np.append(
                shard.features.sum(axis=0), [shard.targets.sum(), len(shard.targets)]
            )
        )
    for name in INPUTS:
        expected = np.sum(
            [
                [*features, label, 1]
                for model, _, features, label in rows
                if model == name
            ],
            axis=0,
        )
        assert sums[name] == pytest.approx(expected)


def test_multiple_shards_run_per_task(spark):
    with Shards(
        make_df(spark, generate_training_rows(800), VECTOR_SCHEMA), "id", shard_rows=5
    ) as shards:
        shards_by_task = shards.sum(
            lambda _: np.eye(320)[TaskContext.get().partitionId()]
        )
    assert [
        (np.count_nonzero(counts), counts.max()) for counts in shards_by_task.values()
    ] == [(10, 16), (10, 16)]


def test_shard_grouping_does_not_change_trained_weights(spark, monkeypatch):
    vectors_df = make_df(spark, generate_training_rows(500), VECTOR_SCHEMA)
    trainer = NetworkTrainer(epochs=2, shard_rows=100)
    ungrouped_weights = weights(trainer.fit(vectors_df, "id", INPUTS))
    monkeypatch.setattr(shards_module, "MIN_GROUPS", 1)
    assert weights(trainer.fit(vectors_df, "id", INPUTS)) == ungrouped_weights


def test_full_batch_training_matches_adam_on_numeric_gradients(spark):
    rows = [row for row in generate_training_rows(60) if row[0] == "ring"]
    features = np.array([row[2] for row in rows])
    targets = np.array([row[3] for row in rows])
    network = make_random_network(INPUTS["ring"], units=(4, 3, 1))
    unused_network = make_random_network(INPUTS["plane"])
    history = list(
        train_full_batch(
            Networks({"ring": network, "plane": unused_network}),
            make_df(spark, rows, VECTOR_SCHEMA),
            "id",
            3,
        )
    )

    first_moment = second_moment = 0
    for step, state in enumerate(history, 1):
        assert state.loss == pytest.approx(
            {"ring": mean_loss(network, features, targets)}
        )
        assert state.networks.by_name["ring"].parameters == pytest.approx(
            network.parameters, abs=1e-6
        )
        gradient = numeric_gradient(network, features, targets)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        update = (
            0.001
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-7)
        )
        network = network.with_parameters(network.parameters - update)
    assert (
        len(history) == 4
        and weights(history[-1].networks)["plane"] == unused_network.parameters.tolist()
    )


@pytest.mark.parametrize(
    "trainer", [NetworkTrainer(), TreeTrainer()], ids=["network", "trees"]
)
def test_models_generalize_and_score_identically_after_reload(spark, tmp_path, trainer):
    models = trainer.fit(
        make_df(spark, generate_training_rows(1500), VECTOR_SCHEMA), "id", INPUTS
    )
    holdout_df = make_df(spark, generate_training_rows(500, seed=9), VECTOR_SCHEMA)
    scored = collect_tuples(
        models.score(holdout_df).select("model_name", "id", "label", "probability")
    )
    for name in INPUTS:
        assert (
            np.mean(
                [
                    label == (score >= 0.5)
                    for model, _, label, score in scored
                    if model == name
                ]
            )
            > 0.9
        )

    save_models(spark, Networks({"stale": make_random_network(("x",))}), str(tmp_path))
    save_models(spark, models, str(tmp_path))
    loaded = load_models(spark, str(tmp_path))
    assert loaded.by_name.keys() == INPUTS.keys()
    assert sorted(
        collect_tuples(
            loaded.score(holdout_df).select("model_name", "id", "label", "probability")
        )
    ) == sorted(scored)


def test_training_is_independent_of_row_order_and_partitioning(spark):
    rows = generate_training_rows(300)
    trainer = NetworkTrainer(epochs=2)
    baseline = weights(trainer.fit(make_df(spark, rows, VECTOR_SCHEMA), "id", INPUTS))
    assert baseline == weights(
        trainer.fit(
            make_df(spark, rows[::-1], VECTOR_SCHEMA).repartition(5), "id", INPUTS
        )
    )
    assert baseline != weights(
        replace(trainer, seed=2).fit(make_df(spark, rows, VECTOR_SCHEMA), "id", INPUTS)
    )


def test_resumed_training_skips_completed_epochs_and_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    vectors_df = make_df(spark, generate_training_rows(300), VECTOR_SCHEMA)
    trainer = NetworkTrainer(epochs=3)
    uninterrupted = trainer.fit(vectors_df, "id", INPUTS)
    replace(trainer, epochs=2).fit_by_epoch(vectors_df, "id", INPUTS, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    sum_calls = []
    original_sum = Shards.sum
    monkeypatch.setattr(
        Shards,
        "sum",
        lambda shards, compute: sum_calls.append(1) or original_sum(shards, compute),
    )

    resumed = trainer.fit_by_epoch(vectors_df, "id", INPUTS, str(tmp_path))
    assert weights(resumed[-1]) == weights(uninterrupted)
    assert (
        len(sum_calls) == 1
        and mtimes_before.items() < get_file_mtimes(tmp_path).items()
    )
    with pytest.raises(ValueError, match="another training run"):
        replace(trainer, seed=2).fit_by_epoch(vectors_df, "id", INPUTS, str(tmp_path))
    for column, expr in {
        "label": "label != (id = 7)",
        "features": "if(id = 7, reverse(features), features)",
    }.items():
        modified_df = vectors_df.withColumn(column, F.expr(expr))
        with pytest.raises(ValueError, match="another training run"):
            trainer.fit_by_epoch(modified_df, "id", INPUTS, str(tmp_path))


def test_averaging_over_many_shards_still_learns(spark):
    train_rows = generate_training_rows(42_000)[42_000:]
    holdout_rows = generate_training_rows(500, seed=9)[500:]
    trainer = NetworkTrainer(epochs=2, shard_rows=640)
    scored_df = trainer.fit(
        make_df(spark, train_rows, VECTOR_SCHEMA), "id", INPUTS
    ).score(make_df(spark, holdout_rows, VECTOR_SCHEMA))
    assert (
        scored_df.selectExpr("avg(int(label = (probability >= 0.5)))").first()[0] > 0.8
    )


def test_tree_scoring_rejects_unknown_model_name(spark):
    df = make_df(spark, generate_training_rows(2), VECTOR_SCHEMA)
    with pytest.raises(Exception, match="no trees named plane"):
        TreeTrainer(trees=1).fit(df, "id", {"ring": INPUTS["ring"]}).score(df).collect()


@pytest.mark.parametrize(
    "trainer",
    [NetworkTrainer(epochs=1), TreeTrainer(trees=2)],
    ids=["network", "trees"],
)
def test_training_on_zero_or_one_row_produces_usable_models(spark, trainer):
    rows = generate_training_rows(1)
    models = trainer.fit(make_df(spark, rows[:1], VECTOR_SCHEMA), "id", INPUTS)
    scores = collect_tuples(
        models.score(make_df(spark, rows, VECTOR_SCHEMA)).select("probability")
    )
    assert len(scores) == 2 and all(0 <= score <= 1 for (score,) in scores)


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        (("ring", 0, [1.0, 2.0, 3.0], True), "vectors of length 2, not 3"),
        (("ring", 0, [1.0, None], True), "missing or infinite"),
        (("other", 0, [1.0, 2.0], True), "no network named other"),
    ],
)
def test_network_scoring_rejects_invalid_vectors(spark, row, complaint):
    with pytest.raises(PythonException, match=complaint):
        Networks({"ring": make_random_network(INPUTS["ring"])}).score(
            make_df(spark, [row], VECTOR_SCHEMA)
        ).collect()


def test_from_weights_rejects_incomplete_table(spark, supplied):
    weights_df = Catalog(spark, supplied).model_weights
    assert {
        name: len(values)
        for name, values in weights(
            Networks.from_weights(weights_df, MODEL_INPUTS)
        ).items()
    } == {
        "with_rating": 1233,
        "without_rating": 1217,
    }
    with pytest.raises(ValueError, match="complete network"):
        Networks.from_weights(
            weights_df.where("NOT (layer_no = 2 AND unit_no = 3 AND input_no = 4)"),
            MODEL_INPUTS,
        )
