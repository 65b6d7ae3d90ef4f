"""Tests for training jobs: output correctness and model accuracy on held-out titles."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcast.models.network import Network
from reelcast.models.networks import Networks
from reelcast.models.storage import load_models
from reelcast.models.training import NetworkTrainer
from reelcast.models.trees import TreeTrainer
from reelcast.operators.evaluation import is_holdout_key
from reelcast.plans import runs, runs_sql, scoring_sql, training, vectors, vectors_sql
from reelcast.plans.features import INPUTS, materialize_model_inputs
from reelcast.plans.scoring import labels_folder, predict, score_and_write
from reelcast.sources.catalog import Catalog
from reelcast.sources.versions import VersionedFolder
from tests.support import (
    assert_rows_equal,
    read_label_lines,
    numbered_lines,
    run_duckdb,
    get_sample_data_dir,
    collect_tuples,
    write_tables,
)

SAMPLE_DATA_DIR = get_sample_data_dir("sf0.01")
ROUTING_COLUMNS = ["split", "row_pos", "tconst", "model_name"]


@pytest.fixture(params=["built", "supplied"])
def data_dir(request, learnable):
    return learnable if request.param == "built" else SAMPLE_DATA_DIR


def is_expected_holdout_size(n_holdout, n_rows):
    return abs(n_holdout - n_rows / 5) <= 2 * math.sqrt(n_rows)


def test_holdout_is_about_20_percent_of_each_slice(spark, data_dir):
    titles_df = Catalog(spark, data_dir).titles.where(
        "split = 'train' AND label IS NOT NULL"
    )
    split_df = training.holdout_split(spark, data_dir)
    assert_rows_equal(
        split_df.select("tconst", "label"),
        collect_tuples(titles_df.select("tconst", "label")),
    )
    pdf = split_df.join(titles_df.select("tconst", "row_seq"), "tconst").toPandas()
    lower_half_masks = [
        pdf[column].rank() <= len(pdf) / 2 for column in ("tconst", "row_seq")
    ]
    for slice_pdf in [
        pdf,
        *(
            pdf[mask == value]
            for mask in (pdf.label, *lower_half_masks)
            for value in (True, False)
        ),
    ]:
        assert is_expected_holdout_size(slice_pdf.is_holdout.sum(), len(slice_pdf))


@pytest.mark.parametrize(
    "job", [training.train_model_pair, training.train_boosted_pair]
)
def test_model_pair_scores_all_training_rows_and_is_accurate_on_holdout(
    spark, data_dir, tmp_path, job
):
    result = job(spark, data_dir, str(tmp_path)).toArrow()
    training_sets = run_duckdb(
        data_dir,
        f"SELECT model_name, tconst, label FROM ({vectors_sql.SCALED_TRAINING_SETS})",
    )
    assert_rows_equal(
        result.select(training_sets.column_names), collect_tuples(training_sets)
    )

    report = VersionedFolder(spark, str(tmp_path / "models")).current().notes["holdout"]
    assert (
        report.keys()
        == load_models(spark, str(tmp_path / "models")).by_name.keys()
        == vectors.MODEL_INPUTS.keys()
    )
    for name, model_pdf in result.to_pandas().groupby("model_name"):
        holdout_pdf = model_pdf[model_pdf.is_holdout]
        assert (
            model_pdf.probability.between(0, 1).all()
            and (model_pdf.prediction == (model_pdf.probability >= 0.5)).all()
        )
        assert is_expected_holdout_size(len(holdout_pdf), len(model_pdf))
        assert report[name]["accuracy"] == pytest.approx(
            (holdout_pdf.prediction == holdout_pdf.label).mean()
        )
        assert report[name]["accuracy"] >= 0.65


@pytest.mark.parametrize(
    "trainer",
    [NetworkTrainer(epochs=2), TreeTrainer(trees=2)],
    ids=["network", "trees"],
)
def test_holdout_labels_do_not_leak_into_training(spark, supplied, tmp_path, trainer):
    inputs_df = vectors.build_train_inputs(Catalog(spark, supplied))
    flipped_df = inputs_df.withColumn(
        "label", F.col("label") != is_holdout_key("tconst", 0.2, 1)
    )
    baseline_result, flipped_result = (
        training.train_models(df, str(tmp_path), trainer).drop("label")
        for df in (inputs_df, flipped_df)
    )
    assert_rows_equal(baseline_result, collect_tuples(flipped_result))


def test_training_loss_decreases_and_final_epoch_matches_saved_model(
    spark, data_dir, tmp_path
):
    curve = (
        training.network_learning_curve(spark, data_dir, str(tmp_path))
        .orderBy("epoch")
        .collect()
    )
    first_epoch, last_epoch = curve[0], curve[-1]
    assert [row.epoch for row in curve] == list(range(1, 11))
    assert (
        last_epoch.fit_loss < first_epoch.fit_loss
        and last_epoch.holdout_accuracy >= 0.65
    )
    assert len(list(tmp_path.glob("training_state/epoch-*.json"))) == 10

    fallback_df = vectors.training_vectors(spark, data_dir).where(
        "model_name = 'without_rating'"
    )
    scored_pdf = (
        load_models(spark, str(tmp_path / "models"))
        .score(fallback_df.where(is_holdout_key("tconst", 0.2, 1)))
        .toPandas()
    )
    assert (last_epoch.n_rows, last_epoch.n_holdout) == (
        fallback_df.count(),
        len(scored_pdf),
    )
    assert last_epoch.holdout_loss == pytest.approx(
        -np.log(
            np.where(
                scored_pdf.target, scored_pdf.probability, 1 - scored_pdf.probability
            )
        ).mean()
    )


def test_continued_training_starts_from_saved_networks(spark, supplied, tmp_path):
    report_df = training.continue_network_training(spark, supplied, str(tmp_path))
    initial_metrics_sql = f"""
        SELECT model_name, 0, loss, sqrt(sum(weight * weight))
        FROM ({scoring_sql.SAVED_MODEL_METRICS}) JOIN model_weights USING (model_name) GROUP BY model_name, loss
    """
    assert_rows_equal(
        report_df.where("step = 0"),
        collect_tuples(run_duckdb(supplied, initial_metrics_sql)),
    )
    for name, network in load_models(spark, str(tmp_path / "models")).by_name.items():
        steps_pdf = (
            report_df.where(F.col("model_name") == name).orderBy("step").toPandas()
        )
        assert (
            list(steps_pdf.step) == list(range(11))
            and steps_pdf.loss.is_monotonic_decreasing
        )
        assert steps_pdf.weight_norm.iloc[-1] == pytest.approx(
            np.linalg.norm(network.parameters)
        )


def train_reference_adam(weights_by_layer, train_pdf):
    """Yield (step, loss, weight norm) for steps 0 to 10 of full-batch Adam, computing gradients row by row."""
    layers = [
        layer.pivot(index="unit_no", columns="input_no", values="weight").to_numpy()
        for _, layer in weights_by_layer
    ]
    first_moments, second_moments = [0] * 4, [0] * 4
    for step in range(11):
        loss, gradients = 0, [0] * 4
        for activations, target in zip(train_pdf.features, train_pdf.target):
            layer_inputs = []
            for layer in layers:
                layer_inputs.append(np.append(1, activations))
                pre_activations = layer @ layer_inputs[-1]
                activations = np.maximum(pre_activations, 0)
            output = 1 / (1 + np.exp(-pre_activations))
            loss -= np.log(
                np.clip(output[0] if target else 1 - output[0], 1e-7, 1 - 1e-7)
            ) / len(train_pdf)
            error = output - target
            for i in (3, 2, 1, 0):
                gradients[i] += np.outer(error, layer_inputs[i]) / len(train_pdf)
                error = (layers[i].T @ error * (layer_inputs[i] > 0))[1:]
        yield step, float(loss), math.sqrt(sum((layer**2).sum() for layer in layers))
        for i, gradient in enumerate(gradients):
            first_moments[i], second_moments[i] = (
                0.9 * first_moments[i] + 0.1 * gradient,
                0.999 * second_moments[i] + 0.001 * gradient**2,
            )
            scale = np.sqrt(second_moments[i] / (1 - 0.999 ** (step + 1))) + 1e-7
            layers[i] = (
                layers[i] - 0.001 * first_moments[i] / (1 - 0.9 ** (step + 1)) / scale
            )


def test_continued_training_matches_reference_adam(spark, odd):
    weights_pdf = run_duckdb(odd, "FROM model_weights").to_pandas()
    expected = [
        (name, *step_metrics)
        for name, train_pdf in run_duckdb(odd, vectors_sql.TRAINING_VECTORS)
        .to_pandas()
        .groupby("model_name")
        for step_metrics in train_reference_adam(
            weights_pdf[weights_pdf.model_name == name].groupby("layer_no"), train_pdf
        )
    ]
    assert len(expected) == 22
    assert_rows_equal(training.continue_network_training(spark, odd), expected)


def test_boosted_predictions_match_label_generating_rule(spark, learnable):
    titles_df = Catalog(spark, learnable).titles.where("primary_title = 'Name'")
    scored_df = training.predict_with_boosted_pair(spark, learnable).join(
        titles_df, "tconst"
    )
    assert (
        scored_df.selectExpr(
            "avg(int(prediction = (int(runtime_minutes) > 100)))"
        ).first()[0]
        >= 0.95
    )


def test_selects_more_accurate_model_family(spark, data_dir):
    comparison_pdf = training.compare_model_families(spark, data_dir).toPandas()
    assert len(comparison_pdf) == 4 and (comparison_pdf.accuracy >= 0.65).all()
    for _, candidates_pdf in comparison_pdf.groupby("model_name"):
        best, other = candidates_pdf.sort_values(
            ["accuracy", "loss", "family"], ascending=[False, True, True]
        ).itertuples()
        assert (
            best.chosen
            and not other.chosen
            and {best.family, other.family} == {"network", "trees"}
        )
        assert (best.n_rows, best.n_holdout) == (other.n_rows, other.n_holdout)
        assert is_expected_holdout_size(best.n_holdout, best.n_rows)


def test_boosted_predictions_correlate_with_saved_networks(spark, tmp_path):
    result = training.predict_with_boosted_pair(
        spark, SAMPLE_DATA_DIR, str(tmp_path)
    ).toArrow()
    expected = run_duckdb(SAMPLE_DATA_DIR, scoring_sql.PREDICTIONS)
    assert_rows_equal(
        result.select(ROUTING_COLUMNS), collect_tuples(expected.select(ROUTING_COLUMNS))
    )
    for _, model_pdf in (
        result.to_pandas()
        .merge(expected.to_pandas(), on=ROUTING_COLUMNS)
        .groupby("model_name")
    ):
        assert model_pdf.probability_x.corr(model_pdf.probability_y) >= 0.4


@pytest.mark.parametrize("tables", ["odd", "supplied"])
def test_end_to_end_run_labels_all_titles_in_input_order(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    result = runs.dump_to_predictions(spark, data_dir, str(tmp_path)).toArrow()
    assert_rows_equal(
        result.select(ROUTING_COLUMNS),
        collect_tuples(
            run_duckdb(data_dir, runs_sql.DELIVERY_PREDICTIONS).select(ROUTING_COLUMNS)
        ),
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "raw",
        "feature_store",
        "model_inputs",
        "models",
        "scores",
    }

    labels_dir = Path(labels_folder(spark, str(tmp_path / "scores")))
    for split, split_pdf in result.to_pandas().sort_values("row_pos").groupby("split"):
        assert read_label_lines(labels_dir, split) == [
            str(score >= 0.5) for score in split_pdf.probability
        ]
    assert_rows_equal(
        runs.PipelineRun(spark, str(tmp_path)).score(), collect_tuples(result)
    )


def test_end_to_end_run_is_accurate_and_cleans_up_scratch_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "reelcast.sources.scratch.shared_folder", lambda _: str(tmp_path / "shared")
    )
    result = runs.dump_to_predictions(
        spark, get_sample_data_dir("sf0.1"), str(tmp_path / "output")
    )
    assert list((tmp_path / "shared").iterdir()) == []
    assert result.agg(F.min("holdout_accuracy")).first()[0] >= 0.65


def test_end_to_end_run_fails_without_labelled_titles(spark, tmp_path):
    lines = numbered_lines(
        {
            "train.csv": ["header", "tt1,A,,1,2,3,4,"],
            "test.csv": ["header", "tt2,B,,1,2,3,4"],
        }
    )
    with pytest.raises(ValueError, match="no labelled train titles"):
        runs.dump_to_predictions(spark, write_tables(tmp_path, dump_lines=lines))


def test_rated_titles_use_fallback_model_when_training_data_has_no_ratings(
    spark, worked_example, tmp_path
):
    inputs_df = materialize_model_inputs(Catalog(spark, worked_example)).withColumn(
        "rating", F.expr("if(split = 'train', NULL, rating)")
    )
    training.train_models(inputs_df, str(tmp_path / "models"), NetworkTrainer(epochs=1))
    scored_df = score_and_write(
        inputs_df,
        load_models(spark, str(tmp_path / "models")),
        str(tmp_path / "scores"),
    )
    assert_rows_equal(
        scored_df.select("model_name", "is_rated"),
        [("without_rating", is_rated) for is_rated in (True, False, False)],
    )


def test_predict_rejects_model_with_mismatched_feature_order(spark, worked_example):
    models = Networks({"with_rating": Network.fresh(INPUTS[::-1], seed=1)})
    with pytest.raises(ValueError, match="not what the features provide"):
        predict(materialize_model_inputs(Catalog(spark, worked_example)), models)


def test_scoring_fails_without_labelled_titles(spark, empty):
    with pytest.raises(ValueError, match="no labelled train titles"):
        training.predict_with_boosted_pair(spark, empty)
