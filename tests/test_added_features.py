"""Tests for adding custom features to a feature store."""

import pytest
from pyspark.sql import functions as F

from reelcast.models.storage import load_models
from reelcast.plans import extensions, features, scoring_sql
from reelcast.sources.catalog import Catalog
from reelcast.sources.versions import VersionedFolder
from tests.support import (
    assert_rows_equal,
    run_duckdb,
    get_file_mtimes,
    get_sample_data_dir,
    collect_tuples,
)


def test_add_feature_overwrites_same_feature_and_leaves_others_unchanged(
    spark, worked_example, tmp_path
):
    catalog = Catalog(spark, worked_example)
    store = features.build_store(catalog, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    extensions.add_cleaned_column(
        store, "name", ["test", "validation"], "primary_title", None, catalog
    )
    store = extensions.add_cleaned_column(
        store, "name", ["test"], "primary_title", F.lower, catalog
    )

    assert (
        mtimes_before.items() <= get_file_mtimes(tmp_path).items()
        and VersionedFolder(spark, store.path).superseded() == []
    )
    names_df = (
        features.assemble_features(store)
        .where("name IS NOT NULL")
        .select("tconst", "name")
    )
    assert_rows_equal(
        names_df, [("tt0000005", "Val"), ("tt0000006", "a"), ("tt0000007", "b")]
    )
    with pytest.raises(ValueError, match="more than once"):
        extensions.add_sql_feature(
            store,
            "each",
            ["train"],
            "SELECT title_no, rating AS each FROM mt_ratings",
            catalog,
        )
    with pytest.raises(ValueError, match="taken"):
        extensions.add_cleaned_column(
            store, "rating", ["train"], "num_votes", None, catalog
        )


def test_retrained_models_use_added_feature_and_require_it_for_scoring(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    join_keys = ["split", "row_pos", "tconst", "model_name"]
    result = extensions.retrain_with_added_feature(
        spark, data_dir, str(tmp_path)
    ).toArrow()
    expected = run_duckdb(data_dir, scoring_sql.PREDICTIONS)
    assert_rows_equal(
        result.select(join_keys), collect_tuples(expected.select(join_keys))
    )
    model_inputs = load_models(spark, str(tmp_path / "models")).inputs
    assert model_inputs["with_rating"] == (*features.INPUTS, "numWriters")
    for model_name, group in (
        result.to_pandas()
        .merge(expected.to_pandas(), on=join_keys)
        .groupby("model_name")
    ):
        assert (
            set(group.n_inputs) == {len(model_inputs[model_name])}
            and group.holdout_accuracy.min() >= 0.65
        )
        assert group.probability_x.corr(group.probability_y) >= 0.4

    rebuilt_store = features.build_store(Catalog(spark, data_dir), str(tmp_path))
    with pytest.raises(ValueError, match="not what the features provide"):
        extensions.score_from_store(
            rebuilt_store, str(tmp_path / "models"), str(tmp_path / "scores")
        )
