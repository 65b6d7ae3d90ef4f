"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from reelcast.plans import (
    credits,
    features,
    ingest,
    quality,
    ratings,
    scoring,
    titles,
    training,
)
from reelcast.plans.layouts import TITLES, filter_valid_rows
from reelcast.sources.catalog import Catalog
from reelcast.sources.lookups import LookupTable
from reelcast.streaming import ratings as rating_streams
from tests.support import executed_plans, make_df, get_physical_plan


@pytest.mark.usefixtures("like_a_cluster")
def test_feature_plan_has_no_python_udf_cross_join_or_single_partition(spark, supplied):
    plan = get_physical_plan(features.build_title_features(Catalog(spark, supplied)))
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )
    assert not re.search(r"hashpartitioning\(split#\d+, \d+\)", plan)


@pytest.mark.usefixtures("like_a_cluster")
def test_imputation_avoids_shuffle_and_prunes_columns(spark, supplied):
    plan = get_physical_plan(titles.impute_votes(spark, supplied))
    assert "Exchange hashpartitioning" not in plan
    assert "ReadSchema: struct<tconst:string,split:string,num_votes:double>" in plan


@pytest.mark.usefixtures("like_a_cluster")
def test_ratings_are_partially_aggregated_before_first_shuffle(spark, supplied):
    lines = get_physical_plan(
        ratings.merge_rating_sources(spark, supplied)
    ).splitlines()
    scan_indices = [
        i
        for i, line in enumerate(lines)
        if re.search(r"ReadSchema: struct<\w+:bigint,rating:double>", line)
    ]
    assert len(scan_indices) == 2
    for i in scan_indices:
        assert "partial_sum" in next(
            line
            for line in reversed(lines[:i])
            if re.search("Exchange|Aggregate|Join", line)
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_row_numbering_shuffles_input_once(spark, supplied):
    plan = get_physical_plan(credits.number_writer_credits(spark, supplied))
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


@pytest.mark.usefixtures("like_a_cluster")
def test_feature_stage_jobs_reuse_scans(spark, supplied):
    with executed_plans(spark) as operators:
        features.model_inputs(spark, supplied)
    scans = " ".join(
        description for name, description in operators if name == "Scan parquet"
    )
    assert [
        scans.count(f"/{table}.parquet")
        for table in ("directing", "writing", "ml_ratings")
    ] == [1, 3, 1]
    assert not any(
        re.search("Python|CartesianProduct|NestedLoopJoin", name)
        for name, _ in operators
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_feature_assembly_uses_one_shuffle_and_no_joins(spark, worked_example):
    plan = get_physical_plan(features.inputs_from_feature_store(spark, worked_example))
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.usefixtures("like_a_cluster")
def test_lookup_prunes_partitions_and_avoids_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reelcast.sources.lookups.ROWS_PER_BUCKET", 10)
    table = LookupTable.write(
        spark.range(100).selectExpr("nullif(id, 7) AS key", "id"),
        str(tmp_path),
        ["key"],
    )
    matched_df = table.rows_for(make_df(spark, [(3,), (None,), (None,)], "key bigint"))
    plan = get_physical_plan(matched_df)
    assert "Exchange hashpartitioning" not in plan
    assert re.search(r"PartitionFilters: \[key_bucket#\d+ IN \(\d,\d\)", plan)
    assert sorted(row.id for row in matched_df.collect()) == [3, 7]


def test_split_filter_is_pushed_down_to_scan(spark, supplied):
    plan = get_physical_plan(
        Catalog(spark, supplied).only_splits("validation", "test").titles
    )
    assert "PushedFilters: [In(split, [test,validation])]" in plan


def test_each_line_is_split_only_once(spark, supplied):
    plan = get_physical_plan(
        filter_valid_rows(TITLES.from_lines(Catalog(spark, supplied).dump_lines))
    )
    assert plan.count("split(line_text") == 1


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_dump,
        ratings.incremental_ml_ratings,
        credits.pivot_writer_encodings,
        credits.feature_csv_handoff,
        features.inputs_from_feature_store,
        scoring.predict_labels,
        training.train_model_pair,
        quality.approx_hot_join_keys,
        rating_streams.stream_merged_ratings,
    ],
)
def test_empty_input_produces_empty_output(spark, empty, job):
    assert job(spark, empty).isEmpty()
