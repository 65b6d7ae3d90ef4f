"""Tests for the outputs that batch jobs write, including after reruns and interrupted runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelcast.plans import (
    credits,
    deliveries,
    features,
    ingest,
    ratings,
    runs,
    scoring,
    titles,
    vectors,
)
from reelcast.sources.catalog import SPLITS, Catalog
from reelcast.sources.feature_store import FeatureStore
from reelcast.sources.tables import KeyedTable, VersionedTable
from reelcast.sources.versions import VersionedFolder
from tests.support import (
    assert_rows_equal,
    read_label_lines,
    get_file_mtimes,
    collect_tuples,
    write_tables,
)

HEADER = "tconst,primaryTitle,originalTitle,startYear,endYear,runtimeMinutes,numVotes"


def write_input_files(folder, files):
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8", newline="")
    return str(folder)


def test_model_inputs_match_worked_example(spark, worked_example, tmp_path):
    features.model_inputs(spark, worked_example, str(tmp_path))
    assert_rows_equal(
        features.read_model_inputs(spark, str(tmp_path)),
        [
            (
                "tt0000003",
                "train",
                0,
                275.0,
                1995.0,
                4.5,
                100.0,
                90.0,
                2000.0,
                250.0,
                0,
                True,
            ),
            (
                "tt0000001",
                "train",
                1,
                300.0,
                1990.0,
                6.0,
                300.0,
                120.0,
                2002.5,
                200.0,
                1,
                False,
            ),
            (
                "tt0000002",
                "train",
                2,
                275.0,
                1995.0,
                3.0,
                450.0,
                92.5,
                2010.0,
                250.0,
                0,
                True,
            ),
            (
                "tt12345678",
                "train",
                3,
                700.0,
                1995.0,
                7.0,
                800.0,
                60.0,
                2005.0,
                800.0,
                0,
                False,
            ),
            (
                "tt0000004",
                "train",
                4,
                700.0,
                2000.0,
                3.5,
                600.0,
                100.0,
                1995.0,
                None,
                1,
                True,
            ),
            (
                "tt0000005",
                "validation",
                0,
                50.0,
                None,
                None,
                50.0,
                80.0,
                1980.0,
                50.0,
                1,
                None,
            ),
            (
                "tt0000007",
                "test",
                0,
                20.0,
                2020.0,
                None,
                10.0,
                70.0,
                1970.0,
                None,
                0,
                None,
            ),
            (
                "tt0000006",
                "test",
                1,
                20.0,
                2020.0,
                4.0,
                30.0,
                110.0,
                1970.0,
                None,
                0,
                None,
            ),
        ],
    )


def test_strict_cleaning_fails_only_on_malformed_values(spark, worked_example, odd):
    assert titles.impute_years_runtime(spark, worked_example, strict=True).count() == 8
    with pytest.raises(Exception, match="not an integer"):
        titles.impute_years_runtime(spark, odd, strict=True).collect()


def test_second_ingest_overwrites_entire_raw_layer(spark, tmp_path):
    # Synthetic input files: the first set has a truncated line, the second has CRLF line endings.
    first_files = {
        "train.csv": f"{HEADER},label\ntt1,A,,1,2,3,4,True\ntt2,cut\n",
        "writing.json": '[{"movie":"tt1"}]',
    }
    second_files = {
        "test.csv": f"{HEADER}\r\ntt3,Ü,,1,2,3,4\r\n",
        "links.csv": "movieId,titleNo\r\n",
    }
    raw_dir = str(tmp_path / "raw")

    report_df = ingest.ingest(
        spark, write_input_files(tmp_path / "first", first_files), raw_dir
    ).report()
    assert_rows_equal(report_df, [("train", 1, 1, 1, 1), ("writing", 1, 1, 0, 1)])
    report_df = ingest.ingest(
        spark, write_input_files(tmp_path / "second", second_files), raw_dir
    ).report()
    assert_rows_equal(report_df, [("test", 1, 1, 0, 1), ("ml_links", 1, 0, 0, 0)])
    raw_catalog = ingest.open_raw_catalog(spark, raw_dir)
    assert_rows_equal(
        raw_catalog.titles.select("split", "tconst", "primary_title", "num_votes"),
        [("test", "tt3", "Ü", 4.0)],
    )
    assert raw_catalog.writing.isEmpty()


def test_ingest_by_header_ignores_extra_columns(spark, tmp_path):
    files = {
        "train-1.csv": f",{HEADER},label\n0,tt1,A,,1,2,3,4,True\n",
        "train-2.csv": "any,header\n1,tt2,B,,1,2,3,5,False\n",
        "test.csv": "num_votes,tconst,primaryTitle,originalTitle,startYear,endYear,runtimeMinutes\n6,tt3,C,,1,2,3\n",
        "links.csv": "movieId,imdbId,otherId\n1,0000002,\n",
    }
    ingest.ingest(
        spark,
        write_input_files(tmp_path / "in", files),
        str(tmp_path / "raw"),
        by_header=True,
    )
    raw_catalog = ingest.open_raw_catalog(spark, str(tmp_path / "raw"))
    expected = [
        ("tt1", "A", 4.0, True),
        ("tt2", "B", 5.0, False),
        ("tt3", "C", 6.0, None),
    ]
    assert_rows_equal(
        raw_catalog.titles.select("tconst", "primary_title", "num_votes", "label"),
        expected,
    )
    assert_rows_equal(raw_catalog.ml_links, [(1, 2)])
    with pytest.raises(ValueError, match="lacks .'title_no'."):
        ingest.ingest(
            spark,
            write_input_files(tmp_path / "bad", {"links.csv": "movieId,x"}),
            str(tmp_path),
            by_header=True,
        )


def test_pipeline_supports_multiline_json_and_romanization(spark, tmp_path):
    files = {
        "test.csv": f"{HEADER}\ntt1,Moscow,Москва,1,2,3,40\n",
        "writing.json": '[\n  {"movie": "tt1",\n   "writer": "w"}\n]\n',
    }
    run = runs.PipelineRun(spark, str(tmp_path / "out"))
    run.ingest(write_input_files(tmp_path / "in", files), multiline_json=True)
    run.build_features(romanize=True)
    assert_rows_equal(
        features.read_model_inputs(spark, run.folder).select("writers", "renamed"),
        [(40.0, 1)],
    )
    assert_rows_equal(
        FeatureStore(spark, f"{run.folder}/feature_store").table(
            "test", "originalTitle"
        ),
        [("tt1", "Moskva")],
    )


def test_feature_store_has_ten_tables_per_split_plus_train_label(
    spark, worked_example, odd, tmp_path
):
    for data_dir in (odd, worked_example):
        features.build_feature_store(spark, data_dir, str(tmp_path))
    store = FeatureStore(spark, str(tmp_path / "feature_store"))
    assert len(store.table_names) == 31 and set(store.features("train")) - set(
        store.features("test")
    ) == {"label"}
    assert_rows_equal(
        store.table("test", "startYear", "row_pos"),
        [("tt0000007", 0, 1970.0), ("tt0000006", 1, 1970.0)],
    )
    assert_rows_equal(store.table("validation", "mlRatings"), [])


def test_credit_features_are_exported_per_split_with_na_for_null(
    spark, worked_example, tmp_path
):
    credits.writer_feature(spark, worked_example, str(tmp_path))
    assert {path.name for path in tmp_path.glob("writers/v*/*.csv")} == {
        f"{split}_writers.csv" for split in SPLITS
    }
    lines = {
        line
        for part in tmp_path.glob("writers/v*/test_writers.csv/part-*")
        for line in part.read_text().split()
    }
    assert lines == {"tconst,writers", "tt0000006,NA", "tt0000007,NA"}


def test_writer_pivot_infers_width_from_data(spark, odd, tmp_path):
    uncapped_df = credits.pivot_writer_encodings(spark, odd, str(tmp_path))
    columns = VersionedTable(spark, str(tmp_path / "writer_encodings")).read().columns
    assert [column for column in columns if column.startswith("writer")] == [
        f"writer{position}" for position in range(1, 6)
    ]
    assert_rows_equal(
        credits.pivot_writer_encodings(spark, odd, max_width=2),
        collect_tuples(uncapped_df),
    )


def test_long_writer_list_pivots_to_one_row_or_raises_with_max_width_hint(
    spark, tmp_path, monkeypatch
):
    title = ("tt1", "train", 0, "A", None, None, None, None, 5.0, True)
    data_dir = write_tables(
        tmp_path,
        titles=[title],
        writing=[(position, "tt1", "w") for position in range(300)],
    )
    credits.pivot_writer_encodings(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        VersionedTable(spark, str(tmp_path / "writer_encodings"))
        .read()
        .select("writer300"),
        [(5.0,)],
    )
    monkeypatch.setattr(credits, "MAX_COLUMNS", 299)
    with pytest.raises(ValueError, match="pass max_width"):
        credits.pivot_writer_encodings(spark, data_dir)


def test_custom_cleaner_applies_to_selected_column_and_splits(spark, worked_example):
    cleaned_df = titles.custom_column_cleaner(
        spark, worked_example, "start_year", ["test"], F.length
    )
    assert_rows_equal(cleaned_df, [("tt0000006", "test", 4), ("tt0000007", "test", 2)])


@pytest.mark.usefixtures("like_a_cluster")
def test_each_split_is_written_in_input_order(spark, supplied, tmp_path):
    credits.restore_input_order(spark, supplied, str(tmp_path))
    for split in SPLITS:
        parts = sorted(tmp_path.glob(f"titles_in_order/v*/split={split}/part-*"))
        positions = [
            position
            for part in parts
            for position in pq.ParquetFile(part).read()["row_pos"].to_pylist()
        ]
        assert positions and positions == list(range(len(positions)))


def test_unrated_cohort_has_no_rating_column(spark, worked_example, tmp_path):
    vectors.route_cohorts(spark, worked_example, str(tmp_path))
    rated_df, unrated_df = (
        VersionedTable(spark, str(tmp_path / name)).read()
        for name in ("rated", "unrated")
    )
    assert set(rated_df.columns) - set(unrated_df.columns) == {"rating"} and (
        rated_df.count(),
        unrated_df.count(),
    ) == (1, 2)


def test_rebuilding_split_with_no_rows_clears_only_that_split(
    spark, worked_example, tmp_path
):
    titles_df = Catalog(spark, worked_example).titles
    deliveries.rebuild_numeric_features(titles_df, str(tmp_path), SPLITS, build_no=1)
    mtimes_before = {
        split: get_file_mtimes(tmp_path / split) for split in ("train", "validation")
    }
    deliveries.rebuild_numeric_features(
        titles_df.where("split = 'train'"), str(tmp_path), ["test"], build_no=2
    )
    assert mtimes_before == {
        split: get_file_mtimes(tmp_path / split) for split in mtimes_before
    }
    counts_df = (
        deliveries.read_numeric_features(spark, str(tmp_path))
        .groupBy("split", "build_no")
        .count()
    )
    assert_rows_equal(counts_df, [("train", 1, 5), ("validation", 1, 1)])


def test_repeated_title_upsert_leaves_values_unchanged(spark, odd, tmp_path):
    merged_df = deliveries.upsert_title_delivery(spark, odd, str(tmp_path))
    table = KeyedTable(
        spark, str(tmp_path / "merged_titles"), merged_df.schema, ["tconst"]
    )
    rows_before = collect_tuples(table.read().drop("status"))
    deliveries.upsert_titles(
        table, deliveries.read_delivered_titles(Catalog(spark, odd))
    )
    assert_rows_equal(table.read().drop("status"), rows_before)


def test_incremental_ratings_load_is_idempotent(spark, odd, tmp_path):
    first_run_rows = collect_tuples(
        ratings.incremental_ml_ratings(spark, odd, str(tmp_path))
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows_equal(
        ratings.incremental_ml_ratings(spark, odd, str(tmp_path)), first_run_rows
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    means_df = (
        ratings.ml_totals_table(spark, str(tmp_path))
        .read()
        .selectExpr("tconst", "total / n_values")
    )
    assert_rows_equal(
        means_df,
        collect_tuples(
            ratings.merge_rating_sources(spark, odd)
            .select("tconst", "ml_rating")
            .dropna()
        ),
    )


def test_sql_features_accept_custom_query_name_and_splits(spark, worked_example):
    sql = "SELECT title_no, max(rating) AS best FROM ml_ratings JOIN ml_links USING (movie_id) GROUP BY title_no"
    max_rating_df = ratings.sql_enrichment(
        spark, worked_example, sql=sql, feature="best", splits=["train"]
    )
    assert_rows_equal(
        max_rating_df,
        [
            ("tt0000003", "train", 5.0),
            ("tt0000002", "train", 4.0),
            ("tt0000004", "train", 3.5),
        ],
    )

    catalog = Catalog(spark, worked_example)
    views = {
        "means": catalog.mt_ratings.groupBy("title_no").agg(
            F.avg("rating").alias("mt_rating")
        )
    }
    stars_df = ratings.build_sql_feature(
        "SELECT title_no, mt_rating / 2 AS stars FROM means",
        "stars",
        views,
        catalog.titles,
        ["test"],
    )
    assert_rows_equal(stars_df, [("tt0000006", "test", 2.0)])


def test_scoring_writes_label_files_and_report(
    spark, supplied, worked_example, tmp_path
):
    scoring.predict_labels(spark, supplied, str(tmp_path))
    predictions = (
        scoring.predict_labels(spark, worked_example, str(tmp_path))
        .orderBy("row_pos")
        .collect()
    )
    scores_dir = str(tmp_path / "scores")
    report = VersionedFolder(spark, scores_dir).current().notes["report"]
    assert [
        (row["split"], row["n_rated"], row["n_unrated"], row["n_total"])
        for row in report
    ] == [
        ("test", 1, 1, 2),
        ("validation", 0, 1, 1),
    ]
    for counts in report:
        lines = read_label_lines(
            Path(scoring.labels_folder(spark, scores_dir)), counts["split"]
        )
        assert lines == [
            str(row.prediction)
            for row in predictions
            if row["split"] == counts["split"]
        ]
        assert (counts["n_true"], counts["n_false"]) == (
            lines.count("True"),
            lines.count("False"),
        )


@pytest.mark.parametrize("milestone", ["predictions written", "labels written"])
def test_interrupted_run_exposes_no_partial_output_and_resumes(
    spark, worked_example, empty, tmp_path, milestone
):
    catalog = Catalog(spark, worked_example)
    run_dir = str(tmp_path)
    models = scoring.load_imported_networks(catalog)
    with pytest.raises(runs.RunStopped):
        runs.attempt_run(catalog, models, run_dir, runs.stop_at(milestone))
    assert list(tmp_path.glob("scores/v*/predictions/part-*"))
    with pytest.raises(FileNotFoundError):
        scoring.read_predictions(spark, f"{run_dir}/scores")

    # The raw tables are empty, so the second attempt can only succeed by reusing the stored features.
    resumed_df = runs.attempt_run(Catalog(spark, empty), models, run_dir)
    assert_rows_equal(
        resumed_df.groupBy("features_attempt", "scoring_attempt").agg(F.count("*")),
        [(1, 2, 3)],
    )
    mtimes_after_resume = get_file_mtimes(tmp_path)
    assert_rows_equal(
        runs.attempt_run(catalog, models, run_dir), collect_tuples(resumed_df)
    )
    assert get_file_mtimes(tmp_path) == mtimes_after_resume
