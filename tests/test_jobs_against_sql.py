"""Check that every job with a uniquely defined result matches its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelcast.plans import (
    credits,
    credits_sql,
    deliveries,
    deliveries_sql,
    discovery,
    discovery_sql,
    extensions,
    extensions_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
    ratings,
    ratings_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
    titles,
    titles_sql,
    vectors,
    vectors_sql,
)
from reelcast.streaming import ratings as rating_streams
from reelcast.streaming import ratings_sql as rating_streams_sql
from reelcast.streaming import titles as title_streams
from reelcast.streaming import titles_sql as title_streams_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    ingest.ingest_dump: ingest_sql.LOAD_REPORT,
    ingest.route_dump_files: ingest_sql.FILE_ROUTES,
    ingest.load_title_shards: ingest_sql.DELIVERED_TITLES,
    ingest.load_delimited_ratings: ingest_sql.DELIVERED_MT_RATINGS,
    ingest.load_genre_lists: ingest_sql.DELIVERED_GENRES,
    ingest.load_json_records: ingest_sql.DELIVERED_WRITING,
    ingest.load_json_columns: ingest_sql.DELIVERED_DIRECTING,
    ingest.load_linked_ratings: ingest_sql.LINKED_RATINGS,
    ingest.infer_csv_schemas: ingest_sql.CSV_COLUMN_TYPES,
    ingest.quarantine_bad_lines: ingest_sql.REJECTED_LINES,
    discovery.query_raw_layer: discovery_sql.GENRES_BY_SPLIT,
    deliveries.append_title_delivery: deliveries_sql.APPENDED_TITLES,
    deliveries.upsert_title_delivery: deliveries_sql.MERGED_TITLES,
    deliveries.refresh_one_split: deliveries_sql.NUMBERS_WITH_NEW_TEST_SPLIT,
    deliveries.repeated_title_keys: deliveries_sql.DUPLICATE_KEYS,
    quality.validate_titles: quality_sql.TITLE_PROBLEMS,
    quality.missing_value_profile: quality_sql.MISSING_VALUE_PROFILE,
    quality.audit_join_keys: quality_sql.JOIN_KEY_AUDIT,
    quality.approx_hot_join_keys: quality_sql.FREQUENT_KEYS,
    quality.approx_feature_quantiles: quality_sql.FEATURE_QUANTILES,
    titles.impute_years_runtime: titles_sql.IMPUTED_YEARS_AND_RUNTIME,
    titles.impute_votes: titles_sql.IMPUTED_VOTES,
    titles.fold_titles_ascii: titles_sql.FOLDED_NAMES,
    titles.renamed_flag: titles_sql.RENAMED_FLAGS,
    titles.extract_train_labels: titles_sql.TRAIN_TARGETS,
    titles.custom_column_cleaner: titles_sql.NORMALIZED_ORIGINAL_NAMES,
    titles.target_encode_composite: titles_sql.ENCODED_YEAR_PAIRS,
    ratings.format_title_keys: ratings_sql.TITLE_KEY_MAPPING,
    ratings.mt_rating_feature: ratings_sql.MT_RATING_FEATURE,
    ratings.ml_rating_feature: ratings_sql.ML_RATING_FEATURE,
    ratings.sql_enrichment: ratings_sql.TEN_POINT_RATERS,
    ratings.merge_rating_sources: ratings_sql.MERGED_RATINGS,
    ratings.title_runtime_votes_rating: ratings_sql.RUNTIME_VOTES_AND_RATING,
    ratings.cohort_counts: ratings_sql.COHORT_COUNTS,
    ratings.rating_source_agreement: ratings_sql.SOURCE_AGREEMENT,
    ratings.incremental_ml_ratings: ratings_sql.YEARLY_RATING_CHANGES,
    credits.first_director: credits_sql.FIRST_DIRECTORS,
    credits.number_writer_credits: credits_sql.NUMBERED_WRITER_CREDITS,
    credits.director_feature: credits_sql.DIRECTOR_FEATURE,
    credits.writer_feature: credits_sql.WRITER_FEATURE,
    credits.pivot_writer_encodings: credits_sql.WRITER_ENCODINGS_BY_POSITION,
    credits.encode_directors_from_train: credits_sql.DIRECTORS_FROM_TRAIN,
    credits.feature_csv_handoff: credits_sql.EXPORTED_CREDIT_FEATURES,
    credits.restore_input_order: credits_sql.ORDERED_WRITER_COUNTS,
    features.model_inputs: features_sql.MODEL_INPUT_TABLE,
    features.build_feature_store: features_sql.STORED_FEATURE_VALUES,
    features.inputs_from_feature_store: features_sql.MODEL_INPUT_TABLE,
    features.complete_cases: features_sql.COMPLETE_TRAIN_ROWS,
    extensions.extend_feature_store: extensions_sql.EXTENDED_FEATURES,
    vectors.route_cohorts: vectors_sql.ROUTED_COHORTS,
    vectors.standardize_features: vectors_sql.STANDARDIZED_COHORTS,
    vectors.training_vectors: vectors_sql.TRAINING_VECTORS,
    vectors.scale_with_train_statistics: vectors_sql.INPUTS_ON_TRAINING_SCALE,
    scoring.predict_labels: scoring_sql.PREDICTIONS,
    scoring.predicted_class_counts: scoring_sql.CLASS_COUNTS,
    scoring.evaluate_saved_models: scoring_sql.SAVED_MODEL_METRICS,
    scoring.model_save_reload: scoring_sql.TRAINING_SET_PROBABILITIES,
    scoring.rating_model_gain: scoring_sql.GAIN_BY_RATING_SOURCE,
    scoring.scaling_label_flips: scoring_sql.LABEL_FLIPS,
    runs.score_new_delivery: runs_sql.DELIVERY_PREDICTIONS,
    runs.resume_stopped_run: runs_sql.RESUMED_PREDICTIONS,
    title_streams.stream_title_shards: title_streams_sql.INGESTED_TITLES,
    title_streams.stream_director_feature: title_streams_sql.CURRENT_DIRECTORS,
    title_streams.stream_score_titles: title_streams_sql.STREAMED_PREDICTIONS,
    rating_streams.stream_mt_rating_means: rating_streams_sql.CURRENT_MT_MEANS,
    rating_streams.stream_merged_ratings: rating_streams_sql.CURRENT_RATINGS,
    rating_streams.stream_monthly_ratings: rating_streams_sql.MONTHLY_REPORT,
}

JOBS_WITH_SALTED_JOINS = (
    ingest.load_linked_ratings,
    titles.target_encode_composite,
    credits.pivot_writer_encodings,
    credits.encode_directors_from_train,
    features.model_inputs,
    title_streams.stream_score_titles,
)


@pytest.fixture(scope="module")
def comparisons(spark, request, supplied, odd):
    """Run the selected comparisons four at a time, since a job on small tables leaves most cores idle."""
    data_dirs = {"supplied": supplied, "odd": odd}

    def compare(job, tables):
        assert_matches_sql(
            job(spark, data_dirs[tables]), data_dirs[tables], REFERENCE_SQL_BY_JOB[job]
        )

    cases = (
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["job"], case["tables"]): pool.submit(compare, **case)
            for case in cases
        }


@pytest.mark.parametrize("tables", ["supplied", "odd"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("job", JOBS_WITH_SALTED_JOINS)
def test_salting_all_duplicate_keys_preserves_results(spark, odd, monkeypatch, job):
    monkeypatch.setattr("reelcast.operators.joins.ROWS_PER_SALT", 1)
    assert_matches_sql(job(spark, odd), odd, REFERENCE_SQL_BY_JOB[job])
