"""Title-level streaming jobs: ingest shards, track director credits and score new titles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelcast.concurrency import run_concurrently
from reelcast.models.storage import Models
from reelcast.operators.encoding import TargetEncoding
from reelcast.operators.joins import GroupStatistics, join_features
from reelcast.operators.ordering import first_per_key
from reelcast.operators.scaling import apply_scaler
from reelcast.plans.credits import (
    build_director_feature,
    first_directors,
    get_first_writers,
)
from reelcast.plans.features import Lookups, add_base_features
from reelcast.plans.layouts import TITLE_FIELDS, TITLES
from reelcast.plans.ratings import build_movie_ratings
from reelcast.plans.scoring import load_imported_networks, with_prediction
from reelcast.plans.titles import NAME_COLUMNS
from reelcast.plans.vectors import (
    load_training_scaler,
    assign_scoring_cohorts,
    store_training_scaler,
    assemble_vectors,
)
from reelcast.sources.catalog import SCORED_SPLITS, TRAIN, Catalog
from reelcast.sources.lookups import LookupTable
from reelcast.sources.scratch import resolve_output_folder, scratch_scope
from reelcast.sources.tables import KeyedTable, VersionedTable, materialize, store
from reelcast.streaming.feeds import append_batches, append_stream, backfill, merge_into

_TITLE_LINES_SCHEMA = (
    "split string, file_name string, line_no bigint, tconst string, primary_title string, original_title string, "
    "start_year string, end_year string, runtime_minutes string, num_votes double, label boolean, "
    "reason string, line_text string, outcome string"
)
_PREDICTIONS_SCHEMA = "tconst string, split string, model_name string, probability double, prediction boolean"


def start_title_ingest(lines: DataFrame, job_dir: str) -> StreamingQuery:
    """Start a query that parses title lines as they arrive.

    Accepted rows and quarantined lines are two partitions of one sink, so each batch commits them atomically.
    """
    outcome = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    parsed = TITLES.from_lines(lines).withColumn("outcome", outcome)
    return append_stream(parsed, job_dir, f"{job_dir}/title_lines", "outcome")


def read_ingested_titles(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the rows that :func:`start_title_ingest` has accepted so far."""
    return _read_title_lines(spark, job_dir, "accepted").select(
        "split", "file_name", *TITLE_FIELDS
    )


def read_quarantined_title_lines(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the lines that :func:`start_title_ingest` has quarantined so far."""
    return _read_title_lines(spark, job_dir, "quarantined").select(
        "file_name", "line_no", "reason", "line_text"
    )


def _read_title_lines(spark: SparkSession, job_dir: str, outcome: str) -> DataFrame:
    return (
        spark.read.schema(_TITLE_LINES_SCHEMA)
        .parquet(f"{job_dir}/title_lines")
        .where(F.col("outcome") == outcome)
    )


def first_directors_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`start_first_directors`."""
    schema = "movie string, credit_pos bigint, director string"
    return KeyedTable(spark, f"{job_dir}/first_directors", schema, key=["movie"])


def start_first_directors(directing: DataFrame, job_dir: str) -> StreamingQuery:
    """Maintain each movie's first director credit; a late-arriving credit with a lower position replaces it."""
    first_credits = first_per_key(
        directing.where(F.isnotnull("movie")), ["movie"], ["credit_pos"]
    )
    return merge_into(
        first_credits, job_dir, first_directors_table(directing.sparkSession, job_dir)
    )


def compute_current_directors(titles: DataFrame, job_dir: str) -> DataFrame:
    """Compute the director feature from the current credits.

    It is computed at read time because one updated credit changes the value for every title of two directors.
    """
    credits = first_directors_table(titles.sparkSession, job_dir).read()
    return build_director_feature(titles, credits).select(
        "tconst", "split", "director", "directors"
    )


def store_scoring_lookups(catalog: Catalog, lookup_dir: str) -> None:
    """Write the lookup data needed to score an incoming title row.

    This covers each movie's rating and first credits (even if the movie is not in the catalog yet), the fill
    values and encodings of each split, and the scaler statistics of the training sets.
    """
    credits = [first_directors(catalog.directing), get_first_writers(catalog.writing)]
    ratings = build_movie_ratings(catalog).select("tconst", "rating")
    movie_features = join_features(
        ratings, "tconst", optional=credits, keep_orphans=True
    )
    movies = LookupTable.write(movie_features, f"{lookup_dir}/movies", ["tconst"])
    with scratch_scope(catalog.spark):
        enriched = _join_movie_features(catalog.titles, movies.read())
        lookups = Lookups.fit(enriched, catalog.writing)
        train_inputs = lookups.apply(enriched.where(F.col("split") == TRAIN))
        write_tasks = [
            partial(store, lookups.fill_values.rows, lookup_dir, "fills"),
            partial(
                LookupTable.write,
                lookups.directors.totals,
                f"{lookup_dir}/director",
                lookups.directors.key,
            ),
            partial(
                LookupTable.write,
                lookups.writers.totals,
                f"{lookup_dir}/writer",
                lookups.writers.key,
            ),
            partial(store_training_scaler, train_inputs, f"{lookup_dir}/scaler"),
        ]
        run_concurrently(catalog.spark, write_tasks)


def _join_movie_features(titles: DataFrame, movies: DataFrame) -> DataFrame:
    return materialize(
        add_base_features(titles).drop(*NAME_COLUMNS).join(movies, "tconst", "left"),
        "titles",
    )


def start_title_scoring(
    titles: DataFrame, models: Models, lookup_dir: str, job_dir: str
) -> StreamingQuery:
    """Score validation and test titles as they arrive. Nothing is refitted, so results do not depend on batching.

    Each batch fetches only the movies and people it references from the lookup tables, which are never shuffled.
    """
    spark = titles.sparkSession
    tables = {
        name: LookupTable(spark, f"{lookup_dir}/{name}")
        for name in ("movies", "director", "writer")
    }
    encodings = {
        name: TargetEncoding(tables[name].read(), [name], by=["split"])
        for name in ("director", "writer")
    }
    fill_values = GroupStatistics(
        VersionedTable(spark, f"{lookup_dir}/fills").read(), by=["split"]
    )
    scaler = load_training_scaler(spark, f"{lookup_dir}/scaler")

    def fetch_encoding(name: str, enriched: DataFrame) -> TargetEncoding:
        return encodings[name].limited_to(
            materialize(tables[name].rows_for(enriched), name)
        )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        enriched = _join_movie_features(batch_df, tables["movies"].rows_for(batch_df))
        lookups = Lookups(
            fill_values,
            *run_concurrently(
                spark, (partial(fetch_encoding, name, enriched) for name in encodings)
            ),
        )
        scaled = apply_scaler(
            assign_scoring_cohorts(lookups.apply(enriched), models.inputs), scaler
        )
        predictions = with_prediction(models.score(assemble_vectors(scaled)))
        return predictions.select(
            "tconst", "split", "model_name", "probability", "prediction"
        )

    return append_batches(
        titles.where(F.col("split").isin(*SCORED_SPLITS)),
        job_dir,
        f"{job_dir}/predictions",
        score_batch,
    )


def read_streamed_predictions(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the predictions that :func:`start_title_scoring` has written so far."""
    return (
        spark.read.schema(_PREDICTIONS_SCHEMA)
        .parquet(f"{job_dir}/predictions")
        .drop("batch")
    )


def stream_title_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw title lines into a table exactly once, quarantining invalid lines."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/title_shards_stream"
    backfill(
        Catalog(spark, data_dir),
        ["dump_lines"],
        job_dir,
        partial(start_title_ingest, job_dir=job_dir),
    )
    return read_ingested_titles(spark, job_dir)


def stream_director_feature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the director credits out of order and return the resulting director feature."""
    catalog = Catalog(spark, data_dir)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/directors_stream"
    backfill(
        catalog, ["directing"], job_dir, partial(start_first_directors, job_dir=job_dir)
    )
    return compute_current_directors(catalog.titles, job_dir)


def stream_score_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the titles as a stream, using the stored lookups, the training scaler and the saved networks."""
    catalog = Catalog(spark, data_dir)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/scoring_stream"
    models = load_imported_networks(catalog)
    lookup_dir = f"{job_dir}/lookups"
    store_scoring_lookups(catalog, lookup_dir)
    start_query = partial(
        start_title_scoring, models=models, lookup_dir=lookup_dir, job_dir=job_dir
    )
    backfill(catalog, ["titles"], job_dir, start_query)
    return read_streamed_predictions(spark, job_dir)
