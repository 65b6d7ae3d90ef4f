"""Streaming jobs that incrementally update the rating features and a feed monitor.

Late rows are always counted, so there are no watermarks: the state is one row per id or month.
Ratings are aggregated by id within each batch before being joined to any other table.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelcast.functions.keys import title_key
from reelcast.functions.times import utc_month
from reelcast.operators.means import count_and_sum_aggs, mean, add_stored_totals
from reelcast.plans.ratings import rekey_by_tconst, build_title_bridge
from reelcast.sources.catalog import Catalog
from reelcast.sources.lookups import LookupTable
from reelcast.sources.scratch import resolve_output_folder
from reelcast.sources.tables import BatchId, KeyedTable, materialize, materialized
from reelcast.streaming.feeds import backfill, for_each_batch, merge_into

_MONTHLY_SUM_COLUMNS = ("n_rows", "n_unlinked", "n_values", "total")


def mt_means_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`start_mt_means`."""
    schema = (
        "tconst string, n_ratings bigint, mt_rating double, last_rated_at timestamp"
    )
    return KeyedTable(spark, f"{job_dir}/mt_means", schema, key=["tconst"])


def start_mt_means(mt_ratings: DataFrame, job_dir: str) -> StreamingQuery:
    """Start a query that maintains the count, mean and latest timestamp of each movie's ten-point ratings."""
    totals = (
        mt_ratings.where(F.isnotnull("title_no"))
        .groupBy("title_no")
        .agg(*count_and_sum_aggs("rating"), F.max("rated_at").alias("last_rated_at"))
    )
    means = totals.select(
        "title_no",
        F.col("n_values").alias("n_ratings"),
        mean().alias("mt_rating"),
        "last_rated_at",
    )
    return merge_into(
        rekey_by_tconst(means),
        job_dir,
        mt_means_table(mt_ratings.sparkSession, job_dir),
    )


def rating_totals_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`start_merged_ratings`: rating count and sum per title, source and id."""
    schema = "tconst string, split string, source string, id string, n_values bigint, total double"
    return KeyedTable(
        spark, f"{job_dir}/rating_totals", schema, key=["tconst", "source", "id"]
    )


def start_merged_ratings(
    ml_ratings: DataFrame, mt_ratings: DataFrame, catalog: Catalog, job_dir: str
) -> StreamingQuery:
    """Maintain the models' rating feature from both feeds; titles and links are read from ``catalog``.

    Running totals are kept in Spark's state store, keyed by source and id. Each batch looks up the titles
    of its updated ids and upserts their rows, so it never has to read the target table.
    """
    titles = catalog.titles.select("tconst", "split")
    key = ["source", "id"]
    linked_titles = titles.join(build_title_bridge(catalog.ml_links), "tconst")
    id_mapping = titles.selectExpr(
        "*", "'mt' AS source", "tconst AS id", "1L AS n_links"
    ).union(
        linked_titles.selectExpr(
            "tconst", "split", "'ml'", "string(movie_id)", "n_links"
        )
    )
    titles_by_id = LookupTable.write(id_mapping, f"{job_dir}/titles_by_id", key)

    def join_titles(updates: DataFrame) -> DataFrame:
        string_id = F.when(F.col("source") == "mt", title_key(F.col("id"))).otherwise(
            F.col("id").cast("string")
        )
        updates = materialize(
            updates.where("n_values > 0").withColumn("id", string_id), "changed"
        )
        weighted = ("n_values * n_links AS n_values", "total * n_links AS total")
        return (
            titles_by_id.rows_for(updates)
            .join(updates, key)
            .selectExpr("tconst", "split", *key, *weighted)
        )

    # Process both feeds in one query so that the table has a single writer.
    ml_stream = ml_ratings.selectExpr("'ml' AS source", "movie_id AS id", "rating")
    mt_stream = mt_ratings.where("title_no IS NOT NULL").selectExpr(
        "'mt' AS source", "title_no AS id", "rating"
    )
    totals = ml_stream.union(mt_stream).groupBy(key).agg(*count_and_sum_aggs("rating"))
    return merge_into(
        totals, job_dir, rating_totals_table(catalog.spark, job_dir), join_titles
    )


def read_current_ratings(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return the current rating feature, using a title's star ratings and falling back to its ten-point ratings."""

    def sum_preferred_source(column: str) -> Column:
        return F.expr(
            f"coalesce(sum({column}) FILTER (WHERE source = 'ml'), sum({column}))"
        ).alias(column)

    source = F.expr("if(bool_or(source = 'ml'), 'ml', 'mt')").alias("source")
    by_title = rating_totals_table(spark, job_dir).read().groupBy("tconst", "split")
    totals = by_title.agg(
        source, sum_preferred_source("n_values"), sum_preferred_source("total")
    )
    return totals.select(
        "tconst",
        "split",
        "source",
        F.col("n_values").alias("n_ratings"),
        mean().alias("rating"),
    )


def monthly_totals_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`start_monthly_monitor`."""
    schema = "rated_month string, n_rows bigint, n_unlinked bigint, n_values bigint, total double"
    return KeyedTable(spark, f"{job_dir}/monthly_totals", schema, key=["rated_month"])


def start_monthly_monitor(
    ml_ratings: DataFrame, ml_links: DataFrame, job_dir: str
) -> StreamingQuery:
    """Start a query that aggregates star ratings by event-time month; late rows update the month they belong to."""
    table = monthly_totals_table(ml_links.sparkSession, job_dir).owned()
    linked_ids = materialize(
        ml_links.dropna().select("movie_id", F.lit(True).alias("is_linked")).distinct(),
        "links",
    )

    def upsert_monthly_totals(ratings: DataFrame, batch_id: BatchId) -> None:
        month_label = F.coalesce(
            F.substring_index(F.col("month").cast("string"), "-", 2), F.lit("unknown")
        )
        monthly_totals = (
            ratings.groupBy("month", "movie_id")
            .agg(F.count("*").alias("n_rows"), *count_and_sum_aggs("rating"))
            .join(linked_ids, "movie_id", "left")
            .withColumn("n_unlinked", F.expr("if(is_linked, 0, n_rows)"))
            .groupBy(month_label.alias("rated_month"))
            .agg(*(F.sum(column).alias(column) for column in _MONTHLY_SUM_COLUMNS))
        )
        with materialized(monthly_totals) as increments:
            table.merge(
                add_stored_totals(increments, table, _MONTHLY_SUM_COLUMNS), batch_id
            )

    ratings_with_month = ml_ratings.select(
        utc_month(F.col("rated_at")).alias("month"), "movie_id", "rating"
    )
    return for_each_batch(ratings_with_month, job_dir, upsert_monthly_totals)


def read_monthly_report(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return each month's current row count, missing-rating count, unlinked-row count and mean rating."""
    n_missing = (F.col("n_rows") - F.col("n_values")).alias("n_missing")
    totals = monthly_totals_table(spark, job_dir).read()
    return totals.select(
        "rated_month", "n_rows", n_missing, "n_unlinked", mean().alias("mean_rating")
    )


def stream_mt_rating_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the ten-point ratings into a table of current means per movie."""
    job_dir = f"{resolve_output_folder(spark, output_dir)}/mt_means_stream"
    backfill(
        Catalog(spark, data_dir),
        ["mt_ratings"],
        job_dir,
        partial(start_mt_means, job_dir=job_dir),
    )
    return mt_means_table(spark, job_dir).read()


def stream_merged_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both rating sources into the rating feature; a title switches to star ratings once it has any."""
    catalog = Catalog(spark, data_dir)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/merged_ratings_stream"
    start_query = partial(start_merged_ratings, catalog=catalog, job_dir=job_dir)
    backfill(catalog, ["ml_ratings", "mt_ratings"], job_dir, start_query)
    return read_current_ratings(spark, job_dir)


def stream_monthly_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the star ratings into a monthly report of volume, missing ratings, missing links and drift."""
    catalog = Catalog(spark, data_dir)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/monthly_ratings_stream"
    start_query = partial(
        start_monthly_monitor, ml_links=catalog.ml_links, job_dir=job_dir
    )
    backfill(catalog, ["ml_ratings"], job_dir, start_query)
    return read_monthly_report(spark, job_dir)
