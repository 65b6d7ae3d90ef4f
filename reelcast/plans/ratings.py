"""Features from the two rating sources: star ratings (``ml``) and ten-point ratings (``mt``).

Ratings are always aggregated to one row per id before any join. Null and NaN ratings are
ignored, and repeated ratings are not deduplicated.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.concurrency import run_concurrently
from reelcast.functions.keys import title_key
from reelcast.functions.numbers import has_variance
from reelcast.functions.times import utc_year
from reelcast.operators.enrichment import run_sql
from reelcast.operators.joins import join_features
from reelcast.operators.means import (
    mean,
    add_stored_totals,
    rollup_totals,
    aggregate_totals_by_key,
    build_weighted_bridge,
)
from reelcast.plans.titles import clean_numbers
from reelcast.sources.catalog import Catalog
from reelcast.sources.ordered import list_partition_values
from reelcast.sources.scratch import resolve_output_folder, make_scratch_folder
from reelcast.sources.tables import (
    BatchId,
    KeyedTable,
    materialize,
    store_by_split,
    write_parquet,
)

RATERS_PER_TITLE = "SELECT title_no, count(DISTINCT user_id) AS n_raters FROM mt_ratings GROUP BY title_no"


def rekey_by_tconst(df: DataFrame) -> DataFrame:
    """Replace the numeric ``title_no`` with the catalogue key ``tconst``, dropping rows where it is null."""
    # A non-nullable join key stops Spark from pushing the formatting expression down to the scan as a null filter.
    join_key = title_key(F.zeroifnull("title_no")).alias("tconst")
    return df.where(F.isnotnull("title_no")).select(join_key, "*").drop("title_no")


def build_title_bridge(ml_links: DataFrame) -> DataFrame:
    """Build a bridge table of the valid links from star-rating movie ids to catalogue keys."""
    return build_weighted_bridge(rekey_by_tconst(ml_links), "movie_id", "tconst")


def aggregate_ml_totals(ml_ratings: DataFrame, bridge: DataFrame) -> DataFrame:
    """Count and sum the star ratings per ``tconst``, across all movie ids linked to the title."""
    return rollup_totals(
        aggregate_totals_by_key(ml_ratings, "movie_id", "rating"),
        bridge,
        "movie_id",
        "tconst",
    )


def aggregate_mt_totals(mt_ratings: DataFrame) -> DataFrame:
    """Count and sum the ten-point ratings per ``tconst``."""
    return rekey_by_tconst(aggregate_totals_by_key(mt_ratings, "title_no", "rating"))


def compute_ml_means(catalog: Catalog) -> DataFrame:
    """Return the mean ``ml_rating`` and count ``n_ml`` for each title linked to a star rating."""
    totals = aggregate_ml_totals(
        catalog.ml_ratings, build_title_bridge(catalog.ml_links)
    )
    return totals.select(
        "tconst", mean().alias("ml_rating"), F.col("n_values").alias("n_ml")
    )


def mt_means(catalog: Catalog) -> DataFrame:
    """Return the mean ``mt_rating`` and count ``n_mt`` for each title with a ten-point rating."""
    return aggregate_mt_totals(catalog.mt_ratings).select(
        "tconst", mean().alias("mt_rating"), F.col("n_values").alias("n_mt")
    )


def coalesce_ratings(df: DataFrame) -> DataFrame:
    """Coalesce ``ml_rating`` and ``mt_rating`` into the model input ``rating``, and record its ``source``.

    Star ratings take precedence. The scales differ and are not aligned; see :func:`rating_source_agreement`.
    """
    source = F.when(F.isnotnull("ml_rating"), "ml").when(F.isnotnull("mt_rating"), "mt")
    return df.withColumns(
        {"rating": F.coalesce("ml_rating", "mt_rating"), "source": source}
    )


def with_ratings(titles: DataFrame, catalog: Catalog) -> DataFrame:
    """Add both sources' means and the coalesced rating, all of which are null for an unrated title."""
    return coalesce_ratings(
        join_features(
            titles, "tconst", optional=[mt_means(catalog), compute_ml_means(catalog)]
        )
    )


def build_movie_ratings(catalog: Catalog) -> DataFrame:
    """Return both means and the coalesced rating for every movie in either source, even if not in the catalogue."""
    return coalesce_ratings(
        join_features(
            mt_means(catalog),
            "tconst",
            optional=[compute_ml_means(catalog)],
            keep_orphans=True,
        )
    )


def join_feature_to_titles(
    values: DataFrame,
    feature: str,
    titles: DataFrame,
    splits: Sequence[str] | None = None,
) -> DataFrame:
    """Inner join feature values to titles, returning ``tconst``, ``split`` and the ``feature`` column."""
    if splits is not None:
        titles = titles.where(F.col("split").isin(list(splits)))
    return titles.select("tconst", "split").join(
        values.select("tconst", feature), "tconst"
    )


def build_sql_feature(
    sql: str,
    feature: str,
    tables: Mapping[str, DataFrame],
    titles: DataFrame,
    splits: Sequence[str] | None = None,
) -> DataFrame:
    """Build a feature from a SQL query over ``tables``. It must return ``title_no`` and the ``feature`` column."""
    values = run_sql(titles.sparkSession, sql, tables, ["title_no", feature])
    return join_feature_to_titles(rekey_by_tconst(values), feature, titles, splits)


def ml_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of star-rating counts and sums per title, with the delivery that last updated each row."""
    schema = "tconst string, n_values bigint, total double, delivery_year int, n_added bigint"
    return KeyedTable(spark, f"{output_dir}/ml_rating_totals", schema, key=["tconst"])


def apply_rating_deliveries(
    means: KeyedTable, ratings_by_year: Mapping[int, DataFrame], bridge: DataFrame
) -> None:
    """Merge yearly batches of star ratings into the stored totals. Already applied batches are not read.

    The batches are aggregated concurrently and then merged sequentially, oldest first.
    """
    batch_ids = {
        year: BatchId(f"ratings of {year}") for year in sorted(ratings_by_year)
    }
    pending_years = [
        year for year, batch_id in batch_ids.items() if not means.has_applied(batch_id)
    ]

    def aggregate_year(year: int) -> DataFrame:
        totals = aggregate_ml_totals(ratings_by_year[year], bridge).where(
            "n_values > 0"
        )
        return materialize(
            totals.selectExpr("*", f"{year} AS delivery_year", "n_values AS n_added"),
            "delivery",
        )

    yearly_totals = run_concurrently(
        means.spark, (partial(aggregate_year, year) for year in pending_years)
    )
    for year, increments in zip(pending_years, yearly_totals):
        means.merge(
            add_stored_totals(increments, means, ["n_values", "total"]), batch_ids[year]
        )


def format_title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the rating sources' title numbers to catalogue keys, adding the split of each matched title."""
    catalog = Catalog(spark, data_dir)
    title_numbers = (
        catalog.ml_links.select("title_no")
        .union(catalog.mt_ratings.select("title_no"))
        .dropna()
        .distinct()
    )
    key_mapping = title_numbers.withColumn("tconst", title_key(F.col("title_no")))
    return key_mapping.join(catalog.titles, "tconst", "left").select(
        "title_no", "tconst", "split"
    )


def mt_rating_feature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the mean ten-point rating of every title that has such ratings."""
    catalog = Catalog(spark, data_dir)
    return store_by_split(
        join_feature_to_titles(mt_means(catalog), "mt_rating", catalog.titles),
        output_dir,
        "mt_rating",
    )


def ml_rating_feature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the mean star rating of every title linked to star ratings through the bridge table."""
    catalog = Catalog(spark, data_dir)
    return store_by_split(
        join_feature_to_titles(compute_ml_means(catalog), "ml_rating", catalog.titles),
        output_dir,
        "ml_rating",
    )


def sql_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = RATERS_PER_TITLE,
    feature: str = "n_raters",
    splits: Sequence[str] | None = None,
) -> DataFrame:
    """Store a feature defined by the caller's SQL over the raw tables; by default, raters per title."""
    catalog = Catalog(spark, data_dir)
    return store_by_split(
        build_sql_feature(sql, feature, catalog.named_in(sql), catalog.titles, splits),
        output_dir,
        feature,
    )


def merge_rating_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rating per rated movie, preferring star ratings. Includes movies not in the catalogue."""
    return build_movie_ratings(Catalog(spark, data_dir)).select(
        "tconst", "mt_rating", "ml_rating", "rating", "source"
    )


def title_runtime_votes_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned runtime, cleaned vote count and mean star rating of every title."""
    catalog = Catalog(spark, data_dir)
    titles = clean_numbers(catalog.titles, ("runtime_minutes", "num_votes"))
    return join_features(
        titles, "tconst", optional=[compute_ml_means(catalog).drop("n_ml")]
    )


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each split, count the rated titles by source and the unrated titles that need the fallback model."""
    catalog = Catalog(spark, data_dir)
    source = F.col("source")
    return (
        with_ratings(catalog.titles, catalog)
        .groupBy("split")
        .agg(
            F.count_if(source == "ml").alias("n_from_ml"),
            F.count_if(source == "mt").alias("n_from_mt"),
            F.count(source).alias("n_rated"),
            F.count_if(source.isNull()).alias("n_unrated"),
            F.count("*").alias("n_total"),
        )
    )


def rating_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-split means, correlation and regression slope for the titles rated by both sources."""
    catalog = Catalog(spark, data_dir)
    mt = F.col("mt_rating")
    ml = F.col("ml_rating")
    paired_means = mt_means(catalog).join(compute_ml_means(catalog), "tconst").dropna()
    both_have_variance = has_variance(mt) & has_variance(ml)
    covariance = F.covar_pop(mt, ml)
    return (
        catalog.titles.join(paired_means, "tconst")
        .groupBy("split")
        .agg(
            F.count("*").alias("n_titles"),
            F.avg(mt).alias("mean_mt"),
            F.avg(ml).alias("mean_ml"),
            F.when(
                both_have_variance,
                F.try_divide(covariance, F.stddev_pop(mt) * F.stddev_pop(ml)),
            ).alias("correlation"),
            F.when(both_have_variance, F.try_divide(covariance, F.var_pop(ml))).alias(
                "slope"
            ),
        )
    )


def incremental_ml_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored mean star ratings in yearly batches, and return the change log.

    Ratings with a null timestamp are assigned to year 0. No batch rereads an earlier year's ratings,
    and years that a previous run applied to ``output_dir`` are skipped.
    """
    catalog = Catalog(spark, data_dir)
    bridge = materialize(build_title_bridge(catalog.ml_links), "bridge")
    deliveries_dir = f"{make_scratch_folder(spark, 'deliveries')}/by_year"
    ratings = catalog.ml_ratings.select(
        "movie_id", "rating", F.zeroifnull(utc_year(F.col("rated_at"))).alias("year")
    )
    deliveries = write_parquet(ratings, deliveries_dir, partition_by=["year"])

    totals_table = ml_totals_table(spark, resolve_output_folder(spark, output_dir))
    years = map(int, list_partition_values(spark, deliveries_dir, "year"))
    apply_rating_deliveries(
        totals_table,
        {year: deliveries.where(F.col("year") == year) for year in years},
        bridge,
    )
    n_ratings = F.col("n_values").alias("n_ratings")
    return totals_table.changes().select(
        "delivery_year", "tconst", "n_added", n_ratings, mean().alias("ml_rating")
    )
