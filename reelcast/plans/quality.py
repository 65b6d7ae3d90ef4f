"""Data quality reports on the raw tables: missing or malformed values, unmatched join keys and skew."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.keys import is_title_key, title_key
from reelcast.functions.numbers import INTEGER_PATTERN, MISSING_MARKER
from reelcast.operators.ordering import quantiles
from reelcast.operators.profiling import audit_foreign_key, find_frequent_keys
from reelcast.plans.ratings import build_title_bridge
from reelcast.plans.titles import INTEGER_TEXT_COLUMNS, numeric_parse_exprs
from reelcast.sources.catalog import TRAIN, Catalog
from reelcast.sources.tables import store

PERCENTILES = (1, 25, 50, 75, 99)

# A HyperLogLog sketch with 2**12 registers estimates distinct counts with a standard error of 1.6%.
SKETCH_BITS = 12


def title_problems(titles: DataFrame) -> DataFrame:
    """Return one row per title and column whose value is invalid for feature building or training."""

    def build_check_result(column: str, problem: Column) -> Column:
        raw_value = F.col(column).cast("string").alias("raw_value")
        return F.struct(
            F.lit(column).alias("column_name"), problem.alias("problem"), raw_value
        )

    def check_integer(text: Column) -> Column:
        is_malformed = (text != MISSING_MARKER) & ~text.rlike(INTEGER_PATTERN)
        return F.when(text.isNull(), "null_value").when(is_malformed, "not_integer")

    check_results = F.array(
        build_check_result("tconst", F.when(~is_title_key(F.col("tconst")), "bad_key")),
        build_check_result(
            "label", F.when((F.col("split") == TRAIN) & F.isnull("label"), "null_value")
        ),
        *(
            build_check_result(column, check_integer(F.col(column)))
            for column in INTEGER_TEXT_COLUMNS
        ),
    )
    problems = titles.select("tconst", "split", F.inline(check_results)).where(
        F.isnotnull("problem")
    )
    return problems.select("tconst", "column_name", "split", "problem", "raw_value")


def validate_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of the title values that are invalid for feature building or training."""
    return store(
        title_problems(Catalog(spark, data_dir).titles), output_dir, "title_problems"
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, missing-marker, valid and malformed values per split and numeric column, with the imputation mean."""
    profiles = []
    for column, parsed in numeric_parse_exprs().items():
        raw = F.col(column)
        n_marker = F.count_if(
            raw == MISSING_MARKER if column in INTEGER_TEXT_COLUMNS else F.isnan(raw)
        )
        profile = F.struct(
            F.lit(column).alias("column_name"),
            F.count_if(raw.isNull()).alias("n_null"),
            n_marker.alias("n_marker"),
            F.count(parsed).alias("n_present"),
            (F.count(raw) - n_marker - F.count(parsed)).alias("n_junk"),
            F.avg(parsed).alias("fill_value"),
        )
        profiles.append(profile)
    per_split = (
        Catalog(spark, data_dir)
        .titles.groupBy("split")
        .agg(F.array(profiles).alias("profiles"))
    )
    return per_split.select("split", F.inline("profiles"))


def audit_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key skew and the rows dropped due to null or unmatched keys for each of the five joins."""
    catalog = Catalog(spark, data_dir)
    titles = catalog.titles.select("tconst")
    movie_ids = catalog.ml_links.select("movie_id")
    audits = {
        "directing.movie": audit_foreign_key(catalog.directing.select("movie"), titles),
        "writing.movie": audit_foreign_key(catalog.writing.select("movie"), titles),
        "ml_ratings.movie_id": audit_foreign_key(
            catalog.ml_ratings.select("movie_id"), movie_ids
        ),
        "ml_links.title_no": audit_foreign_key(
            catalog.ml_links.select("title_no"), titles, title_key
        ),
        "mt_ratings.title_no": audit_foreign_key(
            catalog.mt_ratings.select("title_no"), titles, title_key
        ),
    }
    return _union_by_source_column(audits)


def approx_hot_join_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot join keys: the movies and people that account for a large share of the rating and credit rows."""
    catalog = Catalog(spark, data_dir)
    key_columns = {
        "ml_ratings": "movie_id",
        "mt_ratings": "title_no",
        "directing": "director",
        "writing": "writer",
    }
    reports = {
        f"{table}.{column}": find_frequent_keys(
            catalog.read(table), column, min_share
        ).selectExpr(
            "CAST(key AS string) AS key_value", "n_rows AS approx_rows", "n_values"
        )
        for table, column in key_columns.items()
    }
    return _union_by_source_column(reports)


def _union_by_source_column(reports: dict[str, DataFrame]) -> DataFrame:
    tagged_reports = (
        report.select(F.lit(name).alias("source_column"), "*")
        for name, report in reports.items()
    )
    return reduce(DataFrame.union, tagged_reports)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the numeric title columns per split, to detect outliers and drift between splits.

    Years, runtimes and votes have low enough cardinality to count each value, so the quantiles are exact.
    """
    value_structs = [
        F.struct(
            F.lit(column).alias("column_name"), parsed.cast("double").alias("estimate")
        )
        for column, parsed in numeric_parse_exprs().items()
    ]
    values = Catalog(spark, data_dir).titles.select(
        "split", F.inline(F.array(value_structs))
    )
    return quantiles(
        values, "estimate", by=["split", "column_name"], percentages=PERCENTILES
    )


def approx_raters_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who contributed to each title's mean star rating.

    Users are pre-aggregated into HyperLogLog sketches per movie id, so only the sketches are joined
    to the bridge table and merged per title.
    """
    catalog = Catalog(spark, data_dir)
    per_movie = (
        catalog.ml_ratings.dropna(subset=["rating"])
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("raters"),
        )
    )
    return (
        per_movie.join(build_title_bridge(catalog.ml_links), "movie_id")
        .groupBy("tconst")
        .agg(
            F.sum(F.col("n_ratings") * F.col("n_links")).alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("approx_raters"),
        )
    )
