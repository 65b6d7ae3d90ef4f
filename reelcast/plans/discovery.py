"""File ingestion with schema inference, and ad hoc SQL over the ingested tables."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from reelcast.concurrency import run_concurrently
from reelcast.functions.names import DELIVERED_NAME, quote_identifier
from reelcast.operators.enrichment import run_sql
from reelcast.plans.ingest import (
    QUARANTINE,
    ingest,
    open_raw_catalog,
    unpack_delivery,
    write_json_tables,
)
from reelcast.plans.layouts import CSV_TABLES, DOCUMENTS, rejected
from reelcast.sources.catalog import Catalog, table_path
from reelcast.sources.delimited import INFERRED_TYPES, InferredShards
from reelcast.sources.documents import check_documents
from reelcast.sources.lines import LINE_FEED, TextFolder
from reelcast.sources.scratch import resolve_output_folder, scratch_scope
from reelcast.sources.tables import union_all, write_parquet
from reelcast.sources.versions import VersionedFolder

# Aggregate ratings per title and deduplicate credits before the genre join fans them out.
GENRE_REPORT = r"""
WITH title_genres AS (
    SELECT DISTINCT split, tconst, title_no, genre
    FROM (SELECT DISTINCT split, tconst FROM titles)
    JOIN (SELECT DISTINCT title_no, genre FROM mt_genres LATERAL VIEW explode(split(genres, '[|]')) AS genre)
        ON tconst = format_string('tt%07d', title_no)
    WHERE genre <> ''
), rated AS (
    SELECT split, genre, count(*) AS n_titles, coalesce(sum(n), 0) AS n_ratings,
           try_divide(sum(total), sum(n)) AS mean_rating
    FROM title_genres
    LEFT JOIN (SELECT title_no, count(rating) AS n, sum(rating) AS total FROM mt_ratings GROUP BY title_no)
        USING (title_no)
    GROUP BY split, genre
), directed AS (
    SELECT split, genre, count(DISTINCT director) AS n_directors
    FROM title_genres JOIN (SELECT DISTINCT movie, director FROM directing) ON movie = tconst
    GROUP BY split, genre
)
SELECT split, genre, n_titles, n_ratings, mean_rating, coalesce(n_directors, 0) AS n_directors
FROM rated LEFT JOIN directed USING (split, genre)
"""


def query_layer(spark: SparkSession, raw_dir: str, sql: str) -> DataFrame:
    """Run SQL against the latest completed load in ``raw_dir``, with each table available by name."""
    return run_sql(spark, sql, open_raw_catalog(spark, raw_dir).named_in(sql))


def load_json_folder(
    spark: SparkSession, input_dir: str, layer_dir: str
) -> dict[str, DataFrame]:
    """Overwrite a layer with one typed table per JSON file name and a quarantine table. Each file is one document."""
    with scratch_scope(spark), VersionedFolder(spark, layer_dir).publish() as layer:
        folder = TextFolder(spark, input_dir, whole_files=True)
        validate = partial(check_documents, tables_only=True)
        validated_df = folder.lines(DOCUMENTS.patterns, validate).where(
            DOCUMENTS.matches()
        )
        write_parquet(rejected(validated_df), table_path(layer.path, QUARANTINE))
        return write_json_tables(validated_df, layer.path, [QUARANTINE])


def load_csv_folder(
    spark: SparkSession,
    input_dir: str,
    layer_dir: str,
    patterns: Mapping[str, str] = CSV_TABLES,
    line_separator: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite a layer with one table per entry in ``patterns`` and a quarantine table.

    Each table's schema is inferred from its first shard.
    """
    with scratch_scope(spark), VersionedFolder(spark, layer_dir).publish() as layer:
        folder = TextFolder(spark, input_dir, line_separator)

        def load_table(name: str) -> tuple[str, DataFrame, DataFrame] | None:
            if (shards := InferredShards.read(folder, patterns[name])) is None:
                return None
            rejected_df = shards.rejected().select(
                "file_name", "line_no", F.lit(name), "reason", "line_text"
            )
            return (
                name,
                write_parquet(shards.rows("row_pos"), table_path(layer.path, name)),
                rejected_df,
            )

        results = list(
            filter(
                None,
                run_concurrently(
                    spark, (partial(load_table, name) for name in patterns)
                ),
            )
        )
        schema = "file_name string, line_no bigint, table_name string, reason string, line_text string"
        write_parquet(
            union_all(spark, schema, (df for _, _, df in results)),
            table_path(layer.path, QUARANTINE),
        )
        return {name: df for name, df, _ in results}


def _unpivot_tables(
    tables: Mapping[str, DataFrame],
    build_cell_exprs: Callable[[int, StructField], list],
) -> Iterator[DataFrame]:
    """Unpivot each table's source columns to one row per cell: table name, ``row_pos`` and the cell expressions."""
    for name, df in tables.items():
        if fields := [field for field in df.schema if DELIVERED_NAME in field.metadata]:
            stack_exprs = (
                expr
                for index, field in enumerate(fields)
                for expr in build_cell_exprs(index, field)
            )
            yield df.select(
                F.lit(name), "row_pos", F.stack(F.lit(len(fields)), *stack_exprs)
            )


def load_json_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivery's JSON files into tables with inferred schemas and return one row per cell."""

    def build_cell_exprs(_: int, field: StructField) -> list[Column]:
        return [
            F.lit(field.metadata[DELIVERED_NAME]),
            F.col(quote_identifier(field.name)).cast("string"),
        ]

    with scratch_scope(spark):
        input_dir = unpack_delivery(
            Catalog(spark, data_dir), DOCUMENTS.patterns, in_parts=False
        )
        tables = load_json_folder(
            spark, input_dir, f"{resolve_output_folder(spark, output_dir)}/json_tables"
        )
    schema = "table_name string, row_pos bigint, column_name string, cell_text string"
    return union_all(spark, schema, _unpivot_tables(tables, build_cell_exprs))


def load_inferred_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivery's CSV shards, inferring each table's schema from its first file. Return one row per cell."""
    inferred_type_map = {
        spark_type: inferred_type
        for inferred_type, spark_type in INFERRED_TYPES.items()
    }

    def build_cell_exprs(index: int, field: StructField) -> list[Column]:
        dtype = inferred_type_map[field.dataType.simpleString()]
        value = F.col(quote_identifier(field.name))
        number, text = (F.lit(None), value) if dtype == "text" else (value, F.lit(None))
        return [
            *map(F.lit, (index, field.metadata[DELIVERED_NAME], dtype)),
            number.cast("double"),
            text.cast("string"),
        ]

    with scratch_scope(spark):
        input_dir = unpack_delivery(Catalog(spark, data_dir), list(CSV_TABLES.values()))
        layer_dir = f"{resolve_output_folder(spark, output_dir)}/csv_tables"
        tables = load_csv_folder(spark, input_dir, layer_dir, line_separator=LINE_FEED)
    schema = (
        "table_name string, row_pos bigint, column_pos int, column_name string, inferred_type string, "
        "number_value double, text_value string"
    )
    return union_all(spark, schema, _unpivot_tables(tables, build_cell_exprs))


def query_raw_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = GENRE_REPORT,
) -> DataFrame:
    """Ingest the delivery, then run ``sql`` against its raw tables. Defaults to the genre report."""
    raw_dir = f"{resolve_output_folder(spark, output_dir)}/raw"
    with scratch_scope(spark):
        ingest(
            spark,
            unpack_delivery(Catalog(spark, data_dir)),
            raw_dir,
            line_separator=LINE_FEED,
        )
    return query_layer(spark, raw_dir, sql)
