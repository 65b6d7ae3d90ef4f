"""Ingest stage: load a folder of text files into typed raw tables and a quarantine table.

The built-in jobs read their input from the ``dump_lines`` archive table. Jobs that load files
unpack it first; :func:`ingest` works on any folder.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.concurrency import run_concurrently
from reelcast.functions.names import DELIVERED_NAME, quote_identifier
from reelcast.operators.joins import join_skewed
from reelcast.operators.ordering import add_row_numbers
from reelcast.plans import layouts
from reelcast.plans.layouts import (
    CREDIT_FIELDS,
    DOCUMENTS,
    LAYOUTS,
    SINGLE_TABLES,
    TITLES,
    Layout,
    filter_valid_rows,
    rejected,
)
from reelcast.sources.catalog import TRAIN, Catalog, table_path
from reelcast.sources.delimited import infer_column_types
from reelcast.sources.documents import (
    explode_documents,
    infer_member_types,
    member,
    typed_member_columns,
)
from reelcast.sources.lines import (
    LINE_FEED,
    TextFolder,
    line_block,
    file_name_matches,
    write_lines,
)
from reelcast.sources.scratch import (
    resolve_output_folder,
    make_scratch_folder,
    scratch_scope,
)
from reelcast.sources.tables import materialize, store, store_by_split, write_parquet
from reelcast.sources.versions import VersionedFolder

QUARANTINE = "quarantine"

# Join key of each table other than titles.
_KEY_COLUMNS = {
    "directing": "movie",
    "writing": "movie",
    "ml_links": "movie_id",
    "ml_ratings": "movie_id",
    "mt_ratings": "title_no",
    "mt_genres": "title_no",
}


def unpack_delivery(
    catalog: Catalog, patterns: Sequence[str] = ("*",), in_parts: bool = True
) -> str:
    """Write the matching files archived in ``dump_lines`` to a scratch folder."""
    folder = f"{make_scratch_folder(catalog.spark, 'delivery')}/files"
    write_lines(
        catalog.dump_lines.where(file_name_matches(*patterns)), folder, in_parts
    )
    return folder


def build_title_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid title rows, with ``row_pos`` assigned per split in file name and line order."""
    return add_row_numbers(
        filter_valid_rows(parsed),
        "row_pos",
        by=["split"],
        order=["line_no"],
        blocks=[line_block()],
    )


def build_credit_rows(documents: DataFrame, table: str) -> DataFrame:
    """Explode validated JSON documents into credit rows, with ``credit_pos`` ordered by file name and position."""
    rows = explode_documents(
        documents.withColumn("table_name", F.lit(table)),
        "credit_pos",
        by=["table_name"],
    )
    return rows.select(
        "credit_pos",
        "file_name",
        "line_no",
        "row_label",
        *map(member, CREDIT_FIELDS[table]),
    )


def write_json_tables(
    documents: DataFrame, layer_dir: str, reserved_names: Collection[str]
) -> dict[str, DataFrame]:
    """Write valid JSON documents to their target tables, with ``row_pos`` and a typed column per JSON member.

    Table names in ``reserved_names``, such as the one for ``titles.json``, get a ``-json`` suffix to avoid collisions.
    """
    valid_documents = documents.where("reason IS NULL").withColumn(
        "table_name", layouts.json_table_from_file_name()
    )
    table_names = [
        name for (name,) in valid_documents.select("table_name").distinct().collect()
    ]
    if not table_names:
        return {}
    rows = materialize(
        explode_documents(
            valid_documents, "row_pos", by=["table_name"]
        ).sortWithinPartitions("table_name"),
        "records",
    )
    member_types = infer_member_types(valid_documents, rows, "table_name")

    def write_table(name: str) -> DataFrame:
        columns = typed_member_columns(member_types.get(name, {}), taken=["row_pos"])
        table = rows.where(F.col("table_name") == name).select("row_pos", *columns)
        return write_parquet(
            table,
            table_path(layer_dir, f"{name}-json" if name in reserved_names else name),
        )

    return dict(
        zip(
            table_names,
            run_concurrently(
                documents.sparkSession,
                (partial(write_table, name) for name in table_names),
            ),
        )
    )


@dataclass(frozen=True)
class IngestResult:
    """Result of an ingest run: the input file names, the predefined tables and any additional JSON tables."""

    file_names: DataFrame
    tables: dict[str, DataFrame]
    json_tables: dict[str, DataFrame]

    def report(self) -> DataFrame:
        """Count the files, stored rows, rejected lines and distinct keys for each table that had input files."""
        key_dfs = [
            self.tables["titles"].selectExpr("split AS table_name", "tconst AS key")
        ]
        for table, key in _KEY_COLUMNS.items():
            key_dfs.append(
                self.tables[table].select(F.lit(table), F.col(key).cast("string"))
            )
        for table, rows in self.json_tables.items():
            columns_by_source_name = {
                field.metadata.get(DELIVERED_NAME): F.col(quote_identifier(field.name))
                for field in rows.schema
            }
            key_dfs.append(
                rows.select(
                    F.lit(table),
                    columns_by_source_name.get("movie", F.lit(None)).cast("string"),
                )
            )
        rows = reduce(DataFrame.union, key_dfs).groupBy("table_name")
        files = (
            self.file_names.select(layouts.table_from_file_name().alias("table_name"))
            .dropna()
            .groupBy("table_name")
        )
        rejected_lines = self.tables[QUARANTINE].groupBy("table_name")
        return (
            files.agg(F.count("*").alias("n_files"))
            .join(
                rows.agg(
                    F.count("*").alias("n_rows"),
                    F.count_distinct("key").alias("n_keys"),
                ),
                "table_name",
                "left",
            )
            .join(
                rejected_lines.agg(F.count("*").alias("n_rejected")),
                "table_name",
                "left",
            )
            .select("table_name", "n_files", "n_rows", "n_rejected", "n_keys")
            .fillna(0)
        )


def ingest(
    spark: SparkSession,
    input_dir: str,
    raw_dir: str,
    *,
    by_header: bool = False,
    multiline_json: bool = False,
    line_separator: str | None = None,
) -> IngestResult:
    """Run the ingest stage: load ``input_dir`` and atomically replace the raw layer in ``raw_dir``.

    CSV fields are matched by position, or with ``by_header`` by the header of each table's first file.
    JSON is read as one document per line, or with ``multiline_json`` one per file. JSON files other
    than the credits are written to their own tables, with schemas inferred from the documents.
    """
    folder = TextFolder(spark, input_dir, line_separator)
    json_folder = (
        TextFolder(spark, input_dir, whole_files=True) if multiline_json else folder
    )
    file_layouts = (
        layouts.resolve_layouts_from_headers(folder) if by_header else LAYOUTS
    )
    tables, json_tables = {}, {}

    with scratch_scope(spark), VersionedFolder(spark, raw_dir).publish() as layer:

        def write_table(table: str, df: DataFrame, *partition_by: str) -> None:
            tables[table] = write_parquet(
                df, table_path(layer.path, table), partition_by
            )

        def load_titles() -> DataFrame:
            parsed = file_layouts["titles"].from_files(folder)
            write_table(
                "titles",
                build_title_rows(parsed).withColumnRenamed("row_pos", "row_seq"),
                "split",
            )
            return parsed

        def load_documents() -> DataFrame:
            documents = DOCUMENTS.from_files(json_folder)
            table_name = layouts.json_table_from_file_name()

            def write_credits(table: str) -> None:
                write_table(
                    table,
                    build_credit_rows(documents.where(table_name == table), table),
                )

            def write_extra_tables() -> None:
                extra_documents = documents.where(~table_name.isin(*CREDIT_FIELDS))
                json_tables.update(
                    write_json_tables(
                        extra_documents,
                        layer.path,
                        [QUARANTINE, "titles", *SINGLE_TABLES],
                    )
                )

            run_concurrently(
                spark,
                [
                    write_extra_tables,
                    *(partial(write_credits, table) for table in CREDIT_FIELDS),
                ],
            )
            return documents

        def load_single_table(table: str) -> DataFrame:
            tables[table], rejected_lines = file_layouts[table].load(
                folder, table_path(layer.path, table)
            )
            return rejected_lines

        def write_file_names() -> DataFrame:
            return write_parquet(folder.names(), f"{layer.path}/file_names")

        load_tasks = [
            load_titles,
            load_documents,
            *(partial(load_single_table, table) for table in SINGLE_TABLES),
        ]
        file_names, *parsed_dfs = run_concurrently(
            spark, [write_file_names, *load_tasks]
        )
        write_table(QUARANTINE, rejected(*parsed_dfs))
    return IngestResult(file_names, tables, json_tables)


def open_raw_catalog(spark: SparkSession, raw_dir: str) -> Catalog:
    """Open the tables written to ``raw_dir`` by the last successful :func:`ingest`."""
    return Catalog(spark, VersionedFolder(spark, raw_dir).current().path)


def _unpack_to_text_folder(
    spark: SparkSession, data_dir: str, *kinds: Layout
) -> TextFolder:
    patterns = [pattern for layout in kinds for pattern in layout.patterns]
    return TextFolder(
        spark, unpack_delivery(Catalog(spark, data_dir), patterns), LINE_FEED
    )


def _load_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str, *tables: str
) -> list[DataFrame]:
    """Load the given tables into a separate raw layer that :func:`open_raw_catalog` can open."""
    versioned_folder = VersionedFolder(
        spark, f"{resolve_output_folder(spark, output_dir)}/{name}"
    )
    with scratch_scope(spark), versioned_folder.publish() as layer:
        folder = _unpack_to_text_folder(
            spark, data_dir, *(SINGLE_TABLES[table] for table in tables)
        )
        load_tasks = (
            partial(SINGLE_TABLES[table].load, folder, table_path(layer.path, table))
            for table in tables
        )
        return [df for df, _ in run_concurrently(spark, load_tasks)]


def _load_credits(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    layout = replace(DOCUMENTS, patterns=(f"{table}*.json",))
    with scratch_scope(spark):
        return store(
            build_credit_rows(
                layout.from_files(_unpack_to_text_folder(spark, data_dir, layout)),
                table,
            ),
            output_dir,
            table,
        )


def ingest_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived files into the raw tables, quarantining invalid lines and replacing the previous load."""
    with scratch_scope(spark):
        input_dir = unpack_delivery(Catalog(spark, data_dir))
        return ingest(
            spark,
            input_dir,
            f"{resolve_output_folder(spark, output_dir)}/raw",
            line_separator=LINE_FEED,
        ).report()


def route_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the target raw table, format and load order of each input file.

    The window ranks only the names of routed files, so its size is bounded by a single folder listing.
    """
    files = (
        Catalog(spark, data_dir)
        .dump_lines.groupBy("file_name")
        .agg(F.count("*").alias("n_lines"))
    )
    routed = files.withColumns(
        {
            "table_name": layouts.table_from_file_name(),
            "file_format": layouts.format_from_file_name(),
        }
    )
    table_window = Window.partitionBy(
        "table_name", F.when(F.isnull("table_name"), F.col("file_name"))
    )
    position = F.row_number().over(table_window.orderBy("file_name")).cast("long") - 1
    file_pos = F.when(F.isnotnull("table_name"), position).alias("file_pos")
    return routed.select("file_name", "table_name", "file_format", file_pos, "n_lines")


def load_title_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the title CSV shards of all splits into one typed table, recording the input order in ``row_pos``."""
    with scratch_scope(spark):
        titles = build_title_rows(
            TITLES.from_files(_unpack_to_text_folder(spark, data_dir, TITLES))
        )
        return store_by_split(
            titles.select("split", "row_pos", "file_name", *layouts.TITLE_FIELDS),
            output_dir,
            "titles",
        )


def load_delimited_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ten-point ratings from headerless ``::``-delimited files."""
    (ratings,) = _load_tables(
        spark, data_dir, output_dir, "delimited_ratings", "mt_ratings"
    )
    return ratings.select(*layouts.MT_RATING_FIELDS)


def load_genre_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the movie names and genre lists from headerless ``::``-delimited files."""
    (genres,) = _load_tables(spark, data_dir, output_dir, "genre_lists", "mt_genres")
    return genres.select(*layouts.MT_GENRE_FIELDS)


def load_json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the writer credits from JSON arrays of records, preserving their order."""
    return _load_credits(spark, data_dir, output_dir, "writing").select(
        "credit_pos", "file_name", "movie", "writer"
    )


def load_json_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the director credits from column-oriented JSON objects into ordered rows."""
    credits = _load_credits(spark, data_dir, output_dir, "directing")
    return credits.select("credit_pos", "file_name", "row_label", "movie", "director")


def load_linked_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the star ratings and join them to the links table to map each ``movie_id`` to a ``title_no``."""
    ratings, links = _load_tables(
        spark, data_dir, output_dir, "linked_ratings", "ml_ratings", "ml_links"
    )
    links = links.select("movie_id", "title_no")
    joined = join_skewed(
        ratings, links, ["movie_id"], "inner", spread_by=["user_id", "rated_at"]
    )
    return joined.select("user_id", "movie_id", "title_no", "rating", "rated_at")


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every invalid input line to the quarantine table, with its location and rejection reason."""
    lines = Catalog(spark, data_dir).dump_lines
    return store(
        rejected(*(layout.from_lines(lines) for layout in LAYOUTS.values())),
        output_dir,
        QUARANTINE,
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types, and flag train shard columns whose type differs from the first shard."""
    file_name = F.col("file_name")
    lines = Catalog(spark, data_dir).dump_lines.where(file_name.endswith(".csv"))
    column_types = materialize(infer_column_types(lines), "columns")
    first_shard = (
        column_types.where(file_name.startswith(TRAIN)).agg(F.min(file_name)).scalar()
    )
    expected_types = column_types.where(file_name == first_shard).selectExpr(
        "column_pos", "inferred_type AS expected_type"
    )
    type_differs = F.when(
        file_name.startswith(TRAIN), ~F.equal_null("inferred_type", "expected_type")
    ).alias("differs")
    return column_types.join(expected_types, "column_pos", "left").select(
        *column_types.columns, type_differs
    )
