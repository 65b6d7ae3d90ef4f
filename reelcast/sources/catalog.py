"""The raw movie tables, with their declared schemas."""

import re
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from reelcast.sources import files
from reelcast.sources.lines import LANDING_COLUMNS

SCHEMAS = {
    "titles": (
        "tconst string, split string, row_seq bigint, primary_title string, original_title string, "
        "start_year string, end_year string, runtime_minutes string, num_votes double, label boolean"
    ),
    "directing": "credit_pos bigint, movie string, director string",
    "writing": "credit_pos bigint, movie string, writer string",
    "ml_links": "movie_id bigint, title_no bigint",
    "ml_ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
    "mt_ratings": "user_id bigint, title_no bigint, rating double, rated_at timestamp",
    "dump_lines": "file_name string, line_no bigint, line_text string",
    "model_weights": "model_name string, layer_no int, unit_no int, input_no int, weight double",
}

TRAIN = "train"
SCORED_SPLITS = ("validation", "test")
SPLITS = (TRAIN, *SCORED_SPLITS)


def table_path(folder: str, name: str) -> str:
    """Return the path of a raw table in ``folder``. Names that Spark would treat as hidden get a ``+`` prefix."""
    prefix = "" if name[:1].isalnum() else "+"
    return f"{folder}/{prefix}{quote(name, safe='')}.parquet"


def _table_property(name: str) -> cached_property:
    return cached_property(lambda catalog: catalog.read(name))


class Catalog:
    """A folder with one Parquet file or directory per raw table. Tables are opened on first use."""

    titles = _table_property("titles")
    directing = _table_property("directing")
    writing = _table_property("writing")
    ml_links = _table_property("ml_links")
    ml_ratings = _table_property("ml_ratings")
    mt_ratings = _table_property("mt_ratings")
    dump_lines = _table_property("dump_lines")
    model_weights = _table_property("model_weights")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            table_path(self.folder, name)
        )

    def table_names(self) -> list[str]:
        """List all tables in the folder, including those without a declared schema."""
        file_names = (
            name
            for name in files.list_names(self.spark, self.folder)
            if name.endswith(".parquet")
        )
        return sorted(
            unquote(name.removeprefix("+").removesuffix(".parquet"))
            for name in file_names
        )

    def named_in(self, sql: str) -> dict[str, DataFrame]:
        """Return the stored tables a query references, with all columns. Each titles split also counts as a table."""

        def is_referenced(name: str, flags: int = 0) -> bool:
            return bool(
                name and re.search(rf"(?<!\w){re.escape(name)}(?!\w)", sql, flags)
            )

        # SQL is case-insensitive, so when names differ only in case, prefer the one that matches the query exactly.
        stored_names = self.table_names()
        candidates = [*(SPLITS if "titles" in stored_names else ()), *stored_names]
        matches = {
            name.lower(): name
            for name in sorted(candidates, key=is_referenced)
            if is_referenced(name, re.IGNORECASE)
        }
        names = matches.values()
        return {
            name: (
                self._whole(name)
                if name in stored_names
                else self.only_splits(name).titles
            )
            for name in names
        }

    def _whole(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(table_path(self.folder, name))
        return (
            df.drop(*LANDING_COLUMNS) if set(LANDING_COLUMNS) < set(df.columns) else df
        )

    def with_titles(self, titles: DataFrame) -> "Catalog":
        """Return a catalog with the same credits and ratings but a different titles table."""
        catalog = Catalog(self.spark, self.folder)
        catalog.titles = titles
        return catalog

    def only_splits(self, *splits: str) -> "Catalog":
        """Return a catalog with titles filtered to ``splits``. No feature depends on another split's titles."""
        return self.with_titles(self.titles.where(self.titles["split"].isin(*splits)))
