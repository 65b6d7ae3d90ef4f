"""Input file layouts: the schema of each file type and the raw table it is routed to."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.sources.catalog import SPLITS, TRAIN
from reelcast.sources.delimited import filter_data_lines, read_header, parse_delimited
from reelcast.sources.documents import check_documents
from reelcast.sources.lines import TextFolder, file_name_matches

# Only train shards have the label field.
TITLE_FIELDS = {
    "tconst": "text",
    "primary_title": "text",
    "original_title": "text",
    "start_year": "text",
    "end_year": "text",
    "runtime_minutes": "text",
    "num_votes": "decimal",
    "label": "boolean",
}
ML_LINK_FIELDS = {"movie_id": "integer", "title_no": "integer"}
ML_RATING_FIELDS = {
    "user_id": "integer",
    "movie_id": "integer",
    "rating": "decimal",
    "rated_at": "time",
}
MT_RATING_FIELDS = {
    "user_id": "integer",
    "title_no": "integer",
    "rating": "decimal",
    "rated_at": "time",
}
MT_GENRE_FIELDS = {"title_no": "integer", "title": "text", "genres": "text"}
CREDIT_FIELDS = {"directing": ("movie", "director"), "writing": ("movie", "writer")}

# Map CSV header names to field names. Headers may also use the field name directly.
HEADER_NAMES = {
    "primaryTitle": "primary_title",
    "originalTitle": "original_title",
    "startYear": "start_year",
    "endYear": "end_year",
    "runtimeMinutes": "runtime_minutes",
    "numVotes": "num_votes",
    "movieId": "movie_id",
    "imdbId": "title_no",
    "titleNo": "title_no",
    "userId": "user_id",
    "timestamp": "rated_at",
}


@dataclass(frozen=True)
class Layout:
    """An input file type: its file name patterns, its format and a parser that sets ``reason`` on invalid lines."""

    patterns: tuple[str, ...]
    file_format: str
    parse: Callable[[DataFrame], DataFrame]
    except_patterns: tuple[str, ...] = ()

    def matches(self) -> Column:
        """Return whether ``file_name`` matches this layout."""
        return file_name_matches(*self.patterns) & ~file_name_matches(
            *self.except_patterns
        )

    def from_files(self, folder: TextFolder) -> DataFrame:
        """Parse the data lines of the matching files in a folder."""
        return self._data_lines(
            folder.lines(self.patterns, self.parse).where(
                ~file_name_matches(*self.except_patterns)
            )
        )

    def from_lines(self, lines: DataFrame) -> DataFrame:
        """Parse the data lines of the matching files in a table or stream of numbered lines."""
        # Strip the byte order mark from the first line, as reading from a file does.
        without_bom = F.regexp_replace("line_text", r"\A\uFEFF", "")
        text = F.when(F.col("line_no") == 1, without_bom).otherwise(F.col("line_text"))
        return self._data_lines(
            self.parse(lines.where(self.matches()).withColumn("line_text", text))
        )

    def load(self, folder: TextFolder, path: str) -> tuple[DataFrame, DataFrame]:
        """Write the valid rows once, without line numbers, to a new table at ``path``. Return it and the rejected lines."""
        valid_rows, remaining_lines = folder.load(
            self.patterns, self.parse, path, has_header=self.file_format == "csv"
        )
        return valid_rows, self._data_lines(remaining_lines)

    def _data_lines(self, parsed: DataFrame) -> DataFrame:
        return filter_data_lines(parsed, has_header=self.file_format == "csv")


def _split_from_file_name() -> Column:
    return F.regexp_extract("file_name", "|".join(SPLITS), 0)


def _title_fields(split: str) -> list[str]:
    return [field for field in TITLE_FIELDS if field != "label" or split == TRAIN]


def _parse_titles(
    lines: DataFrame, headers: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    columns = F.lit(None)
    for split in SPLITS:
        column_names = headers[split] if headers else _title_fields(split)
        columns = F.when(F.col("split") == split, F.lit(column_names)).otherwise(
            columns
        )
    return parse_delimited(
        lines.withColumn("split", _split_from_file_name()),
        TITLE_FIELDS,
        columns=columns,
    )


TITLES = Layout(tuple(f"{split}*" for split in SPLITS), "csv", _parse_titles)
DOCUMENTS = Layout(
    ("*.json",), "json", check_documents, except_patterns=TITLES.patterns
)

# Layouts that load into exactly one table, keyed by table name.
SINGLE_TABLES = {
    "ml_links": Layout(
        ("links*.csv",), "csv", partial(parse_delimited, fields=ML_LINK_FIELDS)
    ),
    "ml_ratings": Layout(
        ("ratings*.csv",), "csv", partial(parse_delimited, fields=ML_RATING_FIELDS)
    ),
    "mt_ratings": Layout(
        ("ratings*.dat",),
        "dat",
        partial(parse_delimited, fields=MT_RATING_FIELDS, delimiter="::"),
    ),
    "mt_genres": Layout(
        ("movies*.dat",),
        "dat",
        partial(parse_delimited, fields=MT_GENRE_FIELDS, delimiter="::"),
    ),
}
LAYOUTS = {"titles": TITLES, "documents": DOCUMENTS, **SINGLE_TABLES}
CSV_TABLES = dict(zip(SPLITS, TITLES.patterns)) | {
    name: layout.patterns[0]
    for name, layout in SINGLE_TABLES.items()
    if layout.file_format == "csv"
}


def resolve_layouts_from_headers(folder: TextFolder) -> dict[str, Layout]:
    """Return ``LAYOUTS`` adapted to CSV files with extra or reordered columns.

    Column positions come from the header of each table's first file and also apply to its other files.
    """

    def resolve_columns(pattern: str, fields: Sequence[str]) -> list[str]:
        column_names = [
            HEADER_NAMES.get(name, name) for name in read_header(folder, pattern)
        ] or list(fields)
        if missing := [field for field in fields if field not in column_names]:
            raise ValueError(
                f"the header of the first file named like {pattern} lacks {missing}"
            )
        return column_names

    def resolve_layout(table: str, fields: Mapping[str, str]) -> Layout:
        layout = LAYOUTS[table]
        return replace(
            layout,
            parse=partial(
                layout.parse, columns=resolve_columns(*layout.patterns, list(fields))
            ),
        )

    headers = {
        split: resolve_columns(f"{split}*", _title_fields(split)) for split in SPLITS
    }
    return LAYOUTS | {
        "titles": replace(TITLES, parse=partial(_parse_titles, headers=headers)),
        "ml_links": resolve_layout("ml_links", ML_LINK_FIELDS),
        "ml_ratings": resolve_layout("ml_ratings", ML_RATING_FIELDS),
    }


def table_from_file_name() -> Column:
    """Return the target table for ``file_name``, or null. JSON files use the name up to the first hyphen or dot."""
    table = F.when(TITLES.matches(), _split_from_file_name()).when(
        DOCUMENTS.matches(), json_table_from_file_name()
    )
    for name, layout in SINGLE_TABLES.items():
        table = table.when(layout.matches(), name)
    return table


def json_table_from_file_name() -> Column:
    """Return the target table for a JSON file."""
    return F.regexp_extract("file_name", "[^-.]*", 0)


def format_from_file_name() -> Column:
    """Return the file format for ``file_name``, or null if the file is skipped."""
    return F.coalesce(
        *(F.when(layout.matches(), layout.file_format) for layout in LAYOUTS.values())
    )


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, keeping their file name and line number."""
    return parsed.where("reason IS NULL").drop("reason", "line_text")


def rejected(*parsed_dfs: DataFrame) -> DataFrame:
    """Union the rejected lines of the parsed DataFrames, with their location, target table and rejection reason."""
    lines = reduce(
        DataFrame.union,
        (
            parsed.select("file_name", "line_no", "reason", "line_text")
            for parsed in parsed_dfs
        ),
    )
    table_name = table_from_file_name().alias("table_name")
    return lines.where("reason IS NOT NULL").select(
        "file_name", "line_no", table_name, "reason", "line_text"
    )
