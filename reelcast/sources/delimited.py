"""Parse lines of delimited files into typed rows, with a rejection reason for every invalid line."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.fields import null_if_blank, split_csv, split_unquoted
from reelcast.functions.names import DELIVERED_NAME, deduplicate_names
from reelcast.functions.numbers import (
    INTEGER_PATTERN,
    parse_boolean,
    parse_decimal,
    parse_integer,
)
from reelcast.functions.times import from_epoch_seconds
from reelcast.operators.ordering import add_row_numbers
from reelcast.sources.lines import TextFolder, line_block
from reelcast.sources.tables import MAX_COLUMNS, materialize

# Parsers for the supported field types other than "text". "time" is whole seconds since the Unix epoch.
FIELD_PARSERS = {
    "integer": parse_integer,
    "decimal": parse_decimal,
    "boolean": parse_boolean,
    "time": parse_integer,
}
# Maps each inferred column type to the Spark type used to store it.
INFERRED_TYPES = {
    "boolean": "boolean",
    "integer": "bigint",
    "decimal": "double",
    "text": "string",
}

_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_delimited(
    lines: DataFrame,
    fields: Mapping[str, str],
    *,
    delimiter: str = ",",
    columns: Sequence[str] | Column | None = None,
) -> DataFrame:
    """Parse every line into the declared ``fields`` (name to type) and add a rejection ``reason``.

    ``reason`` is null for a valid line, otherwise the first of ``field_count``, ``missing_key`` (the first
    declared field is null) and ``bad_value`` that applies. Only invalid lines keep their ``line_text``. Quoting
    is supported only for comma-separated lines. Times outside the timestamp range are kept in ``NAME_seconds``.

    Each line must contain exactly the declared fields, in order, unless ``columns`` lists the source columns: then
    undeclared columns are skipped and missing fields are null. As an array column, ``columns`` may vary by file.
    """
    if not isinstance(columns, Column):
        columns = F.lit(list(columns or fields))
    line = F.col("line_text")
    split_df = lines.withColumn(
        "_fields",
        split_csv(line) if delimiter == "," else split_unquoted(line, delimiter),
    )
    indices = {name: F.array_position(columns, name).cast("int") - 1 for name in fields}
    raw_df = split_df.withColumns(
        {
            name: null_if_blank(F.get("_fields", index))
            for name, index in indices.items()
        }
    )

    parsed_cols = {
        name: f"_parsed_{name}"
        for name, field_type in fields.items()
        if field_type != "text"
    }
    typed_df = raw_df.withColumns(
        {
            parsed_cols[name]: FIELD_PARSERS[fields[name]](F.col(name))
            for name in parsed_cols
        }
    )
    reason = F.when(F.size("_fields") != F.size(columns), "field_count")
    reason = reason.when(F.isnull(next(iter(fields))), "missing_key")
    for name in parsed_cols:
        reason = reason.when(
            F.isnotnull(name) & F.isnull(parsed_cols[name]), "bad_value"
        )

    values = []
    for name, field_type in fields.items():
        value = F.col(parsed_cols.get(name, name))
        if field_type == "time":
            timestamp = from_epoch_seconds(value)
            values += [
                timestamp.alias(name),
                F.when(timestamp.isNull(), value).alias(f"{name}_seconds"),
            ]
        else:
            values.append(value.alias(name))
    # The generator blocks predicate pushdown, which would otherwise split the line again for every field.
    validated_df = typed_df.select(
        *lines.columns, F.inline(F.array(F.struct(*values, reason.alias("reason"))))
    )
    return validated_df.withColumn(
        "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
    )


def filter_data_lines(lines: DataFrame, *, has_header: bool) -> DataFrame:
    """Drop empty lines and, if ``has_header`` is set, each file's first line regardless of its content."""
    non_empty_lines = lines.where("line_text IS DISTINCT FROM ''")
    return non_empty_lines.where("line_no > 1") if has_header else non_empty_lines


def infer_column_types(
    lines: DataFrame, integer_pattern: str = r"\A *[+-]?[0-9]+ *\z"
) -> DataFrame:
    """Infer the narrowest type of each CSV column from all lines with the same field count as the header.

    Returns ``file_name``, ``column_pos``, ``column_name``, ``inferred_type`` (``empty``, ``boolean``,
    ``integer``, ``decimal`` or ``text``) and ``n_nulls``. Lines are aggregated by field count before the
    join with their header, to avoid shuffling individual lines.
    """
    fields = lines.select(
        "file_name",
        "line_no",
        "line_text",
        split_csv(F.col("line_text")).alias("fields"),
    )
    cells = fields.withColumn("width", F.size("fields")).select(
        "*", F.posexplode("fields").alias("column_pos", "text")
    )
    join_keys = ["file_name", "width", "column_pos"]

    value = F.col("value")
    column_stats = (
        cells.where("line_no > 1 AND line_text <> ''")
        .withColumn("value", null_if_blank(F.col("text")))
        .groupBy(join_keys)
        .agg(
            F.count_if(value.isNull()).alias("n_nulls"),
            F.when(F.count(value) == 0, "empty")
            .when(F.every(F.lower(value).isin("true", "false")), "boolean")
            .when(F.every(value.rlike(integer_pattern)), "integer")
            .when(F.every(value.rlike(_DECIMAL_PATTERN)), "decimal")
            .otherwise("text")
            .alias("inferred_type"),
        )
    )
    headers = cells.where("line_no = 1").select(
        *join_keys, F.col("text").alias("column_name")
    )
    return (
        headers.join(column_stats, join_keys, "left")
        .fillna({"inferred_type": "empty", "n_nulls": 0})
        .select("file_name", "column_pos", "column_name", "inferred_type", "n_nulls")
    )


@dataclass(frozen=True)
class InferredShards:
    """The data lines of CSV shards, parsed with the column ``names`` and types inferred from the first shard."""

    names: list[str]
    parsed: DataFrame

    @classmethod
    def read(cls, folder: TextFolder, pattern: str) -> "InferredShards | None":
        """Parse the matching files, aligning columns by position. Returns ``None`` if there are no lines."""
        lines = folder.lines([pattern])
        (first_file,) = lines.agg(F.min("file_name")).first()
        if first_file is None:
            return None
        types_df = infer_column_types(
            lines.where(F.col("file_name") == first_file), INTEGER_PATTERN
        )
        columns = types_df.orderBy("column_pos").limit(MAX_COLUMNS + 1).collect()
        if len(columns) > MAX_COLUMNS:
            raise ValueError(f"{first_file} has more than {MAX_COLUMNS} columns")

        parsers = FIELD_PARSERS | {
            "decimal": lambda text: F.when(
                text.rlike(_DECIMAL_PATTERN), text.try_cast("double")
            )
        }
        reason = F.when(F.size("fields") != len(columns), "field_count")
        values = []
        for i, column in enumerate(columns):
            text = null_if_blank(F.get("fields", i))
            value = (
                parsers[column.inferred_type](text)
                if column.inferred_type in parsers
                else text
            )
            reason = reason.when(text.isNotNull() & value.isNull(), "bad_value")
            values.append(value.alias(f"column_{i}"))
        split_df = filter_data_lines(lines, has_header=True).withColumn(
            "fields", split_csv(F.col("line_text"))
        )
        parsed_df = split_df.select(
            "file_name", "line_no", "line_text", reason.alias("reason"), *values
        )
        parsed_df = parsed_df.withColumn(
            "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
        )
        return cls(
            [column.column_name for column in columns],
            materialize(parsed_df, "typed-lines"),
        )

    def rows(self, position_col: str) -> DataFrame:
        """Return the valid rows, numbered in ``position_col``. Column metadata keeps the original header names."""
        valid_df = self.parsed.where("reason IS NULL")
        name_pairs = enumerate(
            zip(self.names, deduplicate_names(self.names, [position_col]))
        )
        columns = (
            F.col(f"column_{i}").alias(alias, metadata={DELIVERED_NAME: name})
            for i, (name, alias) in name_pairs
        )
        return add_row_numbers(
            valid_df, position_col, by=[], order=["line_no"], blocks=[line_block()]
        ).select(position_col, *columns)

    def rejected(self) -> DataFrame:
        """Return the lines with the wrong field count or a value that does not match its column's type."""
        return self.parsed.where("reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line_text"
        )


def read_csv(folder: TextFolder, pattern: str) -> DataFrame:
    """Load CSV shards that have no declared schema. A line with the wrong field count fails the job.

    Column names come from the first file in name order; the other files are aligned by position. Each column
    gets the narrowest type that fits its values in all shards.
    """
    lines = folder.lines([pattern])
    names = [name or f"_c{i}" for i, name in enumerate(read_header(folder, pattern))]
    if not names:
        raise FileNotFoundError(f"no file named like {pattern} in {folder.folder}")
    types_df = infer_column_types(lines).where("inferred_type <> 'empty'")
    types_by_pos = dict(
        types_df.groupBy("column_pos").agg(F.collect_set("inferred_type")).collect()
    )
    error_message = F.format_string(
        "%s, line %d: not as many fields as the header", "file_name", "line_no"
    )
    validated_fields = F.when(
        F.size("fields") == len(names), F.col("fields")
    ).otherwise(F.raise_error(error_message))
    split_df = filter_data_lines(lines, has_header=True).withColumn(
        "fields", split_csv(F.col("line_text"))
    )
    values = (
        null_if_blank(F.get("fields", i)).cast(_common_type(types_by_pos.get(i, ())))
        for i in range(len(names))
    )
    return split_df.withColumn("fields", validated_fields).select(*values).toDF(*names)


def read_header(folder: TextFolder, pattern: str) -> list[str]:
    """Return the column names of the first matching CSV file, or an empty list if no file matches."""
    header = folder.first_line([pattern]).select(split_csv(F.col("line_text"))).first()
    return header[0] if header else []


def _common_type(inferred_types: Sequence[str]) -> str:
    """Return the common Spark type for a column, given the types inferred across shards."""
    types = {
        ("boolean",): "boolean",
        ("integer",): "bigint",
        ("decimal",): "double",
        ("decimal", "integer"): "double",
    }
    return types.get(tuple(sorted(inferred_types)), "string")
