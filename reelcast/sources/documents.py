"""Parse single-line JSON documents into rows. Two layouts are supported.

* Record layout: ``[{"movie": "a", "writer": "b"}, ...]``
* Column layout: ``{"movie": {"0": "a"}, "writer": {"0": "b"}}``, where ``"0"`` is a row label

The task that reads a document only validates it and splits it into records or columns, in a single parse.
These are distributed across the cluster before any further parsing.

With a string schema, Spark's parser decodes JSON strings and returns other values as JSON text, so ``"1"`` and
``1`` would be indistinguishable. Every string is therefore prefixed with a marker character before parsing.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.names import DELIVERED_NAME, deduplicate_names
from reelcast.operators.ordering import last_per_key, add_row_numbers
from reelcast.sources.lines import line_block
from reelcast.sources.tables import MAX_COLUMNS, materialize

# A document's rows are numbered and typed in blocks of 2**14.
PLACE_BLOCK_BITS = 14

# Candidate column types, tried in order before falling back to string.
VALUE_TYPES = ("boolean", "bigint", "double")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DOCUMENT_KEY = ("file_name", "line_no")
_STRING_MARKER = "s"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'


def check_documents(lines: DataFrame, tables_only: bool = False) -> DataFrame:
    """Add each document's ``records`` or ``columns`` and a rejection ``reason``. Only invalid lines keep ``line_text``.

    The reason is ``bad_json`` unless the line is exactly one complete document. With ``tables_only`` it is
    ``bad_layout`` for anything but an array or object of objects; otherwise non-object values produce no rows.

    Spark's parser stops after the first value and can return partial results for malformed JSON. The text is
    therefore wrapped in an array with a trailing unmarked sentinel, which parses as the second element only
    if everything before it is valid.
    """
    text = F.col("line_text")

    def parse_with_sentinel(sentinel: str, schema: str) -> Column:
        marked = F.regexp_replace(
            text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1'
        )
        return F.from_json(
            F.concat(F.lit("["), marked, F.lit(f",{sentinel}]")),
            f"array<{schema}>",
            _STRICT_JSON_OPTIONS,
        )

    is_array = text.rlike(r"\A\s*\[")
    is_object = text.rlike(r"\A\s*\{")
    parse_results = F.struct(
        F.when(is_array, parse_with_sentinel('["end"]', "array<string>")).alias(
            "_array"
        ),
        F.when(
            is_object, parse_with_sentinel('{"end":"end"}', "map<string, string>")
        ).alias("_object"),
        F.when(~is_array & ~is_object, parse_with_sentinel('"end"', "string")).alias(
            "_scalar"
        ),
    )
    parsed_sentinel = F.expr(
        "coalesce(get(get(_array, 1), 0), try_element_at(get(_object, 1), 'end'), get(_scalar, 1))"
    )
    records = F.get("_array", 0)
    columns = F.get("_object", 0)
    reason = F.when(~parsed_sentinel.eqNullSafe("end"), "bad_json")
    if tables_only:
        all_objects = F.forall(
            F.coalesce(records, F.map_values(columns)),
            lambda element: element.startswith("{"),
        )
        reason = reason.when(~all_objects.eqNullSafe(True), "bad_layout")
    # The generator blocks predicate pushdown, which would otherwise parse the document again.
    return (
        lines.select("*", F.inline(F.array(parse_results)))
        .withColumns(
            {"records": records, "columns": F.map_entries(columns), "reason": reason}
        )
        .drop("_array", "_object", "_scalar")
        .withColumn("line_text", F.when(F.isnotnull("reason"), text))
    )


def explode_documents(
    documents: DataFrame, position_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Explode the documents that passed :func:`check_documents` into rows, with ``members`` for :func:`member`.

    ``position_col`` numbers each group's rows from 0, ordered by file name and then by position in the file.
    ``row_label`` is null in record layout.
    """
    valid_df = documents.where("reason IS NULL")
    document_keys = [*by, *_DOCUMENT_KEY]
    records = valid_df.select(
        *document_keys, F.posexplode("records").alias("place", "record")
    )
    rows = _explode_columnar_documents(valid_df, document_keys).unionByName(
        records.where("startswith(record, '{')"), True
    )
    blocks = [
        line_block(),
        F.struct("line_no", F.shiftright("place", PLACE_BLOCK_BITS)),
    ]
    numbered_df = add_row_numbers(
        rows, position_col, by=by, order=["place"], blocks=blocks
    )
    members = F.coalesce("cells", F.map_entries(_parse_members(F.col("record")))).alias(
        "members"
    )
    return numbered_df.select(
        *document_keys,
        position_col,
        _decode_value(F.col("row_label")).alias("row_label"),
        members,
    )


def member(name: str) -> Column:
    """Extract a row's last value for ``name``, or null if absent. Strings are decoded; other values stay JSON text."""
    matches = F.filter("members", lambda entry: entry["key"] == _STRING_MARKER + name)
    return F.aggregate(
        matches,
        F.lit(None).cast("string"),
        lambda _, entry: entry["value"],
        _decode_value,
    ).alias(name)


def infer_member_types(
    documents: DataFrame, rows: DataFrame, table_col: str
) -> dict[str, dict[str, str]]:
    """Infer a schema (member name to type) for the documents of each table in ``table_col``.

    A type is chosen only if every value round-trips through it to the same JSON text, so casts are lossless.
    """
    value = F.col("value")
    column_names = documents.where("reason IS NULL").select(
        table_col, F.explode("columns.key").alias("key")
    )
    values = rows.select(table_col, F.inline("members")).unionByName(
        column_names, allowMissingColumns=True
    )
    round_trips = {
        dtype: F.coalesce(value.try_cast(dtype).cast("string"), F.lit(""))
        for dtype in VALUE_TYPES
    }
    lossless_types = (
        F.when(F.every(text == value), dtype) for dtype, text in round_trips.items()
    )
    types_df = values.groupBy(table_col, "key").agg(
        F.coalesce(*lossless_types, F.lit("string"))
    )
    type_rows = types_df.orderBy(table_col, "key").limit(MAX_COLUMNS + 1).collect()
    if len(type_rows) > MAX_COLUMNS:
        raise ValueError(f"the JSON documents name more than {MAX_COLUMNS} columns")
    schemas: dict[str, dict[str, str]] = {}
    for table_name, key, dtype in type_rows:
        schemas.setdefault(table_name, {})[key.removeprefix(_STRING_MARKER)] = dtype
    return schemas


def typed_member_columns(
    types: Mapping[str, str], taken: Sequence[str]
) -> list[Column]:
    """Build a typed column for each member. Metadata keeps the original name in case of a name collision."""
    return [
        member(name).try_cast(dtype).alias(alias, metadata={DELIVERED_NAME: name})
        for (name, dtype), alias in zip(types.items(), deduplicate_names(types, taken))
    ]


def _explode_columnar_documents(
    documents: DataFrame, document_keys: Sequence[str]
) -> DataFrame:
    """Group cells into rows by row label, which requires a shuffle. Each row takes the position of its first cell."""
    exploded_df = documents.select(
        *document_keys, F.posexplode("columns").alias("column_pos", "column")
    )
    columns = last_per_key(
        exploded_df.select(*document_keys, "column_pos", "column.*"),
        [*document_keys, "key"],
        ["column_pos"],
    )
    exploded_cells = F.posexplode(_parse_members(F.col("value"))).alias(
        "pos", "row_label", "value"
    )
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("place", F.struct("key", "value").alias("cell")))
    )
    rows = (
        columns.select(*document_keys, "column_pos", "key", exploded_cells)
        .withColumn("place", F.expr("shiftleft(CAST(column_pos AS bigint), 32) + pos"))
        .groupBy(*document_keys, "row_label")
        .agg(F.min("place").alias("place"), sorted_cells["cell"].alias("cells"))
    )
    # Materialize because row numbering reads its input twice and grouping the cells is the expensive step.
    return materialize(rows, "matched-cells")


def _parse_members(json_object: Column) -> Column:
    """Parse a JSON object into a map of its members in document order. Nested values stay JSON text."""
    return F.from_json(json_object, "map<string,string>")


def _decode_value(value: Column) -> Column:
    unmarked = F.regexp_replace(
        value, f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1'
    )
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    ).otherwise(unmarked)
