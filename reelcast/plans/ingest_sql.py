"""DuckDB SQL equivalents of the jobs in :mod:`reelcast.plans.ingest`."""

from reelcast.plans.titles_sql import parse_integer_sql

ROUTED_LINES = """
SELECT * EXCLUDE (route), route[1] AS table_name, route[2] AS file_format
FROM (
    SELECT *, CASE
        WHEN file_name LIKE 'train%' THEN ['train', 'csv']
        WHEN file_name LIKE 'test%' THEN ['test', 'csv']
        WHEN file_name LIKE 'validation%' THEN ['validation', 'csv']
        WHEN file_name LIKE '%.json' THEN [split_part(split_part(file_name, '.', 1), '-', 1), 'json']
        WHEN file_name LIKE 'links%.csv' THEN ['ml_links', 'csv']
        WHEN file_name LIKE 'ratings%.csv' THEN ['ml_ratings', 'csv']
        WHEN file_name LIKE 'ratings%.dat' THEN ['mt_ratings', 'dat']
        WHEN file_name LIKE 'movies%.dat' THEN ['mt_genres', 'dat']
    END AS route
    FROM dump_lines
)
"""

FILE_ROUTES = f"""
SELECT file_name, table_name, file_format,
       if(table_name IS NULL, NULL, row_number() OVER (PARTITION BY table_name ORDER BY file_name) - 1) AS file_pos,
       count(*) AS n_lines
FROM ({ROUTED_LINES})
GROUP BY file_name, table_name, file_format
"""

_CSV_FIELDS = r"""
list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
    lambda field: if(field LIKE '"%', replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field)
)
"""
_IS_NULL_TOKEN = "field IN ('', 'NA', 'N/A', 'NaN', 'null')"


def _whole(place: int) -> str:
    return parse_integer_sql(f"fields[{place}]", "BIGINT")


def _parse_decimal_sql(place: int) -> str:
    pattern = r" *[+-]?[0-9]{1,18}(\.[0-9]+)? *"
    return f"CASE WHEN regexp_full_match(fields[{place}], '{pattern}') THEN CAST(trim(fields[{place}]) AS DOUBLE) END"


def _parse_boolean_sql(place: int) -> str:
    return (
        f"CASE lower(fields[{place}]) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def _any_parse_error_sql(parsers: dict) -> str:
    return " OR ".join(
        f"(fields[{position}] IS NOT NULL AND {parse(position)} IS NULL)"
        for position, parse in parsers.items()
    )


VALIDATED_LINES = f"""
SELECT *, CASE
    WHEN file_format = 'json' THEN if(json_valid(line_text), NULL, 'bad_json')
    WHEN len(fields) <> CASE table_name
        WHEN 'train' THEN 8 WHEN 'validation' THEN 7 WHEN 'test' THEN 7
        WHEN 'ml_links' THEN 2 WHEN 'mt_genres' THEN 3 ELSE 4
    END THEN 'field_count'
    WHEN fields[1] IS NULL THEN 'missing_key'
    WHEN CASE
        WHEN table_name = 'ml_links' THEN {_any_parse_error_sql({1: _whole, 2: _whole})}
        WHEN table_name = 'mt_genres' THEN {_any_parse_error_sql({1: _whole})}
        WHEN table_name LIKE '%ratings' THEN {_any_parse_error_sql({1: _whole, 2: _whole, 3: _parse_decimal_sql, 4: _whole})}
        ELSE {_any_parse_error_sql({7: _parse_decimal_sql, 8: _parse_boolean_sql})}
    END THEN 'bad_value'
END AS reason
FROM (
    SELECT *, list_transform(
        if(file_format = 'csv', {_CSV_FIELDS}, string_split(line_text, '::')),
        lambda field: if({_IS_NULL_TOKEN}, NULL, field)
    ) AS fields
    FROM ({ROUTED_LINES})
    WHERE line_text <> '' AND (file_format <> 'csv' OR line_no > 1) AND table_name IS NOT NULL
)
"""

_VALID_LINES = f"(SELECT * FROM ({VALIDATED_LINES}) WHERE reason IS NULL)"

REJECTED_LINES = f"SELECT file_name, line_no, table_name, reason, line_text FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL"

DELIVERED_TITLES = f"""
SELECT table_name AS split, row_number() OVER (PARTITION BY table_name ORDER BY file_name, line_no) - 1 AS row_pos,
       file_name, fields[1] AS tconst, fields[2] AS primary_title, fields[3] AS original_title,
       fields[4] AS start_year, fields[5] AS end_year, fields[6] AS runtime_minutes,
       {_parse_decimal_sql(7)} AS num_votes, {_parse_boolean_sql(8)} AS label
FROM {_VALID_LINES}
WHERE table_name IN ('train', 'validation', 'test')
"""

DELIVERED_MT_RATINGS = f"""
SELECT {_whole(1)} AS user_id, {_whole(2)} AS title_no, {_parse_decimal_sql(3)} AS rating, to_timestamp({_whole(4)}) AS rated_at
FROM {_VALID_LINES}
WHERE table_name = 'mt_ratings' AND file_format = 'dat'
"""

DELIVERED_GENRES = f"""
SELECT {_whole(1)} AS title_no, fields[2] AS title, fields[3] AS genres
FROM {_VALID_LINES}
WHERE table_name = 'mt_genres' AND file_format = 'dat'
"""

DELIVERED_ML_RATINGS = f"""
SELECT {_whole(1)} AS user_id, {_whole(2)} AS movie_id, {_parse_decimal_sql(3)} AS rating, to_timestamp({_whole(4)}) AS rated_at
FROM {_VALID_LINES}
WHERE table_name = 'ml_ratings' AND file_format = 'csv'
"""

DELIVERED_LINKS = f"""
SELECT {_whole(1)} AS movie_id, {_whole(2)} AS title_no
FROM {_VALID_LINES}
WHERE table_name = 'ml_links' AND file_format = 'csv'
"""

LINKED_RATINGS = f"""
SELECT user_id, movie_id, title_no, rating, rated_at
FROM ({DELIVERED_ML_RATINGS}) JOIN ({DELIVERED_LINKS}) USING (movie_id)
"""

_DOCUMENTS = f"""
(SELECT *, if(json_valid(line_text), line_text, 'null') AS document FROM ({ROUTED_LINES}) WHERE file_format = 'json')
"""

_JSON_ROWS = f"""
SELECT table_name, file_name, line_no, place, NULL AS row_label,
       record ->> 'movie' AS movie, record ->> 'writer' AS writer, record ->> 'director' AS director
FROM (
    SELECT * EXCLUDE (line_text, document, records), unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM (SELECT *, json_extract(document, '$[*]') AS records FROM {_DOCUMENTS})
)
WHERE json_type(record) = 'OBJECT'
UNION ALL
SELECT table_name, file_name, line_no, min(member_no * 1000000000 + cell_no), row_label,
       max(cell) FILTER (member = 'movie'), max(cell) FILTER (member = 'writer'), max(cell) FILTER (member = 'director')
FROM (
    SELECT * EXCLUDE (cells), unnest(json_keys(cells)) AS row_label, unnest(json_extract_string(cells, '$.*')) AS cell,
           generate_subscripts(json_keys(cells), 1) AS cell_no
    FROM (
        SELECT table_name, file_name, line_no, unnest(json_keys(document)) AS member,
               unnest(json_extract(document, '$.*')) AS cells, generate_subscripts(json_keys(document), 1) AS member_no
        FROM {_DOCUMENTS}
    )
)
GROUP BY table_name, file_name, line_no, row_label
"""

_CREDIT_POS = "row_number() OVER (ORDER BY file_name, line_no, place) - 1 AS credit_pos"

DELIVERED_WRITING = f"""
SELECT {_CREDIT_POS}, file_name, movie, writer FROM ({_JSON_ROWS}) WHERE file_name LIKE 'writing%'
"""

DELIVERED_DIRECTING = f"""
SELECT {_CREDIT_POS}, file_name, row_label, movie, director FROM ({_JSON_ROWS}) WHERE file_name LIKE 'directing%'
"""

LOAD_REPORT = f"""
WITH loaded AS (
    SELECT table_name, CASE
        WHEN table_name IN ('ml_links', 'mt_genres') THEN CAST({_whole(1)} AS VARCHAR)
        WHEN table_name LIKE '%ratings' THEN CAST({_whole(2)} AS VARCHAR)
        ELSE fields[1]
    END AS key
    FROM {_VALID_LINES}
    WHERE file_format <> 'json'
    UNION ALL
    SELECT table_name, movie FROM ({_JSON_ROWS})
), rejected AS ({REJECTED_LINES})
SELECT table_name, count(*) AS n_files,
       (SELECT count(*) FROM loaded WHERE loaded.table_name = routes.table_name) AS n_rows,
       (SELECT count(*) FROM rejected WHERE rejected.table_name = routes.table_name) AS n_rejected,
       (SELECT count(DISTINCT key) FROM loaded WHERE loaded.table_name = routes.table_name) AS n_keys
FROM ({FILE_ROUTES}) routes
WHERE table_name IS NOT NULL
GROUP BY table_name
"""

CSV_COLUMN_TYPES = rf"""
WITH cells AS (
    SELECT file_name, line_no, len(fields) AS width, unnest(fields) AS field,
           CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS column_pos
    FROM (SELECT *, {_CSV_FIELDS} AS fields FROM dump_lines WHERE file_name LIKE '%.csv')
    WHERE line_no = 1 OR line_text <> ''
), typed AS (
    SELECT file_name, column_pos, column_name,
           CASE WHEN count(present) = 0 THEN 'empty'
                WHEN bool_and(lower(present) IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(regexp_full_match(present, ' *[+-]?[0-9]+ *')) THEN 'integer'
                WHEN bool_and(regexp_full_match(present, ' *[+-]?[0-9]+(\.[0-9]+)? *')) THEN 'decimal'
                ELSE 'text' END AS inferred_type,
           count(field) - count(present) AS n_nulls
    FROM (SELECT file_name, width, column_pos, field AS column_name FROM cells WHERE line_no = 1)
    LEFT JOIN (SELECT *, if({_IS_NULL_TOKEN}, NULL, field) AS present FROM cells WHERE line_no > 1)
        USING (file_name, width, column_pos)
    GROUP BY file_name, column_pos, column_name
)
SELECT typed.*, if(file_name LIKE 'train%', inferred_type IS DISTINCT FROM expected_type, NULL) AS differs
FROM typed
LEFT JOIN (
    SELECT column_pos, inferred_type AS expected_type
    FROM typed
    WHERE file_name = (SELECT min(file_name) FROM typed WHERE file_name LIKE 'train%')
) USING (column_pos)
"""
