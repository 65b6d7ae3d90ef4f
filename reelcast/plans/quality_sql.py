"""DuckDB reference queries that compute exact results for :mod:`reelcast.plans.quality`."""

from reelcast.plans.ratings_sql import TITLE_KEY
from reelcast.plans.titles_sql import PARSED_NUMBERS, parse_integer_sql

_INTEGER_TEXTS = """
SELECT tconst, split, unnest(['start_year', 'end_year', 'runtime_minutes']) AS column_name,
       unnest([start_year, end_year, runtime_minutes]) AS raw_value
FROM titles
"""

NUMERIC_VALUES = rf"""
SELECT split, column_name, raw_value IS NULL AS is_null, raw_value = '\N' AS is_marker, {parse_integer_sql("raw_value")} AS number
FROM ({_INTEGER_TEXTS})
UNION ALL
SELECT split, 'num_votes', num_votes IS NULL, isnan(num_votes), {PARSED_NUMBERS["num_votes"]} FROM titles
"""

MISSING_VALUE_PROFILE = f"""
SELECT split, column_name, count(*) FILTER (is_null) AS n_null, count(*) FILTER (is_marker) AS n_marker,
       count(number) AS n_present, count(*) FILTER (NOT is_marker AND number IS NULL) AS n_junk,
       avg(number) AS fill_value
FROM ({NUMERIC_VALUES})
GROUP BY ALL
"""

FEATURE_QUANTILES = f"""
SELECT split, column_name, pct, len(numbers) AS n_values, numbers[(len(numbers) * pct + 99) // 100]::DOUBLE AS estimate
FROM (
    SELECT split, column_name, list(number ORDER BY number) AS numbers
    FROM ({NUMERIC_VALUES}) WHERE number IS NOT NULL GROUP BY ALL
), unnest([1, 25, 50, 75, 99]) AS percentages(pct)
"""

TITLE_PROBLEMS = rf"""
SELECT tconst, column_name, split, if(raw_value IS NULL, 'null_value', 'not_integer') AS problem, raw_value
FROM ({_INTEGER_TEXTS})
WHERE raw_value IS DISTINCT FROM '\N' AND {parse_integer_sql("raw_value")} IS NULL
UNION ALL
SELECT tconst, 'label', split, 'null_value', NULL FROM titles WHERE split = 'train' AND label IS NULL
UNION ALL
SELECT tconst, 'tconst', split, 'bad_key', tconst FROM titles WHERE NOT regexp_full_match(tconst, 'tt[0-9]{{7,}}')
"""


def _foreign_key_audit_sql(
    table: str, column: str, key: str, parent_keys_sql: str
) -> str:
    is_unmatched = f"key IS NOT NULL AND key NOT IN ({parent_keys_sql})"
    return f"""
    SELECT '{table}.{column}' AS source_column, count(*) AS n_rows, count(*) - count(key) AS n_null,
           count(*) FILTER ({is_unmatched}) AS n_unmatched, count(DISTINCT key) FILTER ({is_unmatched}) AS n_unmatched_keys,
           coalesce(max(rows_of_key), 0) AS max_rows_per_key
    FROM (SELECT {key} AS key, count({column}) OVER (PARTITION BY {column}) AS rows_of_key FROM {table})
    """


JOIN_KEY_AUDIT = "UNION ALL".join(
    [
        _foreign_key_audit_sql(
            "directing", "movie", "movie", "SELECT tconst FROM titles"
        ),
        _foreign_key_audit_sql(
            "writing", "movie", "movie", "SELECT tconst FROM titles"
        ),
        _foreign_key_audit_sql(
            "ml_ratings", "movie_id", "movie_id", "SELECT movie_id FROM ml_links"
        ),
        _foreign_key_audit_sql(
            "ml_links", "title_no", TITLE_KEY, "SELECT tconst FROM titles"
        ),
        _foreign_key_audit_sql(
            "mt_ratings", "title_no", TITLE_KEY, "SELECT tconst FROM titles"
        ),
    ]
)

FREQUENT_KEYS = """
SELECT source_column, key_value, count(*) AS approx_rows,
       CAST(sum(count(*)) OVER (PARTITION BY source_column) AS BIGINT) AS n_values
FROM (
    SELECT 'ml_ratings.movie_id' AS source_column, CAST(movie_id AS VARCHAR) AS key_value FROM ml_ratings
    UNION ALL SELECT 'mt_ratings.title_no', CAST(title_no AS VARCHAR) FROM mt_ratings
    UNION ALL SELECT 'directing.director', director FROM directing
    UNION ALL SELECT 'writing.writer', writer FROM writing
)
WHERE key_value IS NOT NULL
GROUP BY source_column, key_value
QUALIFY approx_rows * 100 >= n_values
"""

EXACT_RATERS_PER_TITLE = f"""
SELECT {TITLE_KEY} AS tconst, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters
FROM ml_ratings JOIN ml_links USING (movie_id)
WHERE title_no IS NOT NULL AND NOT isnan(rating)
GROUP BY title_no
"""
