"""DuckDB reference queries for :mod:`reelcast.plans.titles`."""


def parse_integer_sql(expr: str, result_type: str = "DOUBLE") -> str:
    """Build SQL that parses an integer string, returning null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]{{1,18}} *') THEN CAST(trim({expr}) AS {result_type}) END"


def nan_to_null_sql(expr: str) -> str:
    """Build SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def ascii_fold_sql(expr: str) -> str:
    """Build SQL that folds text to ASCII. DuckDB lacks NFKD, so only common compatibility forms are covered."""
    sql = f"""translate(strip_accents({expr}), 'øØłŁđðĐÐı‘’“”–²' || chr(160), 'oOlLddDDi''''""-2 ')"""
    multi_char_replacements = {
        "ß": "ss",
        "æ": "ae",
        "Æ": "AE",
        "œ": "oe",
        "Œ": "OE",
        "þ": "th",
        "Þ": "Th",
        "—": "--",
        "…": "...",
    }
    for character, replacement in multi_char_replacements.items():
        sql = f"replace({sql}, '{character}', '{replacement}')"
    return f"coalesce(regexp_replace({sql}, '[^[:ascii:]]', '', 'g'), '')"


def impute_mean_sql(expr: str) -> str:
    """Build SQL that imputes nulls with the split mean."""
    return f"coalesce({expr}, avg({expr}) OVER (PARTITION BY split))"


PARSED_NUMBERS = {
    "start_year": parse_integer_sql("start_year"),
    "end_year": parse_integer_sql("end_year"),
    "runtime_minutes": parse_integer_sql("runtime_minutes"),
    "num_votes": f"trunc({nan_to_null_sql('num_votes')})",
}

CLEAN_NUMBERS = f"""
SELECT tconst, split, {", ".join(f"{impute_mean_sql(expr)} AS {column}" for column, expr in PARSED_NUMBERS.items())}
FROM titles
"""

IMPUTED_YEARS_AND_RUNTIME = f"SELECT * EXCLUDE (num_votes) FROM ({CLEAN_NUMBERS})"

IMPUTED_VOTES = f"""
SELECT tconst, split, {impute_mean_sql("votes")} AS num_votes, votes IS NULL AS was_missing
FROM (SELECT tconst, split, {PARSED_NUMBERS["num_votes"]} AS votes FROM titles)
"""

FOLDED_NAMES = f"""
SELECT tconst, {ascii_fold_sql("primary_title")} AS primary_title, {ascii_fold_sql("original_title")} AS original_title FROM titles
"""

RENAMED_FLAGS = f"""
SELECT tconst, split, CAST(original <> '' AND original <> main AS INTEGER) AS renamed
FROM (SELECT tconst, split, {ascii_fold_sql("primary_title")} AS main, {ascii_fold_sql("original_title")} AS original FROM titles)
"""

TRAIN_TARGETS = (
    "SELECT tconst, CAST(label AS INTEGER) AS target FROM titles WHERE split = 'train'"
)

NORMALIZED_ORIGINAL_NAMES = r"""
SELECT tconst, split, coalesce(trim(regexp_replace(original_title, '[ \t]+', ' ', 'g'), ' '), '(none)') AS cleaned
FROM titles
WHERE split IN ('train', 'validation')
"""

ENCODED_YEAR_PAIRS = f"""
SELECT tconst, split, filled_votes, avg(filled_votes) OVER (PARTITION BY split, start_year, end_year) AS encoded
FROM (SELECT *, {impute_mean_sql(nan_to_null_sql("num_votes"))} AS filled_votes FROM titles)
"""
