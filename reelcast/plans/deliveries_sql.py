"""DuckDB reference queries for :mod:`reelcast.plans.deliveries`."""

from reelcast.plans.ingest_sql import DELIVERED_TITLES
from reelcast.plans.titles_sql import PARSED_NUMBERS, impute_mean_sql, nan_to_null_sql

_STORED_AND_DELIVERED = f"""
SELECT *, true AS is_stored FROM titles
UNION ALL BY NAME
SELECT * EXCLUDE (row_pos), row_pos AS row_seq, false AS is_stored FROM ({DELIVERED_TITLES})
"""

APPENDED_TITLES = f"""
SELECT split, row_number() OVER (PARTITION BY split ORDER BY is_stored DESC, row_seq) - 1 AS row_pos, tconst,
       primary_title, {nan_to_null_sql("num_votes")} AS num_votes, label, coalesce(file_name, 'stored') AS origin
FROM ({_STORED_AND_DELIVERED})
"""

MERGED_TITLES = f"""
SELECT tconst, split, primary_title, original_title, start_year, end_year, runtime_minutes,
       {nan_to_null_sql("num_votes")} AS num_votes, label,
       CASE WHEN is_stored THEN 'kept' WHEN tconst IN (SELECT tconst FROM titles) THEN 'replaced' ELSE 'inserted' END
           AS status
FROM ({_STORED_AND_DELIVERED})
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY is_stored, file_name DESC, row_seq DESC) = 1
"""

NUMBERS_WITH_NEW_TEST_SPLIT = f"""
SELECT split, tconst, {", ".join(f"{impute_mean_sql(expr)} AS {column}" for column, expr in PARSED_NUMBERS.items())},
       if(is_stored, 1, 2) AS build_no
FROM (
    SELECT *
    FROM ({_STORED_AND_DELIVERED})
    WHERE is_stored <> (split = 'test')
    QUALIFY row_number() OVER (PARTITION BY split, tconst ORDER BY row_seq) = 1
)
"""

DUPLICATE_KEYS = f"""
SELECT tconst, count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_delivered,
       CAST(count(DISTINCT split) AS INTEGER) AS n_splits,
       bool_or(split = 'train') AND bool_or(split IN ('validation', 'test')) AS in_train_and_scored
FROM ({_STORED_AND_DELIVERED})
GROUP BY tconst
HAVING count(*) > 1
"""
