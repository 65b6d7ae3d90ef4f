"""DuckDB reference queries for :mod:`reelcast.plans.credits`."""

from reelcast.plans.titles_sql import impute_mean_sql, nan_to_null_sql

ROW_POS = "row_number() OVER (PARTITION BY split ORDER BY row_seq) - 1"

TITLES_WITH_DIRECTOR = f"""
SELECT tconst, split, {nan_to_null_sql("num_votes")} AS votes, credit_pos, director,
       count(credit_pos) OVER (PARTITION BY split, tconst) AS n_credits
FROM titles LEFT JOIN directing ON movie = tconst
QUALIFY row_number() OVER (PARTITION BY split, tconst ORDER BY credit_pos) = 1
"""

FIRST_DIRECTORS = (
    f"SELECT tconst, credit_pos, director, n_credits FROM ({TITLES_WITH_DIRECTOR})"
)

ENCODED_DIRECTORS = f"""
SELECT tconst, split, director, avg(worth) OVER (PARTITION BY split, director) AS directors
FROM (SELECT *, {impute_mean_sql("votes")} AS worth FROM ({TITLES_WITH_DIRECTOR}))
"""

DIRECTOR_FEATURE = f"SELECT tconst, split, directors FROM ({ENCODED_DIRECTORS})"

DIRECTORS_FROM_TRAIN = f"""
WITH learned AS (
    SELECT director, avg(directors) AS encoding FROM ({ENCODED_DIRECTORS}) WHERE split = 'train' GROUP BY director
)
SELECT tconst, split, learned.is_seen IS NOT NULL AS seen,
       coalesce(encoding, (SELECT avg({nan_to_null_sql("num_votes")}) FROM titles WHERE split = 'train')) AS directors
FROM ({TITLES_WITH_DIRECTOR}) scored
LEFT JOIN (SELECT *, true AS is_seen FROM learned) learned ON learned.director IS NOT DISTINCT FROM scored.director
WHERE split IN ('validation', 'test')
"""

NUMBERED_WRITER_CREDITS = """
SELECT credit_pos, movie, writer, row_number() OVER (PARTITION BY movie ORDER BY credit_pos) AS slot FROM writing
"""

ENCODED_WRITER_CREDITS = f"""
WITH for_each_split AS (
    SELECT *, unnest((SELECT list(DISTINCT split) FROM titles)) AS split FROM ({NUMBERED_WRITER_CREDITS})
), valued AS (
    SELECT *, {impute_mean_sql("votes")} AS worth
    FROM for_each_split
    LEFT JOIN (SELECT tconst AS movie, split, {nan_to_null_sql("num_votes")} AS votes FROM titles) USING (movie, split)
)
SELECT movie AS tconst, split, slot, avg(worth) OVER (PARTITION BY split, writer) AS encoding FROM valued
"""

WRITER_FEATURE = f"""
SELECT tconst, split, encoding AS writers
FROM titles LEFT JOIN (SELECT * FROM ({ENCODED_WRITER_CREDITS}) WHERE slot = 1) USING (tconst, split)
"""

WRITER_ENCODINGS_BY_POSITION = f"""
SELECT tconst, split, len(places) AS n_writers, places[1] AS writer1, places[2] AS writer2, places[3] AS writer3,
       places[4:] AS later_writers
FROM (
    SELECT tconst, split, list(encoding ORDER BY slot) AS places
    FROM titles JOIN ({ENCODED_WRITER_CREDITS}) USING (tconst, split)
    GROUP BY ALL
)
"""

EXPORTED_CREDIT_FEATURES = f"""
SELECT split || '_directors' AS table_name, tconst, directors AS feature_value FROM ({DIRECTOR_FEATURE})
UNION ALL
SELECT split || '_writers', tconst, writers FROM ({WRITER_FEATURE})
"""

ORDERED_WRITER_COUNTS = f"""
SELECT split, {ROW_POS} AS row_pos, tconst, (SELECT count(*) FROM writing WHERE movie = tconst) AS n_writers
FROM titles
"""
