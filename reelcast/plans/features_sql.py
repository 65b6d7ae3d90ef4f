"""DuckDB SQL equivalents of the jobs in :mod:`reelcast.plans.features`."""

from reelcast.plans.credits_sql import DIRECTOR_FEATURE, ROW_POS, WRITER_FEATURE
from reelcast.plans.ratings_sql import (
    MERGED_RATINGS,
    ML_RATING_FEATURE,
    MT_RATING_FEATURE,
)
from reelcast.plans.titles_sql import CLEAN_NUMBERS, RENAMED_FLAGS, ascii_fold_sql

MODEL_INPUT_TABLE = f"""
SELECT tconst, split, row_pos, directors, end_year, rating, num_votes, runtime_minutes, start_year, writers, renamed,
       CASE WHEN split = 'train' THEN label END AS label
FROM (SELECT tconst, split, label, {ROW_POS} AS row_pos FROM titles)
JOIN ({CLEAN_NUMBERS}) USING (tconst, split)
JOIN ({RENAMED_FLAGS}) USING (tconst, split)
JOIN ({DIRECTOR_FEATURE}) USING (tconst, split)
JOIN ({WRITER_FEATURE}) USING (tconst, split)
LEFT JOIN ({MERGED_RATINGS}) USING (tconst)
"""

STORED_FEATURE_VALUES = f"""
SELECT split, unnest(['startYear', 'endYear', 'runtimeMinutes', 'numVotes', 'directors', 'writers']) AS feature, tconst,
       unnest([start_year, end_year, runtime_minutes, num_votes, directors, writers]) AS number_value,
       CAST(NULL AS VARCHAR) AS text_value
FROM ({MODEL_INPUT_TABLE})
UNION ALL SELECT split, 'primaryTitle', tconst, NULL, {ascii_fold_sql("primary_title")} FROM titles
UNION ALL SELECT split, 'originalTitle', tconst, NULL, {ascii_fold_sql("original_title")} FROM titles
UNION ALL SELECT split, 'label', tconst, CAST(label AS DOUBLE), NULL FROM titles WHERE split = 'train'
UNION ALL SELECT split, 'mtRatings', tconst, mt_rating, NULL FROM ({MT_RATING_FEATURE})
UNION ALL SELECT split, 'mlRatings', tconst, ml_rating, NULL FROM ({ML_RATING_FEATURE})
"""

COMPLETE_TRAIN_ROWS = f"""
SELECT * EXCLUDE (split, row_pos) FROM ({MODEL_INPUT_TABLE}) WHERE split = 'train' AND COLUMNS(*) IS NOT NULL
"""
