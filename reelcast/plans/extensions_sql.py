"""DuckDB reference queries for :mod:`reelcast.plans.extensions`."""

from reelcast.plans.features_sql import MODEL_INPUT_TABLE
from reelcast.plans.ratings_sql import MERGED_RATINGS, TEN_POINT_RATERS
from reelcast.plans.titles_sql import FOLDED_NAMES, NORMALIZED_ORIGINAL_NAMES

EXTENDED_FEATURES = f"""
SELECT tconst, split, row_pos, CASE split WHEN 'train' THEN 13 WHEN 'validation' THEN 12 ELSE 11 END AS n_features,
       n_raters, cleaned AS tidy_title, primary_title, original_title, start_year, end_year, runtime_minutes,
       num_votes, directors, writers, mt_rating, ml_rating, label
FROM ({MODEL_INPUT_TABLE})
JOIN ({FOLDED_NAMES}) USING (tconst)
LEFT JOIN ({TEN_POINT_RATERS}) USING (tconst, split)
LEFT JOIN ({NORMALIZED_ORIGINAL_NAMES}) USING (tconst, split)
LEFT JOIN ({MERGED_RATINGS}) USING (tconst)
"""
