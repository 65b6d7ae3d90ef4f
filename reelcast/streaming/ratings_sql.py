"""DuckDB reference queries for the final results of the streams in :mod:`reelcast.streaming.ratings`."""

from reelcast.plans.ratings_sql import MEAN_RATING, TITLE_KEY

CURRENT_MT_MEANS = f"""
SELECT {TITLE_KEY} AS tconst, count(*) FILTER (NOT isnan(rating)) AS n_ratings, {MEAN_RATING} AS mt_rating,
       max(rated_at) AS last_rated_at
FROM mt_ratings
WHERE title_no IS NOT NULL
GROUP BY title_no
"""

CURRENT_RATINGS = f"""
SELECT tconst, split, source, count(*) AS n_ratings, avg(rating) AS rating
FROM (
    SELECT 'ml' AS source, title_no, rating FROM ml_ratings JOIN ml_links USING (movie_id)
    UNION ALL
    SELECT 'mt', title_no, rating FROM mt_ratings
)
JOIN titles ON tconst = {TITLE_KEY}
WHERE NOT isnan(rating)
GROUP BY tconst, split, source
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY source = 'ml' DESC) = 1
"""

MONTHLY_REPORT = f"""
SELECT coalesce(strftime(make_timestamp(epoch_us(rated_at)), '%Y-%m'), 'unknown') AS rated_month, count(*) AS n_rows,
       count(*) FILTER (rating IS NULL OR isnan(rating)) AS n_missing, count(*) - count(title_no) AS n_unlinked,
       {MEAN_RATING} AS mean_rating
FROM ml_ratings LEFT JOIN ml_links USING (movie_id)
GROUP BY ALL
"""
