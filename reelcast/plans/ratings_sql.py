"""DuckDB reference queries for :mod:`reelcast.plans.ratings`."""

from reelcast.plans.titles_sql import CLEAN_NUMBERS

TITLE_KEY = "printf('tt%07d', title_no)"
MEAN_RATING = "avg(rating) FILTER (NOT isnan(rating))"

MT_MEANS = f"""
SELECT {TITLE_KEY} AS tconst, {MEAN_RATING} AS mt_rating FROM mt_ratings WHERE title_no IS NOT NULL GROUP BY title_no
"""

ML_MEANS = f"""
SELECT {TITLE_KEY} AS tconst, {MEAN_RATING} AS ml_rating
FROM ml_ratings JOIN ml_links USING (movie_id)
WHERE title_no IS NOT NULL
GROUP BY title_no
"""

MT_RATING_FEATURE = (
    f"SELECT tconst, split, mt_rating FROM titles JOIN ({MT_MEANS}) USING (tconst)"
)

ML_RATING_FEATURE = (
    f"SELECT tconst, split, ml_rating FROM titles JOIN ({ML_MEANS}) USING (tconst)"
)

MERGED_RATINGS = f"""
SELECT tconst, mt_rating, ml_rating, coalesce(ml_rating, mt_rating) AS rating,
       CASE WHEN ml_rating IS NOT NULL THEN 'ml' WHEN mt_rating IS NOT NULL THEN 'mt' END AS source
FROM ({MT_MEANS}) FULL JOIN ({ML_MEANS}) USING (tconst)
"""

TITLE_KEY_MAPPING = f"""
SELECT title_no, {TITLE_KEY} AS tconst, split
FROM (SELECT title_no FROM ml_links UNION SELECT title_no FROM mt_ratings)
LEFT JOIN titles ON titles.tconst = {TITLE_KEY}
WHERE title_no IS NOT NULL
"""

TEN_POINT_RATERS = f"""
SELECT tconst, split, count(DISTINCT user_id) AS n_raters
FROM titles JOIN mt_ratings ON tconst = {TITLE_KEY}
GROUP BY ALL
"""

RUNTIME_VOTES_AND_RATING = f"""
SELECT tconst, split, runtime_minutes, num_votes, ml_rating FROM ({CLEAN_NUMBERS}) LEFT JOIN ({ML_MEANS}) USING (tconst)
"""

COHORT_COUNTS = f"""
SELECT split, count(*) FILTER (source = 'ml') AS n_from_ml, count(*) FILTER (source = 'mt') AS n_from_mt,
       count(rating) AS n_rated, count(*) - count(rating) AS n_unrated, count(*) AS n_total
FROM titles LEFT JOIN ({MERGED_RATINGS}) USING (tconst)
GROUP BY split
"""

SOURCE_AGREEMENT = f"""
SELECT split, count(*) AS n_titles, avg(mt_rating) AS mean_mt, avg(ml_rating) AS mean_ml,
       CASE WHEN min(mt_rating) < max(mt_rating) AND min(ml_rating) < max(ml_rating)
            THEN corr(mt_rating, ml_rating) END AS correlation,
       CASE WHEN correlation IS NOT NULL THEN regr_slope(mt_rating, ml_rating) END AS slope
FROM titles JOIN ({MERGED_RATINGS}) USING (tconst)
WHERE mt_rating IS NOT NULL AND ml_rating IS NOT NULL
GROUP BY split
"""

YEARLY_RATING_CHANGES = f"""
SELECT delivery_year, {TITLE_KEY} AS tconst, n_added,
       CAST(sum(n_added) OVER so_far AS BIGINT) AS n_ratings,
       sum(total) OVER so_far / sum(n_added) OVER so_far AS ml_rating
FROM (
    SELECT CAST(coalesce(year(make_timestamp(epoch_us(rated_at))), 0) AS INTEGER) AS delivery_year, title_no,
           count(*) AS n_added, sum(rating) AS total
    FROM ml_ratings JOIN ml_links USING (movie_id)
    WHERE title_no IS NOT NULL AND NOT isnan(rating)
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY title_no ORDER BY delivery_year)
"""
