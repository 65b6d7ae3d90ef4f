"""DuckDB reference queries for :mod:`reelcast.plans.discovery`."""

from reelcast.plans.ingest_sql import (
    DELIVERED_DIRECTING,
    DELIVERED_GENRES,
    DELIVERED_MT_RATINGS,
    DELIVERED_TITLES,
)

GENRES_BY_SPLIT = f"""
WITH title_genres AS MATERIALIZED (
    SELECT DISTINCT split, tconst, title_no, genre
    FROM ({DELIVERED_TITLES})
    JOIN (SELECT title_no, unnest(string_split(genres, '|')) AS genre FROM ({DELIVERED_GENRES}))
        ON tconst = printf('tt%07d', title_no)
    WHERE genre <> ''
)
SELECT * FROM (
    SELECT split, genre, count(DISTINCT tconst) AS n_titles, count(rating) AS n_ratings, avg(rating) AS mean_rating
    FROM title_genres LEFT JOIN ({DELIVERED_MT_RATINGS}) USING (title_no)
    GROUP BY ALL
) JOIN (
    SELECT split, genre, count(DISTINCT director) AS n_directors
    FROM title_genres LEFT JOIN ({DELIVERED_DIRECTING}) ON movie = tconst
    GROUP BY ALL
) USING (split, genre)
"""
