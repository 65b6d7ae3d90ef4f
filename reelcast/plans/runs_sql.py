"""DuckDB reference queries that compute exact results for :mod:`reelcast.plans.runs`."""

from reelcast.plans import ingest_sql
from reelcast.plans.scoring_sql import PREDICTIONS

DELIVERY_PREDICTIONS = f"""
WITH titles AS MATERIALIZED (
    SELECT * EXCLUDE (row_pos, file_name), row_pos AS row_seq
    FROM ({ingest_sql.DELIVERED_TITLES})
    QUALIFY row_number() OVER (PARTITION BY split, tconst ORDER BY row_pos) = 1
),
directing AS MATERIALIZED (FROM ({ingest_sql.DELIVERED_DIRECTING}) WHERE regexp_matches(file_name, '^directing[-.]')),
writing AS MATERIALIZED (FROM ({ingest_sql.DELIVERED_WRITING}) WHERE regexp_matches(file_name, '^writing[-.]')),
ml_links AS MATERIALIZED ({ingest_sql.DELIVERED_LINKS}),
ml_ratings AS MATERIALIZED ({ingest_sql.DELIVERED_ML_RATINGS}),
mt_ratings AS MATERIALIZED ({ingest_sql.DELIVERED_MT_RATINGS})
{PREDICTIONS}
"""

RESUMED_PREDICTIONS = f"""
SELECT split, row_pos, tconst, prediction, 1 AS features_attempt, 2 AS scoring_attempt FROM ({PREDICTIONS})
"""
