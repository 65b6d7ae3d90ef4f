"""DuckDB SQL equivalents of the plans in :mod:`reelcast.plans.vectors`."""

from reelcast.plans.credits_sql import ROW_POS
from reelcast.plans.features_sql import MODEL_INPUT_TABLE
from reelcast.plans.ratings_sql import MERGED_RATINGS

_INPUTS = (
    "directors",
    "end_year",
    "rating",
    "num_votes",
    "runtime_minutes",
    "start_year",
    "writers",
    "renamed",
)
_MEAN_INPUTS = ("directors", "rating", "writers")


def _for_each_input(template: str) -> str:
    return ", ".join(
        template.format(column, noise=1e-12 if column in _MEAN_INPUTS else 0)
        for column in _INPUTS
    )


def _standardize_sql(source_cte: str, fit_cte: str, group_keys: str) -> str:
    """Build SQL that standardises ``source_cte`` with per-group statistics computed on ``fit_cte``."""
    statistics = (
        "avg({0}) AS {0}_mean, "
        "CASE WHEN max({0}) - min({0}) > {noise} * abs(max({0})) THEN stddev_pop({0}) END AS {0}_sd"
    )
    z_score = "CASE WHEN {0} IS NOT NULL THEN coalesce(({0} - {0}_mean) / {0}_sd, 0) END AS {0}"
    return f"""
    WITH inputs AS MATERIALIZED ({MODEL_INPUT_TABLE}), training_sets AS (
        SELECT *, 'with_rating' AS model_name FROM inputs WHERE split = 'train' AND COLUMNS(*) IS NOT NULL
        UNION ALL
        SELECT * REPLACE (NULL AS rating), 'without_rating' FROM inputs WHERE split = 'train' AND label IS NOT NULL
    ), cohorts AS (
        SELECT *, if(rating IS NULL, 'without_rating', 'with_rating') AS model_name
        FROM inputs
        WHERE split IN ('validation', 'test')
    )
    SELECT tconst, split, row_pos, label, model_name, {_for_each_input(z_score)}
    FROM {source_cte} LEFT JOIN (SELECT {group_keys}, {_for_each_input(statistics)} FROM {fit_cte} GROUP BY ALL) USING ({group_keys})
    """


SCALED_TRAINING_SETS = _standardize_sql("training_sets", "training_sets", "model_name")
COHORTS_SCALED_BY_COHORT = _standardize_sql("cohorts", "cohorts", "split, model_name")
COHORTS_SCALED_BY_TRAINING = _standardize_sql("cohorts", "training_sets", "model_name")

FEATURE_VECTOR = """
list_transform(
    [directors, end_year] || if(model_name = 'with_rating', [rating], [])
        || [num_votes, runtime_minutes, start_year, writers, renamed],
    lambda input: coalesce(input, 0)
)
"""

TRAINING_VECTORS = f"""
SELECT model_name, tconst, {FEATURE_VECTOR} AS features, CAST(label AS INTEGER) AS target FROM ({SCALED_TRAINING_SETS})
"""

STANDARDIZED_COHORTS = (
    f"SELECT * EXCLUDE (row_pos, label) FROM ({COHORTS_SCALED_BY_COHORT})"
)

INPUTS_ON_TRAINING_SCALE = f"""
SELECT * EXCLUDE (row_pos, label)
       REPLACE ({", ".join(f"coalesce({column}, 0) AS {column}" for column in _INPUTS if column != "rating")})
FROM ({COHORTS_SCALED_BY_TRAINING})
"""

ROUTED_COHORTS = f"""
SELECT split, {ROW_POS} AS row_pos, tconst, if(rating IS NULL, 'unrated', 'rated') AS cohort,
       row_number() OVER (PARTITION BY split, rating IS NULL ORDER BY row_seq) - 1 AS cohort_pos, rating
FROM titles LEFT JOIN ({MERGED_RATINGS}) USING (tconst)
WHERE split IN ('validation', 'test')
"""
