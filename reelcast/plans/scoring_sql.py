"""DuckDB reference queries for :mod:`reelcast.plans.scoring`."""

from reelcast.plans.ratings_sql import MERGED_RATINGS
from reelcast.plans.vectors_sql import (
    COHORTS_SCALED_BY_COHORT,
    COHORTS_SCALED_BY_TRAINING,
    FEATURE_VECTOR,
    SCALED_TRAINING_SETS,
)


def _scoring_sql(scaled_inputs_sql: str) -> str:
    """Build SQL for a forward pass of the ``model_weights`` networks on standardised rows, one join per layer."""
    id_columns = "split, row_pos, tconst, model_name, label"
    query = (
        f"SELECT {id_columns}, {FEATURE_VECTOR} AS outputs FROM ({scaled_inputs_sql})"
    )
    for layer_no in range(1, 5):
        activation = (
            "greatest(weighted, 0)" if layer_no < 4 else "1 / (1 + exp(-weighted))"
        )
        query = f"""
        SELECT {id_columns}, list({activation} ORDER BY unit_no) AS outputs
        FROM (
            SELECT {id_columns}, unit_no, sum(weight * if(input_no = 0, 1, outputs[input_no])) AS weighted
            FROM ({query}) JOIN model_weights USING (model_name)
            WHERE layer_no = {layer_no}
            GROUP BY ALL
        )
        GROUP BY ALL
        """
    return f"SELECT {id_columns}, outputs[1] AS probability, outputs[1] >= 0.5 AS prediction FROM ({query})"


SCORED_TRAINING_SETS = _scoring_sql(SCALED_TRAINING_SETS)
SCORED_ON_TRAINING_SCALE = _scoring_sql(COHORTS_SCALED_BY_TRAINING)

PREDICTIONS = (
    f"SELECT * EXCLUDE (label) FROM ({_scoring_sql(COHORTS_SCALED_BY_COHORT)})"
)

TRAINING_SET_PROBABILITIES = (
    f"SELECT model_name, tconst, probability FROM ({SCORED_TRAINING_SETS})"
)

CLASS_COUNTS = f"""
SELECT split, prediction, count(*) AS n_titles, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
       CAST(row_number() OVER (PARTITION BY split ORDER BY count(*) DESC, prediction) AS INTEGER) AS place
FROM ({PREDICTIONS})
GROUP BY split, prediction
"""

SAVED_MODEL_METRICS = f"""
SELECT model_name, count(*) AS n_rows, avg(-ln(if(label, clipped, 1 - clipped))) AS loss,
       avg(CAST(prediction = label AS DOUBLE)) AS accuracy,
       count(*) FILTER (prediction AND label) AS true_pos,
       count(*) FILTER (prediction AND NOT label) AS false_pos,
       count(*) FILTER (NOT prediction AND NOT label) AS true_neg,
       count(*) FILTER (NOT prediction AND label) AS false_neg
FROM (SELECT *, least(greatest(probability, 1e-7), 1 - 1e-7) AS clipped FROM ({SCORED_TRAINING_SETS}))
GROUP BY model_name
"""

GAIN_BY_RATING_SOURCE = f"""
WITH scored AS MATERIALIZED ({SCORED_TRAINING_SETS})
SELECT source, count(*) AS n_titles,
       avg(CAST(rated.prediction = label AS DOUBLE)) AS accuracy_with,
       avg(CAST(fallback.prediction = label AS DOUBLE)) AS accuracy_without,
       count(*) FILTER (rated.prediction <> fallback.prediction) AS n_disagree
FROM scored rated JOIN scored fallback USING (tconst, label) JOIN ({MERGED_RATINGS}) USING (tconst)
WHERE rated.model_name = 'with_rating' AND fallback.model_name = 'without_rating'
GROUP BY source
"""

LABEL_FLIPS = f"""
SELECT tconst, split, model_name, by_batch.probability AS batch_probability,
       by_training.probability AS train_probability, by_batch.prediction <> by_training.prediction AS flipped
FROM ({PREDICTIONS}) by_batch JOIN ({SCORED_ON_TRAINING_SCALE}) by_training USING (tconst, split, model_name)
"""
