"""DuckDB reference queries for the final results of the streams in :mod:`reelcast.streaming.titles`."""

from reelcast.plans.credits_sql import ENCODED_DIRECTORS
from reelcast.plans.ingest_sql import DELIVERED_TITLES
from reelcast.plans.scoring_sql import SCORED_ON_TRAINING_SCALE

INGESTED_TITLES = f"SELECT * EXCLUDE (row_pos) FROM ({DELIVERED_TITLES})"

CURRENT_DIRECTORS = ENCODED_DIRECTORS

STREAMED_PREDICTIONS = f"SELECT tconst, split, model_name, probability, prediction FROM ({SCORED_ON_TRAINING_SCALE})"
