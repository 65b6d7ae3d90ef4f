"""Build standardised feature vectors for the two models from the model inputs.

Many titles have no rating, and no imputed value would be neutral, so there are two models:
``with_rating`` is trained on complete rows only, and the fallback ``without_rating`` on all rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.concurrency import run_concurrently
from reelcast.functions.labels import label_as_target
from reelcast.operators.joins import GroupStatistics
from reelcast.operators.ordering import add_row_numbers, sequence_blocks
from reelcast.operators.scaling import apply_scaler, fit_scaler, standardize
from reelcast.plans.features import INPUTS, MEAN_INPUTS, materialize_model_inputs
from reelcast.plans.ratings import with_ratings
from reelcast.plans.titles import with_row_pos
from reelcast.sources.catalog import SCORED_SPLITS, SPLITS, TRAIN, Catalog
from reelcast.sources.scratch import resolve_output_folder
from reelcast.sources.tables import VersionedTable, materialize, store_by_split

WITH_RATING = "with_rating"
WITHOUT_RATING = "without_rating"


def inputs_by_model(columns: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Map each model name to its input columns, given those of the ``with_rating`` model."""
    return {
        WITH_RATING: tuple(columns),
        WITHOUT_RATING: tuple(column for column in columns if column != "rating"),
    }


MODEL_INPUTS = inputs_by_model(INPUTS)


def get_model_columns(models: Mapping[str, Sequence[str]]) -> list[str]:
    """Return the standard input columns followed by any extra columns the models use."""
    return list(
        dict.fromkeys(
            [*INPUTS, *(column for columns in models.values() for column in columns)]
        )
    )


def training_sets(inputs: DataFrame, columns: Sequence[str] = INPUTS) -> DataFrame:
    """Return each labelled train row once per model that can train on it, tagged with ``model_name``."""
    labelled_df = inputs.where((F.col("split") == TRAIN) & F.isnotnull("label"))
    is_complete = F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
    model_names = F.when(is_complete, F.lit([WITH_RATING, WITHOUT_RATING])).otherwise(
        F.lit([WITHOUT_RATING])
    )
    rating = F.when(F.col("model_name") == WITH_RATING, F.col("rating"))
    return labelled_df.withColumn("model_name", F.explode(model_names)).withColumn(
        "rating", rating
    )


def assign_scoring_cohorts(
    inputs: DataFrame, models: Mapping[str, Sequence[str]] = MODEL_INPUTS
) -> DataFrame:
    """Return the validation and test rows, each tagged with the ``model_name`` that should score it.

    ``models`` maps each available model to its input columns: the standard ones in order, followed by any
    extra columns present in ``inputs``. Raises ``ValueError`` if a model expects anything else.
    """
    for name, columns in models.items():
        extra_columns = [
            column
            for column in columns
            if column in inputs.columns and column not in INPUTS
        ]
        if tuple(columns) != inputs_by_model([*INPUTS, *extra_columns]).get(name):
            raise ValueError(
                f"model {name} takes {list(columns)}, which is not what the features provide"
            )
    use_rating_model = F.isnotnull("rating") if WITH_RATING in models else F.lit(False)
    model_name = F.when(use_rating_model, WITH_RATING).otherwise(WITHOUT_RATING)
    return inputs.where(F.col("split").isin(*SCORED_SPLITS)).withColumn(
        "model_name", model_name
    )


def assemble_vectors(
    scaled_df: DataFrame, models: Mapping[str, Sequence[str]] = MODEL_INPUTS
) -> DataFrame:
    """Assemble the standardised inputs of each row's model into ``features``, imputing nulls with 0 (the mean)."""
    features = F.lit(None).cast("array<double>")
    for name, columns in models.items():
        features = F.when(
            F.col("model_name") == name, F.array(*map(F.zeroifnull, columns))
        ).otherwise(features)
    return scaled_df.withColumn("features", features).drop(*get_model_columns(models))


def fit_training_scaler(
    training_df: DataFrame, columns: Sequence[str] = INPUTS
) -> GroupStatistics:
    """Compute means and standard deviations over all rows of each of the :func:`training_sets`."""
    return fit_scaler(training_df, columns, ["model_name"], MEAN_INPUTS)


def build_training_vectors(inputs: DataFrame) -> DataFrame:
    """Build feature vectors for both training sets, standardising each set over all of its rows."""
    training_df = training_sets(inputs)
    return assemble_vectors(apply_scaler(training_df, fit_training_scaler(training_df)))


def scale_by_cohort(cohorts: DataFrame, columns: Sequence[str] = INPUTS) -> DataFrame:
    """Standardise the rows to be scored within each split and model."""
    return standardize(cohorts, columns, ["split", "model_name"], MEAN_INPUTS)


def store_training_scaler(inputs: DataFrame, path: str) -> None:
    """Compute and store the means and standard deviations of both training sets."""
    VersionedTable(inputs.sparkSession, path).replace(
        fit_training_scaler(training_sets(inputs)).rows
    )


def load_training_scaler(spark: SparkSession, path: str) -> GroupStatistics:
    """Load the statistics written by :func:`store_training_scaler`."""
    return GroupStatistics(VersionedTable(spark, path).read(), by=["model_name"])


def build_train_inputs(catalog: Catalog) -> DataFrame:
    """Build the model inputs for the train split."""
    return materialize_model_inputs(catalog.only_splits(TRAIN), positions=False)


def training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both training sets as standardised feature vectors with a 0/1 target."""
    vectors = build_training_vectors(build_train_inputs(Catalog(spark, data_dir)))
    return vectors.select(
        "model_name",
        "tconst",
        "features",
        label_as_target(F.col("label")).alias("target"),
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the inputs of the titles to be scored, separately in each split and rating cohort."""
    inputs = materialize_model_inputs(
        Catalog(spark, data_dir).only_splits(*SCORED_SPLITS), positions=False
    )
    return scale_by_cohort(assign_scoring_cohorts(inputs)).select(
        "tconst", "split", "model_name", *INPUTS
    )


def scale_with_train_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the scaler on the training sets, store it, and apply the stored copy to the titles to be scored."""
    inputs = materialize_model_inputs(
        Catalog(spark, data_dir).only_splits(*SPLITS), positions=False
    )
    scaler_path = f"{resolve_output_folder(spark, output_dir)}/scaler"
    store_training_scaler(inputs, scaler_path)
    scaled_df = apply_scaler(
        assign_scoring_cohorts(inputs), load_training_scaler(spark, scaler_path)
    )
    return scaled_df.fillna(0, MODEL_INPUTS[WITHOUT_RATING]).select(
        "tconst", "split", "model_name", *INPUTS
    )


def route_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the titles to be scored as rated and unrated cohorts, and return their union in input order."""
    catalog, output_dir = Catalog(spark, data_dir).only_splits(
        *SCORED_SPLITS
    ), resolve_output_folder(spark, output_dir)
    cohort = F.when(F.isnotnull("rating"), "rated").otherwise("unrated").alias("cohort")
    titles = with_ratings(with_row_pos(catalog.titles), catalog)
    cohorts = materialize(
        titles.select("split", "row_pos", "tconst", cohort, "rating"), "cohorts"
    )
    blocks = sequence_blocks(cohorts, "row_pos")

    def write_cohort(name: str, *drop_columns: str) -> DataFrame:
        cohort_df = cohorts.where(F.col("cohort") == name).drop(*drop_columns)
        numbered_df = add_row_numbers(
            cohort_df, "cohort_pos", by=["split"], order=["row_pos"], blocks=blocks
        )
        return store_by_split(numbered_df, output_dir, name)

    rated_df, unrated_df = run_concurrently(
        spark,
        [lambda: write_cohort("rated"), lambda: write_cohort("unrated", "rating")],
    )
    combined_df = rated_df.unionByName(unrated_df, allowMissingColumns=True).orderBy(
        "split", "row_pos"
    )
    return combined_df.select(
        "split", "row_pos", "tconst", "cohort", "cohort_pos", "rating"
    )
