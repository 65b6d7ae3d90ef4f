"""Holdout splitting and classifier evaluation metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.functions.labels import cross_entropy, predicted_label

_NUM_HASH_BUCKETS = 2**40


def is_holdout_key(key: str, fraction: float, seed: int) -> Column:
    """Flag a pseudo-random ``fraction`` of the keys. The result depends only on key and seed, not on partitioning."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the holdout share must be between 0 and 1, not {fraction}")
    return (
        F.pmod(F.xxhash64(F.lit("holdout"), F.lit(seed), key), F.lit(_NUM_HASH_BUCKETS))
        < fraction * _NUM_HASH_BUCKETS
    )


def classification_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute loss, accuracy and confusion matrix counts per group from ``probability`` and the boolean ``label``."""
    probability = F.col("probability")
    label = F.col("label")
    predicted = predicted_label(probability)
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg(cross_entropy(probability, label)).alias("loss"),
        F.avg((predicted == label).cast("int")).alias("accuracy"),
        F.count_if(predicted & label).alias("true_pos"),
        F.count_if(predicted & ~label).alias("false_pos"),
        F.count_if(~predicted & ~label).alias("true_neg"),
        F.count_if(~predicted & label).alias("false_neg"),
    )


def class_counts(
    df: DataFrame, column: str, by: Sequence[str], count_as: str
) -> DataFrame:
    """Compute the count, ``share`` and frequency rank (``place``) per group and class. Ties go to the lower class."""
    group_window = Window.partitionBy(*by)
    count = F.col(count_as)
    return (
        df.groupBy(*by, column)
        .agg(F.count("*").alias(count_as))
        .withColumn("share", count / F.sum(count).over(group_window))
        .withColumn(
            "place", F.row_number().over(group_window.orderBy(count.desc(), column))
        )
    )
