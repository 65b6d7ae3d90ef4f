"""Score thresholding, label encoding and loss for binary classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.5

# Probabilities are clipped to [epsilon, 1 - epsilon] to keep the loss finite.
PROBABILITY_EPSILON = 1e-7


def predicted_label(score: Column, threshold: float = THRESHOLD) -> Column:
    """Return false for scores below the threshold and true otherwise, including for NaN and null."""
    return F.when(score < threshold, False).otherwise(True)


def label_as_target(label: Column) -> Column:
    """Encode a label as 1 or 0, preserving nulls."""
    return label.cast("int")


def format_label(label: Column) -> Column:
    """Format a label as the string ``True`` or ``False``."""
    return F.when(label, "True").otherwise("False")


def cross_entropy(probability: Column, label: Column) -> Column:
    """Compute the binary cross-entropy of a prediction using the natural logarithm."""
    clipped = F.least(
        F.greatest(probability, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    return -F.ln(F.when(label, clipped).otherwise(1 - clipped))
