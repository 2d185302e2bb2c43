"""Expressions that convert probabilities to class labels and class counts to shares."""

from pyspark.sql import Column
from pyspark.sql.functions import sqrt, when

from forecourt.axes import CLASSES
from forecourt.functions.numeric import (
    ColumnOrName,
    column,
    infinite_to_zero,
    safe_divide,
)

# Predicted probability threshold for assigning a customer to class 1.
CUTOFF = 0.9

# z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def reaches_cutoff(probability: ColumnOrName, cutoff: float = CUTOFF) -> Column:
    """Return the label used for publishing: 1 if the probability is at or above the cutoff."""
    return (column(probability) >= cutoff).cast("int")


def exceeds_cutoff(probability: ColumnOrName, cutoff: float = CUTOFF) -> Column:
    """Return the label used for evaluation: 1 if the probability is strictly above the cutoff."""
    return (column(probability) > cutoff).cast("int")


def valid_label_or_null(label: ColumnOrName) -> Column:
    """Return the label if it is 0 or 1, otherwise null."""
    return when(column(label).isin(*CLASSES), column(label))


def positive_class_share(
    negative_count: ColumnOrName, positive_count: ColumnOrName
) -> Column:
    """Return class 1's share of the total count. Null if the total is zero, and never infinite."""
    return infinite_to_zero(
        safe_divide(positive_count, column(negative_count) + column(positive_count))
    )


def wilson_interval(share: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Return the Wilson score interval for a share of ``n`` customers. Valid for small ``n``."""
    centre = n * share + z**2 / 2
    margin = z * sqrt(n * share * (1 - share) + z**2 / 4)
    lower = when(share == 0, 0.0).otherwise((centre - margin) / (n + z**2))
    upper = when(share == 1, 1.0).otherwise((centre + margin) / (n + z**2))
    return lower, upper
