"""Label, split and score expressions. Labelled rows form the training split; unlabelled rows are to be scored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def is_labelled() -> Column:
    """Return whether the row's `label` is non-null."""
    return F.col("label").isNotNull()


def split_name() -> Column:
    """Return 'train' for labelled rows and 'test' otherwise."""
    return F.when(is_labelled(), TRAIN).otherwise(TEST)


def is_finite(value: Column) -> Column:
    """Return whether the value is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def apply_threshold(score: Column, threshold: Column | float) -> Column:
    """Return class 1 for scores at or above the threshold and class 0 for scores below it."""
    return (score >= threshold).cast("int")


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic (sigmoid) function."""
    return 1 / (1 + F.exp(-log_odds))


def share(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute positive-class F1 from true positives, false positives and false negatives; 0 if all are zero."""
    return share(2 * tp, 2 * tp + fp + fn)
