"""Binary classification metrics for evaluating `score` against `label`. All metrics ignore unlabelled rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.functions.binding import constant_array
from foldsmith.functions.labels import apply_threshold, f1_score, is_labelled, share
from foldsmith.operators.ordering import with_running_totals
from foldsmith.operators.ranking import average_rank

# Clip probabilities this far from 0 and 1 so that log loss stays finite for confidently wrong predictions.
_PROBABILITY_MARGIN = 1e-7


def count_labels_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` per key."""
    return (
        df.filter(is_labelled())
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("label") == 1).alias("positives"),
            F.count_if(F.col("label") == 0).alias("negatives"),
        )
    )


def f1_agg(predicted: Column) -> Column:
    """Return an aggregate expression for the positive-class F1 score of a 0/1 prediction."""
    label = F.col("label")
    return f1_score(
        F.count_if(predicted + label == 2),
        F.count_if(predicted > label),
        F.count_if(predicted < label),
    )


def accuracy_agg(predicted: Column) -> Column:
    """Return an aggregate expression for the accuracy of a 0/1 prediction over the labelled rows."""
    return F.avg((predicted == F.col("label")).cast("int"))


def roc_auc(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC `auc` per group.

    This is the fraction of (positive, negative) pairs that are ranked correctly, with ties counting as half.
    """
    return _cumulative_label_counts(df, by).groupBy(*by).agg(_auc_agg().alias("auc"))


def binary_metrics(
    df: DataFrame, threshold: float = 0.5, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix at `threshold`, the derived metrics for class 1, and the exact AUC."""
    predicted_positive = F.col("score") >= threshold

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))

    tp = sum_if("positives", predicted_positive)
    fp = sum_if("negatives", predicted_positive)
    fn = sum_if("positives", ~predicted_positive)
    tn = sum_if("negatives", ~predicted_positive)
    metrics = {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "precision": share(tp, tp + fp),
        "recall": share(tp, tp + fn),
        "f1": f1_score(tp, fp, fn),
        "accuracy": share(tp + tn, tp + fp + fn + tn),
        "error_rate": share(fp + fn, tp + fp + fn + tn),
        "auc": _auc_agg(),
    }
    return (
        _cumulative_label_counts(df, by)
        .groupBy(*by)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )


def log_loss(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, `log_loss` (mean cross-entropy) and `accuracy` at a 0.5 threshold for probability scores."""
    probability = F.least(
        F.greatest("score", F.lit(_PROBABILITY_MARGIN)), F.lit(1 - _PROBABILITY_MARGIN)
    )
    return (
        df.filter(is_labelled())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(
                -F.log(
                    F.when(F.col("label") == 1, probability).otherwise(1 - probability)
                )
            ).alias("log_loss"),
            accuracy_agg(apply_threshold(F.col("score"), 0.5)).alias("accuracy"),
        )
    )


def approximate_auc(
    df: DataFrame, by: Sequence[str], n_quantiles: int = 2_000
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and `approx_auc` per group in one pass, shuffling only quantile sketches.

    The AUC is computed from evenly spaced quantiles of each class's scores. Each class's distribution is approximated
    with an error below `1 / n_quantiles`, so the AUC error is below `2 / n_quantiles`.
    """
    levels = constant_array(
        [(i + 0.5) / n_quantiles for i in range(n_quantiles)], "double"
    )
    sketches = (
        df.filter(is_labelled())
        .groupBy(*by, "label")
        .agg(
            F.count("*").alias("size"),
            F.percentile_approx("score", levels, 5 * n_quantiles).alias("scores"),
        )
    )
    is_positive = F.col("label") == 1
    score_counts = (
        sketches.select(*by, "label", "size", F.explode("scores").alias("score"))
        .groupBy(*by, "score")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.max(F.when(is_positive, F.col("size")).otherwise(0)).alias("n_positive"),
            F.max(F.when(~is_positive, F.col("size")).otherwise(0)).alias("n_negative"),
        )
    )
    score_window = Window.partitionBy(*by).orderBy("score")
    return (
        score_counts.withColumn(
            "running_negatives", F.sum("negatives").over(score_window)
        )
        .groupBy(*by)
        .agg(
            F.max("n_positive").alias("n_positive"),
            F.max("n_negative").alias("n_negative"),
            _auc_agg().alias("approx_auc"),
        )
    )


def label_correlation(df: DataFrame) -> DataFrame:
    """Return one row with `n_rows` and the `pearson` and `spearman` correlations (null if score or label is constant).

    The ranks of a 0/1 label are a linear function of the label, so only the score needs ranking. `df` is scanned twice.
    """
    has_variance = (F.min("score") < F.max("score")) & (F.min("label") < F.max("label"))

    def correlate(name: str) -> Column:
        return F.when(
            has_variance,
            F.try_divide(
                F.covar_pop(name, "label"), F.stddev_pop(name) * F.stddev_pop("label")
            ),
        )

    return average_rank(df.filter(is_labelled())).agg(
        F.count("*").alias("n_rows"),
        correlate("score").alias("pearson"),
        correlate("score_rank").alias("spearman"),
    )


def _cumulative_label_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_running_totals(
        count_labels_by_key(df, [*by, "score"]), by, ["score"], ["negatives"]
    )


def _auc_agg() -> Column:
    """Return an aggregate expression for AUC over one row per score, using the Mann-Whitney U statistic.

    Each positive contributes 1 for every negative with a lower score and 0.5 for every tied negative.
    """
    u_statistic = F.sum(
        F.col("positives") * (F.col("running_negatives") - F.col("negatives") / 2)
    )
    return F.try_divide(
        u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
    )
