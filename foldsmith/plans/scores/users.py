"""Evaluation metrics and purchase predictions computed from a tag-sequence classifier's per-fold scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.labels import is_labelled
from foldsmith.operators import metrics, ranking, thresholds
from foldsmith.operators.pooling import clean_model_outputs
from foldsmith.plans.decisions import write_median_threshold_predictions
from foldsmith.sources.folders import materialize
from foldsmith.sources.outputs import JobFolder
from foldsmith.sources.tables import read_table

__all__ = [
    "user_score_ranks",
    "approx_median_cut",
    "user_score_metrics",
    "user_fold_log_loss",
    "threshold_grid_search",
    "publish_user_predictions",
]


def user_score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by score within each split and flag those in the top half."""
    ranked_df = ranking.median_cut(materialize(_scored_users(spark, data_dir)))
    return ranked_df.select("pid", "split", "score", "score_rank", "category_id")


def approx_median_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled users as buyers or non-buyers, thresholding at the approximate median to avoid a sort."""
    unlabelled_df = _scored_users(spark, data_dir).filter(~is_labelled()).drop("label")
    return ranking.approximate_median_cut(materialize(unlabelled_df))


def user_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC on labelled users, plus the confusion matrix, precision, recall, F1 and error rate at 0.5."""
    return metrics.binary_metrics(_scored_users(spark, data_dir))


def user_fold_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss and accuracy of each fold's model on the labelled users it scored."""
    log_loss_df = metrics.log_loss(_scored_users(spark, data_dir, "fold"), ["fold"])
    return log_loss_df.withColumnRenamed("n_rows", "n_users")


def threshold_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 on labelled users at thresholds 0.10, 0.15, ..., 0.95 and identify the best threshold."""
    return thresholds.search_grid(_scored_users(spark, data_dir))


def publish_user_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict purchases for unlabelled users with a median threshold, and report that rule's F1 on labelled users.

    Writes the `predictions_<F1 digits>` CSV directory and the `decision` report.
    """
    output = JobFolder.create(spark, output_dir, "publish_user_predictions")
    predictions_df, f1 = write_median_threshold_predictions(
        materialize(_scored_users(spark, data_dir)), output
    )
    unlabelled_df = predictions_df.filter(~is_labelled())
    return unlabelled_df.select(
        F.col("pid").alias("user_id"), "category_id", F.lit(f1).alias("oof_f1")
    )


def _scored_users(spark: SparkSession, data_dir: str, *group_cols: str) -> DataFrame:
    """Return `(pid, label, score)` for users with a profile, averaging valid scores by `pid` and any `group_cols`."""
    outputs_df = clean_model_outputs(
        read_table(spark, data_dir, "user_scores"), "score"
    )
    scores_df = outputs_df.groupBy("pid", *group_cols).agg(
        F.avg("score").alias("score")
    )
    return (
        read_table(spark, data_dir, "user_profiles")
        .select("pid", "label")
        .join(scores_df, "pid")
    )
