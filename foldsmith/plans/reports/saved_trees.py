"""Inference and analysis jobs for pretrained gradient-boosted tree models of report quality. No training is done."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.labels import apply_threshold, is_labelled
from foldsmith.functions.vectors import mean
from foldsmith.models.explanation import Explanation
from foldsmith.models.features import numbers
from foldsmith.models.stopping import best_step
from foldsmith.models.trees import TreeModels, compute_split_importance
from foldsmith.operators.copying import PAIR_FEATURES
from foldsmith.plans.reports.words import copying_features
from foldsmith.sources.folders import materialize
from foldsmith.sources.outputs import JobFolder
from foldsmith.sources.tables import read_table, create_small_table

__all__ = [
    "saved_tree_scores",
    "saved_tree_importance",
    "saved_tree_early_stop",
    "explain_report_scores",
]


def saved_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's probability that a report is low quality, their mean, and the prediction at 0.5."""
    scored_df = with_tree_scores(
        copying_features(spark, data_dir), read_saved_trees(spark, data_dir)
    )
    return scored_df.select("id", "fold_scores", "score", "predicted")


def saved_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved models' features by mean split count."""
    return compute_split_importance(read_table(spark, data_dir, "saved_trees"))


def saved_tree_early_stop(
    spark: SparkSession, data_dir: str, patience: int = 10
) -> DataFrame:
    """Return each saved model's AUC on labelled reports after every tree, and its best early-stopping iteration."""
    models = read_saved_trees(spark, data_dir)
    labelled_df = copying_features(spark, data_dir).filter(is_labelled())
    rows = []
    for fold, curve in models.learning_curves(
        labelled_df, numbers(PAIR_FEATURES), "auc"
    ).items():
        tree_numbers = list(models.folds[fold])
        best_tree_no = (
            None if None in curve else tree_numbers[best_step(curve, patience)]
        )
        rows += [
            (fold, tree_no, auc, best_tree_no)
            for tree_no, auc in zip(tree_numbers, curve)
        ]
    return create_small_table(
        spark, rows, "fold int, tree_no int, auc double, best_tree_no int"
    )


def explain_report_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose each report's `margin` (mean log-odds across saved models) into `base` plus feature contributions.

    Writes the `nodes` table with per-node cover and gain, and the `importance` report with per-feature totals.
    """
    output = JobFolder.create(spark, output_dir, "explain_report_scores")
    models = read_saved_trees(spark, data_dir)
    features_col = F.col("values")
    features_df = materialize(
        copying_features(spark, data_dir).select(
            "id", numbers(PAIR_FEATURES).alias("values")
        )
    )
    explanation = Explanation.fit(models, features_df, features_col)
    output.write_table("nodes", explanation.node_table(spark))
    output.report("importance", features=explanation.importance())
    return features_df.select(
        "id",
        F.lit(explanation.base).alias("base"),
        explanation.contributions(features_col).alias("contributions"),
        F.coalesce(mean(models.margins(features_col)), F.lit(0.0)).alias("margin"),
    )


def read_saved_trees(spark: SparkSession, data_dir: str) -> TreeModels:
    """Load the saved tree models, which take the 12 text-overlap features as input."""
    return TreeModels.from_table(
        read_table(spark, data_dir, "saved_trees"), PAIR_FEATURES
    )


def with_tree_scores(features_df: DataFrame, models: TreeModels) -> DataFrame:
    """Add the models' `fold_scores`, their mean `score` and the `predicted` class."""
    scored_df = features_df.withColumn(
        "fold_scores", models.probabilities(numbers(models.features))
    )
    scored_df = scored_df.withColumn("score", mean(F.col("fold_scores")))
    return scored_df.withColumn("predicted", apply_threshold(F.col("score"), 0.5))
