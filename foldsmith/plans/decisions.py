"""Post-processing shared by the scoring jobs: thresholding scores, reporting metrics and writing predictions.

Input tables must have `label` and `score` columns and be materialized, since they are read more than once.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.labels import apply_threshold, is_labelled
from foldsmith.models.trees import TreeModels, compute_split_importance
from foldsmith.operators.metrics import f1_agg
from foldsmith.operators.ranking import median_cut
from foldsmith.operators.thresholds import search_grid, search_range
from foldsmith.sources.folders import materialize
from foldsmith.sources.outputs import JobFolder


def apply_best_range_threshold(scored: DataFrame, output: JobFolder) -> DataFrame:
    """Add the best-F1 `threshold` for raw scores and the `predicted` class, and write the `decision` report."""
    best = search_range(scored).first()
    return _apply_and_report_threshold(
        scored, best.best_threshold, output, best_f1=best.best_f1
    )


def apply_best_grid_threshold(scored: DataFrame, output: JobFolder) -> DataFrame:
    """Add the best-F1 `threshold` for probabilities and the `predicted` class, and write the `decision` report."""
    grid = search_grid(scored).collect()
    f1_curve = {f"{point.threshold:.2f}": point.f1 for point in grid}
    return _apply_and_report_threshold(
        scored,
        grid[0].best_threshold,
        output,
        best_f1=max(f1_curve.values()),
        f1_by_threshold=f1_curve,
    )


def write_median_threshold_predictions(
    scored: DataFrame, output: JobFolder
) -> tuple[DataFrame, float]:
    """Threshold user scores at the median, write the predictions, and return them with the F1 on labelled users.

    The output name includes the F1's decimal digits to distinguish the results of different models.
    """
    predictions = materialize(median_cut(scored).select(*scored.columns, "category_id"))
    predicted = F.col("category_id")
    f1, positive_rate = predictions.agg(
        f1_agg(predicted), F.avg(F.when(~is_labelled(), predicted))
    ).first()
    output.report("decision", out_of_fold_f1=f1, predicted_positive_share=positive_rate)
    f1_digits = np.format_float_positional(f1, trim="0").partition(".")[2]
    write_user_predictions(predictions, output, f"predictions_{f1_digits}")
    return predictions, f1


def write_user_predictions(
    predictions: DataFrame, output: JobFolder, name: str = "predictions"
) -> None:
    """Write predictions for unlabelled users as CSV with the header `user_id,category_id`."""
    output.write_csv(
        name,
        predictions.filter(~is_labelled()).select(
            F.col("pid").alias("user_id"), "category_id"
        ),
    )


def write_report_predictions(
    predictions: DataFrame, output: JobFolder, name: str = "predictions"
) -> None:
    """Write predictions for unlabelled reports as CSV with the header `id,label`."""
    output.write_csv(
        name,
        predictions.filter(~is_labelled()).select(
            "id", F.col("predicted").alias("label")
        ),
    )


def write_scores(
    scored: DataFrame, output: JobFolder, key: str, *score_cols: str
) -> None:
    """Export cross-fitted scores for stacking: `out_of_fold_scores`, sorted by key, and `unlabelled_scores`."""
    output.write_csv(
        "out_of_fold_scores",
        scored.filter(is_labelled()).select(key, *score_cols).orderBy(key),
    )
    output.write_csv(
        "unlabelled_scores", scored.filter(~is_labelled()).select(key, *score_cols)
    )


def write_importance_report(models: TreeModels, output: JobFolder) -> None:
    """Write the `importance` report: each feature's split counts per fold and their mean, highest first."""
    ranking = compute_split_importance(
        models.to_table(output.spark), models.features
    ).orderBy("importance_rank")
    output.report("importance", features=[row.asDict() for row in ranking.collect()])


def _apply_and_report_threshold(
    scored: DataFrame, threshold: float, output: JobFolder, **metrics: object
) -> DataFrame:
    predicted = apply_threshold(F.col("score"), threshold)
    counts = (
        scored.filter(~is_labelled())
        .agg(F.count_if(predicted == 0), F.count_if(predicted == 1))
        .first()
    )
    output.report(
        "decision",
        threshold=threshold,
        **metrics,
        predicted_class_counts=dict(enumerate(counts)),
    )
    return scored.withColumns({"threshold": F.lit(threshold), "predicted": predicted})
