"""Cross-validation folds, holdout splits and class weights for labelled reports."""

from pyspark.sql import DataFrame, SparkSession

from foldsmith.functions.labels import is_labelled
from foldsmith.operators import folds
from foldsmith.sources.tables import read_table

__all__ = ["stratified_folds", "holdout_split", "class_balance_weights"]

# All report models share these seeds so that a base model's in-fold scores never leak into a stacked model.
FOLD_SEED = 2021
HOLDOUT_SEED = 1


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign labelled reports to five shuffled folds, stratified by label."""
    return folds.with_folds(_read_labelled_reports(spark, data_dir), "id", seed)


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Randomly split labelled reports into training (80%) and holdout (20%) sets."""
    return folds.with_roles(_read_labelled_reports(spark, data_dir), "id", seed)


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled report so that the minority and majority classes have equal total weight."""
    return folds.with_class_weights(_read_labelled_reports(spark, data_dir))


def _read_labelled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "hazard_reports")
        .filter(is_labelled())
        .select("id", "label")
    )
