"""Fold assignment, holdout splits and class weights for labelled training data.

Rows are ordered by a seeded hash of their key, so assignments depend only on the keys, labels and seed, and split
sizes are exact rather than approximate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.labels import is_labelled
from foldsmith.functions.vectors import mean
from foldsmith.operators.ordering import with_row_number
from foldsmith.session import get_shuffle_partitions

FOLDS = 5
FIT = "fit"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"


def with_folds(df: DataFrame, key: str, seed: int, folds: int = FOLDS) -> DataFrame:
    """Add a stratified `fold` column, null for unlabelled rows. Fold sizes differ by at most one within each label."""
    fold = F.when(is_labelled(), F.col("_turn") % folds).cast("int")
    return _with_stratum_index(df, key, seed, F.col("label")).select(
        *df.columns, fold.alias("fold")
    )


def out_of_fold_value(fold_values: Column) -> Column:
    """Return the value for the row's `fold`, or the mean across folds if `fold` is null.

    `fold_values` is an array with one value per fold, each fitted with that fold held out.
    """
    return F.when(F.isnull("fold"), mean(fold_values)).otherwise(
        F.get(fold_values, F.col("fold"))
    )


def with_roles(df: DataFrame, key: str, seed: int, one_in: int = 5) -> DataFrame:
    """Add `role`: 'holdout' for one in `one_in` labelled rows (rounded up), 'fit' for the rest, or 'unlabelled'."""
    role = (
        F.when(~is_labelled(), UNLABELLED)
        .when(F.col("_turn") % one_in == 0, HOLDOUT)
        .otherwise(FIT)
    )
    return _with_stratum_index(df, key, seed, is_labelled()).select(
        *df.columns, role.alias("role")
    )


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        df.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    )


def with_class_weights(df: DataFrame) -> DataFrame:
    """Return labelled rows with `class_size` and a `weight` that sums to the majority class size in each class."""
    n_negative, n_positive = class_sizes(df)
    class_size = (
        F.when(F.col("label") == 1, n_positive).otherwise(n_negative).cast("bigint")
    )
    weight = F.try_divide(F.lit(max(n_negative, n_positive)), class_size)
    return df.filter(is_labelled()).withColumns(
        {"class_size": class_size, "weight": weight}
    )


def _with_stratum_index(
    df: DataFrame, key: str, seed: int, stratum: Column
) -> DataFrame:
    """Add `_turn`, the zero-based row number within each stratum, ordered by a seeded hash of the key.

    The leading bits of the hash provide evenly sized buckets that preserve the sort order.
    """
    hashed = df.withColumns(
        {"_stratum": stratum, "_draw": F.xxhash64(F.lit(seed).cast("bigint"), key)}
    )
    bucket_bits = (8 * get_shuffle_partitions(df.sparkSession)).bit_length()
    return with_row_number(
        hashed,
        ["_stratum"],
        ["_draw", key],
        "_turn",
        bucket=F.shiftright("_draw", 64 - bucket_bits),
    )
