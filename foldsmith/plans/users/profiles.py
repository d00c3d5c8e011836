"""Data profiling for the user table, including comparisons of its train and test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.labels import is_labelled
from foldsmith.functions.lists import parse_integers
from foldsmith.operators import profiling
from foldsmith.operators.encoders import category_as_string
from foldsmith.plans.users.columns import PLACES_AND_DEVICES, parse_tags
from foldsmith.sources.tables import read_table

__all__ = [
    "user_column_profile",
    "label_balance",
    "user_value_counts",
    "category_split_overlap",
    "approx_split_cardinality",
    "tag_list_length_range",
    "tag_list_length_density",
]


def user_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count, non-null count and distinct count for each split and column."""
    return profiling.profile_columns(read_table(spark, data_dir, "user_profiles"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled row count and positive rate for users and for reports.

    The rate determines the decision rule: balanced classes can use a median threshold, while imbalanced classes
    need a threshold search.
    """

    def count_labels(dataset: str, table: str) -> DataFrame:
        return profiling.label_counts(read_table(spark, data_dir, table)).select(
            F.lit(dataset).alias("dataset"), "*"
        )

    return count_labels("users", "user_profiles").unionByName(
        count_labels("reports", "hazard_reports")
    )


def user_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts of gender, age and phone model for labelled users, ranked by count and by value."""
    labelled_df = read_table(spark, data_dir, "user_profiles").filter(is_labelled())
    category_cols = {
        "gender": category_as_string("gender"),
        "age": category_as_string("age"),
        "model": F.col("model"),
    }
    return profiling.value_counts(labelled_df, category_cols).withColumnRenamed(
        "count", "n_users"
    )


def category_split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each location and device value occurs in both splits or only one, making it unusable by a model."""
    users_df = read_table(spark, data_dir, "user_profiles")
    overlap_df = profiling.split_overlap(
        users_df, profiling.columns_by_name(PLACES_AND_DEVICES)
    )
    return overlap_df.withColumnsRenamed(
        {"train_rows": "train_users", "test_rows": "test_users"}
    )


def approx_split_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of locations, devices and tags per split, for sizing vocabularies and encoders."""
    array_cols = {name: F.array(name) for name in PLACES_AND_DEVICES} | {
        "tagid": parse_tags()
    }
    return profiling.approximate_cardinality(
        read_table(spark, data_dir, "user_profiles"), array_cols
    )


def tag_list_length_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum tag list length and the number of unparseable lists per split."""
    return profiling.length_range(
        read_table(spark, data_dir, "user_profiles"), parse_integers(F.col("tagid"))
    )


def tag_list_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of tag list lengths per split, evaluated at 200 points for plotting."""
    return profiling.length_density(
        read_table(spark, data_dir, "user_profiles"), parse_integers(F.col("tagid"))
    )
