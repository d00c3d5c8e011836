"""Profile a table before modelling and compare its labelled and unlabelled splits.

Each profile covers all its columns in a single scan by unpivoting them into `(column_name, category)` rows that are
aggregated map-side.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.functions.labels import is_labelled, split_name
from foldsmith.operators.ordering import with_row_number

_DIGEST_LENGTH = 64
_MIN_DENSITY = 1e-15


def melt(
    df: DataFrame,
    categories: Mapping[str, Column],
    id_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot `categories` into `(column_name, category)` rows, retaining `id_cols`."""
    pairs = [
        F.struct(F.lit(name).alias("column_name"), value.alias("category"))
        for name, value in categories.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*pairs)))


def columns_by_name(columns: Sequence[str]) -> dict[str, Column]:
    """Map each column name to its `Column`, for use as `categories`."""
    return {name: F.col(name) for name in columns}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the data type and the row, non-null and distinct counts per split and column.

    Null counts as one distinct value.
    """

    def to_grouping_key(name: str) -> Column:
        # Replace long strings with their SHA-256 digest to reduce shuffle size.
        text = F.col(name).cast("string")
        return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
            F.sha2(text, 256)
        )

    melted = melt(
        df,
        {name: to_grouping_key(name) for name in df.columns},
        [split_name().alias("split")],
    )
    types = F.create_map(
        *[F.lit(text) for name_and_type in df.dtypes for text in name_and_type]
    )
    counts = melted.groupBy("split", "column_name", "category").count()
    return counts.groupBy(
        "split", "column_name", types[F.col("column_name")].alias("data_type")
    ).agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(F.col("category").isNotNull(), F.col("count")).otherwise(0)).alias(
            "n_filled"
        ),
        F.count("*").alias("n_distinct"),
    )


def label_counts(df: DataFrame) -> DataFrame:
    """Return one row with the labelled, unlabelled and positive counts and the positive rate among labelled rows."""
    return df.agg(
        F.count("label").alias("n_labelled"),
        F.count_if(~is_labelled()).alias("n_unlabelled"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.avg("label").alias("positive_rate"),
    )


def value_counts(df: DataFrame, categories: Mapping[str, Column]) -> DataFrame:
    """Return the `count` of each non-null category, with its one-based `count_rank` and `value_rank` per column."""
    counts = (
        melt(df, categories)
        .dropna(subset="category")
        .groupBy("column_name", "category")
        .count()
    )
    ranked = with_row_number(
        counts, ["column_name"], [F.desc("count"), "category"], "count_rank", start=1
    )
    return with_row_number(ranked, ["column_name"], ["category"], "value_rank", start=1)


def split_overlap(df: DataFrame, categories: Mapping[str, Column]) -> DataFrame:
    """Return `train_rows`, `test_rows` and `status` ('shared', 'train_only' or 'test_only') per non-null category."""
    counts = (
        melt(df, categories, ["label"])
        .dropna(subset="category")
        .groupBy("column_name", "category")
        .agg(
            F.count_if(is_labelled()).alias("train_rows"),
            F.count_if(~is_labelled()).alias("test_rows"),
        )
    )
    status = F.when(F.col("test_rows") == 0, "train_only").when(
        F.col("train_rows") == 0, "test_only"
    )
    return counts.withColumn("status", status.otherwise("shared"))


def approximate_cardinality(
    df: DataFrame, array_cols: Mapping[str, Column], precision: int = 14
) -> DataFrame:
    """Compute `n_values` and `approx_distinct` over non-null array elements, per split and overall (split 'all').

    Only HyperLogLog sketches of `2 ** precision` buckets are shuffled. The default precision has a 0.8% standard error.
    """
    # Hashing gives all arrays the same element type and preserves empty strings, which the sketch would skip.
    hashed = {
        name: F.transform(F.array_compact(items), lambda x: F.xxhash64(x))
        for name, items in array_cols.items()
    }
    exploded = melt(df, hashed, [split_name().alias("split")]).withColumn(
        "entry", F.explode_outer("category")
    )
    sketches = exploded.groupBy("split", "column_name").agg(
        F.count("entry").alias("n_values"),
        F.hll_sketch_agg("entry", precision).alias("sketch"),
    )
    return (
        sketches.withColumn("split", F.explode(F.array("split", F.lit("all"))))
        .groupBy("split", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def length_range(df: DataFrame, items: Column) -> DataFrame:
    """Return the non-null and null array counts and the minimum and maximum array length per split."""
    return (
        _length_counts(df, items)
        .groupBy("split")
        .agg(
            F.sum(
                F.when(F.col("length").isNotNull(), F.col("count")).otherwise(0)
            ).alias("n_lists"),
            F.sum(F.when(F.col("length").isNull(), F.col("count")).otherwise(0)).alias(
                "n_unreadable"
            ),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )


def length_density(df: DataFrame, items: Column, n_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate of array lengths per split, using Scott's rule for the bandwidth.

    The evenly spaced grid extends three bandwidths beyond the minimum and maximum length. After the initial count,
    only distinct lengths are processed. These remain few even for large tables, because `m` distinct lengths require
    at least `m * (m - 1) / 2` array elements.
    """
    length = F.col("length")
    count = F.col("count")
    sample_size = F.col("size")
    split_window = Window.partitionBy("split")
    # Give null arrays no weight instead of filtering them out: Spark would push the filter down and parse twice.
    counts = _length_counts(df, items).withColumn(
        "count", F.when(length.isNotNull(), count)
    )
    stats_df = counts.withColumns(
        {
            "size": F.sum(count).over(split_window),
            "mean": F.sum(count * length).over(split_window)
            / F.sum(count).over(split_window),
            "shortest": F.min(length).over(split_window),
            "longest": F.max(length).over(split_window),
        }
    ).filter(F.col("shortest") < F.col("longest"))
    variance = F.sum(count * (length - F.col("mean")) ** 2).over(split_window) / (
        sample_size - 1
    )
    bandwidth_df = stats_df.withColumn(
        "bandwidth", F.sqrt(variance) * sample_size**-0.2
    )

    bandwidth = F.col("bandwidth")
    start = F.col("shortest") - 3 * bandwidth
    stop = F.col("longest") + 3 * bandwidth
    grid = bandwidth_df.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
    )
    grid = grid.withColumn(
        "x", start + F.col("point_no") * (stop - start) / (n_points - 1)
    )
    kernel = F.exp(-0.5 * ((F.col("x") - length) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    density = F.sum(kernel * count / sample_size)
    return grid.groupBy("split", "point_no", "bandwidth", "x").agg(
        F.when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density")
    )


def _length_counts(df: DataFrame, items: Column) -> DataFrame:
    return df.groupBy(
        split_name().alias("split"), F.array_size(items).alias("length")
    ).count()
