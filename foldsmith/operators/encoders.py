"""Categorical feature encoders.

An encoding is fitted on all its columns in one aggregation and applied with lookup joins. Windows are never
partitioned by category because of data skew: one gender or city may account for a large fraction of the rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.binding import bind_once
from foldsmith.operators.folds import FOLDS, out_of_fold_value
from foldsmith.operators.lookup import Measured, lookup_join, materialize_and_measure
from foldsmith.operators.ordering import with_row_number
from foldsmith.operators.profiling import melt, columns_by_name, split_overlap

# Sentinel for values that are missing or not present in both the train and test splits.
OTHER_CATEGORY = "-1"

_ENTRY_KEYS = ["column_name", "category"]

# Whole-stage codegen fuses a chain of broadcast joins into one method, and the JVM does not JIT-compile methods
# that are too long. Lambda functions cannot be fused, so inserting one every few joins starts a new method.
_JOINS_PER_METHOD = 10


@dataclass(frozen=True)
class Encoding:
    """A fitted encoding, holding per-value statistics for the named columns in `categories`.

    `entries` has one row per `(column_name, category)`, with the category's `n_rows` and one column per statistic.
    It can be saved like any table and applied to new data.
    """

    categories: Mapping[str, Column]
    entries: Measured
    suffixes: Mapping[str, str] = field(default_factory=dict)

    @property
    def statistics(self) -> list[str]:
        """The names of the statistic columns in `entries`."""
        return [
            name
            for name in self.entries.table.columns
            if name not in (*_ENTRY_KEYS, "n_rows")
        ]

    def renamed(self, **suffixes: str) -> Self:
        """Return a copy that uses the given output column suffixes, keyed by statistic."""
        return replace(self, suffixes=suffixes)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `<name>_<statistic>` for every categorical column and statistic. Unseen values are encoded as null."""
        return apply_encodings(df, [self])


def apply_encodings(df: DataFrame, encodings: Sequence[Encoding]) -> DataFrame:
    """Apply several encodings. Each join adds one struct, and the structs are flattened in one final projection.

    Encodings whose columns are a subset of the first one's share its joins, and must have been fitted on the same rows.
    """
    first, *others = encodings
    mergeable = [
        encoding
        for encoding in others
        if encoding.categories.keys() <= first.categories.keys()
    ]
    if mergeable:
        tables = [
            first.entries.table,
            *[other.entries.table.drop("n_rows") for other in mergeable],
        ]
        first = replace(
            first,
            entries=materialize_and_measure(
                reduce(
                    lambda left, right: left.join(right, _ENTRY_KEYS, "left"), tables
                )
            ),
        )
    encoding_by_column = {
        name: encoding for encoding in [*others, first] for name in encoding.categories
    }

    joined_df = df
    for join_count, (name, encoding) in enumerate(encoding_by_column.items(), start=1):
        stats_struct = F.struct(*encoding.statistics).alias(f"_found_{name}")
        columns = [F.col("category").alias("_category"), "n_rows", stats_struct]
        lookup = encoding.entries.part(F.col("column_name") == name, columns)
        join_key = encoding.categories[name]
        if join_count % _JOINS_PER_METHOD == 0:
            join_key = bind_once(lambda value: value, join_key)
        joined_df = lookup_join(
            joined_df.withColumn("_category", join_key),
            lookup,
            ["_category"],
            frequency="n_rows",
        )
    output_exprs = [
        f"`_found_{name}`.`{statistic}` AS `{name}_{encoding.suffixes.get(statistic, statistic)}`"
        for encoding in encodings
        for name in encoding.categories
        for statistic in encoding.statistics
    ]
    return joined_df.selectExpr(
        *[f"`{column}`" for column in df.columns], *output_exprs
    )


def category_as_string(name: str) -> Column:
    """Cast a column to string, replacing nulls with `OTHER_CATEGORY`. Numeric codes are formatted like '1.0'."""
    return F.coalesce(F.col(name).cast("string"), F.lit(OTHER_CATEGORY))


def category_pairs(columns: Sequence[str]) -> dict[str, Column]:
    """Build a feature cross for every pair of columns, as a struct named `<later>_<earlier>`."""
    return {
        f"{later}_{earlier}": F.struct(
            F.col(later).alias("later"), F.col(earlier).alias("earlier")
        )
        for i, later in reversed(list(enumerate(columns)))
        for earlier in columns[:i]
    }


def overlap_encoding(df: DataFrame, columns: Sequence[str]) -> Encoding:
    """Fit an encoding with each category's `status`, which is 'shared' if it appears in both splits."""
    overlap = split_overlap(df, columns_by_name(columns))
    entries = overlap.select(
        *_ENTRY_KEYS,
        (F.col("train_rows") + F.col("test_rows")).alias("n_rows"),
        "status",
    )
    return Encoding(columns_by_name(columns), materialize_and_measure(entries))


def mask_unshared_categories(
    df: DataFrame, columns: Sequence[str], overlap: Encoding | None = None
) -> DataFrame:
    """Replace nulls and values not present in both splits with `OTHER_CATEGORY` to align training and scoring data.

    The overlap is computed from `df` unless an `overlap_encoding` fitted on another DataFrame is given.
    """
    masked = {
        name: F.when(F.col(f"{name}_status") == "shared", F.col(name)).otherwise(
            OTHER_CATEGORY
        )
        for name in columns
    }
    return (
        (overlap or overlap_encoding(df, columns))
        .apply(df)
        .withColumns(masked)
        .select(*df.columns)
    )


def ordinal_encoding(
    df: DataFrame, columns: Sequence[str], **statistics: Column
) -> Encoding:
    """Fit an encoding with each non-null category's `code` (its zero-based sorted index) and any extra `statistics`.

    Numbers sort numerically and strings by code point. All columns must have the same type.
    """
    return Encoding(
        columns_by_name(columns),
        materialize_and_measure(
            _with_ordinal_codes(
                _aggregate_by_category(df, columns_by_name(columns), **statistics)
            )
        ),
    )


def count_encoding(df: DataFrame, columns: Sequence[str]) -> Encoding:
    """Fit an encoding with each category's `count` and ordinal `code`."""
    return ordinal_encoding(df, columns, count=F.count("*"))


def target_encoding(df: DataFrame, columns: Sequence[str]) -> Encoding:
    """Fit each category's `rate` (unsmoothed mean label) and `code`. A row's own label is included in its rate."""
    return ordinal_encoding(df, columns, rate=F.avg("label"))


def pair_encoding(df: DataFrame, columns: Sequence[str]) -> Encoding:
    """Fit the `count` and `code` of each value pair, for every pair of string columns (named `<later>_<earlier>`).

    Codes are assigned to the values joined by '_', so ('a_b', 'c') and ('a', 'b_c') share a code but not a count.
    """
    pairs = category_pairs(columns)
    pair_key = F.concat_ws("_", "category.later", "category.earlier").alias("category")
    # The collected list is bounded: at most one pair maps to a key for each underscore in that key.
    pair_counts = F.collect_list(F.struct("category", "n_rows", "count")).alias(
        "readings"
    )
    codes_df = _with_ordinal_codes(
        _aggregate_by_category(df, pairs, count=F.count("*"))
        .groupBy("column_name", pair_key)
        .agg(pair_counts)
    )
    return Encoding(
        pairs,
        materialize_and_measure(
            codes_df.select("column_name", F.inline("readings"), "code")
        ),
    )


def diversity_encoding(df: DataFrame, columns: Sequence[str]) -> Encoding:
    """Fit each category's row count and, for every column `b`, its distinct count of `b` and distinct-to-row ratio.

    The statistics are named `in_<b>_count`, `in_<b>_nunique` and `in_<b>_ratio`.
    """
    combinations = df.groupBy(*columns).agg(F.count("*").alias("n_rows"))
    distinct_counts = (
        melt(combinations, columns_by_name(columns), combinations.columns)
        .groupBy(*_ENTRY_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[F.count_distinct(name).alias(name) for name in columns],
        )
    )
    statistics = {}
    for name in columns:
        statistics[f"in_{name}_count"] = F.col("n_rows")
        statistics[f"in_{name}_nunique"] = F.col(name)
        statistics[f"in_{name}_ratio"] = F.col(name) / F.col("n_rows")
    return Encoding(
        columns_by_name(columns),
        materialize_and_measure(distinct_counts.withColumns(statistics).drop(*columns)),
    )


def out_of_fold_encoding(
    df: DataFrame, columns: Sequence[str], folds: int = FOLDS
) -> Encoding:
    """Fit `rate`, an array of each category's out-of-fold mean label per `fold`, null if it has no out-of-fold rows."""
    oof_rates = [
        F.avg(F.when(F.col("fold") != fold, F.col("label"))) for fold in range(folds)
    ]
    return Encoding(
        columns_by_name(columns),
        materialize_and_measure(
            _aggregate_by_category(
                df, columns_by_name(columns), rate=F.array(*oof_rates)
            )
        ),
    )


def with_out_of_fold_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each `out_of_fold_encoding` array with the rate for the row's fold, or the mean if it has no fold."""
    return df.withColumns(
        {f"{name}_rate": out_of_fold_value(F.col(f"{name}_rate")) for name in columns}
    )


def _aggregate_by_category(
    df: DataFrame, categories: Mapping[str, Column], **statistics: Column
) -> DataFrame:
    melted_df = melt(df, categories, df.columns).filter(F.isnotnull("category"))
    aggregates = [aggregate.alias(name) for name, aggregate in statistics.items()]
    return melted_df.groupBy(*_ENTRY_KEYS).agg(
        F.count("*").alias("n_rows"), *aggregates
    )


def _with_ordinal_codes(entries: DataFrame) -> DataFrame:
    return with_row_number(entries, ["column_name"], ["category"], "code")
