"""Assemble feature columns into a single array column for model input."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from foldsmith.models.bin_spans import compute_bin_spans
from foldsmith.operators.batches import arrow_to_matrix
from foldsmith.operators.encoders import Encoding
from foldsmith.operators.lookup import measure_table, check_collect_limit
from foldsmith.operators.ordering import with_row_number
from foldsmith.operators.profiling import melt
from foldsmith.sources.folders import materialize

# MLlib trees reject missing values. A sentinel below all real values can be split off or grouped with the lowest ones.
MISSING = -1e30


@dataclass(frozen=True)
class FeatureSpace:
    """Feature `names` in array order, with `categories` mapping each categorical feature to its cardinality."""

    names: Sequence[str]
    categories: Mapping[str, int | None] = field(default_factory=dict)

    @classmethod
    def of_column(cls, df: DataFrame, column_name: str = "features") -> Self:
        """Read the feature space from a column's metadata."""
        attributes = df.schema[column_name].metadata["ml_attr"]["attrs"]
        numeric = attributes.get("numeric", [])
        nominal = attributes.get("nominal", [])
        sorted_attributes = sorted(numeric + nominal, key=lambda attr: attr["idx"])
        categories = {attr["name"]: attr.get("num_vals") for attr in nominal}
        return cls([attr["name"] for attr in sorted_attributes], categories)

    @property
    def metadata(self) -> dict[str, Any]:
        """The feature space as MLlib column metadata."""
        attributes: dict[str, list] = {}
        for feature_idx, name in enumerate(self.names):
            cardinality = (
                {"num_vals": self.categories[name]} if self.categories.get(name) else {}
            )
            attr_type = "nominal" if name in self.categories else "numeric"
            attributes.setdefault(attr_type, []).append(
                {"idx": feature_idx, "name": name, **cardinality}
            )
        return {"ml_attr": {"attrs": attributes, "num_attrs": len(self.names)}}


@dataclass(frozen=True)
class Binning:
    """Ascending bin `edges` for numeric features, by feature index. A value's bin is the number of edges below it."""

    space: FeatureSpace
    edges: Mapping[int, np.ndarray]

    @classmethod
    def fit(cls, df: DataFrame, n_rows: int, max_bins: int) -> Self:
        """Fit up to `max_bins` equal-frequency bins per feature, using exact value counts over all rows.

        If a feature has at most `max_bins` distinct values, each gets its own bin regardless of frequency.
        """
        space = FeatureSpace.of_column(df)
        edges_by_feature = {
            feature_idx: []
            for feature_idx, name in enumerate(space.names)
            if name not in space.categories
        }
        spans = compute_bin_spans(
            df, len(space.names), list(edges_by_feature), n_rows, max_bins
        )
        for ((feature_idx, _), (_, lower)), (
            (next_feature_idx, _),
            (upper, _),
        ) in pairwise(sorted(spans.items())):
            if feature_idx == next_feature_idx:
                # The midpoint of two adjacent doubles may round up to the larger one.
                edges_by_feature[feature_idx].append(
                    min(lower / 2 + upper / 2, math.nextafter(upper, lower))
                )
        return cls(
            space,
            {
                feature_idx: np.array(edges)
                for feature_idx, edges in edges_by_feature.items()
            },
        )

    def bins(self, features: pa.Array) -> np.ndarray:
        """Return one row per feature of bin indices (numeric) or codes (categorical), in the smallest dtype that fits."""
        columns = arrow_to_matrix(features, len(self.space.names)).T
        binned = np.empty(columns.shape, self._bin_type)
        for feature_idx, values in enumerate(columns):
            binned[feature_idx] = (
                np.searchsorted(self.edges[feature_idx], values)
                if feature_idx in self.edges
                else values
            )
        return binned

    @property
    def _bin_type(self) -> np.dtype:
        return np.min_scalar_type(
            max([*map(len, self.edges.values()), *self.space.categories.values()])
        )


def numbers(columns: Sequence[str]) -> Column:
    """Combine numeric columns into one `array<double>`."""
    return F.array(*columns).cast("array<double>")


def build_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize a lookup table mapping each column's distinct values, including null, to a 1-based `number`."""
    counts_df = (
        melt(df, _null_safe_category_keys(columns))
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_rows"))
    )
    return materialize(
        with_row_number(counts_df, ["column_name"], ["category"], "number", start=1)
    )


def assemble_features(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    codes_df: DataFrame | None = None,
) -> DataFrame:
    """Keep `passthrough_cols` and assemble all other columns into a `features` array with `FeatureSpace` metadata.

    The input is materialized first because training reads it many times. An array column yields one feature per
    element and must have the same length in every row. `categorical_cols` are encoded with `codes_df`, which defaults
    to `build_category_codes` on the input; unseen values are encoded as 0.
    """
    df, cardinalities = materialize(df), {}
    if categorical_cols:
        df, cardinalities = _encode_categories(
            df,
            categorical_cols,
            (
                build_category_codes(df, categorical_cols)
                if codes_df is None
                else codes_df
            ),
        )
    return df.select(
        *passthrough_cols,
        feature_array(df, df.drop(*passthrough_cols).columns, cardinalities),
    )


def feature_array(
    df: DataFrame,
    columns: Sequence[str],
    cardinalities: Mapping[str, int] | None = None,
) -> Column:
    """Build the `features` column from `columns` of a materialized DataFrame: scalars first, then array elements."""
    array_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, ArrayType)
    ]
    scalar_cols = [name for name in columns if name not in array_cols]
    array_sizes = df.select(*map(F.size, array_cols)).first() if array_cols else None

    feature_names = scalar_cols + [
        f"{name}_{i}"
        for name, size in zip(array_cols, array_sizes or ())
        for i in range(size)
    ]
    scalars_sql = ", ".join(
        f"coalesce(CAST(`{name}` AS double), {MISSING}D)" for name in scalar_cols
    )
    parts = [F.expr(f"array({scalars_sql})"), *map(F.col, array_cols)]
    features = F.concat(*[part.cast("array<double>") for part in parts])
    return features.alias(
        "features", metadata=FeatureSpace(feature_names, cardinalities or {}).metadata
    )


def _null_safe_category_keys(columns: Sequence[str]) -> dict[str, Column]:
    """Wrap each column in a struct so that null groups and joins like any other value."""
    return {
        name: F.struct(F.col(name).cast("string").alias("text")) for name in columns
    }


def _encode_categories(
    df: DataFrame, columns: Sequence[str], codes_df: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    max_codes = dict(codes_df.groupBy("column_name").agg(F.max("number")).collect())
    check_collect_limit(
        8 * sum(max_codes.values()),
        "a number for each value of the unordered categories",
    )
    code_exprs = {name: F.coalesce(f"{name}_number", F.lit(0)) for name in columns}
    encoded_df = (
        Encoding(_null_safe_category_keys(columns), measure_table(codes_df))
        .apply(df)
        .withColumns(code_exprs)
        .select(*df.columns)
    )
    return encoded_df, {name: max_codes.get(name, 0) + 1 for name in columns}
