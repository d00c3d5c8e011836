"""Average pooling of item vectors into one vector per row, and of model outputs into one score per row."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.functions.labels import is_finite
from foldsmith.operators.lookup import Measured, lookup_join, measure_table


@dataclass(frozen=True)
class ItemVectors:
    """A materialized `(item, vec)` lookup table with vectors of dimension `width`."""

    entries: Measured
    width: int

    @classmethod
    def of(cls, table: DataFrame, item_col: str, width: int) -> Self:
        """Load item vectors from the `item_col` and `vec` columns of a materialized table."""
        return cls(
            measure_table(table.select(F.col(item_col).alias("item"), "vec")), width
        )


def mean_pool(
    df: DataFrame, keys: Sequence[str], items: Column, vectors: ItemVectors
) -> DataFrame:
    """Average each row's item vectors, returning `(*keys, known, vec)`.

    `known` counts the items that have a vector. `vec` is their mean, or the zero vector if there are none.
    """
    return weighted_pool(
        df.select(*keys, F.explode_outer(items).alias("item")),
        keys,
        [F.lit(1.0)],
        vectors,
    )


def weighted_pool(
    items_df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[Column],
    vectors: ItemVectors,
) -> DataFrame:
    """Like `mean_pool`, but takes one row per `item`; `vec` concatenates one weighted mean for each of `weights`.

    Items without a vector are excluded from both numerator and denominator. Using a plain sum per dimension allows
    map-side aggregation, so only the aggregates are shuffled. A shuffle join, however, spreads each key's items across
    partitions, where partial sums for multiple weights would be larger than the vectors themselves. In that case the
    rows are repartitioned by key first.
    """
    weight_cols = {
        f"_weight_{i}": F.when(F.isnotnull("vec"), weight)
        for i, weight in enumerate(weights)
    }
    joined = lookup_join(items_df, vectors.entries, ["item"]).withColumns(weight_cols)
    if len(weights) > 1 and not vectors.entries.fits:
        joined = joined.select(*keys, "vec", *weight_cols).repartition(*keys)
    mean_exprs = (
        f"coalesce(try_divide(sum({name} * vec[{i}]), sum({name})), 0D)"
        for name in weight_cols
        for i in range(vectors.width)
    )
    return joined.groupBy(*keys).agg(
        F.count("vec").alias("known"), F.expr(f"array({', '.join(mean_exprs)}) AS vec")
    )


def clean_model_outputs(outputs: DataFrame, value_col: str) -> DataFrame:
    """Drop null, NaN and infinite model outputs and deduplicate the remaining rows."""
    return outputs.filter(is_finite(F.col(value_col))).distinct()


def pool_outputs(outputs: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `(*keys, n_folds, n_outputs, score)`, averaging over each `fold`'s windows, then over available folds."""
    fold_scores = (
        clean_model_outputs(outputs, value_col)
        .groupBy(*keys, "fold")
        .agg(F.avg(value_col).alias("score"), F.count("*").alias("n_outputs"))
    )
    return fold_scores.groupBy(*keys).agg(
        F.count("*").cast("int").alias("n_folds"),
        F.sum("n_outputs").alias("n_outputs"),
        F.avg("score").alias("score"),
    )
