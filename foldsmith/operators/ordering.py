"""Running totals, row numbers and top-k selection that scale to groups of any size.

A window function processes each group in a single task. To avoid that bottleneck, groups are split into ordered
buckets: the window runs within each bucket, and the totals of the preceding buckets are added as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldsmith.sources.folders import materialize


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    *,
    bucket: Column | None = None,
) -> DataFrame:
    """Add `running_<col>` (including the current row) and the group's `total_<col>` for each of `value_cols`.

    `order_by` must be unique within each group. By default, buckets come from range partitioning on it and are
    materialized so that task retries cannot see different sampled boundaries. To skip that step, pass an evenly
    distributed `bucket` expression that is non-decreasing in the sort order.
    """
    df = df.withColumn("_group", F.struct(*by) if by else F.lit(0))
    if bucket is None:
        df = materialize(
            df.repartitionByRange(*by, *order_by).withColumn(
                "_bucket", F.spark_partition_id()
            )
        )
    else:
        df = df.withColumn("_bucket", bucket)

    bucket_keys = ["_group", "_bucket"]
    group_window = Window.partitionBy("_group").orderBy("_bucket")
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        df.groupBy(*bucket_keys)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            *bucket_keys,
            *[
                F.coalesce(F.sum(name).over(preceding_buckets), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in value_cols
            ],
            *[
                F.sum(name).over(all_buckets).alias(f"total_{name}")
                for name in value_cols
            ],
        )
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_sums = df.withColumns(
        {f"running_{name}": F.sum(name).over(bucket_window) for name in value_cols}
    )
    # A sort-merge join reuses the window's shuffle and sort. Without the hint, Spark may broadcast the large side.
    joined = partial_sums.join(offsets.hint("merge"), bucket_keys)
    running_totals = {
        f"running_{name}": F.col(f"_before_{name}") + F.col(f"running_{name}")
        for name in value_cols
    }
    return joined.withColumns(running_totals).drop(
        *bucket_keys, *[f"_before_{name}" for name in value_cols]
    )


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    start: int = 0,
    bucket: Column | None = None,
) -> DataFrame:
    """Add a consecutive `bigint` row number within each group, starting at `start`."""
    numbered = with_running_totals(
        df.withColumn("_row", F.lit(1)), by, order_by, ["_row"], bucket=bucket
    )
    return numbered.select(
        *df.columns, (F.col("running__row") + (start - 1)).alias(output_col)
    )


def join_by_position(
    left: DataFrame,
    left_order: Sequence[str],
    right: DataFrame,
    right_order: Sequence[str],
) -> DataFrame:
    """Full outer join two tables on `row_no` in their given sort orders, padding the shorter one with nulls."""
    numbered = with_row_number(left, [], left_order, "row_no")
    return numbered.join(
        with_row_number(right, [], right_order, "row_no"), "row_no", "full"
    )


def top_k_per_group(
    df: DataFrame,
    k: int,
    weight: Column,
    tiebreaker: str,
    rank_col: str,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` rows per group by descending `weight`, with a one-based rank in `rank_col`.

    Ties are broken by ascending `tiebreaker`. Each task keeps only its local top `k` before the shuffle.
    """
    if by:
        rank = F.row_number().over(
            Window.partitionBy(*by).orderBy(weight.desc(), tiebreaker)
        )
        return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)
    entry = F.struct(
        (-weight).alias("lightness"),
        F.col(tiebreaker).alias("tie"),
        F.struct(*df.columns).alias("row"),
    )
    top_k = (
        df.orderBy(weight.desc(), tiebreaker)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_k.select(F.posexplode("entries.row")).select(
        "col.*", (F.col("pos") + 1).alias(rank_col)
    )
