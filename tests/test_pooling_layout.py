"""Tests that pooling with multiple weights shuffles vectors rather than the much wider partial sums."""

from pyspark.sql import functions as F

from foldsmith.operators.pooling import ItemVectors, weighted_pool
from tests.support import collect_sorted_rows


def test_joined_rows_are_repartitioned_before_partial_aggregation(
    spark, as_if_large, capsys
):
    vectors = ItemVectors.of(
        spark.createDataFrame([("a", [4.0, 0.0]), ("b", [0.0, 4.0])], ["item", "vec"]),
        "item",
        2,
    )
    items_df = spark.createDataFrame(
        [(1, "a", 3.0), (1, "b", 1.0), (2, "c", 1.0)], ["key", "item", "weight"]
    )
    pooled_df = weighted_pool(items_df, ["key"], [F.lit(1.0), F.col("weight")], vectors)
    pooled_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("partial_sum") < plan.index("Exchange")
    assert collect_sorted_rows(pooled_df) == [
        (1, 2, [2, 2, 3, 1]),
        (2, 0, [0, 0, 0, 0]),
    ]
