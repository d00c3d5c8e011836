"""Tests that lookup joins match regular joins, broadcast only tables of measured size, and mitigate key skew."""

import pytest
from pyspark.sql import functions as F

from foldsmith.operators import lookup as lookups
from foldsmith.operators.lookup import (
    collect_small,
    lookup_join,
    measure_table,
    materialize_and_measure,
)
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share one join key and another third have a null key."""
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 1_000
    )
    return spark.range(30_000).withColumn("key", join_key)


@pytest.fixture(scope="module")
def entries(rows):
    return materialize_and_measure(
        rows.where("key < 900")
        .groupBy("key")
        .count()
        .withColumn("value", -F.col("key"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("frequency", [None, "count"])
def test_lookup_join_matches_regular_join(rows, entries, either_size, how, frequency):
    joined_df = lookup_join(rows, entries, ["key"], how, frequency=frequency)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(entries.table, "key", how).select(*joined_df.columns)
    )


@pytest.mark.parametrize("frequency", [None, "count"])
def test_hot_and_null_keys_do_not_skew_partitions(
    rows, entries, as_if_large, frequency
):
    joined_df = lookup_join(rows, entries, ["key"], frequency=frequency)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    rows_per_partition = (
        joined_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    )
    assert rows_per_partition.max() < 2 * rows_per_partition.mean()


def test_small_table_is_joined_without_shuffle(rows, entries):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookup_join(rows, entries, ["key"])
    )


def test_size_counts_nested_values_before_compression(spark):
    nested_df = spark.range(100).select(
        F.array(F.struct(F.repeat(F.lit("x"), 10_000).alias("text"))).alias("texts")
    )
    assert 1_000_000 < materialize_and_measure(nested_df).size < 1_100_000
    assert measure_table(nested_df.limit(0)).size == 0


def test_collect_small_rejects_oversized_table(rows, monkeypatch):
    monkeypatch.setattr(lookups, "COLLECT_LIMIT", 1_000)
    with pytest.raises(ValueError, match="the rows would take"):
        collect_small(rows, "the rows")
