"""Tests for encodings, time statistics and sequences on handcrafted data, and for the assembled user features."""

import statistics
from functools import reduce

import pandas as pd
import pytest
from pyspark.sql import functions as F
from foldsmith.operators import encoders
from foldsmith.operators.pooling import ItemVectors, mean_pool
from tests.support import collect_sorted_rows


def test_count_encoding_uses_code_point_order_and_applies_to_new_rows(spark):
    encoding = encoders.count_encoding(
        spark.createDataFrame([["10"], ["9"], ["-1"], ["𠀀"], ["ｚ"], ["9"]], ["c"]),
        ["c"],
    )
    new_df = spark.createDataFrame([["9"], ["𠀀"], ["unseen"], [None]], "c string")
    assert collect_sorted_rows(encoding.apply(new_df)) == [
        (None, None, None),
        ("9", 2, 2),
        ("unseen", None, None),
        ("𠀀", 1, 4),
    ]


def test_out_of_fold_rates_exclude_own_fold(spark):
    rows = [
        ("a", 1, 0),
        ("a", 1, 0),
        ("a", 0, 0),
        ("a", 0, 1),
        ("a", None, None),
        ("b", 1, 0),
        ("b", None, None),
    ]
    df = spark.createDataFrame(rows, "c string, label int, fold int")
    rates_df = encoders.with_out_of_fold_rates(
        encoders.out_of_fold_encoding(df, ["c"], folds=2).apply(df), ["c"]
    )
    assert collect_sorted_rows(rates_df.drop("label").distinct()) == [
        ("a", None, 1 / 3),
        ("a", 0, 0.0),
        ("a", 1, 2 / 3),
        ("b", None, None),
        ("b", 0, None),
    ]


HISTORIES = [
    [10, 10, 40],
    [1_712_000_000_001] * 7,
    [1_712_000_000_000, 1_712_000_000_001, 1_712_000_000_001, 1_712_000_000_003],
    [0] + [1_712_000_000_000] * 999,
    [-(2**63), 2**63 - 1, 5],
    [2**63 - 1] * 3,
]


def test_mean_pool_ignores_unknown_items(spark):
    vectors_df = spark.createDataFrame(
        [("a", [2.0, 4.0]), ("zero", [0.0, 0.0])], ["word", "vec"]
    )
    item_lists_df = spark.createDataFrame(
        [(1, ["a", "z"]), (2, ["z"]), (3, ["a", "zero"])], ["key", "items"]
    )
    pooled_df = mean_pool(
        item_lists_df, ["key"], F.col("items"), ItemVectors.of(vectors_df, "word", 2)
    )
    assert collect_sorted_rows(pooled_df) == [
        (1, 1, [2.0, 4.0]),
        (2, 0, [0.0, 0.0]),
        (3, 2, [1.0, 2.0]),
    ]
