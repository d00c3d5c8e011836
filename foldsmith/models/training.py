"""Partitioning and prior examples for the training data of iterative learners."""

import math

from pyspark.sql import DataFrame, SparkSession

from foldsmith.sources.tables import create_small_table

_VALUES_PER_TASK = 2_000_000
_VALUES_PER_COEFFICIENT = 32
_FEWEST_PACKED_VALUES = 2_000_000
_MOST_PACKED_VALUES = 64_000_000


def training_partitions(
    spark: SparkSession, num_values: int, min_partitions: int = 2, coefficients: int = 0
) -> int:
    """Return the partition count for a table of `num_values` values that is scanned hundreds of times.

    The count scales with the data size; with more partitions, task startup overhead would dominate. Each task also
    sends a gradient for all of the model's `coefficients` on every pass, so it must read many times that many values.
    """
    return max(
        math.ceil(
            num_values / max(_VALUES_PER_TASK, _VALUES_PER_COEFFICIENT * coefficients)
        ),
        min_partitions,
    )


def block_partitions(spark: SparkSession, num_values: int) -> int:
    """Return the partition count for byte-packed values, adding a wave of tasks only when partitions are full."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(num_values / (_MOST_PACKED_VALUES * cores))
    return max(min(math.ceil(num_values / _FEWEST_PACKED_VALUES), waves * cores), 1)


def prior_examples(spark: SparkSession) -> DataFrame:
    """Return one `(label, fold)` row per class. The rows belong to no fold, so every fit includes them.

    With neutral features they act as a weak prior, preventing empty fits and infinite scores for a missing class.
    """
    return create_small_table(spark, [(0, -1), (1, -1)], "label int, fold int")
