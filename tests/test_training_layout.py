"""Tests that partitioning keeps the gradients sent per training pass small relative to the input."""

from foldsmith.models.training import training_partitions


def test_wide_model_uses_fewer_larger_partitions(spark):
    num_values, num_coefficients = 1 << 30, 1 << 18
    assert (
        training_partitions(spark, num_values, coefficients=num_coefficients)
        * num_coefficients
        == num_values / 32
    )
    assert training_partitions(
        spark, num_values, coefficients=100
    ) == training_partitions(spark, num_values)
