"""Tests for the context manager that temporarily overrides Spark session settings."""

from contextlib import ExitStack

import pytest
from pyspark.errors import IllegalArgumentException

from foldsmith.session import session_settings

SETTING_NAME = "spark.foldsmith.example"


def test_overlapping_contexts_can_exit_in_fifo_order(spark):
    with ExitStack() as stack:
        with session_settings(spark, {SETTING_NAME: "first"}):
            stack.enter_context(session_settings(spark, {SETTING_NAME: "second"}))
        assert spark.conf.get(SETTING_NAME) == "second"
    assert spark.conf.get(SETTING_NAME, None) is None


def test_invalid_value_preserves_outer_settings(spark):
    with session_settings(spark, {SETTING_NAME: "outer"}):
        invalid_settings = {
            SETTING_NAME: "inner",
            "spark.sql.shuffle.partitions": "many",
        }
        with pytest.raises(IllegalArgumentException), session_settings(
            spark, invalid_settings
        ):
            pass
        assert spark.conf.get(SETTING_NAME) == "outer"
