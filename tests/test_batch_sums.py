"""Tests for garbage collection overhead in the short passes of iterative training."""

import gc

import numpy as np

from foldsmith.operators.batches import sum_batches


def test_worker_excludes_library_objects_from_gc(spark):
    def count_rows_and_gc_objects(batch):
        return np.array([len(batch), len(gc.get_objects())])

    row_count, gc_object_count = sum_batches(
        spark.range(0, 10, numPartitions=1), count_rows_and_gc_objects, (2,)
    )
    assert row_count == 10 and gc_object_count < 21_000
