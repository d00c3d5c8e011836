"""NumPy on the Arrow batches of a table: mapping rows of numbers, and summing a summary of fixed size."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.operators.lookup import get_broadcast_limit
from foldsmith.session import reduce_worker_gc_overhead

_ELEMENTS_PER_BLOCK = 4096


def arrow_to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix of doubles, with NaN for null entries."""
    return (
        vectors.flatten()
        .cast(pa.float64())
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), width)
    )


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column with one list per row."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def rowwise_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """`rows @ matrix`, but unlike a BLAS product it gives equal rows equal results wherever they stand in the batch."""
    return np.einsum("ij,jk->ik", rows, matrix)


def map_vectors(
    vector: Column, width: int, function: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a function from matrices to matrices to an array column of `width` numbers, one row per row."""

    @F.arrow_udf("array<double>")
    def map_batch(vectors: pa.Array) -> pa.Array:
        return matrix_to_arrow(function(arrow_to_matrix(vectors, width)))

    # Naming the column twice also keeps its definition out of the UDF's argument, where nested lambdas fail.
    wrong_width = F.raise_error(f"expected a vector of {width} numbers")
    return map_batch(F.when(F.size(vector) == width, vector).otherwise(wrong_width))


def sum_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """The sum of `summarise(batch)` over a stored table; zeros if it is empty.

    Each task adds up its own batches. If the tasks' sums together exceed the broadcast limit, a shuffle first adds
    them block by block, so what is collected stays bounded however many tasks there are.
    """
    size = math.prod(shape)
    blocks = max(math.ceil(size / _ELEMENTS_PER_BLOCK), 1)
    layout = (blocks, max(math.ceil(size / blocks), 1))

    def sum_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reduce_worker_gc_overhead()
        subtotal = np.zeros(math.prod(layout))
        for batch in batches:
            subtotal[:size] += summarise(batch).ravel()
        yield pa.record_batch(
            {
                "block": np.arange(blocks),
                "numbers": matrix_to_arrow(subtotal.reshape(layout)),
            }
        )

    total = np.zeros(layout)
    subtotals = df.mapInArrow(sum_task, "block bigint, numbers array<double>")
    if df.rdd.getNumPartitions() * total.nbytes > get_broadcast_limit(df.sparkSession):
        added = vector_to_array(Summarizer.sum(array_to_vector(F.col("numbers"))))
        subtotals = subtotals.groupBy("block").agg(added.alias("numbers"))
    for batch in subtotals.toArrow().to_batches():
        np.add.at(
            total,
            batch["block"].to_numpy(),
            arrow_to_matrix(batch["numbers"], layout[1]),
        )
    return total.ravel()[:size].reshape(shape)
