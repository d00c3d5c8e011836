"""Exact top-k inner product search over integer vectors, using vector-approximation files (Weber et al., VLDB 1998).

Each dimension is split into roughly equal-frequency cells, and each vector is approximated by its cells. Scanning the
approximations gives a lower and an upper bound for every score. Exact vectors are then read in descending order of
upper bound, until no remaining candidate can reach the k-th best score.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.llm import arrays
from foldsmith.llm.corpus import materialize_table
from foldsmith.llm.segments import (
    Arrays,
    deduplicate_by_vec_id,
    pack_segments,
    search_segments,
)
from foldsmith.sources.folders import write_table

CELL_BITS = 6
# Approximate number of values in each vector segment and each query block.
VALUES_PER_SEGMENT = 1 << 20
VALUES_PER_BLOCK = 1 << 18

# Number of (query, vector) pairs whose bounds are held in memory at once.
_PAIRS_PER_SCAN = 1 << 20

HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS numbers FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.numbers, other.numbers)])::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def quantize_vector(vector: Column, scale: int) -> Column:
    """Compute `floor(scale * x)` per element in double precision; null if it is null, non-finite or overflows int64."""

    def quantize(element: Column) -> Column:
        product = element.cast("double") * scale
        return F.when(F.abs(product) < 2.0**63, F.floor(product))

    return F.transform(vector, quantize)


@dataclass(frozen=True)
class ApproximationFile:
    """A persisted index of vector segments and their approximations, built once and searchable from any session.

    Vectors and queries have a `vec_id` and an integer `embedding`. Rows with a null id, a null vector or a null element
    are dropped. Duplicate ids are resolved by keeping the greatest vector. Other columns are ignored, and an empty
    table on either side gives an empty result.
    """

    segments: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str,
        bits: int = CELL_BITS,
        numbers: int = VALUES_PER_SEGMENT,
    ) -> Self:
        """Approximate every vector using `bits` bits per dimension, and write the index to a new path."""
        segments = pack_segments(
            _prepare_vectors(vectors),
            _capacity_fraction(numbers),
            partial(approximate, bits=bits),
        )
        return cls(write_table(segments, path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an index written by `build`."""
        return cls(spark.read.parquet(path))

    def search(
        self, queries: DataFrame, k: int, numbers: int = VALUES_PER_BLOCK
    ) -> DataFrame:
        """Return up to `k` highest inner products per query, as `query_id`, `rank`, `vec_id` and `score`.

        Candidates are vectors with the same dimension as the query and a different id. Ranks start at 1, and ties go to
        the smaller id. A score that overflows 64 bits raises an error, as in Spark's own arithmetic.
        """
        blocks = pack_segments(
            _prepare_vectors(queries), _capacity_fraction(numbers), _downcast_vectors
        )
        return search_segments(
            self.segments, blocks, lambda data: Segment(data, k).search, k, "bigint"
        )


def approximate(ids: np.ndarray, vectors: np.ndarray, bits: int) -> Arrays:
    """Build a segment's arrays: each vector's `cells`, the cell bounds `lows` and `highs`, and the exact vectors.

    `copy_numbers` holds, for each vector, the number of duplicates with a smaller id.
    """
    sorted_values = np.sort(vectors.T)
    boundaries = sorted_values[:, np.arange(1 << bits) * len(ids) >> bits]
    cells = np.empty(vectors.shape, np.min_scalar_type((1 << bits) - 1))
    highs = np.empty_like(boundaries)
    for dimension, (values, lows) in enumerate(zip(sorted_values, boundaries)):
        cells[:, dimension] = np.searchsorted(lows, vectors[:, dimension], "right") - 1
        highs[dimension] = values[
            np.append(np.searchsorted(values, lows[1:]), len(ids)) - 1
        ]

    _, group_ids, counts = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    copy_numbers = np.empty(len(ids), np.int32)
    copy_numbers[np.argsort(group_ids.ravel(), kind="stable")] = arrays.concat_ranges(
        np.zeros_like(counts), counts
    )
    return {
        "cells": cells,
        "lows": boundaries,
        "highs": highs,
        "copy_numbers": copy_numbers,
        **_downcast_vectors(ids, vectors),
    }


class Segment:
    """Top-k search over a single segment. `reads` counts the exact vectors read."""

    def __init__(self, data: Arrays, k: int) -> None:
        self._file, self._k, self.reads = data, k, 0
        # Keep the first k + 1 duplicates of a vector: ties go to smaller ids, and at most one is the query itself.
        self._rows = np.flatnonzero(data["copy_numbers"] <= k)
        self._ids, cells = data["ids"][self._rows], data["cells"][self._rows].T
        lows, highs = (
            np.take_along_axis(data[bound].astype(float), cells, axis=1)
            for bound in ("lows", "highs")
        )
        self._middles = (highs + lows) / 2
        # Widen the cells by more than the worst-case rounding error, so the bounds also hold beyond 53 bits.
        self._radii = (highs - lows) / 2 + (np.abs(highs) + np.abs(lows)) * (
            len(cells) + 4
        ) * np.finfo(float).eps

    @cached_property
    def _vectors(self) -> np.ndarray:
        return self._file["vectors"]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and exact scores of each query's top-k matches."""
        batch_size = max(_PAIRS_PER_SCAN // len(self._ids), 1)
        results = []
        for start in range(0, len(query_ids), batch_size):
            ids = query_ids[start : start + batch_size]
            batch = queries[start : start + batch_size].astype(np.int64)
            query_idx, rows, scores = self._refine(batch, *self._scan(ids, batch))
            results.append((ids[query_idx], self._ids[rows], scores))
        return tuple(map(np.concatenate, zip(*results)))

    def _scan(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, row, upper bound) for pairs reaching the k-th lower bound, highest first per query."""
        estimates = queries.astype(float) @ self._middles
        errors = np.abs(queries).astype(float) @ self._radii
        is_self_match = query_ids[:, None] == self._ids
        estimates[is_self_match] = -np.inf
        kth = min(self._k, len(self._ids))
        kth_lower_bounds = np.partition(estimates - errors, -kth, axis=1)[:, -kth]
        estimates += errors
        query_idx, rows = np.nonzero(
            (estimates >= kth_lower_bounds[:, None]) & ~is_self_match
        )
        bounds = estimates[query_idx, rows]
        order = np.lexsort((-bounds, query_idx))
        return query_idx[order], rows[order], bounds[order]

    def _refine(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        rows: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Score each query's candidates in growing batches, until the next upper bound is below its k-th score."""
        offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1))
        cursors = offsets[:-1].copy()
        stops = offsets[1:]
        batch_size = self._k
        top_k = np.empty((3, 0), np.int64)
        kth_scores = np.full(len(queries), -np.inf)
        active = np.flatnonzero(cursors < stops)
        while len(active):
            sizes = np.minimum(batch_size, stops[active] - cursors[active])
            batch = arrays.concat_ranges(cursors[active], sizes)
            scores = _inner_products(
                queries[query_idx[batch]], self._vectors[self._rows[rows[batch]]]
            )
            self.reads += len(batch)

            top_k = np.hstack([top_k, [query_idx[batch], rows[batch], scores]])
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
            kth_scores[top_k[0, ranks == self._k]] = top_k[2, ranks == self._k]
            top_k = top_k[:, ranks <= self._k]

            cursors[active] += sizes
            active = active[cursors[active] < stops[active]]
            active = active[bounds[cursors[active]] >= kth_scores[active]]
            batch_size = min(
                2 * batch_size, max(_PAIRS_PER_SCAN // (queries.size + 1), self._k)
            )
        return top_k


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products. Integer sums wrap around, so results are exact as long as the total fits."""
    if np.abs(np.einsum("ij,ij->i", left, right, dtype=float)).max() >= 2.0**63:
        raise OverflowError("an inner product does not fit into 64 bits")
    return np.einsum("ij,ij->i", left, right)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    int_vectors = df.select("vec_id", F.col("embedding").cast("array<bigint>"))
    return materialize_table(
        deduplicate_by_vec_id(int_vectors.filter(F.forall("embedding", F.isnotnull)))
    )


def _capacity_fraction(numbers: int) -> Column:
    return (F.size("embedding") + 1) / numbers


def _downcast_vectors(ids: np.ndarray, vectors: np.ndarray) -> Arrays:
    return {
        "ids": ids,
        "vectors": vectors.astype(
            np.min_scalar_type(-1 - np.abs(vectors).max(initial=0))
        ),
    }
