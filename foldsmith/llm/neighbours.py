"""Cosine nearest neighbour search using query-aware LSH with collision counting (Huang et al., VLDB 2015).

Unit vectors are sorted along many one-dimensional random projections. A vector collides with a query in each projection
where it falls inside a window centred on the query. Widening the windows replaces rehashing at a larger radius.
Vectors that reach the collision threshold are verified by their exact cosine similarity.

Vectors are partitioned into segments of bounded size, and queries into blocks. A task indexes one segment and
searches it one query block at a time, so neither side is ever fully loaded into memory.
"""

import math
from dataclasses import dataclass
from itertools import accumulate
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.corpus import materialize_table
from foldsmith.llm.segments import (
    Arrays,
    Search,
    deduplicate_by_vec_id,
    pack_segments,
    search_segments,
)

# Number of pages per sorted array. A window includes every page that it overlaps.
_PAGES = 128
# Number of query-vector pairs per collision-counting batch, sized for the CPU cache.
_PAIRS_PER_STEP = 1 << 17

SearchResult = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchSettings:
    """Settings that trade search cost against recall. Radii are Euclidean distances between unit vectors."""

    projections: int = 128
    # Probability that a vector at the search radius misses the collision threshold; it is lower for closer vectors.
    miss_chance: float = 0.03
    # Window half-width, as a multiple of the radius.
    window: float = 1.15
    first_radius: float = 0.125
    growth: float = 2.0
    # Maximum radius of the first pass over all segments, so queries with close neighbours avoid the wide windows.
    near_radius: float = 0.25
    segment_rows: int = 8192
    block_queries: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.first_radius, self.near_radius) <= 0 or self.growth <= 1:
            raise ValueError(
                "the radii must be above 0 and their growth above 1, or a search would never end"
            )

    @property
    def threshold(self) -> int:
        """The highest collision threshold whose miss probability does not exceed `miss_chance`."""
        trials = self.projections
        collision_prob = 2 * NormalDist().cdf(self.window) - 1
        pmf = (
            math.comb(trials, n)
            * collision_prob**n
            * (1 - collision_prob) ** (trials - n)
            for n in range(trials)
        )
        return max(
            sum(
                cumulative_prob <= self.miss_chance
                for cumulative_prob in accumulate(pmf)
            ),
            1,
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query, or all candidates if there are fewer.

    Both tables have `vec_id` and `embedding`. Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the cosine
    similarity in double precision; ties go to the smaller id. A query's candidates are the vectors with the same
    dimension and a different id. Rows with a null id are dropped, as are vectors that are null, zero or contain a null
    or non-finite value. Duplicate ids keep the greatest vector. Other columns are ignored, and empty input returns an
    empty result.
    """
    segments = materialize_table(
        pack_segments(_prepare_vectors(vectors), F.lit(1 / settings.segment_rows))
    )
    pending_queries = _prepare_vectors(queries)
    near_results = materialize_table(
        _search(
            segments,
            pending_queries,
            k,
            settings,
            settings.first_radius,
            settings.near_radius,
        )
    )
    is_resolved = (F.col("rank") == k) & (
        F.col("score") >= 1 - settings.near_radius**2 / 2
    )
    resolved_ids = near_results.filter(is_resolved).select("query_id")
    pending_queries = pending_queries.join(
        resolved_ids.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti"
    )
    # Wider windows contain the narrower ones, so the second pass can skip the radii covered by the first.
    far_results = _search(
        segments,
        pending_queries,
        k,
        settings,
        settings.near_radius * settings.growth,
        math.inf,
    )
    return (
        near_results.join(resolved_ids, "query_id", "left_semi")
        .unionByName(far_results)
        .select("query_id", "rank", "vec_id", "score")
    )


class SegmentIndex:
    """An index of sorted random projections for vectors of the same dimension.

    Each page has a prefix bitmap of the vectors before it, so XORing two bitmaps gives all vectors in a window.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings
    ) -> None:
        self._ids = ids
        self._settings = settings
        self._threshold = settings.threshold
        self._vectors, self._norms = _rescale_vectors(vectors)
        self._directions = np.random.default_rng(settings.seed).normal(
            size=(settings.projections, vectors.shape[1])
        )
        projected = self._directions @ (self._vectors / self._norms[:, None]).T
        order = np.argsort(projected, axis=1)
        # Shift the sorted arrays into disjoint ranges, so one binary search call finds the windows in all of them.
        self._widest = 2 * np.linalg.norm(self._directions, axis=1).max() + 1
        self._origins = 2 * self._widest * np.arange(settings.projections)
        shifted = np.take_along_axis(projected, order, axis=1) + self._origins[:, None]

        pages = np.arange(len(ids)) // math.ceil(len(ids) / _PAGES)
        page_starts = np.flatnonzero(np.diff(pages, prepend=-1))
        self._page_lows = shifted[:, page_starts].ravel()
        self._page_highs = shifted[:, np.roll(page_starts, -1) - 1].ravel()
        bitmaps = np.zeros((len(self._page_lows) + 1, math.ceil(len(ids) / 64)), "<u8")
        for projection_idx, rows in enumerate(order):
            word_indices = (
                1 + projection_idx * len(page_starts) + pages
            ) * bitmaps.shape[1] + rows // 64
            np.add.at(
                bitmaps.ravel(),
                word_indices,
                np.uint64(1) << (rows % 64).astype(np.uint64),
            )
        self._before = np.bitwise_xor.accumulate(bitmaps, out=bitmaps)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        start: float,
        reach: float,
    ) -> SearchResult:
        """Return the query ids, neighbour ids and cosine similarities of the best matches.

        Each query's radius grows from `start` until `k` of the vectors found lie within it, or it equals `reach`.
        """
        batch_size = max(_PAIRS_PER_STEP // len(self._ids), 1)
        batches = (
            slice(offset, offset + batch_size)
            for offset in range(0, len(query_ids), batch_size)
        )
        results = [
            self._search_together(query_ids[batch], queries[batch], k, start, reach)
            for batch in batches
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def _search_together(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        start: float,
        reach: float,
    ) -> SearchResult:
        queries, norms = _rescale_vectors(queries)
        centres = (
            self._directions @ (queries / norms[:, None]).T + self._origins[:, None]
        )
        unverified = query_ids[:, None] != self._ids
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -math.inf)
        active = np.arange(len(queries))
        radii = np.full(len(queries), min(start, reach))
        while len(active):
            half_widths = np.minimum(self._settings.window * radii, self._widest)
            should_verify = (
                self._colliding(centres[:, active], half_widths) & unverified[active]
            )
            unverified[active] ^= should_verify
            for active_idx in np.flatnonzero(should_verify.any(axis=1)):
                query_idx = active[active_idx]
                rows = np.flatnonzero(should_verify[active_idx])
                # Unlike a BLAS product, einsum gives identical vectors identical scores regardless of row position.
                dot_products = np.einsum(
                    "ij,j->i", self._vectors.take(rows, axis=0), queries[query_idx]
                )
                cosines = np.concatenate(
                    [
                        scores[query_idx],
                        dot_products / (self._norms[rows] * norms[query_idx]),
                    ]
                )
                ids[query_idx], scores[query_idx] = _top_k(
                    np.concatenate([ids[query_idx], self._ids[rows]]), cosines, k
                )

            required_radii = np.minimum(
                np.sqrt(np.maximum(2 - 2 * scores[active, -1], 0)), reach
            )
            should_expand = (radii < required_radii) & unverified[active].any(axis=1)
            active = active[should_expand]
            radii = np.minimum(radii * self._settings.growth, required_radii)[
                should_expand
            ]
        is_found = scores > -math.inf
        return (
            np.repeat(query_ids, is_found.sum(axis=1)),
            ids[is_found],
            scores[is_found],
        )

    def _colliding(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the query-vector pairs that reach the collision threshold."""
        windows = self._before.take(
            np.searchsorted(self._page_highs, centres - half_widths), axis=0
        )
        windows ^= self._before.take(
            np.searchsorted(self._page_lows, centres + half_widths, "right"), axis=0
        )
        packed_mask = threshold_bitmaps(windows, self._threshold).view(np.uint8)
        return np.unpackbits(
            packed_mask, axis=1, count=len(self._ids), bitorder="little"
        ).view(bool)


def threshold_bitmaps(bitmaps: np.ndarray, threshold: int) -> np.ndarray:
    """Return the bits that are set in at least `threshold` of the `bitmaps`. The input is overwritten.

    Counts stay bit-sliced and are never unpacked. Full adders reduce three bitmaps to a sum and a carry, until the
    remaining bitmap holds the least significant bit of every count. The carries give the next bit in the same way.
    """
    zeros = np.zeros_like(bitmaps[:1])
    meets_threshold = ~zeros[0]
    for bit in range(max(len(bitmaps), threshold).bit_length()):
        carries = []
        while len(bitmaps) > 1:
            if len(bitmaps) == 2:
                bitmaps = np.concatenate([bitmaps, zeros])
            n_adders = len(bitmaps) // 3
            left = bitmaps[:n_adders]
            right = bitmaps[n_adders : 2 * n_adders]
            bitmaps = bitmaps[2 * n_adders :]
            left ^= right
            right ^= bitmaps[:n_adders]
            right |= left
            bitmaps[:n_adders] ^= left
            # The carry equals the sum bit where all three inputs agree, and is its complement elsewhere.
            right ^= bitmaps[:n_adders]
            carries.append(right)
        meets_threshold = (
            meets_threshold & bitmaps[0]
            if threshold >> bit & 1
            else meets_threshold | bitmaps[0]
        )
        bitmaps = np.concatenate(carries or [zeros])
    return meets_threshold


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` ids and scores in descending score order; ties go to the smaller id."""
    candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    top_indices = candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
    return ids[top_indices], scores[top_indices]


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return materialize_table(
        deduplicate_by_vec_id(
            df.filter(is_finite & F.exists("embedding", lambda x: x != 0))
        )
    )


def _search(
    segments: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings,
    start: float,
    reach: float,
) -> DataFrame:
    """Search every segment for every query, from radius `start` up to `reach`, and rank the combined results."""

    def index_segment(segment: Arrays) -> Search:
        index = SegmentIndex(segment["ids"], segment["vectors"].astype(float), settings)
        return lambda query_ids, matrix: index.search(
            query_ids, matrix.astype(float), k, start, reach
        )

    query_blocks = pack_segments(queries, F.lit(1 / settings.block_queries))
    return search_segments(segments, query_blocks, index_segment, k, "double")


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two and return the scaled vectors and their norms.

    Scaling preserves cosine similarity and avoids overflow or underflow when squaring.
    """
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))
