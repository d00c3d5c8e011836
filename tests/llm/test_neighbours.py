"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldsmith.llm import jobs
from foldsmith.llm.neighbours import (
    SearchSettings,
    SegmentIndex,
    nearest_neighbours,
    threshold_bitmaps,
)
from foldsmith.llm.segments import pack_segments, search_segments
from foldsmith.sources.tables import create_small_table
from tests.support import collect_sorted_rows


def make_vector_table(spark, rows):
    return create_small_table(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).selectExpr("*", "1 AS score", "2 AS rank")


def assert_high_recall(result_pdf, vectors, query_ids, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    assert sorted(set(result_pdf.query_id)) == list(query_ids)
    for query_id, rows in result_pdf.sort_values("rank").groupby("query_id"):
        cosines = unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -math.inf
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(rows.score, cosines[rows.vec_id], atol=1e-14)
        hits += len(set(rows.vec_id) & set(np.argsort(-cosines)[:k]))
    assert hits >= 0.95 * k * len(query_ids)


def test_recall_over_many_segments_and_blocks(spark):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(40, 32)).repeat(10, axis=0) + rng.normal(
        0, 0.05, (400, 32)
    )
    vectors = np.vstack([clustered, rng.normal(size=(1600, 32))]) * rng.uniform(
        0.1, 10, (2000, 1)
    )
    df = make_vector_table(spark, enumerate(vectors.tolist()))
    settings = SearchSettings(segment_rows=700, block_queries=30)
    result_df = nearest_neighbours(df, df.where("vec_id % 25 = 0"), 5, settings)
    assert_high_recall(result_df.toPandas(), vectors, range(0, 2000, 25), 5)


def test_each_segment_is_opened_once_across_query_blocks(spark):
    df = make_vector_table(spark, [(n, [float(n)]) for n in range(200)])
    open_count = spark.sparkContext.accumulator(0)

    def open_segment(segment):
        open_count.add(1)
        return lambda ids, _: (
            ids,
            np.full(len(ids), segment["ids"][0]),
            np.zeros(len(ids)),
        )

    segments, blocks = (pack_segments(df, F.lit(1 / num_rows)) for num_rows in (50, 10))
    assert (
        len(search_segments(segments, blocks, open_segment, 9, "double").collect())
        == 4 * 200
    )
    assert open_count.value == 4


def test_job_has_high_recall(spark, small_dir):
    vectors = np.stack(
        pd.read_parquet(f"{small_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    ).astype(float)
    assert_high_recall(
        jobs.search_embeddings(spark, small_dir).toPandas(),
        vectors,
        range(0, len(vectors), 50),
        5,
    )


def test_skips_vectors_below_collision_threshold():
    vectors = np.random.default_rng(2).normal(size=(500, 64))
    vectors[7] = vectors[0] + 0.01
    index = SegmentIndex(np.arange(500), vectors, SearchSettings())
    assert index.search(np.array([0]), vectors[:1], k=500, start=0.125, reach=0.5)[
        1
    ].tolist() == [7]


@pytest.mark.parametrize("count", [1, 2, 3, 4, 7, 8, 100, 128])
def test_threshold_bitmaps_matches_naive_bit_count(count):
    bits = np.random.default_rng(count).random((count, 3, 128)) < np.linspace(0, 1, 128)
    for threshold in range(count + 2):
        actual = threshold_bitmaps(np.packbits(bits, axis=2).view(np.uint64), threshold)
        np.testing.assert_array_equal(
            np.unpackbits(actual.view(np.uint8), axis=1), bits.sum(axis=0) >= threshold
        )


def test_batched_search_matches_single_query_search():
    rng = np.random.default_rng(3)
    ids = np.arange(3000)
    vectors = rng.normal(size=(500, 16)).repeat(6, axis=0) + rng.normal(
        size=(3000, 16)
    ) * (ids[:, None] / 1000)
    index = SegmentIndex(ids, vectors, SearchSettings())
    query_ids = ids[::25]
    unbatched = [
        index.search(query_id, vectors[query_id], 5, 0.125, math.inf)
        for query_id in query_ids[:, None]
    ]
    np.testing.assert_array_equal(
        index.search(query_ids, vectors[query_ids], 5, 0.125, math.inf),
        np.hstack(unbatched),
    )


@pytest.mark.parametrize(
    "change", [{"first_radius": 0}, {"near_radius": 0}, {"growth": 1}]
)
def test_rejects_non_increasing_search_radius(change):
    with pytest.raises(ValueError, match="never end"):
        SearchSettings(**change)


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    valid = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e300, 0.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
        (5, [1.0]),
    ]
    df = make_vector_table(
        spark, [*valid, (None, [1.0, 0.0]), *enumerate(invalid, start=10)]
    )
    result_df = nearest_neighbours(df, df.where("vec_id = 1 OR vec_id >= 5"), 5)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, -1.0),
    ]


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    df = make_vector_table(spark, [(vec_id, [0.3, -0.7, 0.2]) for vec_id in range(200)])
    result_df = nearest_neighbours(
        df, df.where("vec_id IN (1, 199)"), 2, SearchSettings(segment_rows=50)
    )
    assert [row[:3] for row in collect_sorted_rows(result_df)] == [
        (1, 1, 0),
        (1, 2, 2),
        (199, 1, 0),
        (199, 2, 1),
    ]


def test_empty_input(spark):
    assert (
        nearest_neighbours(
            make_vector_table(spark, []), make_vector_table(spark, []), 5
        ).count()
        == 0
    )
