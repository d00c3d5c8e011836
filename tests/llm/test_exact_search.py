"""Test ApproximationFile search against a brute-force scan of all query-vector pairs."""

import math

import duckdb
import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldsmith.llm import jobs
from foldsmith.llm.exact_search import (
    HIGHEST_INNER_PRODUCTS_SQL,
    ApproximationFile,
    Segment,
    approximate,
    quantize_vector,
)
from foldsmith.sources.tables import create_small_table
from tests.llm.corpora import CLASHING_COLUMNS
from tests.support import assert_same_table, collect_sorted_rows


def brute_force_search(vectors, query_ids, k):
    results = []
    for query_id in sorted(query_ids):
        query = vectors[query_id]
        candidates = {
            key: vector
            for key, vector in vectors.items()
            if key != query_id and len(vector) == len(query)
        }
        ranking = sorted(
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in candidates.items()
        )
        results += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranking[:k], start=1)
        ]
    return results


def search_segment(matrix, num_queries, k, bits):
    ids = np.arange(len(matrix))
    segment = Segment(approximate(ids, matrix, bits), k)
    actual = list(
        zip(
            *(
                column.tolist()
                for column in segment.search(ids[:num_queries], matrix[:num_queries])
            )
        )
    )
    expected = brute_force_search(
        dict(enumerate(matrix.tolist())), range(num_queries), k
    )
    assert actual == [(query_id, key, score) for query_id, _, key, score in expected]
    return segment.reads / num_queries


def make_quantized_vector_table(spark, rows):
    df = create_small_table(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).coalesce(3)
    clashing_cols = [
        F.lit("clash").alias(name)
        for name in (*CLASHING_COLUMNS, "width", "segment", "query_id")
    ]
    return df.select(
        "vec_id",
        quantize_vector(F.col("embedding"), 256).alias("embedding"),
        *clashing_cols,
    )


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 40),
    st.integers(0, 5),
    st.sampled_from([1, 3, 200, 10**9]),
    st.integers(1, 7),
    st.integers(0, 9),
)
def test_segment_search_is_exact_for_any_shape_range_and_bit_width(
    size, dim, max_abs, k, bits
):
    search_segment(
        np.random.default_rng(size).integers(-max_abs, max_abs + 1, (size, dim)),
        size,
        k,
        bits,
    )


def test_distinguishes_scores_beyond_float64_precision():
    search_segment(
        np.column_stack(
            [np.full(50, 2**31), np.random.default_rng(0).integers(-3, 4, 50)]
        ),
        50,
        3,
        6,
    )


def test_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        search_segment(np.full((2, 2), 2**31), 2, 1, 6)


def test_reads_few_exact_vectors_despite_many_duplicates():
    matrix = np.random.default_rng(1).normal(0, 32, (6000, 32)).astype(np.int64)
    matrix[::3] = matrix[0]
    assert (
        search_segment(matrix, 20, 5, bits=6)
        < 100
        < search_segment(matrix, 20, 5, bits=2)
    )


def test_reopened_index_handles_edge_cases_across_segments_and_blocks(spark, tmp_path):
    rng = np.random.default_rng(2)
    valid = {key: rng.normal(0, 0.01, 3).tolist() for key in range(-20, 150)}
    valid |= {key: [0.5, -0.5, 0.25] for key in range(150, 230)}
    valid |= {
        230: [0.0, 0.0, 0.0],
        231: [1.0],
        232: [-1e-9],
        233: [],
        234: [],
        235: [1.0, 2.0],
        236: [1e12, 0.0, 1.0],
    }
    invalid = [
        None,
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [-math.inf, 1.0, 1.0],
        [1e300, 0.0, 0.0],
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, start=300),
        (None, [9.0] * 3),
        (7, valid[7]),
        (8, [-5.0] * 3),
    ]
    df = make_quantized_vector_table(spark, rows)
    path = str(tmp_path / "file")
    assert ApproximationFile.build(df, path, bits=3, numbers=150).segments.count() > 6
    result_df = ApproximationFile.open(spark, path).search(df, 4, numbers=300)
    quantized = {
        key: [math.floor(256 * x) for x in vector] for key, vector in valid.items()
    }
    assert collect_sorted_rows(result_df) == brute_force_search(quantized, quantized, 4)


@pytest.mark.parametrize(
    ("vectors", "queries"),
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_returns_no_rows_without_candidates_or_queries(
    spark, tmp_path, vectors, queries
):
    index = ApproximationFile.build(
        make_quantized_vector_table(spark, vectors), str(tmp_path / "file")
    )
    assert index.search(make_quantized_vector_table(spark, queries), 5).collect() == []


def test_job_matches_brute_force_and_reference_sql(spark, small_dir):
    pdf = pd.read_parquet(f"{small_dir}/embeddings.parquet")
    vectors = {
        key: [math.floor(256 * float(x)) for x in vector]
        for key, vector in zip(pdf.vec_id, pdf.embedding)
    }
    result_df = jobs.search_embeddings_exactly(spark, small_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result_df) == brute_force_search(
        vectors, [key for key in vectors if key % 50 == 0], 5
    )
    expected = duckdb.read_parquet(f"{small_dir}/embeddings.parquet").query(
        "embeddings", HIGHEST_INNER_PRODUCTS_SQL
    )
    assert_same_table(result_df, expected.to_arrow_table())
