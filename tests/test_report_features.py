"""Tests for tokenization, TextRank and decompositions (checked against NumPy), and the report feature table."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldsmith.operators import decomposition, textrank
from foldsmith.operators.segmentation import Lexicon
from foldsmith.plans.reports.features import report_feature_table, report_tfidf_svd
from foldsmith.plans.reports.keywords import (
    informative_keyword_components,
    keyword_flag_components,
    report_keyword_flags,
    textrank_keywords,
)
from foldsmith.session import session_settings
from foldsmith.specifications import load_specification
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["odd_dir", "tiny_dir", "unlabelled_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas_by_id(df):
    return df.toPandas().set_index("id").sort_index()


def run_specification(name, data_dir):
    return (
        run_sql(load_specification(name), data_dir)
        .to_pandas()
        .set_index("id")
        .sort_index()
    )


def to_matrix(column):
    return np.array(column.tolist(), dtype=float)


def tfidf_matrix(data_dir, ids):
    weights = run_specification("report_tfidf", data_dir).pivot(
        columns="term", values="weight"
    )
    return weights.reindex(ids).fillna(0.0).to_numpy()


def assert_leading_coordinates(actual, matrix, min_energy_ratio):
    """Assert that `actual` projects `matrix` onto orthonormal directions with near-optimal energy for that rank."""
    singular_values = np.linalg.svd(matrix, compute_uv=False)[: actual.shape[1]]
    rank = np.count_nonzero(singular_values > 1e-7)
    energies = (actual**2).sum(axis=0)
    assert (
        min_energy_ratio * (singular_values**2).sum()
        <= energies.sum()
        <= (singular_values**2).sum() * (1 + 1e-9)
    )
    assert (np.diff(energies) <= 1e-9).all() and not actual[:, rank:].any()
    np.testing.assert_allclose(actual.T @ actual, np.diag(energies), atol=1e-7)
    directions = np.linalg.pinv(matrix, rcond=1e-10) @ actual[:, :rank]
    np.testing.assert_allclose(matrix @ directions, actual[:, :rank], atol=1e-7)
    np.testing.assert_allclose(directions.T @ directions, np.eye(rank), atol=1e-6)


def assert_principal_components(actual, flags, variance_ratio):
    centred = flags - flags.mean(axis=0)
    cumulative_variance = np.concatenate(
        [[0.0], np.cumsum(np.linalg.svd(centred, compute_uv=False) ** 2)]
    )
    assert actual.shape[1] == np.argmax(
        cumulative_variance > variance_ratio * cumulative_variance[-1]
    )
    assert_leading_coordinates(actual, centred, 1 - 1e-9)


def test_tokenize_uses_longest_match_and_preserves_all_characters(spark, either_size):
    words = [
        ("灭火", "v"),
        ("灭火器", "n"),
        ("器材", None),
        ("LED灯", "n"),
        ("ab", "n"),
        ("a\n", "x"),
    ]
    lexicon = Lexicon(spark.createDataFrame(words, ["word", "pos_tag"]))
    texts_df = spark.createDataFrame(
        [(1, "灭火器材灭火"), (2, "xLED灯 LED灯abc𠀀a\n"), (3, None)], ["id", "text"]
    )
    assert collect_sorted_rows(
        lexicon.tokenize(texts_df, F.col("text"), "tokens").select("id", "tokens")
    ) == [
        (1, ["灭火器", "材", "灭火"]),
        (2, ["xLED", "灯", " ", "LED灯", "ab", "c", "𠀀", "a\n"]),
        (3, []),
    ]


def test_pagerank_is_accurate_when_power_iteration_converges_slowly(spark, either_size):
    # The graph has a long path, a star and two isolated nodes.
    n_nodes = 60
    edges = [(a, a + 1) for a in range(39)] + [(40, b) for b in range(41, 58)]
    pairs = [
        (0, f"{a:02}", f"{b:02}") for a, b in edges + [(a, a) for a in range(n_nodes)]
    ] + [(1, "00", "00")]
    actual = collect_sorted_rows(
        textrank.pagerank(
            spark.createDataFrame(pairs, "label int, word_a string, word_b string")
        )
    )

    adjacency = np.zeros((n_nodes, n_nodes))
    adjacency[tuple(zip(*edges))] = 1
    adjacency += adjacency.T
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(n_nodes, 0.15 / n_nodes),
    )
    assert [weight for _, _, weight in actual] == pytest.approx(
        [*expected, 1.0], rel=1e-9
    )


def test_constant_columns_have_no_principal_components(spark):
    constant_df = spark.range(7).select(F.array(F.lit(1), F.lit(0)).alias("flags"))
    projection = decomposition.compute_moments(constant_df, {"flags": 2})[
        "flags"
    ].principal_components(0.8)
    assert collect_sorted_rows(
        constant_df.select(projection.of(F.col("flags"))).distinct()
    ) == [([],)]


def test_projection_raises_on_dimension_mismatch(spark):
    projected_df = spark.range(1).select(
        decomposition.Projection(np.eye(2)).of(F.array("id"))
    )
    with pytest.raises(Exception, match="expected a vector of 2 numbers"):
        projected_df.collect()


@pytest.mark.parametrize("folder", ["odd_dir", "unlabelled_dir", "small_dir"])
def test_tfidf_components(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    actual = to_pandas_by_id(report_tfidf_svd(spark, data_dir))
    assert to_matrix(actual.content_tfidf).shape == (
        len(run_specification("report_level_features", data_dir)),
        16,
    )
    assert_leading_coordinates(
        to_matrix(actual.content_tfidf), tfidf_matrix(data_dir, actual.index), 0.99
    )


def test_components_are_independent_of_batch_size_and_aggregation_strategy(
    spark, tiny_dir
):
    baseline = to_pandas_by_id(report_tfidf_svd(spark, tiny_dir))
    with session_settings(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        batched = to_pandas_by_id(report_tfidf_svd(spark, tiny_dir))
    np.testing.assert_allclose(
        to_matrix(batched.content_tfidf), to_matrix(baseline.content_tfidf), atol=1e-9
    )


def test_keyword_components(spark, data_dir):
    actual = to_pandas_by_id(keyword_flag_components(spark, data_dir))
    flags = run_specification("report_keyword_flags", data_dir)
    for label in (0, 1):
        components = to_matrix(actual[f"content_pr{label}"])
        assert_principal_components(components, to_matrix(flags[f"flags_{label}"]), 0.8)
        np.testing.assert_allclose(
            actual[f"norm_{label}"], np.linalg.norm(components, axis=1)
        )


def test_saved_keywords_avoid_recomputing_pagerank(
    spark, tiny_dir, tmp_path, monkeypatch
):
    keywords_dir = str(tmp_path / "keywords")
    textrank_keywords(spark, tiny_dir).write.parquet(keywords_dir)
    monkeypatch.setattr(
        textrank, "pagerank", lambda pairs: pytest.fail("the graph was solved again")
    )

    expected = run_sql(load_specification("report_keyword_flags"), tiny_dir)
    assert_same_table(
        report_keyword_flags(spark, tiny_dir, keywords_dir=keywords_dir), expected
    )
    for job in (keyword_flag_components, informative_keyword_components):
        assert job(spark, tiny_dir, keywords_dir=keywords_dir).count() == len(expected)


def test_informative_keyword_components(spark, data_dir):
    actual = to_pandas_by_id(informative_keyword_components(spark, data_dir))
    flags = run_specification("report_keyword_flags", data_dir)
    selected_keywords = run_sql(
        f"""
        WITH keyword_lists AS (SELECT label AS list_name, slot, word FROM ({load_specification("exclusive_keywords")}))
        SELECT * FROM ({load_specification("keyword_information_value")}) WHERE selected
    """,
        data_dir,
    ).to_pandas()
    for label, variance_ratio in ((0, 0.8), (1, 0.95)):
        slots = selected_keywords[selected_keywords.list_name == label].slot.tolist()
        assert (actual[f"n_selected_{label}"] == len(slots)).all()
        selected_flags = to_matrix(flags[f"flags_{label}"])[:, slots]
        assert_principal_components(
            to_matrix(actual[f"content_pr{label}"]), selected_flags, variance_ratio
        )


def test_feature_table_combines_individual_job_outputs(spark, data_dir, tmp_path):
    features_df = report_feature_table(spark, data_dir, str(tmp_path))
    actual = to_pandas_by_id(features_df)
    flags = run_specification("report_keyword_flags", data_dir)
    job_names = [
        "report_pair_features",
        "frozen_keyword_features",
        "report_tokens",
        "report_level_features",
    ]
    expected = flags.join(
        [run_specification(job_name, data_dir) for job_name in job_names]
    )
    exact_columns = actual.columns.drop(
        ["label", "content_pr0", "content_pr1", "content_tfidf"]
    )
    pd.testing.assert_frame_equal(
        actual[exact_columns], expected[exact_columns], rtol=1e-9
    )
    for label in (0, 1):
        assert_principal_components(
            to_matrix(actual[f"content_pr{label}"]),
            to_matrix(flags[f"flags_{label}"]),
            0.8,
        )
    assert_leading_coordinates(
        to_matrix(actual.content_tfidf), tfidf_matrix(data_dir, actual.index), 0.99
    )

    for name, condition in (
        ("train_features", "label IS NOT NULL"),
        ("test_features", "label IS NULL"),
    ):
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / name))
        ) == collect_sorted_rows(features_df.where(condition))
