"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from foldsmith.llm import jobs, near_dedup
from foldsmith.llm.components import connected_components
from foldsmith.llm.near_dedup import NEAR_DUPLICATES_SQL, near_duplicates
from foldsmith.llm.shingles import Similarity, fold_sketches
from foldsmith.sources.tables import create_small_table
from tests.llm.corpora import (
    max_text_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_table, collect_sorted_rows


def shingle_set(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_dedup(texts, threshold_pct):
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    pairs = combinations(shingles.items(), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in reference_connected_components(shingles, edges).items()
    ]


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def variant(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_brute_force(spark, either_size):
    texts = [
        *[variant(generate_text(1, 150), seed, seed % 4) for seed in range(60)],
        *[
            generate_text(2, 60) + " " + generate_text(seed, 12)
            for seed in range(10, 30)
        ],
        *[numbered_words(start, start + 100) for start in range(1000, 1060, 6)],
        *[
            numbered_words(0, 104),
            numbered_words(0, 89),
            numbered_words(500, 604),
            numbered_words(500, 588),
        ],
        *["one two three", "x " * 5, "x " * 50, "É b", "é b"],
    ]
    rows = with_edge_case_rows(random.Random(0).sample(texts, len(texts)))
    result_df = near_duplicates(
        documents(spark, rows), Similarity(percent=85), block_rows=8
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(max_text_by_id(rows), 85)


def test_digest_collisions_do_not_cause_false_matches(spark):
    class ConstantDigest(Similarity):
        def profile(self, texts):
            sizes, _, *rest = (profiles := super().profile(texts)).flatten()
            return pa.StructArray.from_arrays(
                [sizes, pa.array([b"same"] * len(texts)), *rest], type=profiles.type
            )

    rows = list(
        enumerate(
            [
                generate_text(1, 50),
                generate_text(2, 50),
                generate_text(1, 50).upper(),
                generate_text(2, 50),
                generate_text(3, 50),
            ]
        )
    )
    assert collect_sorted_rows(
        near_duplicates(documents(spark, rows), ConstantDigest())
    ) == brute_force_dedup(dict(rows), 80)


def test_finds_matches_among_many_false_positive_candidates(spark, monkeypatch):
    # With all-zero sketches, the last two texts try every other text as a candidate before each other.
    monkeypatch.setattr(
        near_dedup,
        "fold_sketches",
        lambda sketches: np.zeros((len(sketches), 1), np.uint64),
    )
    texts = [
        numbered_words(0, 100) + " " + numbered_words(200 * seed, 200 * seed + 14)
        for seed in range(1, 25)
    ]
    rows = list(enumerate([*texts, texts[-1] + "x"]))
    expected = brute_force_dedup(dict(rows), 80)
    assert collect_sorted_rows(near_duplicates(documents(spark, rows))) == expected
    assert [doc_id for doc_id, *_, is_canonical in expected if not is_canonical] == [24]


def test_shared_passage_alone_does_not_trigger_blockwise_comparison(spark, monkeypatch):
    inputs = []
    pairs_of_blocks = near_dedup._pairs_of_blocks
    monkeypatch.setattr(
        near_dedup,
        "_pairs_of_blocks",
        lambda *args: inputs.append(args[0]) or pairs_of_blocks(*args),
    )
    texts = [
        numbered_words(0, 100) + " " + numbered_words(200 * seed, 200 * seed + 28)
        for seed in range(1, 200)
    ]
    rows = list(enumerate([*texts, *[variant(text, 1, 1) for text in texts[:5]]]))
    assert collect_sorted_rows(
        near_duplicates(documents(spark, rows), block_rows=2)
    ) == brute_force_dedup(dict(rows), 80)
    assert inputs[0].filter("size > 10").isEmpty()


def test_min_max_hash_estimate_is_unbiased_with_reduced_variance():
    similarity = Similarity()
    texts = [
        numbered_words(start, start + 6)
        for base in range(0, 4_000, 10)
        for start in (base, base + 1)
    ]
    shingles, offsets = similarity.hashed_sets(pa.array(texts, pa.large_string()))
    signatures = similarity.signatures(shingles, offsets[:-1])
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert signatures.shape[1] == 2 * similarity.permutations
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.005)
    assert estimates.var() < 0.7 * (1 / 3) * (2 / 3) / signatures.shape[1]


def test_sketch_distance_never_exceeds_symmetric_difference_across_sizes():
    texts = [
        numbered_words(start, stop)
        for start in (0, 3, 40)
        for stop in (250, 262, 600, 5_000)
    ]
    bits = fold_sketches(
        Similarity()
        .profile(pa.array(texts, pa.large_string()))
        .field("sketch")
        .to_pylist()
    )
    for (left, left_bits), (right, right_bits) in combinations(zip(texts, bits), 2):
        assert (
            0
            < np.bitwise_count(left_bits ^ right_bits).sum()
            <= len(shingle_set(left) ^ shingle_set(right))
        )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *[(199, leaf) for leaf in range(100, 199)],
        *[(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)],
        *[(-5, -5), (-1, -2), (-2, -1)],
    ]
    expected = sorted(
        item
        for item in reference_connected_components(range(-5, 400), edges).items()
        if item[0] != item[1]
    )
    assert (
        collect_sorted_rows(
            connected_components(create_small_table(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, small_dir):
    expected = duckdb.read_parquet(f"{small_dir}/documents.parquet").query(
        "documents", NEAR_DUPLICATES_SQL
    )
    assert_same_table(
        jobs.find_near_duplicates(spark, small_dir), expected.to_arrow_table()
    )
