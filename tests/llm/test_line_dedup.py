"""Test line deduplication against a brute-force pairwise comparison."""

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from foldsmith.llm import edit_distance, jobs, witnesses
from foldsmith.llm.line_dedup import dedup_lines
from foldsmith.sources import folders
from foldsmith.sources.tables import create_small_table
from tests.llm.corpora import max_text_by_id, documents, with_edge_case_rows
from tests.support import get_physical_plan, collect_sorted_rows


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(line, rng, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force_dedup(texts, max_distance, min_length):
    first_seen = {}
    for doc_id, text in texts.items():
        lines, links = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            if line in first_seen:
                links.append((line_no, *first_seen[line], 0))
            elif line.strip(" \t\r\x0b\x0c"):
                for earlier_line, position in first_seen.items():
                    shorter_len, longer_len = sorted([len(line), len(earlier_line)])
                    is_candidate = (
                        longer_len - shorter_len <= max_distance
                        and shorter_len >= min_length
                    )
                    if (
                        is_candidate
                        and (distance := levenshtein(line, earlier_line))
                        <= max_distance
                    ):
                        links.append((line_no, *position, distance))
                first_seen[line] = (doc_id, line_no)
        removed = {link[0] for link in links}
        cleaned_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, None if text is None else cleaned_text, len(lines), len(
            removed
        ), links


def assert_matches_brute_force(result_df, texts, max_distance=2, min_length=10):
    """Assert that the cleaned texts and all links for each removed line match the brute-force result."""
    reference = brute_force_dedup(texts, max_distance, min_length)
    for (*row, links), (*expected, expected_links) in zip(
        collect_sorted_rows(result_df), reference, strict=True
    ):
        assert row == expected and links == sorted(expected_links)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of (line, earlier line) candidate pairs at each level, before filtering."""
    counts, original_verify = [], witnesses._verify

    def verify_spy(candidates, *args):
        counts.append(
            candidates.withColumn("answer", F.explode("answers"))
            .where("answer.place < place")
            .count()
        )
        return original_verify(candidates, *args)

    monkeypatch.setattr(witnesses, "_verify", verify_spy)
    return counts


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_distance_is_exact_and_filters_have_no_false_negatives(spark, limit):
    rng = random.Random(limit)
    short = [
        "".join(letters) for size in range(5) for letters in product("ab", repeat=size)
    ]
    long = ["".join(rng.choices("abé", k=rng.randint(6, 90))) for _ in range(1_500)]
    pairs = [
        *product(short, short),
        *[
            (line, apply_random_edits(line, rng, rng.randint(0, limit + 3)))
            for line in long
        ],
    ]
    pairs_df = create_small_table(
        spark,
        [sorted(pair, key=len, reverse=True) for pair in pairs],
        "a string, b string",
    )
    a, b = F.col("a"), F.col("b")
    probes, segments = (
        edit_distance.segment_keys(line, F.length(line), limit) for line in (a, b)
    )
    result_df = pairs_df.select(
        F.levenshtein(a, b),
        edit_distance.banded_distance(a, b, limit),
        edit_distance.passes_parity_filter(
            edit_distance.bigram_parity(a), edit_distance.bigram_parity(b), limit
        ),
        F.arrays_overlap(probes, F.slice(segments, 1, limit + 1))
        | (F.length(b) <= limit),
    )
    for exact, banded, *filter_results in result_df.collect():
        assert (
            (banded == exact and all(filter_results))
            if exact <= limit
            else banded is None
        )


@pytest.mark.parametrize(("max_distance", "min_length"), [(2, 10), (3, 4)])
def test_texts_and_links_match_brute_force(
    spark, either_size, max_distance, min_length
):
    rng = random.Random(7)
    originals = [
        "".join(rng.choices("ab cé", k=size)) for size in (2, 5, 9, 10, 11, 25, 70)
    ]
    lines = [
        "",
        " ",
        *[
            apply_random_edits(rng.choice(originals), rng, rng.randint(0, 5))
            for _ in range(120)
        ],
    ]
    texts = [
        "\n".join([*rng.choices(lines, k=5), f"a shared footer, page {page}"])
        for page in range(40)
    ]
    rows = with_edge_case_rows(texts)
    result_df = dedup_lines(documents(spark, rows), max_distance, min_length, crowd=8)
    assert_matches_brute_force(
        result_df, max_text_by_id(rows), max_distance, min_length
    )


def test_finds_matches_across_multiple_levels_of_oversized_groups(spark, compared):
    rng = random.Random(3)
    fields = [
        ["".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(2)]
        for _ in range(220)
    ]
    texts = {
        i: apply_random_edits("By {} on {}.".format(*values), rng, i % 3 // 2)
        for i, values in enumerate(fields)
    }
    assert_matches_brute_force(
        dedup_lines(documents(spark, list(texts.items())), crowd=2), texts
    )
    assert len(compared) > 3


def test_mutual_near_duplicates_produce_one_link_per_pair(spark, compared):
    rows = [
        (doc_id, f"The very same line but for {chr(0x4E00 + doc_id)} here")
        for doc_id in range(1000)
    ]
    actual = (
        dedup_lines(documents(spark, rows))
        .toArrow()
        .sort_by("doc_id")["links"]
        .to_pylist()
    )
    expected = [
        [(0, earlier_id, 0, 1) for earlier_id in range(doc_id)]
        for doc_id in range(1000)
    ]
    assert [[tuple(link.values()) for link in links] for links in actual] == expected
    assert sum(compared) < 3 * 499_500


def test_line_matching_two_dissimilar_lines_links_to_both(spark):
    rows = list(
        enumerate(
            [
                "the line ends in aaaa",
                "the line ends in bbbb",
                *["the line ends in aabb"] * 2,
            ]
        )
    )
    links = [row.links for row in sorted(dedup_lines(documents(spark, rows)).collect())]
    assert links == [[], [], [(0, 0, 0, 2), (0, 1, 0, 2)], [(0, 2, 0, 0)]]


def test_handles_long_lines_and_large_line_counts(spark):
    line = "".join(random.Random(1).choices("abc ", k=50_000))
    result_df = dedup_lines(
        documents(spark, [(1, line), (2, f"x{line[:-1]}"), (3, "again\n" * 20_000)])
    )
    assert collect_sorted_rows(result_df.drop("links")) == [
        (1, line, 1, 0),
        (2, "", 1, 1),
        (3, "again\n", 20_001, 19_999),
    ]


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_job_deduplicates_lines_without_python_udfs_or_cross_joins(
    spark, tiny_dir, monkeypatch
):
    plans, write_table = [], folders.write_table
    monkeypatch.setattr(
        folders,
        "write_table",
        lambda df, *args: plans.append(get_physical_plan(df)) or write_table(df, *args),
    )
    cleaned_df = jobs.remove_repeated_lines(spark, tiny_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(cleaned_df)]),
    )
    lines = [
        line
        for row in cleaned_df.collect()
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines)) > 0
