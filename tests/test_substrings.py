"""Tests for the suffix automaton against a brute-force search and the built-in expression."""

import random
import sys

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldsmith.functions.substrings import SuffixAutomaton, longest_common_passage
from foldsmith.functions.text import longest_common_substring
from foldsmith.plans.reports.words import report_copy_match
from foldsmith.sources.tables import create_small_table
from tests.support import write_tables


@settings(max_examples=1_000, deadline=None)
@given(st.text("ab𠀀", max_size=14), st.text("ab𠀀", max_size=14))
def test_automaton_matches_brute_force_including_ties(text, source):
    shorter, longer = sorted([text, source], key=len)
    substrings = [
        shorter[start:end]
        for start in range(len(shorter))
        for end in range(start, len(shorter) + 1)
    ]
    assert SuffixAutomaton(source).longest_match(text) == max(
        filter(longer.__contains__, substrings), key=len, default=""
    )


def test_automaton_runs_in_linear_time():
    def count_trace_events(length):
        text, source = (
            "".join(random.Random(seed).choices("ab", k=length)) for seed in (1, 2)
        )
        events, previous_trace = [], sys.gettrace()

        def trace(*args):
            events.append(args[1])
            return trace

        sys.settrace(trace)
        try:
            SuffixAutomaton(source).longest_match(text)
        finally:
            sys.settrace(previous_trace)
        return len(events)

    assert 1.9 < count_trace_events(8_000) / count_trace_events(4_000) < 2.1


def test_short_and_long_pairs_match_built_in_expression(spark):
    rng = random.Random(3)
    texts = [
        None,
        *[
            "".join(rng.choices("甲乙丙𠀀", k=length))
            for length in (0, 1, 9, 65, 65, 90, 90, 300)
        ],
    ]
    pairs_df = create_small_table(
        spark, [(a, b) for a in texts for b in texts], "a string, b string"
    ).coalesce(2)
    a, b = F.col("a"), F.col("b")
    for *pair, actual, expected in pairs_df.select(
        a, b, longest_common_passage(a, b), longest_common_substring(a, b)
    ).collect():
        assert actual == (None if None in pair else expected)


def test_job_finds_common_substring_in_very_long_texts(spark, tmp_path):
    standard, report = (
        "".join(random.Random(seed).choices("甲乙丙丁", k=200_000)) for seed in (4, 5)
    )
    report = f"{report}戊{standard[70_000:70_500]}戊"
    data_dir = write_tables(
        tmp_path, hazard_reports=[(1, None, None, None, standard, report, 0)]
    )
    assert (
        report_copy_match(spark, data_dir).first().common_text
        == standard[70_000:70_500]
    )
