"""Tests for column expressions, using hand-computed cases and pure-Python reference implementations."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldsmith.functions import lists, text, vectors
from foldsmith.functions.binding import constant_array
from foldsmith.sources.tables import create_small_table

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates a column function on rows with the given Spark SQL types."""

    def run(function, types, rows):
        df = create_small_table(
            spark,
            rows,
            ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(types)),
        )
        return df.select(function(*map(F.col, df.columns))).toArrow()[0].to_pylist()

    return run


def check(evaluate, function, types, cases):
    assert evaluate(function, types, [case[:-1] for case in cases]) == [
        case[-1] for case in cases
    ]


def test_parse_integers_accepts_only_json_integer_arrays(evaluate):
    # These malformed lists are synthetic test data.
    malformed = [None, "", "7", "[1,]", "[1", "[1]]", "[1]\nx"]
    malformed += ["[01]", "[+1]", "[1.0]", '["1"]', "[null]", "[[1]]", "[１]"]
    check(
        evaluate,
        lists.parse_integers,
        ["string"],
        [
            ("[1, 2]", [1, 2]),
            ("[]", []),
            (" [ -0 ,\n9223372036854775807] ", [0, 2**63 - 1]),
            ("[1,9223372036854775808]", None),
            *[(value, None) for value in malformed],
        ],
    )


def test_parse_truncated_does_not_lose_precision(evaluate):
    check(
        evaluate,
        lists.parse_truncated,
        ["string"],
        [
            (
                "[1.7E12, 1700000000000.75, -1.5, 0]",
                [1_700_000_000_000, 1_700_000_000_000, -1, 0],
            ),
            ("[1700000000000.9999999]", [1_700_000_000_000]),
            ("[9007199254740993, 0.5]", [2**53 + 1, 0]),
            (
                "[1700000000000.99999999999999999999, 1.70000000000099999999999999999999e12]",
                [1_700_000_000_000] * 2,
            ),
            ("[-0.5, -12.9e-1, 0.00123E+5]", [0, -1, 123]),
            (
                "[9.223372036854775807e18, -9223372036854775808.9]",
                [2**63 - 1, -(2**63)],
            ),
            (
                f"[1e-20000000, 0e20000000, 0.0e99, 5e-{'9' * 400}, 1e{'0' * 40}2, 0.{'0' * 40}7e41]",
                [0, 0, 0, 0, 100, 7],
            ),
            ("[1e20000000]", None),
            (f"[-1e{'9' * 400}]", None),
            ("[1, 9.3e18]", None),
            ("[1, 1e400]", None),
            ("[NaN]", None),
            ("[1.]", None),
        ],
    )


def test_parse_truncated_handles_very_long_lists(evaluate):
    values = list(range(200_000))
    assert evaluate(
        lists.parse_truncated, ["string"], [(str([value + 0.5 for value in values]),)]
    ) == [values]


def test_events_are_truncated_to_shorter_list_and_stably_sorted(evaluate):
    check(
        evaluate,
        lambda tags, times: lists.sort_items_by_time(lists.zip_events(tags, times)),
        ["array<bigint>"] * 2,
        [
            ([7, 8, 9], [20, 10], [8, 7]),
            ([9, 8], [5, 5, 1], [9, 8]),
            (None, [1], []),
        ],
    )


@pytest.mark.parametrize(
    ("repeat_oldest", "expected"), [(True, [8, 7, 7, 7]), (False, [8, 7, -1, -1])]
)
def test_element_from_end_handles_out_of_bounds_offsets(
    evaluate, repeat_oldest, expected
):
    def get_last_four(items):
        return F.array(
            *[
                lists.element_from_end(items, k, repeat_oldest=repeat_oldest)
                for k in range(1, 5)
            ]
        )

    check(evaluate, get_last_four, ["array<int>"], [([7, 8], expected), ([], [-1] * 4)])


def test_pad_left_keeps_trailing_elements(evaluate):
    cases = [([5, 6], [0, 5, 6]), ([1, 2, 3, 4], [2, 3, 4]), ([], [0, 0, 0])]
    check(evaluate, lambda items: lists.pad_left(items, 3), ["array<int>"], cases)


def test_sliding_windows_cover_all_elements(evaluate):
    check(
        evaluate,
        lambda items: lists.windows(items, 3, 2),
        ["array<int>"],
        [
            ([], [[]]),
            ([1, 2, 3], [[1, 2, 3]]),
            ([1, 2, 3, 4], [[1, 2, 3], [3, 4]]),
            ([1, 2, 3, 4, 5], [[1, 2, 3], [3, 4, 5], [5]]),
        ],
    )


def test_keep_script_and_clause_count(evaluate):
    check(
        evaluate,
        text.keep_script,
        ["string"],
        [("3号灭火器,ok过期", "号灭火器过期"), ("𠀀龦", "")],
    )
    check(
        evaluate,
        text.clause_count,
        ["string"],
        [("通道堵塞，无，灭火器过期。", 2), ("   .𠀀𠀀;a\nb", 2), ("", 0)],
    )


def test_longest_common_substring_tie_breaking(evaluate):
    check(
        evaluate,
        text.longest_common_substring,
        ["string"] * 2,
        [
            ("灭火器过期", "检查灭火器是否过期", "灭火器"),
            ("abxcd", "cdyab", "ab"),
            ("cdyab", "abxcd", "cd"),
            ("abxcdz", "cdyab", "cd"),
            ("", "a", ""),
        ],
    )


@few_large_examples
@given(
    st.lists(st.tuples(*[st.text("ab𠀀", max_size=12)] * 2), min_size=60, max_size=80)
)
def test_longest_common_substring_matches_brute_force(evaluate, pairs):
    def brute_force_search(first, second):
        shorter, longer = sorted([first, second], key=len)
        substrings = [
            shorter[start:end]
            for start in range(len(shorter))
            for end in range(start, len(shorter) + 1)
        ]
        return max(
            [substring for substring in substrings if substring in longer],
            key=len,
            default="",
        )

    assert evaluate(text.longest_common_substring, ["string"] * 2, pairs) == [
        brute_force_search(*pair) for pair in pairs
    ]


def test_keywords_match_literally(evaluate):
    keywords = ["过期", ".", '"\\', "𠀀"]
    check(
        evaluate,
        lambda col: text.keyword_positions(col, keywords),
        ["string"],
        [('𠀀火器过期"\\', [3, -1, 5, 0])],
    )
    check(
        evaluate,
        lambda col: text.count_flags(text.keyword_flags(col, keywords)),
        ["string"],
        [("过期.过期", 2)],
    )
    check(evaluate, lambda col: text.keyword_flags(col, []), ["string"], [("a", [])])
    check(
        evaluate,
        lambda col: text.count_vocabulary_matches(col, ["a", "b"]),
        ["array<string>"],
        [(["a", "a", "ab"], 1)],
    )


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a," \n\r\\', max_size=6), min_size=2, max_size=5),
        min_size=40,
        max_size=60,
    )
)
def test_csv_fields_round_trips_csv_writer_output(evaluate, records):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        evaluate(
            text.csv_fields,
            ["string"],
            [(to_csv_record(fields),) for fields in records],
        )
        == records
    )


def test_csv_fields_rejects_malformed_quoting_and_accepts_long_fields(evaluate):
    # These malformed records are synthetic test data.
    malformed = [
        (record, None) for record in ('"a', 'a"b', '"a"b', ' "a"', "a\nb", None)
    ]
    check(
        evaluate,
        text.csv_fields,
        ["string"],
        [*malformed, ('"' + 'a""' * 50_000 + '",', ['a"' * 50_000, ""])],
    )


def test_cosine_similarity(evaluate):
    cases = [([3.0, 4.0], [4.0, 3.0], 0.96), ([0.0, 0.0], [1.0, 1.0], 0.0)]
    check(evaluate, vectors.cosine_similarity, ["array<float>"] * 2, cases)


def test_constant_array_preserves_values(evaluate):
    values = [0.1, 1e-5, 1 / 3]
    check(evaluate, lambda _: constant_array(values, "double"), ["int"], [(0, values)])
