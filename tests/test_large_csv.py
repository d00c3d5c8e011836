"""Tests for reading a single CSV file in splits. All records, including edge cases and malformed ones, are synthetic."""

import csv
import random

import pytest
from foldsmith.sources.csv_files import read_csv
from foldsmith.sources.large_csv import LargeCsv, read_lines
from tests.support import collect_sorted_rows

FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\n\n",
    "\\",
    " ",
    "null",
    "消防𠀀",
    "\nid,text,more\n",
    '\n7,"x",y\n',
]


def write_csv_file(path, records, **options):
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, **options).writerows(records)
    return str(path)


def open_large_csv(spark, tmp_path, text, piece_bytes=None):
    (tmp_path / "file.csv").write_bytes(text.encode())
    return LargeCsv.open(spark, str(tmp_path / "file.csv"), piece_bytes)


@pytest.mark.parametrize(
    ("size", "piece_bytes"), [(3, 1), (60, 37), (60, None), (12_000, 1 << 30)]
)
def test_records_are_independent_of_split_size(spark, tmp_path, size, piece_bytes):
    rng = random.Random(size)
    texts = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6))) or None for _ in "ab"]
        for _ in range(size)
    ]
    path = write_csv_file(
        tmp_path / "file.csv",
        [
            ("id", "text", "more"),
            *[(-key, *fields) for key, fields in enumerate(texts)],
        ],
    )
    csv_file = LargeCsv.open(spark, path, piece_bytes)
    assert collect_sorted_rows(csv_file.read()) == [
        (key, -key, *fields) for key, fields in enumerate(texts)
    ]


@pytest.mark.parametrize("schema", [None, "id bigint, text string, share double"])
def test_parallel_read_matches_single_partition_spark_read(spark, tmp_path, schema):
    records = [(key, f'line "{key}",\nand another', key / 4) for key in range(500)]
    path = write_csv_file(
        tmp_path / "file.csv", [("id", "text", "share"), *records], lineterminator="\n"
    )
    baseline_df = read_csv(spark, path, schema, multiline=True)
    assert (
        baseline_df.rdd.getNumPartitions() == 1
        and read_lines(spark, path, 2_000).rdd.getNumPartitions() >= 10
    )
    assert (
        collect_sorted_rows(
            LargeCsv.open(spark, path, 2_000).read(schema).drop("record_no")
        )
        == collect_sorted_rows(baseline_df)
        == records
    )


def test_schema_inference_scans_all_values(spark, tmp_path):
    lines = [
        "whole,late,huge,word,empty,spaced",
        *["-1,2,3,4,,5"] * 300,
        f"+7,.5e3,{10**20},NaN,, 6",
    ]
    csv_file = open_large_csv(spark, tmp_path, "\n".join(lines), 500)
    assert csv_file.kinds == ["integer", "number", "integer", "text", "text", "text"]
    assert collect_sorted_rows(csv_file.read())[-1] == (
        300,
        7,
        500.0,
        1e20,
        "NaN",
        None,
        " 6",
    )
    assert collect_sorted_rows(csv_file.read("whole string, huge decimal(21)"))[-1][
        1:4
    ] == ("+7", 500.0, 10**20)


def test_handles_bom_quoted_header_and_blank_lines(spark, tmp_path):
    csv_file = open_large_csv(
        spark, tmp_path, '﻿"a\nb",c\r\n\r\n1,"x\r\n\r\ny"\r\n\n2,z', 4
    )
    assert csv_file.names == ["a\nb", "c"] and collect_sorted_rows(csv_file.read()) == [
        (0, 1, "x\r\n\r\ny"),
        (1, 2, "z"),
    ]


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ("", "header"),
        ('a,b\n1,"open\n2,x\n', "ends inside a quoted field"),
        ("a,b\n1,x\n2\n", "record 1 does not have 2"),
        ('a,b\n1,"x"y\n', "record 0 does not have 2"),
    ],
)
def test_malformed_file_raises(spark, tmp_path, text, problem):
    with pytest.raises(Exception, match=problem):
        open_large_csv(spark, tmp_path, text).read().collect()
