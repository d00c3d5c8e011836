"""Test conversation repair against a pure-Python reference search. All turns are synthetic test data."""

import hashlib
import random
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldsmith.llm import conversation_repair, jobs
from foldsmith.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
    summarise_repairs,
)
from foldsmith.llm.turn_order import START, EditCosts, Trellis
from foldsmith.sources.tables import create_small_table
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_TEXTS
from tests.llm.plain_repair import find_min_cost_edits, reference_summaries
from tests.support import collect_sorted_rows


def conversations(spark, rows):
    df = create_small_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).coalesce(3)
    return df.select(
        "*",
        *[
            F.lit("clash").alias(name)
            for name in (*CLASHING_COLUMNS, "chunk", "place", "cost")
        ],
    )


def collect_summaries(spark, rows, **options):
    turns = conversations(spark, rows)
    summaries = summarise_repairs(repair_conversations(turns, **options), turns)
    return {row[0]: tuple(row[1:]) for row in summaries.collect()}


def test_trellis_finds_lexicographically_first_min_cost_audit_for_short_conversations():
    costs = EditCosts()
    names = {"-": None, "b": "blank", "t": "truncated"}
    trellis = Trellis(costs)
    for turns in (
        turns
        for size in range(4)
        for turns in product(product("sua?", "-bt"), repeat=size)
    ):
        initials, faults = ("".join(turn[index] for turn in turns) for index in (0, 1))
        cost, audit, _ = find_min_cost_edits(
            [(initial, "") for initial in initials], [names[fault] for fault in faults]
        )
        assert trellis.trace(initials, faults, costs.closing, START, True)[:2] == (
            audit,
            cost,
        )


def test_repairs_and_summarises_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello? "),
        (1, 2, "user", "Hello? "),
        (1, 4, "tool", "Good day."),
        (1, 7, "user", "Thanks!"),
        (1, 8, "assistant", " \n"),
    ]
    chunks = repair_conversations(conversations(spark, rows), chunk_rows=4)
    repaired = [row[3:] for row in collect_sorted_rows(explode_repaired_turns(chunks))]
    assert repaired == [
        rows[0][1:],
        rows[1][1:],
        (4, "assistant", "Good day."),
        rows[4][1:],
        (None, "assistant", ""),
    ]
    transcript = (
        b"system:Be brief.\nuser:Hello? \nassistant:Good day.\nuser:Thanks!\nassistant:"
    )
    assert collect_sorted_rows(
        summarise_repairs(chunks, spark.range(1, 3).toDF("conv_id"))
    ) == [
        (1, 3, 1, 1, 0, 3, 14, "KKDRKDI", hashlib.sha256(transcript).hexdigest()),
        (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()),
    ]


@pytest.mark.parametrize("chunk_rows", [1, 5, 256])
def test_edge_case_rows_match_reference_across_chunk_sizes(
    spark, as_if_large, chunk_rows
):
    rng = random.Random(chunk_rows)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "agent", "User", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"Line {number}{suffix}"
            for number in range(9)
            for suffix in (".", "!\t", "? ", "")
        ],
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 40)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(90)]
        for _ in range(rng.randint(1, 25))
    ]
    rows += [
        *rows[-3:],
        (90, None, None, None),
        (91, 0, "user", "long " * 600_000 + "."),
    ]
    assert collect_summaries(spark, rows, chunk_rows=chunk_rows) == reference_summaries(
        rows
    )


def test_long_conversation_converges_with_only_fix_up_passes(spark, monkeypatch):
    monkeypatch.delattr(conversation_repair, "_multiply_out")
    rng = random.Random(1)
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"Line {n}.")
        for n in range(900)
        if rng.random() > 0.05
    ]
    assert collect_summaries(spark, rows, chunk_rows=16) == reference_summaries(rows)


def test_resolves_long_range_dependencies_across_chunks(spark):
    duplicates = [
        (conv_id, 1, "user", "Again.") for conv_id in (1, 2) for _ in range(300)
    ]
    user_only_turns = [(3, number, "user", f"Line {number}.") for number in range(301)]
    rows = [
        *duplicates,
        (1, 2, "assistant", "Yes."),
        (2, 2, "user", "Well"),
        *user_only_turns,
    ]
    assert collect_summaries(spark, rows, chunk_rows=4) == reference_summaries(rows)


def test_custom_costs_change_selected_edits(spark):
    rows = [(1, 0, "user", "One."), (1, 1, "user", "Two.")]
    assert collect_summaries(spark, rows, costs=EditCosts(insert=1))[1][5:7] == (
        2,
        "KIKI",
    )


def test_empty_input_produces_no_summaries(spark):
    assert collect_summaries(spark, []) == {}


def test_repair_job_writes_turns_in_valid_role_order(spark, small_dir, tmp_path):
    actual = jobs.repair_conversation_table(spark, small_dir, str(tmp_path / "turns"))
    rows = pd.read_parquet(f"{small_dir}/conversations.parquet").itertuples(index=False)
    assert {row[0]: tuple(row[1:]) for row in actual.collect()} == reference_summaries(
        rows
    )
    written_turns = pd.read_parquet(tmp_path / "turns").sort_values(["chunk", "step"])
    assert (
        written_turns.role.str[0]
        .groupby(written_turns.conv_id)
        .sum()
        .str.fullmatch("s?(ua)+")
        .all()
    )
