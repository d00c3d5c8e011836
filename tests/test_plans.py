"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from foldsmith.cli import find_jobs
from foldsmith.session import session_settings
from foldsmith.sources import folders
from tests.support import get_physical_plan

JOBS = find_jobs()


@pytest.fixture
def plans_of(spark, odd_dir, monkeypatch):
    """Return a helper that captures the plans of a job's intermediate writes and result, with auto-broadcast off."""
    plans, write_table = [], folders.write_table
    monkeypatch.setattr(
        folders,
        "write_table",
        lambda df, *args: plans.append(get_physical_plan(df)) or write_table(df, *args),
    )

    def capture_plans(name):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            final_plan = get_physical_plan(JOBS[name](spark, odd_dir))
        return [*plans, final_plan]

    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "report_token_windows",
        "report_pair_features",
        "frozen_keyword_features",
        "report_tfidf",
        "saved_tree_scores",
    ],
)
def test_features_are_applied_without_shuffle(plans_of, name):
    assert "ENSURE_REQUIREMENTS" not in plans_of(name)[-1]


@pytest.mark.parametrize(
    "name",
    [
        "stratified_folds",
        "user_score_ranks",
        "user_score_metrics",
    ],
)
def test_plans_use_bucketed_windows_and_no_cross_joins(plans_of, name):
    plans = "\n".join(plans_of(name))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
    assert all("_bucket" in window for window in re.findall(r"Window \[.*", plans))


@pytest.mark.parametrize(
    ("name", "parses"),
    [("tag_list_length_density", 1)],
)
def test_lists_are_parsed_once(plans_of, name, parses):
    assert plans_of(name)[-1].count("from_json(") == parses


@pytest.mark.parametrize(
    "name",
    [
        "report_tokens",
        "report_token_windows",
        "word_counts_by_label",
        "word_cooccurrence_edges",
    ],
)
def test_texts_are_tokenized_once(plans_of, name):
    assert plans_of(name)[-1].count("tokenize(") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plans_of):
    plan = plans_of("word_counts_by_label")[-1]
    assert "PushedFilters: [IsNotNull(label)]" in plan
    assert (
        "ReadSchema: struct<id:bigint,level_4:string,content:string,label:int>" in plan
    )
