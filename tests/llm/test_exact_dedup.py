"""HashIndex groups identical texts correctly under hash collisions, bucket splits and failed inserts."""

import hashlib
import re

import duckdb
import numpy as np
import pytest

from foldsmith.llm import jobs
from foldsmith.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    Directory,
    HashIndex,
    exact_duplicates,
)
from foldsmith.session import session_settings
from foldsmith.sources import folders
from tests.llm.corpora import (
    max_text_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_table, collect_sorted_rows

TEXTS = [generate_text(seed % 150, 8) + " " * (seed % 4) for seed in range(300)] + [
    "a very common text"
] * 150


def brute_force_dedup(texts):
    normalized_texts = {
        doc_id: re.sub(r"[\x20\x09-\x0D]", "", text or "")
        for doc_id, text in texts.items()
    }
    for doc_id, normalized in normalized_texts.items():
        group = [
            other_id
            for other_id in normalized_texts
            if normalized_texts[other_id] == normalized
        ]
        keep_id = min(
            group, key=lambda other_id: (-len(texts[other_id] or ""), other_id)
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id, hashlib.sha256(
            normalized.encode()
        ).hexdigest()


@pytest.mark.parametrize("key_bits", [63, 2])
def test_groups_match_brute_force_despite_hash_collisions(spark, tmp_path, key_bits):
    rows = with_edge_case_rows(TEXTS)
    result_df = HashIndex(
        spark, str(tmp_path), bucket_bytes=4_000, key_bits=key_bits
    ).insert(documents(spark, rows))
    assert collect_sorted_rows(result_df) == list(
        brute_force_dedup(max_text_by_id(rows))
    )


def test_hot_key_record_count_is_bounded(spark, tmp_path, either_size):
    rows = with_edge_case_rows(
        [*TEXTS[:50], *["a very common text" + " " * (i % 7) for i in range(400)]]
    )
    index = HashIndex(spark, str(tmp_path), bucket_bytes=4_000)
    # One row per batch makes each duplicate a separate record, simulating a corpus with many batches.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert collect_sorted_rows(index.insert(documents(spark, rows))) == list(
            brute_force_dedup(max_text_by_id(rows))
        )
    entries_df = spark.read.parquet(f"{tmp_path}/*/buckets")
    assert entries_df.selectExpr("max(size(records))").first()[0] <= 20

    incremental_df = index.insert(documents(spark, [(-1, "avery common text")]))
    assert collect_sorted_rows(incremental_df.drop("text_sha256")) == [
        (-1, 56, 401, False)
    ]


def test_split_grows_directory_and_splits_only_overflowing_buckets():
    directory = Directory.empty(1).split(np.array([1, 1, 1, 1, 9, 1, 2, 2]), capacity=4)
    assert directory.local_depths.tolist() == [1, 1, 1, 1, 3, 3, 2, 2]
    assert directory.buckets.tolist() == [0, 0, 0, 0, 4, 5, 6, 6]


def test_incremental_inserts_grow_index_and_rewrite_only_affected_buckets(
    spark, tmp_path
):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=4_000)
    index.insert(documents(spark, [(1000, "first text")]))
    initial_depth = index.directory().depth
    index.insert(documents(spark, list(enumerate(TEXTS))))
    assert index.directory().depth > initial_depth

    result_df = index.insert(documents(spark, [(-1, "first    text")]))
    assert collect_sorted_rows(result_df.drop("text_sha256")) == [(-1, 1000, 2, False)]
    directory = index.directory()
    assert len(set(directory.buckets[directory.generations == 2])) == 1
    assert tuple(index.entries().selectExpr("count(*)", "sum(group_size)").first()) == (
        152,
        452,
    )


def test_reinserting_same_batch_is_idempotent(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path))
    rows = list(enumerate(TEXTS))
    first_result = collect_sorted_rows(index.insert(documents(spark, rows)))
    index.insert(documents(spark, [(-1, TEXTS[0])]))
    assert (
        collect_sorted_rows(index.insert(documents(spark, rows[::-1]).repartition(5)))
        == first_result
    )
    assert index.entries().selectExpr("sum(group_size)").first()[0] == len(rows) + 1


def test_failed_insert_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    def fail_commit(spark, folder):
        raise RuntimeError("stopped")

    index = HashIndex(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(folders, "mark_finished", fail_commit)
        index.insert(documents(spark, [(1, "text")]))
    assert collect_sorted_rows(
        index.insert(documents(spark, [(2, "text")])).drop("text_sha256")
    ) == [(2, 2, 1, True)]
    with pytest.raises(ValueError, match="63 bits"):
        HashIndex(spark, str(tmp_path), key_bits=8).directory()


def test_empty_input(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, small_dir):
    expected = duckdb.read_parquet(f"{small_dir}/documents.parquet").query(
        "documents", EXACT_DUPLICATES_SQL
    )
    assert_same_table(
        jobs.find_exact_duplicates(spark, small_dir), expected.to_arrow_table()
    )
