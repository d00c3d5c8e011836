"""The shard lookup table is balanced and stable, and every row is written exactly once."""

import numpy as np
import pandas as pd
import pytest
import xxhash

from foldsmith.llm import jobs
from foldsmith.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpora import documents, with_edge_case_rows
from tests.support import get_physical_plan, collect_sorted_rows


def test_slots_are_assigned_round_robin_in_preference_order():
    def get_preferred_slots(shard):
        start, stride = (
            xxhash.xxh3_64_intdigest(f"{part} {shard}".encode())
            for part in ("start", "stride")
        )
        return [(start + step * (stride % 30 + 1)) % 31 for step in range(31)]

    shard_by_slot = {}
    for i in range(31):
        shard_by_slot[
            next(
                slot for slot in get_preferred_slots(i % 4) if slot not in shard_by_slot
            )
        ] = (i % 4)
    assert build_lookup_table(4, 31).tolist() == [
        shard_by_slot[slot] for slot in range(31)
    ]


def test_slots_are_distributed_by_weight():
    assert np.ptp(np.bincount(build_lookup_table(100))) == 1
    assert np.bincount(build_lookup_table({0: 1, 1: 3}, 401)).tolist() == pytest.approx(
        [100, 301], abs=1
    )


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table({shard: 1 for shard in range(50) if shard != 7})
    assert np.mean((before != after) & (before != 7)) < 0.01


@pytest.mark.parametrize(
    ("shards", "slots"), [(4, 100), (0, 7), (8, 7), ({1: 0}, 7), (1, 1)]
)
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


@pytest.mark.parametrize("rows", [with_edge_case_rows(["same"] * 40), []])
def test_rows_are_sharded_by_key_hash_and_written_once(spark, tmp_path, rows):
    lookup = build_lookup_table(3, 101)
    docs = documents(spark, rows)
    assigned_df = assign_shards(docs, lookup)
    assert "Exchange hashpartitioning" not in get_physical_plan(assigned_df)
    written_df = write_shards(assigned_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df.drop("slot", "shard")) == collect_sorted_rows(
        docs.drop("slot")
    )
    for doc_id, slot, shard in (
        written_df.select("doc_id", "slot", "shard").dropna().collect()
    ):
        digest = xxhash.xxh64(doc_id.to_bytes(8, "little"), seed=42).digest()
        assert (slot, shard) == (
            int.from_bytes(digest, signed=True) % 101,
            lookup[slot],
        )


def test_overwrites_existing_shard_column(spark):
    lookup = build_lookup_table(3, 101)
    docs = documents(spark, [(1, "text"), (2, "more")])
    assert collect_sorted_rows(
        assign_shards(docs.selectExpr("*", "'old' AS shard"), lookup)
    ) == collect_sorted_rows(assign_shards(docs, lookup))


def test_job_manifest_matches_written_shards(spark, tiny_dir, tmp_path):
    manifest_df = jobs.shard_documents(
        spark, tiny_dir, str(tmp_path / "shards")
    ).select("doc_id", "shard", "n_bytes")
    written = pd.read_parquet(tmp_path / "shards")
    assert collect_sorted_rows(manifest_df) == sorted(
        (row.doc_id, row.shard, len(row.text.encode())) for row in written.itertuples()
    )
    assert len(written) == len(pd.read_parquet(f"{tiny_dir}/documents.parquet"))
