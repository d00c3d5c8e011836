"""Tests that bucketed joins avoid a shuffle and return the same rows as a regular join."""

import pytest
from foldsmith.sources.buckets import (
    materialize_bucketed,
    read_bucketed,
    join_on_key,
    write_bucketed,
)
from foldsmith.sources.outputs import JobFolder
from tests.support import get_physical_plan, collect_sorted_rows


def test_bucketing_persists_across_sessions_without_catalog_entries(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("it's left", "right")]
    write_bucketed(
        spark.range(50).selectExpr("id", "array(id) AS `a list`", "1 AS both"),
        paths[0],
        "id",
    )
    write_bucketed(spark.range(40, 90).selectExpr("2 AS both", "id"), paths[1], "id")

    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    joined_df = join_on_key([read_bucketed(new_session, path) for path in paths], "id")
    assert "Exchange" not in get_physical_plan(joined_df) and collect_sorted_rows(
        joined_df
    ) == [(key, [key], 1) for key in range(40, 50)]
    assert spark.catalog.listTables(pattern="foldsmith*") == []
    with pytest.raises(FileExistsError):
        write_bucketed(spark.range(1), paths[0], "id")


def test_empty_table_preserves_schema(spark):
    empty_df = materialize_bucketed(
        spark.range(0).selectExpr("id", "'x' AS text"), "id"
    )
    assert (empty_df.dtypes, empty_df.count()) == (
        [("id", "bigint"), ("text", "string")],
        0,
    )


def test_reused_stage_preserves_bucketing(spark, tmp_path, as_if_large):
    first_df, reused_df = (
        JobFolder(spark, str(tmp_path)).stage("part", lambda _: spark.range(9), "id")
        for _ in range(2)
    )
    assert (
        "Exchange" not in get_physical_plan(first_df.join(reused_df, "id"))
        and first_df.join(reused_df, "id").count() == 9
    )
