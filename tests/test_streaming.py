"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries or restarts."""

import random

import pytest

from foldsmith.session import session_settings
from foldsmith.streaming.reports import stream_level_bad_rates, stream_report_scoring
from foldsmith.streaming.tag_log import stream_recent_tags, stream_user_time_stats
from tests.support import write_rows

STREAMS = [
    (stream_level_bad_rates, "hazard_reports"),
    (stream_report_scoring, "report_uploads"),
    (stream_user_time_stats, "tag_log"),
    (stream_recent_tags, "tag_log"),
]


def test_users_share_state_store_rows_without_mixing_tags(spark, tmp_path):
    events = [
        (12 * pid + step, pid, step, 1_000 - step // 2, None)
        for pid in range(9_000)
        for step in range(12)
    ]
    for batch_id, batch in enumerate([events[::2], events[1::2] + events[::5]]):
        write_rows(
            tmp_path / "tag_log.parquet" / f"{batch_id}.parquet", "tag_log", batch
        )
    recent_tags_df = stream_recent_tags(
        spark, str(tmp_path), str(tmp_path / "output"), files_per_batch=1
    )
    assert sorted(recent_tags_df.collect()) == [
        (pid, [1, 0, 3, 2, 5, 4, 7, 6, 9, 8], 1_000) for pid in range(9_000)
    ]
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    with session_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": provider}
    ):
        assert (
            spark.read.format("statestore")
            .load(str(tmp_path / "output" / "checkpoint"))
            .count()
            < 6_000
        )
