"""Streaming jobs that maintain per-user features from the tag log.

There is no watermark because events can arrive days late or be redelivered at any time, and none may be dropped.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from foldsmith.operators.time_stats import time_moments
from foldsmith.plans.users.history import RECENT_TAGS, timed_events
from foldsmith.sources.outputs import JobFolder
from foldsmith.sources.stored_table import StoredTable
from foldsmith.sources.tables import stream_table
from foldsmith.streaming.runner import upsert_aggregates

__all__ = ["stream_user_time_stats", "stream_recent_tags"]

_TIME_STATS_SCHEMA = (
    "pid bigint, time_count bigint, distinct_times bigint, time_min bigint, time_max bigint, "
    "time_mean double, time_var double"
)
_RECENT_TAGS_SCHEMA = "pid bigint, recent_tags array<bigint>, last_ms bigint"
# Event columns in sort key order. The state stores one row of these columns per event.
_EVENT_COLUMNS = ["pid", "event_ms", "event_id", "tagid"]
# Users are hashed into this many state groups, as a Python call costs far more than processing one user's events.
# Changing this value invalidates existing checkpoints.
_NUM_USER_GROUPS = 8192


def stream_user_time_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each user's event count, distinct timestamp count and time statistics in the `time_stats` table.

    Deduplication state is keyed by `event_id` and by `(pid, event_ms)`, so a very active user does not skew it.
    The per-user aggregation state is only a few running totals.
    """
    events = timed_events(stream_table(spark, data_dir, "tag_log", files_per_batch))
    distinct_events = events.select("event_id", "pid", "event_ms").dropDuplicates(
        ["event_id"]
    )
    distinct_times = events.select("pid", "event_ms").dropDuplicates()
    combined = distinct_events.unionByName(distinct_times, allowMissingColumns=True)
    is_event = F.isnotnull("event_id")
    stats = combined.groupBy("pid").agg(
        F.count_if(~is_event).alias("distinct_times"),
        *time_moments(F.col("event_ms"), is_event.cast("bigint"))
    )
    output = JobFolder.open(spark, output_dir, "stream_user_time_stats")
    table = StoredTable(spark, output.path("time_stats"), _TIME_STATS_SCHEMA, ["pid"])
    upsert_aggregates(stats, output, table, large_state=True)
    return table.read()


def stream_recent_tags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each user's ten most recent tags by event time, latest first, in the `recent_tags` table.

    State holds only those ten events: redeliveries of them are deduplicated, and older redeliveries still rank outside
    the top ten. A micro-batch touches only its users' state groups and commits only users whose top ten changed.
    """
    events = (
        stream_table(spark, data_dir, "tag_log", files_per_batch)
        .select(*_EVENT_COLUMNS)
        .dropna()
    )
    group = F.pmod(F.xxhash64("pid"), F.lit(_NUM_USER_GROUPS))
    grouped = (
        events.mapInPandas(_keep_latest_events_per_batch, events.schema)
        .withColumn("group", group)
        .groupBy("group")
    )
    updates = grouped.applyInPandasWithState(
        _update_recent_tags_state,
        _RECENT_TAGS_SCHEMA,
        "events binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    output = JobFolder.open(spark, output_dir, "stream_recent_tags")
    table = StoredTable(spark, output.path("recent_tags"), _RECENT_TAGS_SCHEMA, ["pid"])
    upsert_aggregates(updates, output, table, large_state=True)
    return table.read()


def _latest(events: np.ndarray) -> np.ndarray:
    """Return the indices of each user's ten latest events, by user and latest first, keeping the first duplicate."""
    order = np.lexsort(~events.T[::-1])
    is_first = np.ones(len(order), bool)
    is_first[1:] = np.diff(events[order], axis=0).any(axis=1)
    order = order[is_first]
    users = events[order, 0]
    is_recent = np.ones(len(order), bool)
    is_recent[RECENT_TAGS:] = users[RECENT_TAGS:] != users[:-RECENT_TAGS]
    return order[is_recent]


def _keep_latest_events_per_batch(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Keep each user's ten latest events per batch before the shuffle, to limit skew from very active users."""
    for events in batches:
        yield events.iloc[_latest(events.to_numpy(np.int64))]


def _update_recent_tags_state(
    _: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, len(_EVENT_COLUMNS)
    )
    is_new = np.zeros(len(latest), bool)
    for events in batches:
        merged = np.concatenate(
            [
                latest,
                np.column_stack(
                    [events[name].to_numpy(np.int64) for name in _EVENT_COLUMNS]
                ),
            ]
        )
        latest_indices = _latest(merged)
        latest = merged[latest_indices]
        is_new = np.append(is_new, np.ones(len(events), bool))[latest_indices]
    if is_new.any():
        state.update((latest.astype("<i8").tobytes(),))
        users, times, _, tags = latest[np.isin(latest[:, 0], latest[is_new, 0])].T
        user_offsets = np.flatnonzero(np.append(True, users[1:] != users[:-1]))
        tag_lists = [
            user_tags.tolist() for user_tags in np.split(tags, user_offsets[1:])
        ]
        yield pd.DataFrame(
            {
                "pid": users[user_offsets],
                "recent_tags": tag_lists,
                "last_ms": times[user_offsets],
            }
        )
