"""Shard assignment with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards take turns claiming
their first free slot. Equally weighted shards therefore differ by at most one slot, and adding or removing a shard
reassigns few rows of the other shards.
"""

import heapq
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
# Capped because the lookup table is broadcast, at 16 bytes per slot.
MAX_SLOTS = 1 << 22


def build_lookup_table(
    shards: int | Mapping[int, float], n_slots: int = DEFAULT_SLOTS
) -> np.ndarray:
    """Build the slot-to-shard lookup table.

    `shards` is a shard count or a mapping of shard id to weight. Slots are allocated in proportion to weight.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % factor == 0 for factor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime below {MAX_SLOTS}")
    if not 0 < len(weights) <= n_slots or not all(
        0 < weight < math.inf for weight in weights.values()
    ):
        raise ValueError(f"expected 1 to {n_slots} shards with positive weights")

    # The table size is prime, so probing with any smaller stride visits every slot.
    next_slot = {
        shard: xxhash.xxh3_64_intdigest(b"start %d" % shard) % n_slots
        for shard in weights
    }
    stride = {
        shard: xxhash.xxh3_64_intdigest(b"stride %d" % shard) % (n_slots - 1) + 1
        for shard in weights
    }
    lookup_table: list[int | None] = [None] * n_slots
    heap = sorted((0.0, shard) for shard in weights)
    for _ in range(n_slots):
        virtual_time, shard = heap[0]
        while lookup_table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % n_slots
        lookup_table[next_slot[shard]] = shard
        heapq.heapreplace(heap, (virtual_time + 1 / weights[shard], shard))
    return np.array(lookup_table, np.int32)


def assign_shards(
    df: DataFrame, lookup_table: np.ndarray, key_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `slot` (a hash of the key columns) and its `shard`, replacing any existing columns with those names.

    Every row is assigned without a shuffle. Rows with equal keys, including null keys, go to the same shard. Text is
    not read, so its length does not matter. Empty input returns an empty result.
    """
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"slot": np.arange(len(lookup_table)), "shard": lookup_table})
    )
    hashed_df = df.withColumn(
        "slot", F.pmod(F.xxhash64(*key_columns), F.lit(len(lookup_table)))
    ).drop("shard")
    return hashed_df.join(
        F.broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard (`shard=<id>`) to a new `path`, and return the written table.

    Oversized shards, whether from data volume or a hot key, are split across multiple write tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
