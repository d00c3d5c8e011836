"""Exact text deduplication using an extendible hash index on shared storage (Fagin et al., TODS 1979).

A directory maps the leading bits of a text's hash key to a bucket. An overflowing bucket is split on one more bit, and
the directory doubles when that bucket already uses all of its bits. Each bucket is a key range processed by one task,
which resolves collisions by chaining and comparing bytes. Results never depend on hash equality alone.

Splitting cannot separate copies of the same text. To limit skew, copies are pre-aggregated per batch, and hot keys are
aggregated again in salted groups, so a bucket's task receives few records even for a heavily duplicated text.
"""

import hashlib
import json
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from foldsmith.llm.corpus import (
    measure_table_size,
    materialize_table,
    deduplicate_by_doc_id,
)
from foldsmith.operators.lookup import lookup_join
from foldsmith.session import get_shuffle_partitions
from foldsmith.sources import folders

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
KEY_BITS = 63
# The directory is broadcast, so it is capped at 2**22 slots; beyond that, buckets grow past their capacity.
MAX_DEPTH = 22

# A record aggregates identical texts within one Arrow batch; an entry aggregates them across the whole index.
_RECORD = pa.schema(
    {
        "key": pa.int64(),
        "size": pa.int64(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "keep_length": pa.int64(),
        "group_size": pa.int64(),
        "text_sha256": pa.string(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_ENTRY = pa.schema([*list(_RECORD)[:6], ("records", pa.list_(pa.int64()))])
# Per-entry memory overhead in the task that merges a bucket, excluding the content.
_ENTRY_BYTES = 512
_ROWS_PER_BATCH = 512

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""


@dataclass(frozen=True)
class Directory:
    """Maps each key prefix (slot) to its bucket's local depth and the generation that stores the bucket."""

    local_depths: np.ndarray
    generations: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> Self:
        """Create a directory of `2 ** depth` buckets that have not been written yet."""
        return cls(
            np.full(1 << depth, depth, np.int8), np.full(1 << depth, -1, np.int32)
        )

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits that select a slot."""
        return len(self.local_depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket id of each slot, defined as the first slot that points to the bucket."""
        unused_bits = self.depth - self.local_depths
        return np.arange(len(unused_bits)) >> unused_bits << unused_bits

    def totals(self, values_by_prefix: np.ndarray) -> np.ndarray:
        """Return each slot's bucket total, given values indexed by a key prefix of at least `depth` bits."""
        buckets = self.buckets
        return np.bincount(
            buckets, values_by_prefix.reshape(len(buckets), -1).sum(axis=1)
        )[buckets]

    def split(self, loads: np.ndarray, capacity: int) -> "Directory":
        """Split buckets until each fits within `capacity` or reaches the prefix depth of `loads`."""
        directory = self
        max_depth = len(loads).bit_length() - 1
        while (
            needs_split := (directory.totals(loads) > capacity)
            & (directory.local_depths < max_depth)
        ).any():
            new_depths = directory.local_depths + needs_split
            growth_factor = 2 if new_depths.max() > directory.depth else 1
            directory = Directory(
                new_depths.repeat(growth_factor),
                directory.generations.repeat(growth_factor),
            )
        return directory

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the directory as a DataFrame with one row per slot."""
        slots = np.arange(len(self.local_depths))
        columns = {
            "slot": slots,
            "bucket": self.buckets,
            "depth": self.local_depths,
            "generation": self.generations,
        }
        return spark.createDataFrame(pa.table(columns))


@dataclass(frozen=True)
class HashIndex:
    """A persistent index of distinct texts, stored under `path`. Concurrent writers are not supported.

    Each insert writes the affected buckets and a new directory as a generation that is visible only once committed,
    so a failed insert leaves the index unchanged. Lowering `key_bits` only makes the collision chains longer.
    """

    spark: SparkSession
    path: str
    bucket_bytes: int = 32 << 20
    key_bits: int = KEY_BITS

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert documents and return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each.

        Texts are compared and hashed with ASCII whitespace removed; null is treated as empty. Among duplicates, the
        longest text in code points is kept, with ties broken by the smallest id. A document kept by an earlier insert
        takes precedence, and `group_size` counts documents across all inserts.
        Inserts are idempotent: inserting the same set of documents again, as in a job retry, returns the original
        results and leaves the index unchanged.

        Rows with a null id are dropped, and rows that share an id count as one document. Other columns are ignored, and
        empty input gives an empty result. A task holds a few copies of its longest text in memory.
        """
        records = materialize_table(
            _pre_aggregate(
                deduplicate_by_doc_id(docs.select("doc_id", "text")), self.key_bits
            ),
            "zstd",
        )
        fingerprint = _batch_fingerprint(records)
        for generation_path in self._generations():
            if self._settings(generation_path).get("delivery") == fingerprint:
                return self.spark.read.parquet(f"{generation_path}/verdicts")
        incoming, record_mapping = self._relay_common_texts(records)
        generation = len(self._generations())
        existing = self.entries()
        directory = self._grow(self.directory(), incoming, existing, generation)

        slots = directory.table(self.spark)
        affected_slots = F.broadcast(
            slots.where(F.col("generation") == generation).select("slot", "bucket")
        )
        candidates = incoming.unionByName(existing.withColumn("is_new", F.lit(False)))
        bucketed = (
            candidates.withColumn("slot", _key_prefix(directory.depth))
            .join(affected_slots, "slot")
            .drop("slot")
        )
        merged = bucketed.groupBy("bucket").applyInArrow(
            _merge_bucket, from_arrow_schema(_ENTRY)
        )

        generation_path = folders.unique_path(self.path, f"generation-{generation:06d}")
        entries = folders.write_table(
            merged.withColumn("generation", F.lit(generation)),
            f"{generation_path}/buckets",
            "zstd",
        )
        slots.coalesce(1).write.parquet(f"{generation_path}/directory")
        settings = {"key_bits": self.key_bits, "delivery": fingerprint}
        folders.write_text(
            self.spark, f"{generation_path}/settings.json", json.dumps(settings)
        )

        record_results = entries.select(
            F.explode("records").alias("record"), "keep_id", "group_size"
        )
        if record_mapping is not None:
            source_record = F.explode(F.coalesce("records", F.array("record")))
            record_results = (
                record_results.join(record_mapping, "record", "left")
                .withColumn("record", source_record)
                .drop("records")
            )
        members = records.select(
            F.col("keep_id").alias("record"), "text_sha256", "doc_ids"
        ).join(record_results, "record")
        doc_results = members.withColumn("doc_id", F.explode("doc_ids")).select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
        saved_results = folders.write_table(doc_results, f"{generation_path}/verdicts")
        folders.mark_finished(self.spark, generation_path)
        return saved_results

    def directory(self) -> Directory:
        """Load the current directory. A new index starts with at least one bucket per shuffle partition."""
        generation_paths = self._generations()
        if not generation_paths:
            return Directory.empty(
                min(get_shuffle_partitions(self.spark).bit_length(), MAX_DEPTH)
            )
        key_bits = self._settings(generation_paths[-1])["key_bits"]
        if key_bits != self.key_bits:
            raise ValueError(f"the index at {self.path} has keys of {key_bits} bits")
        slots = (
            self.spark.read.parquet(f"{generation_paths[-1]}/directory")
            .toArrow()
            .sort_by("slot")
        )
        return Directory(slots["depth"].to_numpy(), slots["generation"].to_numpy())

    def entries(self) -> DataFrame:
        """Return the entries referenced by the current directory, one row per distinct text."""
        directory = self.directory()
        generation_paths = self._generations()
        live_paths = [
            f"{generation_paths[generation]}/buckets"
            for generation in np.unique(directory.generations)
            if generation >= 0
        ]
        stored = self.spark.read.schema(
            from_arrow_schema(_ENTRY).add("generation", "integer")
        ).parquet(*live_paths)
        slots = F.broadcast(directory.table(self.spark))
        current = stored.withColumn("slot", _key_prefix(directory.depth)).join(
            slots, ["slot", "generation"], "left_semi"
        )
        return current.drop("slot", "generation", "records")

    def _generations(self) -> list[str]:
        paths = [
            f"{self.path}/{name}" for name in folders.list_names(self.spark, self.path)
        ]
        return [path for path in paths if folders.has_success_marker(self.spark, path)]

    def _settings(self, generation_path: str) -> dict:
        return json.loads(
            folders.read_text(self.spark, f"{generation_path}/settings.json")
        )

    def _relay_common_texts(
        self, records: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Pre-aggregate hot keys in salted groups to reduce skew.

        A key is hot if its `n` records alone would overflow a bucket. They are merged in about `sqrt(n)` groups, so
        neither a group nor the final bucket merge reads more than about `sqrt(n)` of them.

        Returns the candidate entries and a mapping from each merged `record` to its source `records`. The mapping is
        None if there are no hot keys.
        """

        def to_candidates(df: DataFrame) -> DataFrame:
            return df.select(*_ENTRY.names[:-1], F.lit(True).alias("is_new"))

        key_stats = records.groupBy("key").agg(
            F.count("*").alias("n"), F.sum(F.col("size") + _ENTRY_BYTES).alias("load")
        )
        is_hot = (F.col("load") > self.bucket_bytes) & (F.col("n") > 1)
        hot_keys = measure_table_size(
            materialize_table(
                key_stats.where(is_hot).select(
                    "key", "n", F.floor(F.sqrt("n")).alias("salts")
                )
            )
        )
        candidates = to_candidates(records)
        if not hot_keys.size:
            return candidates, None

        hot_df, cold_df = (
            lookup_join(candidates, hot_keys, ["key"], how, frequency="n")
            for how in ("inner", "left_anti")
        )
        salted = hot_df.withColumn("salt", F.pmod(F.xxhash64("keep_id"), "salts"))
        merged = materialize_table(
            salted.groupBy("key", "salt").applyInArrow(
                _merge_bucket, from_arrow_schema(_ENTRY)
            ),
            "zstd",
        )
        return cold_df.unionByName(to_candidates(merged)), merged.select(
            F.col("keep_id").alias("record"), "records"
        )

    def _grow(
        self,
        directory: Directory,
        incoming: DataFrame,
        existing: DataFrame,
        generation: int,
    ) -> Directory:
        """Split buckets to fit the incoming records, and assign the buckets that receive any to the new generation."""
        candidates = incoming.select("key", "size", F.lit(1).alias("new")).union(
            existing.select("key", "size", F.lit(0))
        )
        # Count each key once, capped at one bucket's capacity: splitting cannot separate its copies or shrink its text.
        load = F.least(F.max("size") + _ENTRY_BYTES, F.lit(self.bucket_bytes))
        key_stats = candidates.groupBy("key").agg(
            load.alias("load"), F.max("new").alias("new")
        )
        # Measure loads at about eight times the resolution that evenly sized buckets would need.
        total_bytes = (
            candidates.agg(F.sum(F.col("size") + _ENTRY_BYTES)).first()[0] or 0
        )
        depth = min(
            max(
                math.ceil(total_bytes / self.bucket_bytes).bit_length() + 3,
                directory.depth,
            ),
            MAX_DEPTH,
        )
        sums = (
            key_stats.groupBy(_key_prefix(depth).alias("prefix"))
            .agg(F.sum("load"), F.sum("new"))
            .toArrow()
        )
        loads, incoming_counts = (
            np.bincount(sums[0].to_numpy(), sums[column].to_numpy(), 1 << depth)
            for column in (1, 2)
        )
        resized = directory.split(loads, self.bucket_bytes)
        return Directory(
            resized.local_depths,
            np.where(
                resized.totals(incoming_counts) > 0, generation, resized.generations
            ),
        )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the results of `HashIndex.insert` on a new temporary index that lasts until the application exits."""
    return HashIndex(docs.sparkSession, folders.scratch_path(docs.sparkSession)).insert(
        docs
    )


def _key_prefix(depth: int) -> Column:
    return F.shiftright("key", KEY_BITS - depth)


def _batch_fingerprint(records: DataFrame) -> str:
    """Compute a fingerprint of the document ids and texts that is independent of row order and batching."""
    members = records.select("text_sha256", F.explode("doc_ids").alias("doc_id"))
    checksums = [
        F.bit_xor(F.xxhash64(F.lit(seed), "doc_id", "text_sha256")) for seed in range(2)
    ]
    return " ".join(map(str, members.agg(F.count("*"), *checksums).first()))


def _pre_aggregate(docs: DataFrame, key_bits: int) -> DataFrame:
    """Normalise texts and merge duplicates within each Arrow batch, so a frequent text is shuffled once per batch."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = defaultdict(list)
            for doc_id, length, text in zip(
                batch["doc_id"].to_pylist(), batch["length"].to_pylist(), batch["text"]
            ):
                groups[text.as_py().translate(None, WHITE_SPACE)].append(
                    (-length, doc_id)
                )
            records = []
            for content, members in groups.items():
                digest, (neg_length, keep_id) = hashlib.sha256(content).digest(), min(
                    members
                )
                records.append(
                    {
                        "key": int.from_bytes(digest[:8])
                        >> (64 - key_bits)
                        << (KEY_BITS - key_bits),
                        "size": len(content),
                        "content": content,
                        "keep_id": keep_id,
                        "keep_length": -neg_length,
                        "group_size": len(members),
                        "text_sha256": digest.hex(),
                        "doc_ids": [doc_id for _, doc_id in members],
                    }
                )
            yield from _to_record_batches(records, _RECORD)

    text = F.coalesce("text", F.lit(""))
    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.length(text).alias("length"),
        text.cast("binary").alias("text"),
    )
    return input_df.mapInArrow(aggregate_batches, from_arrow_schema(_RECORD))


def _merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a bucket's records into entries, streaming the input and holding each distinct text in memory once."""
    chains: dict[int, list[dict]] = defaultdict(list)
    for batch in batches:
        for candidate in batch.to_pylist():
            chain = chains[candidate["key"]]
            rank = (
                candidate["is_new"],
                -candidate["keep_length"],
                candidate["keep_id"],
            )
            entry = next(
                (entry for entry in chain if entry["content"] == candidate["content"]),
                None,
            )
            if entry is None:
                entry = candidate | {"group_size": 0, "records": [], "claim": rank}
                chain.append(entry)
            elif rank < entry["claim"]:
                entry.update(
                    claim=rank,
                    keep_id=candidate["keep_id"],
                    keep_length=candidate["keep_length"],
                )
            entry["group_size"] += candidate["group_size"]
            if candidate["is_new"]:
                entry["records"].append(candidate["keep_id"])
    yield from _to_record_batches(
        [entry for key in sorted(chains) for entry in chains[key]], _ENTRY
    )


def _to_record_batches(rows: list[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows[start : start + _ROWS_PER_BATCH], schema)
