"""Token counting backed by a cache on shared storage, to avoid re-encoding a text with the same tokenizer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.llm.arrays import map_texts
from foldsmith.llm.corpus import (
    join_document_facts,
    measure_table_size,
    materialize_table,
    deduplicate_by_doc_id,
)
from foldsmith.llm.tokenizer import Tokenizer
from foldsmith.operators.lookup import lookup_join
from foldsmith.sources import folders

_ENTRY_SCHEMA = "digest binary, n_tokens bigint"
# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


@dataclass(frozen=True)
class CountCache:
    """An append-only cache of token counts under `path`, keyed by tokenizer version and content digest.

    Each append writes its own directory, which is read only once it has a success marker. Concurrent or failed runs
    are safe: at worst a digest is stored twice with the same count.
    """

    spark: SparkSession
    path: str

    def read(self, tokenizer: Tokenizer) -> DataFrame:
        """Read the committed (`digest`, `n_tokens`) entries for a tokenizer."""
        cache_dir = self._folder(tokenizer)
        append_paths = [
            f"{cache_dir}/{name}" for name in folders.list_names(self.spark, cache_dir)
        ]
        committed_paths = [
            path
            for path in append_paths
            if folders.has_success_marker(self.spark, path)
        ]
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*committed_paths)

    def find(self, tokenizer: Tokenizer, digests: DataFrame) -> DataFrame:
        """Return one count per cache hit in `digests`, a materialized table of distinct `digest` values.

        If `digests` is small enough to broadcast, the join scans the cache without shuffling it.
        """
        lookup_keys = (
            F.broadcast(digests)
            if measure_table_size(digests).fits
            else digests.hint("shuffle_hash")
        )
        hits = self.read(tokenizer).join(lookup_keys, "digest", "left_semi")
        return hits.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, tokenizer: Tokenizer, counts: DataFrame) -> DataFrame:
        """Append new counts to the cache and return the written table."""
        path = folders.unique_path(self._folder(tokenizer), "counts")
        return folders.write_table(counts.select("digest", "n_tokens"), path)

    def _folder(self, tokenizer: Tokenizer) -> str:
        return f"{self.path}/tokenizer-{tokenizer.version}"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache: CountCache) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `cached` (already cached before this call) per document.

    Only one text per uncached digest is encoded, and its count is appended to the cache. Null text has zero bytes and
    zero tokens. Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored, and
    empty input returns an empty result. Task memory usage scales with the longest text.
    """
    texts = deduplicate_by_doc_id(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    )
    n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
    digests = materialize_table(
        texts.select(
            "doc_id", n_bytes, content_digest(F.col("text"), tokenizer).alias("digest")
        )
    )

    distinct = materialize_table(
        digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    hits = cache.find(tokenizer, distinct.select("digest"))
    cache_status = materialize_table(
        distinct.join(hits, "digest", "left").withColumn(
            "cached", F.col("n_tokens").isNotNull()
        )
    )

    counts = cache_status.filter("cached")
    misses = cache_status.filter(~F.col("cached")).drop("n_tokens")
    if not misses.isEmpty():
        uncached_texts = join_document_facts(
            texts, misses.select("doc_id"), "left_semi"
        )
        new_counts = uncached_texts.select(
            "doc_id", _token_count(docs.sparkSession, tokenizer).alias("n_tokens")
        )
        counts = counts.unionByName(
            misses.join(
                cache.append(tokenizer, new_counts.join(misses, "doc_id")), "digest"
            )
        )
    doc_counts = lookup_join(
        digests,
        measure_table_size(materialize_table(counts.drop("doc_id"))),
        ["digest"],
        "inner",
        frequency="copies",
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "cached")


def content_digest(text: Column, tokenizer: Tokenizer) -> Column:
    """Return the SHA-256 digest of `text`, normalizing whitespace first unless that could change the token count."""
    if tokenizer.word_cutter:
        text = F.trim(F.regexp_replace(text, _IRREGULAR_SPACE, " "))
    return F.unhex(F.sha2(text, 256))


def _token_count(spark: SparkSession, tokenizer: Tokenizer) -> Column:
    encode = tokenizer.on_executors(spark)
    return map_texts(
        lambda texts: pa.array(np.diff(encode(texts)[1])), "bigint", F.col("text")
    )
