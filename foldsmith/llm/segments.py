"""Segmented vector search that scales to any number of queries.

Vectors are hash-partitioned into segments of bounded size, each serialized into one row. A task deserializes a segment
once and streams the query blocks against it, so the vectors are never replicated, regardless of the query count.
"""

import io
import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.arrays import limit_arrow_batch_size
from foldsmith.operators.ordering import top_k_per_group

Arrays = Mapping[str, np.ndarray]
# Maps query ids and query vectors to three parallel arrays: query ids, matched vector ids, and scores.
Search = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def deduplicate_by_vec_id(vectors: DataFrame) -> DataFrame:
    """Return one (`vec_id`, `embedding`) row per non-null id, keeping the maximum embedding among duplicates."""
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"), "embedding"
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def pack_segments(
    vectors: DataFrame, segment_fraction: Column, prepare: Callable[..., Arrays] = dict
) -> DataFrame:
    """Partition a materialized table of vectors into (`width`, `segment`, `packed`) rows.

    `segment_fraction` is the fraction of a segment that one vector occupies. Each row holds the serialized output of
    `prepare`, called with ascending `ids` and their `vectors`, all of one dimension. Hashing on the id spreads
    duplicates of a frequent vector evenly, which avoids skew.
    """
    n_segments = math.ceil(
        vectors.agg(F.round(F.sum(segment_fraction), 6)).first()[0] or 1
    )
    segment = F.pmod(F.xxhash64("vec_id"), F.lit(n_segments)).cast("int")

    def serialize_segment(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        buffer = io.BytesIO()
        matrix = (
            group["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), group["width"][0].as_py())
        )
        np.savez(buffer, **prepare(ids=group["vec_id"].to_numpy(), vectors=matrix))
        return group.select(["width", "segment"])[:1].append_column(
            "packed", pa.array([buffer.getvalue()])
        )

    segmented = vectors.withColumns({"width": F.size("embedding"), "segment": segment})
    return segmented.groupBy("width", "segment").applyInArrow(
        serialize_segment, "width int, segment int, packed binary"
    )


def search_segments(
    segments: DataFrame,
    query_blocks: DataFrame,
    open_segment: Callable[[Arrays], Search],
    k: int,
    score_type: str,
) -> DataFrame:
    """Return each query's top `k` matches across all materialized segments of the same dimension.

    The output columns are `query_id`, `rank`, `vec_id` and `score`.
    """
    n_segments = (segments.agg(F.max("segment")).first()[0] or 0) + 1
    replicated = query_blocks.select(
        "width",
        F.explode(F.sequence(F.lit(0), F.lit(n_segments - 1))).alias("segment"),
        "packed",
    )
    combined = segments.withColumn("is_block", F.lit(False)).unionByName(
        replicated.withColumn("is_block", F.lit(True))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = search = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            segment_key = (row["width"], row["segment"])
            unpacked = np.load(io.BytesIO(row["packed"]))
            if not row["is_block"]:
                current_key = segment_key
                search = open_segment(unpacked)
            elif segment_key == current_key:
                matches = search(unpacked["ids"], unpacked["vectors"])
                yield pa.record_batch(list(matches), ["query_id", "vec_id", "score"])

    limit_arrow_batch_size(segments.sparkSession)
    partitioned = combined.repartitionById(n_segments, "segment").sortWithinPartitions(
        "width", "segment", "is_block"
    )
    candidates = partitioned.mapInArrow(
        search_partition, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    top_k = top_k_per_group(
        candidates, k, F.col("score"), "vec_id", "rank", by=["query_id"]
    )
    return top_k.select("query_id", "rank", "vec_id", "score")
