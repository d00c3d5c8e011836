"""Sequence packing: concatenate documents' token ids and split them into fixed-length training sequences.

The first pass tokenizes each document and records its offset within its partition. A prefix sum over the partition
totals converts that to a global offset in the token stream, and the second pass splits the stream into sequences. No
token ids are shuffled until `assemble_sequences` groups the fragments of each sequence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.arrays import (
    to_binary_array,
    limit_arrow_batch_size,
    sizes_to_offsets,
    iter_text_slices,
)
from foldsmith.llm.corpus import materialize_table
from foldsmith.llm.tokenizer import ID_TYPE, Tokenizer

SEQUENCE_LENGTH = 4096


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack tokenized documents, each followed by `eos_id`, into sequences that are all full except the last.

    Returns one boundary record per document fragment: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (in the sequence) and `ids` (little-endian uint32 values).

    Documents are packed in storage order. Every row is packed, including duplicates and rows with a null `doc_id`,
    and a null or empty text produces only `eos_id`. The first pass is materialized, so task retries cannot shift
    sequence boundaries. Other columns are ignored, and empty input returns an empty result. Each text is encoded in
    full, so a task's memory usage grows with its longest text.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one id")
    tokenized = materialize_table(_tokenize(docs, tokenizer, eos_id))
    with_offsets = tokenized.join(
        F.broadcast(_partition_offsets(tokenized)), "partition"
    )
    doc_start = F.col("partition_start") + F.col("local_start")
    doc_end = doc_start + F.col("doc_tokens")
    first_sequence, last_sequence = (
        F.call_function("div", pos, F.lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    )

    sequence_start = F.col("sequence_id") * sequence_length
    fragment_start = F.greatest(doc_start, sequence_start)
    start = fragment_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - fragment_start
    ids = F.substring(
        "ids",
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    return with_offsets.withColumn(
        "sequence_id", F.explode(F.sequence(first_sequence, last_sequence))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (fragment_start - sequence_start).alias("offset"),
        ids.alias("ids"),
    )


def assemble_sequences(
    fragments: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, `ids` padded to full length, and ordered document `boundaries`."""
    fragment = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = fragments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(fragment)).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.call_function(
            "rpad", ids, F.lit(sequence_length * ID_TYPE.itemsize), padding
        ).alias("ids"),
        F.transform("pieces", lambda entry: entry.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(docs: DataFrame, tokenizer: Tokenizer, eos_id: int) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    encode = tokenizer.on_executors(docs.sparkSession)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                ids, offsets = encode(texts)
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "partition": np.full(len(texts), partition_id),
                        "local_start": token_offset + offsets[:-1],
                        "doc_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, offsets),
                    }
                )
                token_offset += len(ids)

    schema = "doc_id bigint, partition bigint, local_start bigint, doc_tokens bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_partition, schema
    )


def _partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Compute each partition's global token offset. Collects 16 bytes per first-pass task to the driver."""
    totals = (
        tokenized.groupBy("partition")
        .agg(F.sum("doc_tokens").alias("total"))
        .toArrow()
        .sort_by("partition")
    )
    offsets = sizes_to_offsets(totals["total"].to_numpy())[:-1]
    partition_starts = pa.table(
        {"partition": totals["partition"], "partition_start": offsets}
    )
    return tokenized.sparkSession.createDataFrame(partition_starts)
