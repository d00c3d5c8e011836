"""Helpers for reading documents, persisting intermediate tables and models, and joining per-document attributes."""

import io
from dataclasses import asdict
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.operators.lookup import Measured, measure_table
from foldsmith.session import session_settings
from foldsmith.sources.folders import (
    SHUFFLE_CLEANUP_SETTINGS,
    materialize,
    read_bytes,
    write_bytes,
)

# Per-document tables grow with the corpus, so they are only broadcast up to this size.
BROADCAST_THRESHOLD_BYTES = 8 << 20


class ArrayPersistenceMixin:
    """Adds `save` and `load` to a dataclass whose fields are numbers, numeric arrays or tuples of strings."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fields as a single NumPy archive. `path` must not already exist."""
        archive = io.BytesIO()
        fields = {
            name: np.array(value, str) if type(value) is tuple else value
            for name, value in asdict(self).items()
        }
        np.savez_compressed(archive, **fields)
        write_bytes(spark, path, archive.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an instance written by `save`, possibly in a different session."""
        arrays = np.load(io.BytesIO(read_bytes(spark, path))).items()
        return cls(
            **{
                name: tuple(array.tolist()) if array.dtype.kind == "U" else array[()]
                for name, array in arrays
            }
        )


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from its Parquet file or directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def materialize_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df, compression)


def measure_table_size(df: DataFrame) -> Measured:
    """Measure the size of a materialized table so that joins can decide whether to broadcast it."""
    return measure_table(df, BROADCAST_THRESHOLD_BYTES)


def join_document_facts(docs: DataFrame, attributes: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized table with one row per `doc_id`, broadcast if small to avoid shuffling texts."""
    return docs.join(
        (
            F.broadcast(attributes)
            if measure_table_size(attributes).fits
            else attributes.hint("shuffle_hash")
        ),
        "doc_id",
        how,
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that use it as a unique key.

    Rows with a null `doc_id` are dropped. Among rows that share an id, one whose text sorts last is kept.
    The check for duplicates reads only the id column.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1).count() == 0:
        return valid_docs
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    return materialize_table(
        valid_docs.groupBy("doc_id").agg(max_text_row).select("row.*")
    )


def filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the documents that a deduplication operator marked as `kept`, preserving all columns."""
    dropped_ids = materialize_table(
        dedup_results.filter(~F.col("kept")).select("doc_id")
    )
    kept_docs = join_document_facts(
        deduplicate_by_doc_id(docs), dropped_ids, "left_anti"
    )
    return kept_docs.select(*[f"`{name.replace('`', '``')}`" for name in docs.columns])
