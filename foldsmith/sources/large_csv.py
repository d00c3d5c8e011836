"""Parallel reader for a single large RFC 4180 CSV file whose quoted fields may contain line breaks.

Spark's CSV reader processes such a file in one task, because a line feed only ends a record outside quotes. The quote
state at any offset follows from the parity of the preceding quotes. The first pass therefore computes each chunk's
quote parity and the number of records that end in it for both possible start states. The second pass uses the resolved
start states to assemble lines into numbered records. Only records that span a boundary are shuffled.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldsmith.functions.text import csv_fields, full_match
from foldsmith.operators.lookup import check_collect_limit
from foldsmith.sources import folders

MAX_CHUNK_BYTES = 128 << 20

_INTEGER_PATTERN = "[+-]?[0-9]++"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# (column kind, Spark type) pairs from narrowest to widest. Integers that exceed 64 bits fall back to double.
_TYPE_CANDIDATES = (
    ("integer", "bigint"),
    ("integer", "double"),
    ("number", "double"),
    ("text", "string"),
)
_BYTES_PER_SUMMARY = 64


@dataclass(frozen=True)
class LargeCsv:
    """A parsed CSV file: column `names` and data `records`, each with a zero-based `record_no` and a `fields` array."""

    names: Sequence[str]
    records: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, chunk_bytes: int | None = None
    ) -> Self:
        """Parse a UTF-8 CSV file with a header in chunks of `chunk_bytes` (by default, at least one chunk per core).

        Records end in LF or CRLF, and blank lines between them are skipped. A record with malformed quoting or the
        wrong number of fields fails the read.
        """
        size = folders.file_size(spark, path)
        chunk_bytes = (
            chunk_bytes
            or min(
                math.ceil(size / spark.sparkContext.defaultParallelism), MAX_CHUNK_BYTES
            )
            or 1
        )
        check_collect_limit(
            size // chunk_bytes * _BYTES_PER_SUMMARY,
            "the summaries of the file's pieces",
        )
        lines = read_lines(spark, path, chunk_bytes)
        staging_path = folders.scratch_path(spark)
        schema = folders.write_table(
            _assemble_record_fragments(lines, _chunk_start_states(lines)), staging_path
        ).schema
        fragments = spark.read.schema(schema).parquet(staging_path)

        merged_text = F.array_join(
            F.sort_array(F.collect_list(F.struct("piece", "step", "text")))["text"],
            "\n",
        )
        reassembled = (
            fragments.filter(~F.col("is_whole"))
            .groupBy("record_no")
            .agg(merged_text.alias("text"))
        )
        raw_records = (
            fragments.filter("is_whole").select("record_no", "text").union(reassembled)
        )
        records = raw_records.select(
            "record_no",
            csv_fields(F.regexp_replace("text", r"\r\z", "")).alias("fields"),
        )
        header = records.filter(F.col("record_no") < 0).first()
        if not (header and header.fields):
            raise ValueError(f"{path} does not start with a header")
        return cls(header.fields, records.filter(F.col("record_no") >= 0))

    @property
    def kinds(self) -> list[str]:
        """Each column's narrowest kind ('integer', 'number' or 'text'), inferred from its non-empty fields."""
        return [kind for kind, _ in self._readings]

    def read(self, schema: str | None = None) -> DataFrame:
        """Return `record_no` and the typed columns. Types not given in `schema` are inferred from all records.

        Empty fields become null; strings are otherwise unchanged.
        """
        types = (
            {field.name: field.dataType for field in StructType.fromDDL(schema)}
            if schema
            else {}
        )
        columns = [
            self._field(position)
            .cast(types[name] if name in types else self._readings[position][1])
            .alias(name)
            for position, name in enumerate(self.names)
        ]
        return self.records.select("record_no", *columns)

    @cached_property
    def _readings(self) -> list[tuple[str, str]]:
        def infer_type_rank(field: Column) -> Column:
            integer_rank = F.when(
                full_match(field, _INTEGER_PATTERN),
                F.isnull(field.try_cast("bigint")).cast("int"),
            )
            return integer_rank.when(full_match(field, _NUMBER_PATTERN), 2).when(
                field.isNotNull(), 3
            )

        max_ranks = self.records.agg(
            *[F.max(infer_type_rank(self._field(i))) for i in range(len(self.names))]
        )
        return [
            _TYPE_CANDIDATES[-1 if rank is None else rank] for rank in max_ranks.first()
        ]

    def _field(self, position: int) -> Column:
        error_message = F.format_string(
            f"record %d does not have {len(self.names)} well-quoted fields", "record_no"
        )
        field = F.get("fields", position)
        is_valid = F.array_size("fields") == len(self.names)
        return F.when(is_valid, F.when(field != "", field)).otherwise(
            F.raise_error(error_message)
        )


def read_lines(spark: SparkSession, path: str, chunk_bytes: int) -> DataFrame:
    """Read lines in order with their chunk offset (`piece`). A separate session keeps splits stable across passes."""
    session = spark.newSession()
    for setting in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        session.conf.set(setting, chunk_bytes)
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return session.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_block_start").alias("piece"),
        (quote_count % 2 == 1).alias("is_odd"),
        F.col("value").isin("", "\r").alias("is_blank"),
        "value",
    )


def _iter_line_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split batches by chunk, yielding (chunk, lines, the chunk's running quote parity per line, blank-line mask)."""
    parity_by_chunk: dict[int, bool] = {}
    for batch in batches:
        for chunk in pc.unique(batch["piece"]).to_pylist():
            lines = batch.filter(pc.equal(batch["piece"], chunk))
            is_odd, is_blank = (
                lines[name].to_numpy(zero_copy_only=False)
                for name in ("is_odd", "is_blank")
            )
            parity = np.logical_xor.accumulate(is_odd) ^ parity_by_chunk.get(
                chunk, False
            )
            parity_by_chunk[chunk] = parity[-1]
            yield chunk, lines, parity, is_blank


def _chunk_start_states(lines: DataFrame) -> dict[int, tuple[bool, int]]:
    """Map each chunk to whether it starts inside quotes and its first record number. The header is record -1."""

    def summarise_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, dict] = {}
        for chunk, _, parity, is_blank in _iter_line_runs(batches):
            end_counts = (
                np.bincount(parity[~is_blank], minlength=2)
                + summaries.get(chunk, {"ends": 0})["ends"]
            )
            summaries[chunk] = {
                "piece": chunk,
                "is_odd": bool(parity[-1]),
                "ends": end_counts,
            }
        if summaries:
            yield pa.RecordBatch.from_pylist(list(summaries.values()))

    summaries = lines.drop("value").mapInArrow(
        summarise_chunks, "piece bigint, is_odd boolean, ends array<bigint>"
    )
    start_states, in_quotes, record_no = {}, False, -1
    for chunk, is_odd, end_counts in sorted(summaries.collect()):
        start_states[chunk] = in_quotes, record_no
        in_quotes, record_no = in_quotes ^ is_odd, record_no + end_counts[in_quotes]
    if in_quotes:
        raise ValueError("the file ends inside a quoted field")
    return start_states


def _assemble_record_fragments(
    lines: DataFrame, start_states: Mapping[int, tuple[bool, int]]
) -> DataFrame:
    """Merge each run of lines into one `text` fragment per record. `piece` and `step` order partial fragments."""
    broadcast_states = lines.sparkSession.sparkContext.broadcast(start_states)

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        completed_counts: dict[int, int] = {}
        for step, (chunk, run, parity, is_blank) in enumerate(_iter_line_runs(batches)):
            starts_in_quotes, first_record_no = broadcast_states.value[chunk]
            ends_record = parity == starts_in_quotes
            keep_mask = ~(is_blank & ends_record)
            run = run.filter(keep_mask)
            ends_record = ends_record[keep_mask]
            starts_record = ends_record ^ run["is_odd"].to_numpy(zero_copy_only=False)
            record_numbers = (
                first_record_no
                + completed_counts.get(chunk, 0)
                + np.cumsum(ends_record)
                - ends_record
            )
            completed_counts[chunk] = completed_counts.get(chunk, 0) + ends_record.sum()

            record_numbers, start_indices = np.unique(record_numbers, return_index=True)
            offsets = np.append(start_indices, len(run))
            yield pa.record_batch(
                {
                    "record_no": record_numbers,
                    "piece": np.full(len(record_numbers), chunk),
                    "step": np.full(len(record_numbers), step),
                    "is_whole": starts_record[start_indices]
                    & ends_record[offsets[1:] - 1],
                    "text": pc.binary_join(
                        pa.ListArray.from_arrays(offsets, run["value"]), "\n"
                    ),
                }
            )

    return lines.mapInArrow(
        merge_lines,
        "record_no bigint, piece bigint, step bigint, is_whole boolean, text string",
    )
