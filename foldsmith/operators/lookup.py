"""Lookup joins that handle heavily skewed join keys.

A lookup table is broadcast only after its size has been measured. Larger tables use a shuffle join, with each hot key
salted across a number of tasks proportional to its share of the rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    NumericType,
    StringType,
    StructType,
)

from foldsmith.session import get_shuffle_partitions
from foldsmith.sources.folders import materialize

BROADCAST_LIMIT_SETTING = "spark.foldsmith.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Maximum in-memory size of a fitted model or keyword list, in bytes.
COLLECT_LIMIT = 64 << 20

_WORD_BYTES = 8


@dataclass(frozen=True)
class Measured:
    """A materialized table and an upper bound on its uncompressed size in bytes.

    `limit` optionally sets a lower broadcast threshold than the session's.
    """

    table: DataFrame
    size: int
    limit: float = math.inf

    @property
    def fits(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= min(
            self.limit, get_broadcast_limit(self.table.sparkSession)
        )

    def part(self, condition: Column, columns: Sequence[Column | str]) -> "Measured":
        """Filter and project the table, re-measuring only if the full table is too large to broadcast."""
        subset = self.table.filter(condition).select(*columns)
        return (
            replace(self, table=subset)
            if self.fits
            else measure_table(subset, self.limit)
        )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def measure_table(table: DataFrame, limit: float = math.inf) -> Measured:
    """Estimate a table's size in bytes. This scans the table, so it should be cheap to re-read."""
    row_size = sum(
        (_estimate_bytes(table[field.name], field.dataType) for field in table.schema),
        F.lit(2 * _WORD_BYTES),
    )
    return Measured(table, table.agg(F.sum(row_size)).first()[0] or 0, limit)


def materialize_and_measure(table: DataFrame) -> Measured:
    """Materialize a table and estimate its size."""
    return measure_table(materialize(table))


def collect_small(table: DataFrame, description: str) -> list[Row]:
    """Collect a small settings table to the driver after checking its size against `COLLECT_LIMIT`."""
    check_collect_limit(measure_table(table).size, description)
    return table.collect()


def check_collect_limit(size: int, description: str) -> None:
    """Raise `ValueError` if `size` exceeds `COLLECT_LIMIT` bytes."""
    if size > COLLECT_LIMIT:
        raise ValueError(
            f"{description} would take {size} bytes of memory; the limit is {COLLECT_LIMIT}"
        )


def lookup_join(
    rows: DataFrame,
    entries: Measured,
    on: Sequence[str],
    how: str = "left",
    *,
    frequency: str | None = None,
) -> DataFrame:
    """Join `rows` to `entries`, which has one row per key. `how` is 'left', 'inner', 'left_semi' or 'left_anti'.

    `frequency` optionally names a column of `entries` with the approximate row count for each key. It saves the salted
    join an extra scan of `rows` and is dropped from the result.
    """
    on = list(on)
    lookup_df = entries.table.drop(frequency) if frequency else entries.table
    if entries.fits:
        return rows.join(F.broadcast(lookup_df), on, how)

    key_hash = F.xxhash64(*on).alias("_key_hash")
    if frequency:
        key_counts = entries.table.select(key_hash, F.col(frequency).alias("count"))
    else:
        key_counts = materialize(rows.groupBy(key_hash).count())
    hot_keys = F.broadcast(_find_hot_keys(key_counts))

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.select("*", key_hash).join(hot_keys, "_key_hash", "left")
        return joined.withColumn("_salts", F.coalesce("_salts", F.lit(1))).drop(
            "_key_hash"
        )

    # Salt by row hash so task retries are deterministic. Null keys never match, so spread them across all partitions.
    row_hash = F.xxhash64(*rows.columns)
    has_null_key = F.array_contains(F.array(*map(F.isnull, on)), True)
    salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, "_salts"))
    salted = with_salt_count(rows).withColumn("_salt", salt).drop("_salts")
    replicated = with_salt_count(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted.join(
        replicated.drop("_salts").hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the salt count for each key with more rows than a quarter of an average shuffle partition.

    This threshold limits the number of hot keys to four times the number of shuffle partitions.
    """
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = (
        total_rows // (4 * get_shuffle_partitions(key_counts.sparkSession)) + 1
    )
    hot_keys = key_counts.filter(F.col("count") > rows_per_salt)
    return hot_keys.groupBy("_key_hash").agg(
        F.ceil(F.sum("count") / rows_per_salt).alias("_salts")
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes in Spark's internal row format."""
    zero = F.lit(0).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind), zero
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        is_32_bit = isinstance(kind.elementType, (FloatType, IntegerType))
        data_bytes = F.array_size(value).cast("long") * (
            _WORD_BYTES // 2 if is_32_bit else _WORD_BYTES
        )
    elif isinstance(kind, ArrayType):
        data_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
    else:
        return F.lit(_WORD_BYTES)
    return F.coalesce(data_bytes, zero) + 2 * _WORD_BYTES
