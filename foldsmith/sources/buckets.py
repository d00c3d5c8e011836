"""Tables bucketed by join key, allowing repeated joins on that key without a shuffle.

Parquet files carry no bucketing metadata and Spark reads it only from the catalog, so each table is registered under
a unique name just long enough to resolve it. The bucket spec and schema are stored in a sidecar file.
"""

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from foldsmith.session import get_shuffle_partitions
from foldsmith.sources import folders

_LAYOUT_FILE = "_buckets.json"


def write_bucketed(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write `df` bucketed by `key`, one bucket per shuffle partition, and return the table. `path` must not exist."""
    spark = df.sparkSession
    table_name = _unique_table_name()
    num_buckets = get_shuffle_partitions(df.sparkSession)
    if folders.list_names(spark, path):
        raise FileExistsError(f"{path} exists already")
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(table_name, "parquet", path=folders.qualify_path(spark, path))
    bucketed_df = _resolve_and_unregister(spark, table_name)
    layout = {"key": key, "buckets": num_buckets, "schema": bucketed_df.schema.toDDL()}
    folders.write_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout))
    return bucketed_df


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_bucketed` output in any session, preserving its bucketing. Other readers see plain Parquet."""
    table_name = _unique_table_name()
    layout = json.loads(folders.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    spark.sql(
        f"CREATE TABLE {table_name} ({layout['schema']}) USING parquet "
        f"CLUSTERED BY (`{layout['key']}`) INTO {layout['buckets']} BUCKETS LOCATION :path",
        {"path": folders.qualify_path(spark, path)},
    )
    return _resolve_and_unregister(spark, table_name)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize `df` as a table bucketed by the join key `key`."""
    return write_bucketed(df, folders.scratch_path(df.sparkSession), key)


def join_on_key(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner-join DataFrames that each have one row per `key`. For duplicate column names, keep the first."""
    return reduce(
        lambda acc, df: acc.join(df.drop(*set(acc.columns) - {key}), key), dfs
    )


def _unique_table_name() -> str:
    return f"foldsmith_{uuid.uuid4().hex}"


def _resolve_and_unregister(spark: SparkSession, table_name: str) -> DataFrame:
    """Resolve the table to a DataFrame and drop it from the catalog. The table is external, so its files remain."""
    df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return df
