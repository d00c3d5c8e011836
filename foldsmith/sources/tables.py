"""Input table schemas and readers. Each table is a `<name>.parquet` file or folder under a common data folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldsmith.sources.folders import is_folder

_UPLOADS_SCHEMA = "upload_id bigint, batch_no int, file_name string, raw_text string"

SCHEMAS = {
    "hazard_reports": (
        "id bigint, level_1 string, level_2 string, level_3 string, level_4 string, content string, label int"
    ),
    "user_profiles": (
        "pid bigint, label int, gender double, age double, tagid string, tagtime string, "
        "province string, city string, model string, make string"
    ),
    "tag_log": "event_id bigint, pid bigint, tagid bigint, event_ms bigint, received_at timestamp",
    "report_uploads": _UPLOADS_SCHEMA,
    "user_uploads": _UPLOADS_SCHEMA,
    "report_scores": "id bigint, scorer string, fold int, window_no int, logit double",
    "user_scores": "pid bigint, fold int, score double",
    "lexicon": "word string, pos_tag string",
    "keyword_lists": "list_name string, slot int, word string",
    "word_vectors": "word string, vec array<float>",
    "tag_vectors": "tagid bigint, vec array<float>",
    "saved_trees": "fold int, tree_no int, node_no int, feature string, threshold double, leaf_value double",
    "text_model_files": "file_name string, file_bytes binary",
}

WORD_VECTOR_WIDTH = 32
TAG_VECTOR_WIDTH = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning by its first column if it has too few partitions."""
    df = read_table(spark, data_dir, name)
    return ensure_parallelism(df, df.columns[0])


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the scan has fewer file splits than there are cores; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream; files added to its folder arrive as new rows."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # The file stream source requires a folder or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        path if is_folder(spark, path) else f"{data_dir}/{{{name}}}.parquet"
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as a model's nodes or a list of trials."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
