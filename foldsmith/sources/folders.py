"""Shared storage and file utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterable
from contextlib import closing
from typing import Self

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# These settings make Spark delete a query's shuffle files as soon as the query completes.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder and not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="foldsmith-"))
    return folder or sc.getCheckpointDir()


def unique_path(parent: str, prefix: str) -> str:
    """Generate a unique path under `parent`."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a path for an intermediate result, inside a new directory that is deleted on application exit."""
    folder = unique_path(get_shared_folder(spark), "scratch")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{folder}/data"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to the shared directory as Parquet and read it back, so it is computed only once.

    This truncates lineage, survives executor loss, and allows column pruning in downstream reads.
    """
    return write_table(df, scratch_path(df.sparkSession), compression)


class RollingTable:
    """An intermediate table that retains only its latest version, deleting it on replacement or context exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path: str | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._move_to(None)

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as the new version. It may derive from the previous one, which is unreadable afterwards."""
        path = scratch_path(self._spark)
        materialized_df = write_table(df, path)
        self._move_to(path)
        return materialized_df

    def _move_to(self, path: str | None) -> None:
        if self._path:
            fs, hadoop_path = _get_filesystem_and_path(self._spark, self._path)
            fs.delete(hadoop_path.getParent(), True)
        self._path = path


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write `df` as Parquet and return the written table. `path` must not exist."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a single file in bytes."""
    if is_folder(spark, path):
        raise IsADirectoryError(f"expected one file, but {path} is a folder")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the entries directly under `parent`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, parent)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker that indicates a completed write."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker_path)


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a `_SUCCESS` marker to `folder`, unless Spark's writer has already done so."""
    if not has_success_marker(spark, folder):
        write_text(spark, f"{folder}/_SUCCESS", "")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. `target` must not exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"cannot move {source} to {target}")


def distribute_file(spark: SparkSession, path: str) -> str:
    """Distribute a file to every executor and return the unique name to pass to `SparkFiles.get`."""
    staging_path = unique_path(scratch_path(spark), "file")
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop.FileUtil.copy(
        *_get_filesystem_and_path(spark, path),
        *_get_filesystem_and_path(spark, staging_path),
        False,
        spark._jsc.hadoopConfiguration(),
    )
    spark.sparkContext.addFile(qualify_path(spark, staging_path))
    return staging_path.rpartition("/")[2]


def concatenate_files(spark: SparkSession, parts: Iterable[str], path: str) -> None:
    """Concatenate `parts` in order into a single file, streaming through a small buffer. `path` must not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for part in parts:
            part_fs, part_path = _get_filesystem_and_path(spark, part)
            with closing(part_fs.open(part_path)) as input_stream:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, 1 << 20
                )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. `path` must not exist."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. `path` must not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small binary file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
