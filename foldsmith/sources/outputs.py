"""Job output folders. Outputs are never overwritten or deleted: writing the same name twice is an error."""

import io
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldsmith.sources import buckets, csv_files, folders

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobFolder:
    """The output folder of one job."""

    spark: SparkSession
    root: str

    @classmethod
    def create(cls, spark: SparkSession, output_dir: str | None, job_name: str) -> Self:
        """Like `open`, but fail fast if the folder is not empty. Use this for jobs that cannot resume."""
        if output_dir and folders.list_names(spark, output_dir):
            raise FileExistsError(
                f"{job_name} needs a new or empty output folder, but {output_dir} is in use"
            )
        return cls.open(spark, output_dir, job_name)

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None, job_name: str) -> Self:
        """Open `output_dir`, defaulting to a new folder named after the job inside the shared folder."""
        root = output_dir or folders.unique_path(
            folders.get_shared_folder(spark), job_name
        )
        log.info("%s writes to %s", job_name, root)
        return cls(spark, root.rstrip("/"))

    def path(self, name: str) -> str:
        """Return the full path of an output."""
        return f"{self.root}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write Parquet and return the written table."""
        return folders.write_table(df, self.path(name))

    def read_table(self, name: str) -> DataFrame:
        """Read a table written earlier."""
        return self.spark.read.parquet(self.path(name))

    def write_csv(
        self, name: str, df: DataFrame, *, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a folder of CSV files, each with a header."""
        csv_files.write_csv(df, self.path(name), partition_by=partition_by)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` with a temporary name, then rename the completed output to `name`. Skip if `name` exists."""
        if not folders.exists(self.spark, self.path(name)):
            temp_path = folders.unique_path(self.root, f"_{name}")
            write_fn(temp_path.rpartition("/")[2])
            folders.rename(self.spark, temp_path, self.path(name))

    def pin(self, name: str, **config: Any) -> None:
        """Save a resumable job's initial config as `<name>.json`, and raise if a later run changes a saved value."""
        text = json.dumps(config)
        self.publish(
            f"{name}.json",
            lambda temp_name: folders.write_text(
                self.spark, self.path(temp_name), text
            ),
        )
        changed_keys = [
            key
            for key, value in self.read_report(name).items()
            if config.get(key) != value
        ]
        if changed_keys:
            raise ValueError(
                f"the work in {self.root} was begun with other {' and '.join(changed_keys)}"
            )

    def report(self, name: str, **metrics: Any) -> None:
        """Log metrics and write them to `<name>.json`."""
        log.info("%s: %s", name, metrics)
        self.write_json(name, metrics)

    def write_json(self, name: str, content: Any) -> None:
        """Write JSON-serialisable content to `<name>.json`."""
        text = json.dumps(content, ensure_ascii=False, indent=2)
        folders.write_text(self.spark, self.path(f"{name}.json"), f"{text}\n")

    def read_report(self, name: str) -> Any:
        """Read a report or other JSON output from `<name>.json`."""
        return json.loads(folders.read_text(self.spark, self.path(f"{name}.json")))

    def write_arrays(self, name: str, **arrays: np.ndarray | float) -> None:
        """Write numeric arrays to `<name>.npz`."""
        archive = io.BytesIO()
        np.savez(archive, **arrays)
        folders.write_bytes(self.spark, self.path(f"{name}.npz"), archive.getvalue())

    def read_arrays(self, name: str) -> dict[str, np.ndarray]:
        """Read the arrays from `<name>.npz`."""
        return dict(
            np.load(
                io.BytesIO(folders.read_bytes(self.spark, self.path(f"{name}.npz")))
            )
        )

    def stage(
        self,
        name: str,
        stage_fn: Callable[["JobFolder"], DataFrame],
        key: str | None = None,
    ) -> DataFrame:
        """Return a stage's materialised result, running the stage only if no earlier attempt succeeded.

        Each attempt writes to its own folder, so partial output from an interrupted attempt is never read. If `key` is
        given, the result is bucketed by that column.
        """
        finished = self.finished_stage(name)
        if finished:
            log.info("stage %s is already finished", name)
            return (
                buckets.read_bucketed(self.spark, finished.path("result"))
                if key
                else finished.read_table("result")
            )
        attempt = JobFolder(self.spark, folders.unique_path(self.path(name), "attempt"))
        result = stage_fn(attempt)
        path = attempt.path("result")
        written_df = (
            buckets.write_bucketed(result, path, key)
            if key
            else folders.write_table(result, path)
        )
        folders.mark_finished(self.spark, attempt.root)
        return written_df

    def finished_stage(self, name: str) -> "JobFolder | None":
        """Return the folder of the stage's successful attempt, or None if there is none."""
        for attempt in folders.list_names(self.spark, self.path(name)):
            if folders.has_success_marker(self.spark, self.path(f"{name}/{attempt}")):
                return JobFolder(self.spark, self.path(f"{name}/{attempt}"))
        return None
