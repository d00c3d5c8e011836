"""Helpers for building small inputs and for comparing results."""

import csv
import io
import json
import math
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldsmith.operators.lookup import BROADCAST_LIMIT_SETTING
from foldsmith.session import build_session
from foldsmith.sources.tables import SCHEMAS

# Force small tables through the large-data code paths: no broadcast joins, and many buckets.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_test_session() -> SparkSession:
    """Return the Spark session for this test process."""
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            # The tests run thousands of small, similar queries, so compilation and memory allocation dominate.
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.broadcast.blockSize": "128k",
            "spark.buffer.pageSize": "1m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -XX:ReservedCodeCacheSize=512m",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def write_rows(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write one Parquet file with the schema of an input table. Requires an active Spark session."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write all input tables to a folder and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine significant digits."""
    assert actual.columns == expected.column_names
    actual_rows, expected_rows = (
        sorted(map(_row_values, table.to_pylist()), key=_sort_key)
        for table in (actual.toArrow(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_close_by_key(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that numeric and numeric array columns match within tolerance, using the first column as the key."""
    assert actual.columns == expected.columns
    for actual_col, expected_col in zip(
        *(df.toArrow().sort_by(df.columns[0]).columns for df in (actual, expected))
    ):
        np.testing.assert_allclose(
            np.array(actual_col.to_pylist(), float),
            np.array(expected_col.to_pylist(), float),
            atol=1e-8,
        )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_csv_folder(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Parse a folder of CSV files with the standard library reader and return the header and records in file order."""
    headers, records = set(), []
    for part_path in sorted(folder.glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *part_records = csv.reader(csv_file)
        headers.add(tuple(header))
        records += part_records
    assert len(headers) == 1
    return list(headers.pop()), records


def assert_csv_rows(
    folder: Path, header: list[str], expected_pdf: pd.DataFrame
) -> None:
    """Assert that a CSV folder has the given header and numeric rows, in any order. `expected_pdf` must be sorted."""
    actual_header, records = read_csv_folder(folder)
    assert actual_header == header
    assert (
        sorted([float(field) for field in record] for record in records)
        == expected_pdf.to_numpy(float).tolist()
    )


def read_report(folder: Path, name: str) -> dict:
    return json.loads((folder / f"{name}.json").read_text(encoding="utf-8"))


def pairwise_auc(labels: Sequence[float], scores: Sequence[float]) -> float:
    """Compute AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels, float)
    scores = np.asarray(scores, float)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1).mean() / 2
    )


def f1(labels: pd.Series, predicted: pd.Series) -> float:
    """Compute the F1 score for class 1 over labelled rows."""
    labels, predicted = labels[labels.notna()], predicted[labels.notna()].astype(int)
    return 2 * (labels * predicted).sum() / max((labels + predicted).sum(), 1)


def assert_balanced_folds(pdf: pd.DataFrame) -> None:
    """Assert that exactly the labelled rows have a fold, and that the five fold sizes differ by at most one per label."""
    assert pdf.fold.isna().equals(pdf.label.isna())
    for _, folds in pdf.groupby("label").fold:
        sizes = np.bincount(folds.astype(int), minlength=5)
        assert len(sizes) == 5 and np.ptp(sizes) <= 1


def best_threshold(pdf: pd.DataFrame, candidates: Sequence[float]) -> float:
    """Find the first threshold with the highest F1 by brute force. Return 0 if none has a positive F1."""
    scores = [f1(pdf.label, pdf.score >= candidate) for candidate in candidates]
    return candidates[int(np.argmax(scores))] if max(scores, default=0) > 0 else 0.0


def range_threshold_candidates(pdf: pd.DataFrame) -> list[float]:
    """Return thresholds in steps of 0.1 from the minimum labelled score to the maximum (exclusive)."""
    low, high = pdf.dropna(subset="label").score.agg(["min", "max"]).fillna(0.0)
    return [
        low + step / 10
        for step in range(int((high - low) * 10) + 2)
        if low + step / 10 < high
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _row_values(row: dict) -> list:
    return list(row.values())


def _sort_key(row: list) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, (float, list))]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted
