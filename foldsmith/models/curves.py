"""Exact AUC or accuracy for multiple stages of a model, computed in a single pass over the data."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from foldsmith.operators.batches import sum_batches
from foldsmith.session import reduce_worker_gc_overhead

Metric = Literal["auc", "accuracy"]
# Maps a record batch to one (labels, log-odds) pair per stage, in stage order.
Stages = Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]]

# Each stage's log-odds are range-partitioned, with about this many tasks' worth of rows per range.
_TASKS_PER_RANGE = 8
_SAMPLE_PER_RANGE = 100
_LARGEST_SAMPLE = 100_000


def evaluate_stages(
    df: DataFrame,
    predict_stages: Stages,
    n_stages: int,
    metric: Metric,
    examples_per_row: int = 1,
) -> list[float | None]:
    """Compute `metric` for each stage over a materialized DataFrame, returning None where it is undefined.

    Each row of `df` holds approximately `examples_per_row` examples.
    """
    if metric == "accuracy":

        def count_correct(batch: pa.RecordBatch) -> np.ndarray:
            return np.array(
                [
                    (np.sum((margins >= 0) == labels), len(labels))
                    for labels, margins in predict_stages(batch)
                ]
            )

        counts = sum_batches(df, count_correct, (n_stages, 2))
    else:
        counts = _count_concordant_pairs(
            df,
            predict_stages,
            _range_bounds(df, predict_stages, n_stages, examples_per_row),
        )
    return [correct / total if total else None for correct, total in counts.tolist()]


def _count_concordant_pairs(
    df: DataFrame, predict_stages: Stages, bounds: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the concordant and total positive-negative pairs per stage. A tie counts as half a concordant pair.

    Ranges are counted and aggregated on the executors, so the driver collects only two numbers per stage.
    """

    def count_range(partial_counts: pa.Table) -> pa.Table:
        _, positives, negatives = _merge_label_counts(
            *[
                column.combine_chunks().flatten().to_numpy()
                for column in partial_counts.columns[2:]
            ]
        )
        totals = (
            positives @ (np.cumsum(negatives) - negatives / 2),
            positives.sum(),
            negatives.sum(),
        )
        key_columns = partial_counts.select(["stage", "range"])[:1].columns
        return pa.table(
            [*key_columns, *np.array([totals]).T],
            ["stage", "range", "wins", "positives", "negatives"],
        )

    counts_df = (
        _partial_label_counts(df, predict_stages, bounds)
        .groupBy("stage", "range")
        .applyInArrow(
            count_range,
            "stage bigint, range bigint, wins double, positives double, negatives double",
        )
    )
    if any(map(len, bounds)):
        negatives_below = F.sum("negatives").over(
            Window.partitionBy("stage").orderBy("range")
        ) - F.col("negatives")
        counts_df = (
            counts_df.withColumn(
                "wins", F.col("wins") + F.col("positives") * negatives_below
            )
            .groupBy("stage")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("wins", "positives", "negatives")
                ]
            )
        )
    pair_counts = np.zeros((len(bounds), 2))
    for stage, *totals in counts_df.selectExpr(
        "stage", "wins", "positives * negatives"
    ).collect():
        pair_counts[stage] = totals
    return pair_counts


def _partial_label_counts(
    df: DataFrame, predict_stages: Stages, bounds: Sequence[np.ndarray]
) -> DataFrame:
    """Pre-aggregate each batch into arrays of distinct log-odds and label counts, keyed by stage and range.

    Empty ranges are omitted, so the shuffle never has more rows than there are log-odds, regardless of the range count.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reduce_worker_gc_overhead()
        for batch in batches:
            for stage, (labels, margins) in enumerate(predict_stages(batch)):
                columns = _count_labels_by_margin(labels, margins)
                range_ids, starts = np.unique(
                    np.searchsorted(bounds[stage], columns[0]), return_index=True
                )
                offsets = pa.array([*starts, len(columns[0])], pa.int32())
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, column) for column in columns
                ]
                names = ["stage", "range", "margins", "positives", "negatives"]
                yield pa.record_batch(
                    [np.full(len(range_ids), stage), range_ids, *list_arrays], names
                )

    counts_schema = "margins array<double>, positives array<int>, negatives array<int>"
    return df.mapInArrow(
        aggregate_batches, f"stage bigint, range bigint, {counts_schema}"
    )


def _range_bounds(
    df: DataFrame, predict_stages: Stages, n_stages: int, examples_per_row: int
) -> list[np.ndarray]:
    """Estimate each stage's log-odds range bounds from a sample. The bounds affect load balancing, not results."""
    n_ranges = math.ceil(df.rdd.getNumPartitions() / _TASKS_PER_RANGE)
    sample_size = math.ceil(
        min(_SAMPLE_PER_RANGE * n_ranges, _LARGEST_SAMPLE) / examples_per_row
    )
    sample = df.limit(sample_size).collect() if n_ranges > 1 else ()
    if not sample:
        return [np.empty(0)] * n_stages
    batch = pa.RecordBatch.from_pylist(
        [row.asDict() for row in sample], to_arrow_schema(df.schema)
    )
    sorted_margins = [np.sort(margins) for _, margins in predict_stages(batch)]
    return [
        np.unique(margins[:: len(margins) // n_ranges + 1][1:])
        for margins in sorted_margins
    ]


def _count_labels_by_margin(
    labels: np.ndarray, margins: np.ndarray
) -> list[np.ndarray]:
    """Return a batch's distinct margins with their positive and negative counts.

    Each class is sorted separately because sorting plain values is much faster than sorting them with their labels.
    """
    (pos_margins, positives), (neg_margins, negatives) = (
        np.unique(margins[labels == label], return_counts=True) for label in (1, 0)
    )
    counts = np.pad(positives, (0, len(neg_margins))), np.pad(
        negatives, (len(pos_margins), 0)
    )
    distinct_margins, *counts = _merge_label_counts(
        np.concatenate([pos_margins, neg_margins]), *counts
    )
    return [
        distinct_margins,
        *[class_counts.astype(np.int32) for class_counts in counts],
    ]


def _merge_label_counts(
    margins: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> list[np.ndarray]:
    """Sum concatenated partial counts by margin. The stable sort takes advantage of their presorted runs."""
    order = np.argsort(margins, kind="stable")
    sorted_margins = margins[order]
    is_first = np.ones(len(margins), bool)
    is_first[1:] = sorted_margins[1:] != sorted_margins[:-1]
    group_ids = np.cumsum(is_first) - 1
    return [
        sorted_margins[is_first],
        *[
            np.bincount(group_ids, counts[order]).astype(float)
            for counts in (positives, negatives)
        ],
    ]
