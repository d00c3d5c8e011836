"""Sequential pattern mining: frequent subsequences of items, with gaps of any length allowed.

Patterns are mined with MLlib's PrefixSpan. A relative minimum support bounds the number of patterns regardless of
table size, so they can be broadcast to the tasks that match them against each sequence.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.operators.lookup import collect_small
from foldsmith.session import broadcast_with_worker_cache
from foldsmith.sources.folders import materialize
from foldsmith.sources.tables import create_small_table

# Maximum number of entries in a prefix's projected database for it to be mined locally in a single task.
_LOCAL_SEARCH_ENTRIES = 8_000_000
# Maximum number of (sequence, pattern) pairs matched per batch.
_CELLS_PER_STEP = 1 << 22


@dataclass(frozen=True)
class PatternSettings:
    """Pattern mining parameters.

    `max_length` is the maximum number of items in a pattern, `min_holders` is the minimum support count, and
    `1 / one_in` is the minimum relative support.
    """

    max_length: int = 3
    min_holders: int = 5
    one_in: int = 100

    def threshold(self, n_sequences: int) -> int:
        """Return the minimum support count for a dataset of `n_sequences` sequences."""
        return max(self.min_holders, -(-n_sequences // self.one_in))


@dataclass(frozen=True)
class Patterns:
    """Sequential patterns of integer items, shortest first. Every prefix of a pattern is also included."""

    sequences: Sequence[tuple[int, ...]]

    @classmethod
    def mine(cls, df: DataFrame, min_holders: int, max_length: int) -> Self:
        """Mine the patterns that occur in at least `min_holders` rows of a materialized table's `items` column."""
        n_sequences = df.count()
        if n_sequences < min_holders:
            return cls([])
        # PrefixSpan rounds minSupport up to a count, so subtract 0.5 to guard against floating-point error.
        prefix_span = PrefixSpan(
            minSupport=(min_holders - 0.5) / n_sequences,
            maxPatternLength=max_length,
            maxLocalProjDBSize=_LOCAL_SEARCH_ENTRIES,
        )
        itemsets = df.select(
            F.transform("items", lambda item: F.array(item)).alias("sequence")
        )
        frequent_patterns = prefix_span.findFrequentSequentialPatterns(itemsets)
        return cls.of_table(
            materialize(frequent_patterns.select(F.flatten("sequence").alias("items")))
        )

    @classmethod
    def of_table(cls, table: DataFrame) -> Self:
        """Load patterns from a materialized table's `items` column."""
        rows = collect_small(table.select("items"), "the patterns")
        return cls(
            sorted(
                {tuple(row.items) for row in rows},
                key=lambda items: (len(items), items),
            )
        )

    def held(self, spark: SparkSession, items: Column) -> Column:
        """Return the indices of the patterns that occur in `items`, in ascending order."""
        get_matcher = broadcast_with_worker_cache(
            spark, self.sequences, _PatternMatcher
        )
        batch_size = max(_CELLS_PER_STEP // (len(self.sequences) + 1), 1)

        @F.arrow_udf("array<int>")
        def match(sequences: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    get_matcher().match(sequences[i : i + batch_size])
                    for i in range(0, len(sequences), batch_size)
                ]
            )

        return match(items)

    def count_holders(
        self, df: DataFrame, agg_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Return each pattern's `items` with the named aggregates computed over the rows that match it."""
        spark = df.sparkSession
        aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
        matches = df.withColumn("number", self.held(spark, F.col("items")))
        counts = (
            matches.withColumn("number", F.explode_outer("number"))
            .groupBy("number")
            .agg(*aggregates)
        )
        patterns_df = create_small_table(
            spark, enumerate(self.sequences), "number int, items array<bigint>"
        )
        return patterns_df.join(counts, "number").drop("number")


class _PatternMatcher:
    """Finds the earliest end position of each pattern in each sequence, in order of increasing pattern length."""

    def __init__(self, patterns: Sequence[tuple[int, ...]]) -> None:
        pattern_ids = {(): len(patterns)} | {
            items: i for i, items in enumerate(patterns)
        }
        self._parents = np.array(
            [pattern_ids[items[:-1]] for items in patterns], np.intp
        )
        self._items, self._lasts = np.unique(
            np.array([items[-1] for items in patterns], np.int64), return_inverse=True
        )
        lengths = np.array(list(map(len, patterns)))
        self._levels = [
            np.flatnonzero(lengths == length) for length in np.unique(lengths)
        ]

    def match(self, sequences: pa.Array) -> pa.Array:
        codes = pc.index_in(sequences.flatten(), pa.array(self._items))
        positions = np.flatnonzero(codes.is_valid().to_numpy(zero_copy_only=False))
        flat_indices = (
            pc.list_parent_indices(sequences).to_numpy()[positions] * len(self._items)
            + codes.drop_null().to_numpy()
        )
        is_present = np.zeros((len(sequences), len(self._items)), bool)
        is_present.ravel()[flat_indices] = True
        # Sort by (sequence, item, position) so that one binary search finds an item's next occurrence in a sequence.
        stride = len(codes) + 2
        occurrences = np.append(
            np.sort(flat_indices * stride + positions + 2), is_present.size * stride
        )

        # Positions start at 2: the empty pattern (last column) ends at 1, and 0 means no match.
        ends = np.zeros((len(sequences), len(self._parents) + 1), np.int32)
        ends[:, -1] = 1
        for level in self._levels:
            rows, columns = np.nonzero(
                (ends > 0)[:, self._parents[level]] & is_present[:, self._lasts[level]]
            )
            pattern_ids = level[columns]
            offsets = (rows * len(self._items) + self._lasts[pattern_ids]) * stride
            candidates = occurrences[
                np.searchsorted(
                    occurrences,
                    offsets + ends[rows, self._parents[pattern_ids]],
                    "right",
                )
            ]
            ends[rows, pattern_ids] = np.where(
                candidates < offsets + stride, candidates - offsets, 0
            )
        rows, pattern_ids = np.nonzero(ends[:, :-1])
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(sequences) + 1)),
            pattern_ids.astype(np.int32),
        )
