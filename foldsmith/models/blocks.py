"""Columnar blocks of binned training rows, which avoid per-row conversion and copying during a pass."""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from foldsmith.models.features import Binning
from foldsmith.operators.batches import arrow_to_matrix
from foldsmith.sources.folders import RollingTable

# A block is flushed once it reaches this many rows.
BLOCK_ROWS = 50_000


class Block(NamedTuple):
    """Training data with rows along the last axis.

    The first axis is the feature for `bins`, and the model for `held_out` and the log-odds `margins`.
    """

    label: np.ndarray
    draw: np.ndarray
    held_out: np.ndarray
    bins: np.ndarray
    margins: np.ndarray

    @classmethod
    def join(cls, blocks: Iterable[Self]) -> Self:
        """Concatenate the rows of one or more blocks."""
        return cls(*[np.concatenate(parts, axis=-1) for parts in zip(*blocks)])

    @classmethod
    def of_record(cls, record: Mapping) -> Self:
        """Deserialize one row of a block table."""
        return cls(
            *[
                pa.ipc.read_tensor(pa.BufferReader(record[name])).to_numpy()
                for name in cls._fields
            ]
        )

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch) -> Self:
        """Deserialize a batch of block table rows into a single block."""
        return cls.join(map(cls.of_record, batch.to_pylist()))

    def to_batch(self) -> pa.RecordBatch:
        """Serialize this block as one row of a block table."""
        streams = [pa.BufferOutputStream() for _ in self]
        for array, stream in zip(self, streams):
            pa.ipc.write_tensor(
                pa.Tensor.from_numpy(np.ascontiguousarray(array)), stream
            )
        return pa.record_batch(
            [[stream.getvalue().to_pybytes()] for stream in streams], list(self._fields)
        )

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at the given indices."""
        return self._make(array.take(indices, axis=-1) for array in self)


BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in Block._fields)


def to_blocks(df: DataFrame, binning: Binning, num_models: int) -> DataFrame:
    """Bin and pack `(label, draw, held_out, features)` rows without a shuffle, initializing the margins to 0."""

    def bin_batch(batch: pa.RecordBatch) -> Block:
        label = batch["label"].to_numpy().astype(np.int8)
        held_out = arrow_to_matrix(batch["held_out"], num_models).T == 1
        bins = binning.bins(batch["features"])
        margins = np.zeros(held_out.shape)
        return Block(
            label,
            batch["draw"].to_numpy().copy(),
            held_out.astype(np.uint8),
            bins,
            margins,
        )

    return df.mapInArrow(
        lambda batches: (
            block.to_batch() for block in coalesce_blocks(map(bin_batch, batches))
        ),
        BLOCK_SCHEMA,
    )


def coalesce_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Merge consecutive small blocks until they reach `BLOCK_ROWS` rows."""
    buffer = []
    for block in blocks:
        buffer.append(block)
        if sum(len(buffered.label) for buffered in buffer) >= BLOCK_ROWS:
            yield Block.join(buffer)
            buffer = []
    if buffer:
        yield Block.join(buffer)


class StoredBlocks:
    """The latest version of a block table, as a materialized `table` and as a cached `blocks` RDD for short passes.

    Using an RDD avoids query planning, which would take longer than the pass itself.
    """

    def __init__(self, storage: RollingTable, num_partitions: int) -> None:
        self._storage = storage
        self._tasks = num_partitions
        self.table: DataFrame | None = None
        self.blocks: RDD | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._release()

    def replace(self, table: DataFrame) -> None:
        """Materialize the next version, which may be derived from the current one."""
        self.table = self._storage.replace(table).coalesce(self._tasks)
        self._release()
        self.blocks = self.table.rdd.map(Block.of_record).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def _release(self) -> None:
        if self.blocks is not None:
            self.blocks.unpersist()
