"""Vectorized helpers for Arrow batches of a text column, avoiding Python loops over bytes or words."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of about this size.
SLICE_BYTES = 2 << 20
# Spark's default allows 64 MB per batch, and the JVM and the Python worker each hold several copies of it.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES
# Lookups widen each byte to an index, so they run in batches that fit in the CPU cache.
_LOOKUP_BATCH_SIZE = 1 << 13


class Chunks(NamedTuple):
    """Dictionary-encoded words or other chunks: text `i` consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each chunk of each text."""
        return hash_strings(self.distinct)[self.codes]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit for the rest of the session, unless it is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_texts(
    func: Callable[..., pa.Array], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF to slices of whole texts (null as '') and the matching rows of `extra_cols`."""

    @F.arrow_udf(return_type)
    def map_slices(*columns: pa.Array) -> pa.Array:
        texts, *extras = columns
        results = [
            func(batch, *(column[rows] for column in extras))
            for rows, batch in iter_text_slices(texts)
        ]
        return pa.concat_arrays(results)

    limit_arrow_batch_size(SparkSession.active())
    return map_slices(text, *extra_cols)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive `(row slice, texts)` pairs without splitting any text. Nulls are replaced with ''."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    starts = get_text_buffers(texts)[1][:-1]
    split_points = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(start, stop), texts[start:stop]


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a large string or binary array, which must not contain nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat numeric values and row offsets."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    large_array = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
    return large_array.cast(pa.binary())


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat numeric values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> Chunks:
    """Split texts on runs of ASCII whitespace."""
    return non_empty_chunks(pc.ascii_split_whitespace(texts))


def split_at_byte_pairs(
    data: np.ndarray, offsets: np.ndarray, split_table: np.ndarray
) -> Chunks:
    """Split texts from `get_text_buffers` between each pair of adjacent bytes flagged in the 256x256 `split_table`."""
    is_start = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data) - 1, _LOOKUP_BATCH_SIZE):
        batch = data[start : start + _LOOKUP_BATCH_SIZE + 1]
        is_start[start + 1 : start + len(batch)] = split_table.take(
            batch[:-1].astype(np.uint16) << 8 | batch[1:]
        )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    chunks = to_binary_array(data, starts).view(pa.string()).dictionary_encode()
    return Chunks(
        chunks.dictionary, chunks.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def non_empty_chunks(lists: pa.Array) -> Chunks:
    """Return the non-empty strings of each list as `Chunks`."""
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Chunks(
        encoded.dictionary,
        codes[is_non_empty],
        sizes_to_offsets(is_non_empty)[lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
