"""Document quality scoring with a factorisation machine (Rendle, ICDM 2010).

Each document is represented as a sparse vector of hashed words, binned text statistics, and hashed metadata. Each
feature has a linear weight and a latent factor vector, and pairwise interactions are dot products of those vectors.
The sum over all pairs is computed in linear time as (square of the sum - sum of the squares) / 2.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from foldsmith.llm import arrays
from foldsmith.llm.corpus import (
    ArrayPersistenceMixin,
    materialize_table,
    deduplicate_by_doc_id,
)
from foldsmith.session import broadcast_with_worker_cache

# The feature vector concatenates these blocks, in this order.
WORD_FEATURES = 1 << 17
METADATA_FEATURES = 1 << 12
STATISTICS, BINS = 12, 12
FEATURES = WORD_FEATURES + METADATA_FEATURES + STATISTICS * BINS
# Each sparse vector entry is a 32-bit column index and a 32-bit value.
_ENTRY_BYTES = 8

# Byte classes whose relative frequencies are used as text statistics: uppercase letters, digits, periods and commas,
# other symbols, newlines, and the UTF-8 lead bytes of non-ASCII characters.
_BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,",
    b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~",
    b"\n",
    bytes(range(0xC0, 0x100)),
]


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for training with Adagrad and log loss on a sample of at most `max_examples` documents.

    If the feature vectors exceed `max_sample_bytes`, the sample is truncated, in sampling order, after the last
    document that fits entirely. The first document is always included.
    """

    max_examples: int = 10_000
    max_sample_bytes: int = 128 << 20
    rank: int = 8
    passes: int = 3
    # Small samples are trained for extra epochs to reach this many steps.
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.05
    l2: float = 1e-4
    seed: int = 0


class SparseRows(NamedTuple):
    """A CSR matrix with no empty rows. Row `i` spans `offsets[i]:offsets[i + 1]` in `columns` and `values`."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = arrays.concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            self.columns[entry_indices],
            self.values[entry_indices],
            arrays.sizes_to_offsets(sizes),
        )


@dataclass(frozen=True)
class QualityModel(ArrayPersistenceMixin):
    """A trained factorisation machine. Each row of `parameters` holds a feature's weight, then its latent factors."""

    bias: float
    parameters: np.ndarray
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        settings: QualitySettings = QualitySettings(),
    ) -> Self:
        """Train a model to predict `labels` (`doc_id`, `label`) from document text and the `metadata` columns.

        Labels other than 0 and 1, and labels with no matching document, are ignored. Multiple labels for a document
        are averaged. Sampling is by id hash, so the model is independent of partitioning and row order. Rows are
        deduplicated by id only, so the same text under another id is a separate example. If there are no usable
        labels (e.g. the input is empty), every score is 0.5.
        """
        docs = docs.select(*dict.fromkeys(["doc_id", "text", *metadata]))
        targets = (
            labels.filter(F.col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("label").alias("target"))
        )
        matched = targets.join(docs.select("doc_id"), "doc_id", "left_semi")
        bucket = F.pmod(
            F.xxhash64("doc_id", F.lit(settings.seed)), F.lit(matched.count() or 1)
        )
        sample_df = (
            matched.filter(bucket < settings.max_examples)
            .orderBy(bucket, "doc_id")
            .limit(settings.max_examples)
        )
        sample = sample_df.toArrow()
        if not len(sample):
            return cls(
                0.0,
                np.zeros((FEATURES, 1 + settings.rank), np.float32),
                tuple(metadata),
            )

        sampled_docs = deduplicate_by_doc_id(_filter_to_sample(docs, sample))
        features = arrays.map_texts(
            _feature_lists,
            "columns array<int>, values array<float>",
            F.col("text"),
            _metadata_hashes(docs, metadata),
        )
        vectors = materialize_table(
            sampled_docs.select("doc_id", features.alias("features")).select(
                "doc_id", "features.*"
            )
        )
        sample = _truncate_to_byte_limit(
            sample, vectors, settings.max_sample_bytes
        ).sort_by("doc_id")
        examples = _filter_to_sample(vectors, sample).toArrow()
        columns, values = (
            examples[name].combine_chunks() for name in ("columns", "values")
        )
        rows = SparseRows(
            columns.values.to_numpy(),
            values.values.to_numpy(),
            columns.offsets.to_numpy(),
        )
        order = np.argsort(examples["doc_id"].to_numpy())
        return cls(
            *_train(rows, order, sample["target"].to_numpy(), settings), tuple(metadata)
        )

    def score(self, docs: DataFrame) -> Column:
        """Return a column for `docs` with the probability of label 1, based on the full text and metadata.

        Every row is scored. Null text is treated as empty, and null metadata as its own category. Other columns are
        ignored. Task memory usage scales with the longest text.
        """
        bias = self.bias
        get_parameters = broadcast_with_worker_cache(
            docs.sparkSession, self.parameters, np.asarray
        )

        def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    bias
                    + margins(get_parameters(), document_features(texts, metadata))[0]
                )
            )

        return arrays.map_texts(
            score_batch, "double", F.col("text"), _metadata_hashes(docs, self.metadata)
        )


def margins(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's margin (linear + pairwise), plus the per-entry terms and row sums needed for the gradient."""
    terms = parameters.take(rows.columns, axis=0) * rows.values[:, None]
    row_sums = np.add.reduceat(terms, rows.offsets[:-1])
    sum_of_squares = np.add.reduceat(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets[:-1]
    )
    interactions = (np.square(row_sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
    return (row_sums[:, 0] + interactions).astype(np.float64), terms, row_sums


def document_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse feature vectors from a batch of texts and a list of metadata hashes per text."""
    words = arrays.split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    row_indices = arrays.offsets_to_row_indices(words.offsets)
    keys, counts = np.unique(
        row_indices * WORD_FEATURES + (hashes % WORD_FEATURES).astype(np.int64),
        return_counts=True,
    )
    word_rows, word_columns = np.divmod(keys, WORD_FEATURES)
    term_freqs = counts / np.diff(words.offsets)[word_rows]

    # Interpolate each statistic between its two nearest bins, so the model is piecewise linear in it.
    scaled_stats = _text_statistics(texts, words, word_rows, term_freqs).clip(
        0, 1
    ).ravel() * (BINS - 1)
    bins = np.minimum(scaled_stats.astype(np.int64), BINS - 2)
    bin_rows, stat_indices = np.divmod(np.arange(len(scaled_stats)), STATISTICS)
    bin_columns = WORD_FEATURES + METADATA_FEATURES + stat_indices * BINS + bins

    metadata_columns = WORD_FEATURES + metadata.flatten().to_numpy() % METADATA_FEATURES
    blocks = [
        (word_rows, word_columns, np.sqrt(term_freqs)),
        (
            arrays.offsets_to_row_indices(metadata.offsets.to_numpy()),
            metadata_columns,
            np.ones(len(metadata_columns)),
        ),
        (bin_rows, bin_columns, 1 - (scaled_stats - bins)),
        (bin_rows, bin_columns + 1, scaled_stats - bins),
    ]
    rows, columns, values = map(np.concatenate, zip(*blocks, strict=True))
    order = np.argsort(rows, kind="stable")
    offsets = arrays.sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    return SparseRows(
        columns[order].astype(np.int32), values[order].astype(np.float32), offsets
    )


def _text_statistics(
    texts: pa.Array, words: arrays.Chunks, word_rows: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute `STATISTICS` length, repetition and byte-class statistics per text, scaled to roughly [0, 1]."""
    data, offsets = arrays.get_text_buffers(texts)
    n_texts = len(texts)
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.offsets)

    def ratio_per_text(rows: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=n_texts) / np.maximum(totals, 1)

    row_indices = arrays.offsets_to_row_indices(words.offsets)
    adjacent_repeat_rows = row_indices[1:][
        (words.codes[1:] == words.codes[:-1]) & (row_indices[1:] == row_indices[:-1])
    ]
    max_term_freq = np.zeros(n_texts)
    np.maximum.at(max_term_freq, word_rows, term_freqs)
    lines = arrays.non_empty_chunks(pc.split_pattern(texts, "\n"))
    distinct_line_rows = (
        np.unique(arrays.offsets_to_row_indices(lines.offsets) << 32 | lines.codes)
        >> 32
    )

    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES):
        byte_to_class[list(members)] = class_id
    classes = byte_to_class[data]
    counts = [
        np.diff(np.flatnonzero(classes == class_id).searchsorted(offsets))
        for class_id in range(len(_BYTE_CLASSES))
    ]
    return np.column_stack(
        [
            np.log1p(n_words) / 10,
            np.log1p(n_bytes / np.maximum(n_words, 1)) / 4,
            ratio_per_text(word_rows, n_words),
            ratio_per_text(distinct_line_rows, np.diff(lines.offsets)),
            np.sqrt(max_term_freq),
            np.sqrt(ratio_per_text(adjacent_repeat_rows, n_words)),
            *np.sqrt(counts / np.maximum(n_bytes, 1)),
        ]
    )


def _metadata_hashes(docs: DataFrame, column_names: Sequence[str]) -> Column:
    """Hash each metadata column's name and value. Numeric values are first bucketed on a signed log2 scale."""

    def to_category(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))
        return value.cast("string")

    return F.array(
        *[F.xxhash64(F.lit(name), to_category(name)) for name in column_names]
    ).cast("array<bigint>")


def _filter_to_sample(df: DataFrame, sample: pa.Table) -> DataFrame:
    sample_ids = df.sparkSession.createDataFrame(sample.select(["doc_id"]))
    return df.join(F.broadcast(sample_ids), "doc_id", "left_semi")


def _truncate_to_byte_limit(
    sample: pa.Table, vectors: DataFrame, max_bytes: int
) -> pa.Table:
    """Return the longest prefix of `sample` whose materialized vectors fit in `max_bytes`, but at least one row."""
    sizes = vectors.select("doc_id", F.size("columns").alias("entries")).toArrow()
    n_entries = (
        sizes["entries"].take(pc.index_in(sample["doc_id"], sizes["doc_id"])).to_numpy()
    )
    return sample[
        : max(
            np.count_nonzero(
                arrays.sizes_to_offsets(n_entries)[1:] * _ENTRY_BYTES <= max_bytes
            ),
            1,
        )
    ]


def _feature_lists(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    columns, values, offsets = document_features(texts, metadata)
    list_arrays = [
        arrays.to_list_array(columns, offsets),
        arrays.to_list_array(values, offsets),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _train(
    rows: SparseRows, order: np.ndarray, targets: np.ndarray, settings: QualitySettings
) -> tuple[float, np.ndarray]:
    """Train and return `(bias, parameters)`. `targets[i]` labels row `order[i]`; bias is fixed at the label log-odds."""
    rng = np.random.default_rng(settings.seed)
    bias = math.log((targets.sum() + 1) / ((1 - targets).sum() + 1))
    parameters = np.zeros((FEATURES, 1 + settings.rank), np.float32)
    seen = np.zeros(FEATURES, bool)
    seen[rows.columns] = True
    parameters[seen, 1:] = rng.normal(0, 0.01, (seen.sum(), settings.rank))
    squared_gradients = np.full_like(parameters, 1e-4)

    steps_per_epoch = math.ceil(len(targets) / settings.batch_size)
    for _ in range(
        max(settings.passes, math.ceil(settings.min_steps / steps_per_epoch))
    ):
        for batch_indices in np.array_split(
            rng.permutation(len(targets)), steps_per_epoch
        ):
            batch = rows.take(order[batch_indices])
            margin, terms, row_sums = margins(parameters, batch)
            row_indices = arrays.offsets_to_row_indices(batch.offsets)
            partials = row_sums[row_indices] - terms
            partials[:, 0] = 1
            errors = (
                (_sigmoid(bias + margin) - targets[batch_indices])[row_indices]
                * batch.values
                / len(batch_indices)
            )
            feature_ids, inverse = np.unique(batch.columns, return_inverse=True)
            gradient = np.column_stack(
                [np.bincount(inverse, errors * partial) for partial in partials.T]
            )
            gradient += settings.l2 * parameters[feature_ids]
            squared_gradients[feature_ids] += np.square(gradient)
            parameters[feature_ids] -= (
                settings.learning_rate
                * gradient
                / np.sqrt(squared_gradients[feature_ids])
            )
    return bias, parameters


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
