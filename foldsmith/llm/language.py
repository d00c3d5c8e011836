"""Language identification with a small convolutional network over each document's UTF-8 bytes.

Filters of several widths are convolved over a fixed-length window, their activations are max-pooled, and a softmax
layer outputs language probabilities. Each text is split into as many windows as needed to cover it.

A softmax predicts a known language even for text in an unseen one. The model therefore also stores the byte trigrams
seen in training, and reports what fraction of a text's trigrams they cover.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.text import has_letter
from foldsmith.llm import arrays
from foldsmith.llm.corpus import (
    ArrayPersistenceMixin,
    measure_table_size,
    materialize_table,
)
from foldsmith.operators.batches import rowwise_matmul
from foldsmith.operators.lookup import lookup_join
from foldsmith.session import broadcast_with_worker_cache

UNDETERMINED = "und"

_PREDICTION_TYPE = "struct<lang_pred: string, score: double, familiarity: double>"
# This byte never occurs in valid UTF-8, so it can pad windows that extend past the end of a text.
_PADDING = 0xFF
# Sized so that a batch's activations fit in the CPU cache.
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageSettings:
    """Network architecture and hyperparameters for training with Adam on a bounded sample.

    The sample has about `examples_per_language` documents per language, and at most `max_examples` in total.
    Each step uses a new batch of windows, which can start at any offset in the sampled documents.
    """

    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    window: int = 128
    examples_per_language: int = 1000
    max_examples: int = 50_000
    steps: int = 400
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0

    @property
    def taps(self) -> int:
        """The maximum filter width, rounded up to an even number of bytes."""
        return max(self.widths) + max(self.widths) % 2


@dataclass(frozen=True)
class LanguageModel(ArrayPersistenceMixin):
    """A trained language identification network.

    `filters[tap, byte, filter]` is the contribution of a byte at offset `tap` to a filter's activation; narrower
    filters are zero-padded at the end. `weights` has one row per filter, followed by a row of biases.
    `trigrams` holds the byte trigrams seen in the training windows.
    """

    languages: tuple[str, ...]
    window: int
    filters: np.ndarray
    weights: np.ndarray
    trigrams: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> Self:
        """Train a model to predict `lang` from `text`, using rows with a language label and at least one letter.

        Sampling is hash-based, so the model does not depend on partitioning or row order. Duplicate rows count once,
        but the same text under another id is a separate example. With no usable rows, as in an empty table, the model
        has no languages and predicts `UNDETERMINED` for every text. Other columns are ignored.
        """
        sample = _sample_windows(docs, settings)
        languages, targets = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        data, offsets = arrays.get_text_buffers(
            sample["window"].combine_chunks().cast(pa.large_binary())
        )
        windows = extract_windows(
            data, offsets[:-1], np.diff(offsets), settings.window + settings.taps - 1
        )
        trigrams = np.unique(_trigrams(windows)[windows[:, 2:] != _PADDING])
        return cls(
            tuple(languages),
            settings.window,
            *_train(windows, targets, len(languages), settings),
            trigrams,
        )

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of the most likely language (`lang_pred`), its probability (`score`) and `familiarity`.

        Window probabilities are averaged over the whole text, weighted by byte count. Ties go to the language that
        sorts first. `familiarity` is the fraction of the text's byte trigrams seen in training, or 1 if it has none.
        A text that is null or has no letters is `UNDETERMINED`, with 0 for both values. A task's memory usage grows
        with its longest text.
        """
        if not self.languages:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(0.0)).cast(
                _PREDICTION_TYPE
            )
        labels = [*self.languages, UNDETERMINED]
        window = self.window
        weights = self.weights
        get_tables = broadcast_with_worker_cache(spark, self.filters, pair_tables)
        get_trigram_mask = broadcast_with_worker_cache(
            spark, self.trigrams, _build_trigram_mask
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            data, offsets = arrays.get_text_buffers(texts)
            n_windows = np.maximum(-(-np.diff(offsets) // window), 1)
            window_offsets = arrays.sizes_to_offsets(n_windows)
            text_idx = arrays.offsets_to_row_indices(window_offsets)
            starts = (
                offsets[text_idx]
                + (np.arange(len(text_idx)) - window_offsets[text_idx]) * window
            )
            remaining = offsets[text_idx + 1] - starts
            pooled = max_pool(
                get_tables(),
                extract_windows(
                    data, starts, remaining, window + 2 * len(get_tables()) - 1
                ),
            )
            window_sizes = remaining.clip(1, window)[:, None]
            prob_sums = np.add.reduceat(
                _classify(pooled, weights) * window_sizes, window_offsets[:-1]
            )
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            predictions = pa.array(labels).take(
                np.where(has_letters, prob_sums.argmax(axis=1), len(labels) - 1)
            )
            scores = np.where(
                has_letters, prob_sums.max(axis=1) / prob_sums.sum(axis=1), 0.0
            )
            familiarity = np.where(
                has_letters, _trigram_coverage(get_trigram_mask(), data, offsets), 0.0
            )
            return pa.StructArray.from_arrays(
                [predictions, scores, familiarity],
                ["lang_pred", "score", "familiarity"],
            )

        return arrays.map_texts(predict_batch, _PREDICTION_TYPE, text)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Extract a window of `length` bytes at each start offset, padding everything past the corresponding size."""
    windows = sliding_window_view(np.pad(data, (0, length)), length)[starts]
    short_rows = np.flatnonzero(sizes < length)
    windows[short_rows] = np.where(
        np.arange(length) < sizes[short_rows, None], windows[short_rows], _PADDING
    )
    return windows


def pair_tables(filters: np.ndarray) -> np.ndarray:
    """Precompute the sum of each pair of filter taps for all byte pairs, halving the lookups per convolution."""
    return (filters[0::2, :, None] + filters[1::2, None, :]).reshape(
        len(filters) // 2, 1 << 16, -1
    )


def max_pool(tables: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return each filter's maximum activation in each window, with ReLU applied."""
    pooled = np.zeros((len(windows), tables.shape[2]), tables.dtype)
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        bytes_by_position = np.ascontiguousarray(
            windows[start : start + _WINDOWS_PER_BATCH].T, np.intp
        )
        pairs = bytes_by_position[:-1] << 8 | bytes_by_position[1:]
        batch_max = pooled[start : start + _WINDOWS_PER_BATCH]
        for position in range(len(bytes_by_position) - 2 * len(tables) + 1):
            activation = tables[0].take(pairs[position], axis=0)
            for table_idx in range(1, len(tables)):
                activation += tables[table_idx].take(
                    pairs[position + 2 * table_idx], axis=0
                )
            np.maximum(batch_max, activation, out=batch_max)
    return pooled


def compute_gradients(
    filters: np.ndarray, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the mean cross-entropy. They flow only through the bytes at each filter's max activation."""
    taps, _, n_filters = filters.shape
    length = windows.shape[1] - taps + 1
    activations = sum(
        filters[tap].take(windows[:, tap : tap + length], axis=0) for tap in range(taps)
    )
    peak_positions = activations.argmax(axis=1)
    pooled = np.maximum(activations.max(axis=1), 0)
    logit_grads = _classify(pooled, weights)
    logit_grads[np.arange(len(targets)), targets] -= 1
    logit_grads /= len(targets)

    pooled_grads = logit_grads @ weights[:-1].T * (pooled > 0)
    filter_grads = np.zeros(filters.shape)
    for tap in range(taps):
        peak_bytes = np.take_along_axis(windows, peak_positions + tap, axis=1)
        np.add.at(filter_grads[tap], (peak_bytes, np.arange(n_filters)), pooled_grads)
    return filter_grads, np.vstack([pooled.T @ logit_grads, logit_grads.sum(axis=0)])


def _classify(pooled: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = rowwise_matmul(pooled.astype(np.float64), weights[:-1]) + weights[-1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Encode each byte trigram along the last axis as a single integer."""
    values = data.astype(np.int32)
    return values[..., :-2] << 16 | values[..., 1:-1] << 8 | values[..., 2:]


def _build_trigram_mask(trigrams: np.ndarray) -> np.ndarray:
    is_known = np.zeros(1 << 24, bool)
    is_known[trigrams] = True
    return is_known


def _trigram_coverage(
    is_known: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    unknown_idx = np.flatnonzero(~is_known[_trigrams(data)])
    counts = np.maximum(np.diff(offsets) - 2, 0)
    n_unknown = np.searchsorted(unknown_idx, offsets[:-1] + counts) - np.searchsorted(
        unknown_idx, offsets[:-1]
    )
    return 1 - n_unknown / np.maximum(counts, 1)


def _sample_windows(docs: DataFrame, settings: LanguageSettings) -> pa.Table:
    """Return the `lang` and bytes of all training windows, in pseudorandom order.

    Windows are extracted on the executors, so full texts are never collected to the driver. Each language's row count
    determines its sampling rate, so no single task has to process a whole language.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", "text", F.col("lang").cast("string")
    )
    counts = materialize_table(
        labelled.groupBy("lang").count().withColumn("size", F.col("count"))
    )
    row_hash = F.xxhash64("doc_id", "text", F.lit(settings.seed))
    is_sampled = (
        F.pmod(row_hash, "size") < settings.examples_per_language
    ) & has_letter(F.col("text"))
    sampled = lookup_join(
        labelled, measure_table_size(counts), ["lang"], "inner", frequency="count"
    ).filter(is_sampled)

    examples = materialize_table(
        sampled.select(
            row_hash.alias("draw"), "lang", F.col("text").cast("binary")
        ).distinct()
    )
    selected = materialize_table(
        examples.select("draw", "lang")
        .orderBy("draw", "lang")
        .limit(settings.max_examples)
    )
    windows_per_doc = -(
        -settings.steps * settings.batch_size // max(selected.count(), 1)
    )

    # Windows can start at any offset, so training also covers the short, padded windows at the end of a text.
    def sample_window(window_idx: Column) -> Column:
        window_hash = F.xxhash64("draw", window_idx)
        start = F.pmod(window_hash, F.octet_length("text")).cast("int") + 1
        return F.struct(
            window_hash, F.substring("text", start, settings.window + settings.taps - 1)
        )

    windows = F.inline(
        F.transform(F.sequence(F.lit(1), F.lit(windows_per_doc)), sample_window)
    ).alias("place", "window")
    sample = (
        examples.join(F.broadcast(selected), ["draw", "lang"])
        .select("lang", windows)
        .toArrow()
    )
    return sample.sort_by([("place", "ascending"), ("lang", "ascending")])


def _train(
    windows: np.ndarray,
    targets: np.ndarray,
    n_languages: int,
    settings: LanguageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(settings.seed)
    taps = settings.taps
    widths = np.repeat(settings.widths, settings.filters_per_width)
    tap_mask = np.arange(taps)[:, None, None] < widths
    filters = (rng.normal(0, 0.1, (taps, 256, len(widths))) * tap_mask).astype(
        np.float32
    )
    weights = rng.normal(0, 0.1, (len(widths) + 1, n_languages))
    if not n_languages:
        return filters, weights

    moments = [np.zeros((2, *param.shape)) for param in (filters, weights)]
    for step in range(1, settings.steps + 1):
        batch = slice((step - 1) * settings.batch_size, step * settings.batch_size)
        filter_grads, weight_grads = compute_gradients(
            filters, weights, windows[batch], targets[batch]
        )
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        for param, grad, (mean, mean_sq) in zip(
            (filters, weights), (filter_grads * tap_mask, weight_grads), moments
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.001 * (np.square(grad) - mean_sq)
            param -= (
                learning_rate
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-8)
            )
    return filters, weights
