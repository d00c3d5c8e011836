"""Batch inference with pretrained neural text models."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from foldsmith.functions.lists import WINDOW_LENGTH, windows
from foldsmith.functions.text import basic_tokenize
from foldsmith.operators.lookup import lookup_join, measure_table
from foldsmith.session import broadcast_with_worker_cache, get_shuffle_partitions
from foldsmith.sources.folders import materialize, distribute_file

Predict = Callable[[Sequence[str]], np.ndarray]


@dataclass(frozen=True)
class TextModel:
    """A model that outputs one vector per text: a sentence embedding, or one score per class.

    `cut` splits a text into overlapping windows, each a string within the model's input limit, and `count` returns the
    text's token count. `load` runs once per Python worker and returns the prediction function for a batch of windows.
    """

    load: Callable[[], Predict]
    cut: Callable[[Column], Column]
    count: Callable[[Column], Column]
    batch_size: int = 64

    @classmethod
    def from_function(
        cls, make_predict_fn: Callable[[], Predict], window: int = WINDOW_LENGTH
    ) -> Self:
        """Wrap a model that takes plain text of at most `window` tokens.

        Each character outside an ASCII word counts as one token.
        """

        def split_into_windows(text: Column) -> Column:
            token_windows = windows(basic_tokenize(text), window, _stride(window))
            return F.transform(token_windows, lambda tokens: F.array_join(tokens, ""))

        return cls(
            make_predict_fn,
            split_into_windows,
            lambda text: F.size(basic_tokenize(text)),
        )

    @classmethod
    def from_onnx(
        cls,
        spark: SparkSession,
        model_file: str,
        tokenizer_file: str,
        window: int = WINDOW_LENGTH,
    ) -> Self:
        """Create a model from an ONNX graph and its `tokenizers` JSON file, on any file system Spark can read.

        Windows are built with the model's own tokenizer, so each has at most `window` ids, including special tokens.
        Longer texts use a sliding window with a stride of four fifths of that length. The graph may take `input_ids`,
        `attention_mask` and `token_type_ids`. If its first output has one row per token, it is mean-pooled.
        """
        graph_name = distribute_file(spark, model_file)
        tokenizer_name = distribute_file(spark, tokenizer_file)
        get_tokenizer = broadcast_with_worker_cache(
            spark, tokenizer_name, lambda name: _WindowTokenizer(name, window)
        )

        @F.arrow_udf("array<string>")
        def split_into_windows(texts: pa.Array) -> pa.Array:
            tokenizer = get_tokenizer()
            return pa.array(
                [
                    list(map(json.dumps, tokenizer.windows(*encoded)))
                    for encoded in tokenizer.encode_all(texts)
                ]
            )

        @F.arrow_udf("int")
        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(ids) for _, ids, _ in get_tokenizer().encode_all(texts)],
                pa.int32(),
            )

        return cls(
            lambda: _load_graph(graph_name, get_tokenizer().pad_id),
            split_into_windows,
            count_tokens,
        )

    def apply(self, df: DataFrame, **text_cols: Column) -> DataFrame:
        """Add an array column of model outputs for each named text column, averaged over each text's windows.

        Inference costs far more than a shuffle, so texts are first deduplicated across all the columns.
        """
        text_cols = {
            name: F.coalesce(text, F.lit("")) for name, text in text_cols.items()
        }
        distinct_df = (
            df.select(F.explode(F.array(*text_cols.values())).alias("text"))
            .groupBy("text")
            .count()
        )
        outputs = measure_table(
            self._outputs(
                distinct_df.withColumn("_digest", F.sha2("text", 256)),
                ["_digest", "count"],
            )
        )
        for name, text in text_cols.items():
            df = lookup_join(
                df.withColumn("_digest", F.sha2(text, 256)),
                outputs,
                ["_digest"],
                frequency="count",
            )
            df = df.withColumnRenamed("_outputs", name).drop("_digest")
        return df

    def _outputs(self, texts_df: DataFrame, keys: list[str]) -> DataFrame:
        """Run inference and return a materialized DataFrame with one output vector per text.

        Windows are repartitioned evenly so that a very long text does not cause task skew. Each partition is sorted by
        length because a batch is padded to its longest window. Most texts have a single window, and only multi-window
        texts are shuffled again for averaging.
        """
        spark = texts_df.sparkSession
        windows_df = texts_df.withColumn(
            "_windows", self.cut(F.col("text"))
        ).withColumn("is_alone", F.size("_windows") == 1)
        windows_df = windows_df.select(
            *keys,
            "is_alone",
            F.posexplode_outer("_windows").alias("window_no", "piece"),
        )
        n_partitions = max(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        repartitioned_df = windows_df.repartition(
            n_partitions, *keys, "window_no"
        ).sortWithinPartitions(F.length("piece"))

        predict_udf = predict_batch_udf(
            self.load, return_type=ArrayType(DoubleType()), batch_size=self.batch_size
        )
        outputs_df = materialize(
            repartitioned_df.select(
                *keys, predict_udf("piece").alias("_outputs"), "is_alone"
            )
        )
        mean_output = vector_to_array(
            Summarizer.mean(array_to_vector(F.col("_outputs")))
        )
        multi_window_df = materialize(
            outputs_df.filter(~F.col("is_alone"))
            .groupBy(*keys)
            .agg(mean_output.alias("_outputs"))
        )
        return outputs_df.filter("is_alone").drop("is_alone").union(multi_window_df)


class _WindowTokenizer:
    """A tokenizer loaded from `SparkFiles` that adds its special tokens around every window of a text."""

    def __init__(self, name: str, window: int) -> None:
        # tokenizers and onnxruntime are optional dependencies, needed only on executors.
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_file(SparkFiles.get(name))
        self._window = window
        self.pad_id = (self._tokenizer.padding or {}).get("pad_id", 0)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._latest = [], []

    def encode_all(
        self, texts: pa.Array
    ) -> list[tuple[list[int], list[int], list[int]]]:
        """Encode a batch of texts. The last batch is cached, as windowing and token counting request it in turn."""
        if (text_list := texts.to_pylist()) != self._latest[0]:
            self._latest = text_list, list(map(self.encode, text_list))
        return self._latest[1]

    def encode(self, text: str) -> tuple[list[int], list[int], list[int]]:
        """Return the leading special token ids, the text's token ids and the trailing special token ids."""
        encoded = self._tokenizer.encode(text)
        content_indices = [
            i
            for i, sequence_id in enumerate(encoded.sequence_ids)
            if sequence_id is not None
        ]
        ids, (start, stop) = encoded.ids, (
            (content_indices[0], content_indices[-1] + 1) if content_indices else (0, 0)
        )
        return ids[:start], ids[start:stop], ids[stop:]

    def windows(
        self, prefix_ids: list[int], ids: list[int], suffix_ids: list[int]
    ) -> list[list[int]]:
        max_length = self._window - len(prefix_ids) - len(suffix_ids)
        starts = (
            range(0, len(ids), min(_stride(self._window), max_length))
            if len(ids) > max_length
            else [0]
        )
        return [
            prefix_ids + ids[start : start + max_length] + suffix_ids
            for start in starts
        ]


def _stride(window: int) -> int:
    return max(window * 4 // 5, 1)


def _load_graph(name: str, pad_id: int) -> Predict:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(SparkFiles.get(name), options)

    def predict(json_windows: Sequence[str]) -> np.ndarray:
        sequences = [json.loads(json_window) for json_window in json_windows]
        lengths = np.array([len(sequence) for sequence in sequences])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.full(mask.shape, pad_id, np.int64)
        ids[mask] = [token_id for sequence in sequences for token_id in sequence]
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        input_feed = {
            graph_input.name: inputs[graph_input.name]
            for graph_input in session.get_inputs()
        }
        outputs = session.run(None, input_feed)[0].astype(np.float64)
        if outputs.ndim == 3:
            outputs = (outputs * mask[:, :, None]).sum(axis=1) / np.maximum(lengths, 1)[
                :, None
            ]
        return outputs

    return predict
