"""Fine-tune text embeddings so that the cosine similarity of a text pair approximates its label."""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.operators.batches import (
    arrow_to_matrix,
    map_vectors,
    rowwise_matmul,
    sum_batches,
)
from foldsmith.operators.lookup import collect_small
from foldsmith.sources.folders import materialize
from foldsmith.sources.tables import create_small_table

# Approximate number of pairs per hash-assigned group, and the SGD mini-batch size within a group.
_PAIRS_PER_GROUP = 2_000
_PAIRS_PER_STEP = 16


@dataclass(frozen=True)
class PairEncoder:
    """An affine layer on top of a frozen encoder's embeddings, shared by both texts. The last row is the bias."""

    layer: np.ndarray

    @classmethod
    def fit(
        cls,
        pairs_df: DataFrame,
        left_col: str,
        right_col: str,
        embedding_dim: int,
        *,
        passes: int = 12,
        learning_rate: float = 0.3,
    ) -> Self:
        """Minimise the squared error between cosine similarity and `label`, starting from the identity transform.

        Each pass runs SGD on every group of pairs from the current layer and averages the resulting weights (Zinkevich
        et al., 2010). Pairs are grouped and ordered by hash, so the partitioning of `pairs_df` does not matter.
        """
        layer = np.eye(embedding_dim + 1, embedding_dim)
        n_pairs = pairs_df.count()
        row_hash = F.xxhash64(*pairs_df.columns)
        members = F.sort_array(
            F.collect_list(F.struct(row_hash, left_col, right_col, "label"))
        ).alias("members")
        grouped = pairs_df.groupBy(
            F.pmod(row_hash, F.lit(math.ceil(n_pairs / _PAIRS_PER_GROUP) or 1))
        )
        groups_df = materialize(grouped.agg(members).select("members"))
        for _ in range(passes if n_pairs else 0):
            layer = (
                sum_batches(
                    groups_df,
                    partial(_train_on_groups, layer, learning_rate),
                    layer.shape,
                )
                / n_pairs
            )
        return cls(layer)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by `save`."""
        return cls(
            np.array(
                [
                    row.weights
                    for row in sorted(
                        collect_small(spark.read.parquet(path), "the encoder")
                    )
                ]
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the layer to Parquet with one row per input."""
        create_small_table(
            spark, enumerate(self.layer.tolist()), "input_no int, weights array<double>"
        ).write.parquet(path)

    def encode(self, embedding: Column) -> Column:
        """Apply the trained layer to an embedding from the frozen encoder."""
        return map_vectors(
            embedding,
            len(self.layer) - 1,
            lambda matrix: rowwise_matmul(_add_bias_column(matrix), self.layer),
        )


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.hstack([matrix, np.ones((len(matrix), 1))])


def _train_on_groups(
    layer: np.ndarray, learning_rate: float, groups: pa.RecordBatch
) -> np.ndarray:
    return sum(
        len(group) * _run_sgd_epoch(layer, learning_rate, group.values)
        for group in groups["members"]
    )


def _run_sgd_epoch(
    layer: np.ndarray, learning_rate: float, group: pa.StructArray
) -> np.ndarray:
    """Run one epoch of mini-batch SGD over a group and return the updated layer."""
    _, *embeddings, labels = group.flatten()
    (left, right), labels = (
        _add_bias_column(arrow_to_matrix(column, len(layer) - 1))
        for column in embeddings
    ), labels.to_numpy()
    for start in range(0, len(group), _PAIRS_PER_STEP):
        batch = slice(start, start + _PAIRS_PER_STEP)
        gradient = _gradient(layer, left[batch], right[batch], labels[batch])
        # Clip the gradient norm, since cosine similarity changes sharply for near-zero vectors.
        layer = layer - learning_rate * gradient / max(np.linalg.norm(gradient), 1.0)
    return layer


def _gradient(
    layer: np.ndarray, left: np.ndarray, right: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the MSE gradient. A pair with a zero vector has cosine similarity 0 and contributes nothing."""
    encoded = np.stack([left @ layer, right @ layer])
    norms = np.linalg.norm(encoded, axis=2, keepdims=True)
    inverse_norms = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
    unit_vectors = encoded * inverse_norms
    cosines = (unit_vectors[0] * unit_vectors[1]).sum(axis=1, keepdims=True)
    output_grads = (
        2
        * (cosines - labels[:, None])
        * (unit_vectors[::-1] - cosines * unit_vectors)
        * inverse_norms
    )
    return (left.T @ output_grads[0] + right.T @ output_grads[1]) / len(labels)
