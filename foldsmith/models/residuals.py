"""Executor-side computation of a boosted model's margins and residuals for a block of rows."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from foldsmith.models.blocks import Block
from foldsmith.models.features import Binning
from foldsmith.models.trees import Tree

# Lower bound on the Hessian, which keeps residual / Hessian finite for highly confident predictions.
_MIN_HESSIAN = 1e-6
# Rounding to multiples of this makes sums order-independent, so the model does not depend on partitioning.
_QUANTIZATION_STEP = 2.0**-30
_HASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


class BinnedTree(NamedTuple):
    """A tree evaluated on binned features. Each split is a (node number, feature index, last left bin) tuple.

    `splits` lists children before their parents. `leaves` holds the leaf node numbers and `values` their outputs. Up to
    eight splits on the same categorical feature share an entry in `lookups`: the feature index and a one-byte bitmask
    per category code, with a bit set for each split that sends the code left. A categorical split stores its lookup
    index and its bit instead of a bin.
    """

    splits: Sequence[tuple[int, int, int | tuple[int, int]]]
    leaves: Sequence[int]
    values: np.ndarray
    lookups: Sequence[tuple[int, np.ndarray]]

    @classmethod
    def of(cls, tree: Tree, binning: Binning) -> Self:
        """Convert a tree whose thresholds are bin edges of `binning`."""
        splits = []
        leaves = {}
        categorical_nodes = {}
        lookups = []
        for node_no, node in sorted(tree.items(), reverse=True):
            if node.feature is None:
                leaves[node_no] = node.leaf_value
                continue
            feature_idx = binning.space.names.index(node.feature)
            if node.left_categories is None:
                splits.append(
                    (
                        node_no,
                        feature_idx,
                        int(binning.edges[feature_idx].searchsorted(node.threshold)),
                    )
                )
            else:
                categorical_nodes.setdefault(feature_idx, []).append(node_no)
        for feature_idx, node_nos in categorical_nodes.items():
            for start in range(0, len(node_nos), 8):
                chunk = node_nos[start : start + 8]
                splits += [
                    (node_no, feature_idx, (len(lookups), 1 << bit))
                    for bit, node_no in enumerate(chunk)
                ]
                lookups.append(
                    (
                        feature_idx,
                        _build_category_bitmasks(
                            [tree[node_no].left_categories for node_no in chunk]
                        ),
                    )
                )
        return cls(
            sorted(splits, reverse=True),
            list(leaves),
            np.array(list(leaves.values())),
            lookups,
        )

    def outputs(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf value. Vectorized arithmetic on byte columns is faster than partitioning the rows."""
        leaf_indices = np.arange(
            len(self.leaves), dtype=np.min_scalar_type(len(self.leaves))
        )
        leaves_by_node = dict(zip(self.leaves, leaf_indices[:, None]))
        bitmasks = [
            table.take(bins[feature_idx], mode="clip")
            for feature_idx, table in self.lookups
        ]
        for node_no, feature_idx, split in self.splits:
            is_left = (
                bins[feature_idx] <= split
                if isinstance(split, int)
                else (bitmasks[split[0]] & split[1]) != 0
            )
            left = leaves_by_node.pop(2 * node_no)
            right = leaves_by_node.pop(2 * node_no + 1)
            leaves_by_node[node_no] = right + (left - right) * is_left.view(np.uint8)
        return np.broadcast_to(self.values.take(leaves_by_node[1]), bins.shape[1])


@dataclass(frozen=True)
class Residuals:
    """The state of model `number` before its next boosting round.

    The `newest` trees and the `prior` have not yet been added to the stored `margins`. The round's bag samples a
    `row_share` fraction of the training rows, based on the row hash and `bag_seed`. `columns` holds the feature indices
    used in the split search.
    """

    number: int
    newest: Sequence[BinnedTree]
    prior: float
    class_weights: tuple[float, float]
    row_share: float
    bag_seed: tuple[int, int]
    columns: Sequence[int]

    def margins(self, block: Block) -> np.ndarray:
        """Return each row's log-odds after applying the newest trees."""
        margins = block.margins[self.number] + self.prior
        for tree in self.newest:
            margins += tree.outputs(block.bins)
        return margins

    def in_bag(self, block: Block) -> list[np.ndarray]:
        """Return the indices, weighted residuals and weighted Hessians of the in-bag rows."""
        multiplier = (
            np.random.default_rng(self.bag_seed).integers(1 << 64, dtype=np.uint64) | 1
        )
        is_sampled = block.draw.view(np.uint64) * multiplier <= self.row_share * 2.0**64
        row_indices = np.flatnonzero(is_sampled & (block.held_out[self.number] == 0))
        labels = block.label[row_indices]
        probabilities = np.exp(-np.logaddexp(0, -self.margins(block)[row_indices]))
        weights = np.take(self.class_weights, labels)
        row_stats = labels - probabilities, np.maximum(
            probabilities * (1 - probabilities), _MIN_HESSIAN
        )
        return [
            row_indices,
            *[
                np.rint(weights * stat / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
                for stat in row_stats
            ],
        ]

    def searched(self, sampled_blocks: Sequence[tuple]) -> tuple[np.ndarray, ...]:
        """Return the in-bag rows of the sampled blocks, in the format a `SearchSample` passes to the split search.

        Hessian-weighted least squares on these rows ranks splits by their Newton gain.
        """
        block = Block.join(sampled_blocks)
        bag = self.in_bag(block)
        nonzero_indices = np.flatnonzero(bag[-1] > 0)
        hash_order = nonzero_indices[np.argsort(block.draw[bag[0][nonzero_indices]])]
        row_indices, residuals, hessians = (array[hash_order] for array in bag)
        bins = np.empty((len(self.columns), len(row_indices)), block.bins.dtype)
        for feature_bins, feature_idx in zip(bins, self.columns):
            block.bins[feature_idx].take(row_indices, out=feature_bins, mode="clip")
        return block.draw[row_indices], bins, residuals / hessians, hessians

    def sums(
        self, block: Block, groupings: Iterable[np.ndarray], n_groups: int
    ) -> np.ndarray:
        """For each grouping, return the in-bag residual sum, Hessian sum and row count per group."""
        row_indices, *row_stats = self.in_bag(block)
        bag_groupings = [
            group_ids[row_indices].astype(np.intp, copy=False)
            for group_ids in groupings
        ]
        return np.swapaxes(
            [
                [
                    np.bincount(group_ids, weights, n_groups)
                    for weights in (*row_stats, None)
                ]
                for group_ids in bag_groupings
            ],
            1,
            2,
        )

    def stages(
        self, block: Block, held_out: bool, n_stages: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the labels and log-odds of the held-out or training rows after each of the `n_stages` newest trees."""
        row_indices = np.flatnonzero(block.held_out[self.number] == held_out)
        labels = block.label[row_indices].astype(np.int32)
        margins = block.margins[self.number] + self.prior
        for remaining, tree in zip(range(len(self.newest), 0, -1), self.newest):
            margins += tree.outputs(block.bins)
            if remaining <= n_stages:
                yield labels, margins[row_indices]


def seeded_hash(values: np.ndarray, seed: int) -> np.ndarray:
    """Hash each 64-bit value and then the seed with XXH64, matching `xxhash64(value, seed)` on unpacked rows."""
    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, _HASH_PRIMES)

    def rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
        return (words << bits) | (words >> (64 - bits))

    def update_hash(state: np.ndarray, words: np.ndarray) -> np.ndarray:
        if words.itemsize == 8:
            state = (
                rotate_left(
                    (state + (prime5 + 8)) ^ (rotate_left(words * prime2, 31) * prime1),
                    27,
                )
                * prime1
                + prime4
            )
        else:
            state = (
                rotate_left((state + (prime5 + 4)) ^ (words * prime1), 23) * prime2
                + prime3
            )
        state = (state ^ (state >> 33)) * prime2
        state = (state ^ (state >> 29)) * prime3
        return state ^ (state >> 32)

    seeds = np.array([seed]).astype(
        np.uint32 if -(2**31) <= seed < 2**31 else np.uint64
    )
    return update_hash(
        update_hash(np.array([42], np.uint64), values.view(np.uint64)), seeds
    ).view(np.int64)


def _build_category_bitmasks(category_sets: Sequence[Sequence[float]]) -> np.ndarray:
    """Map each category code to a bitmask of the sets containing it. A trailing zero byte covers all higher codes."""
    code_arrays = [np.array(codes, np.intp) for codes in category_sets]
    bitmasks = np.zeros(
        max(codes.max(initial=0) for codes in code_arrays) + 2, np.uint8
    )
    for bit, codes in enumerate(code_arrays):
        bitmasks[codes] |= 1 << bit
    return bitmasks
