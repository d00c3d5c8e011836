"""Checkpoint log for boosting, from which another session can resume training or load the best model so far.

Each entry holds the delta since the previous entry and is published atomically. Per-row log-odds are not stored:
the next pass over the table recomputes them from the trees, bit for bit.
"""

import json
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple, Self

from pyspark.sql import SparkSession

from foldsmith.models.trees import Node, Tree, TreeModels
from foldsmith.sources import folders
from foldsmith.sources.outputs import JobFolder


class TrainingProgress(NamedTuple):
    """One model's trees and evaluation metrics so far. The learning curves may lag behind the trees."""

    trees: list[Tree]
    training_curve: list[float | None]
    held_out_curve: list[float | None]
    ratings: list[float | None]

    @classmethod
    def none(cls) -> Self:
        """Return the empty state before the first boosting round."""
        return cls([], [], [], [])


class TrainingLog:
    """An append-only training log stored under `path`. Supports one fit at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = JobFolder(spark, path)
        self._entries, self._lengths = 0, []

    def resume(
        self, features: Sequence[str], settings: Sequence[Mapping], **metadata: Any
    ) -> list[TrainingProgress]:
        """Open the log for one model per item in `settings` and return each model's saved progress.

        Fails if the log was created with different features, settings or metadata.
        """
        self._folder.pin(
            "setup", features=list(features), settings=list(settings), **metadata
        )
        model_progress = self.read()[0]
        self._entries, self._lengths = len(self._entry_names()), _lengths(
            model_progress
        )
        return model_progress

    def append(
        self, model_progress: Sequence[TrainingProgress], best_rounds: Sequence[int]
    ) -> None:
        """Write the progress made since the last entry, if any."""
        if _lengths(model_progress) == self._lengths:
            return
        models = []
        for progress, offsets, best_round in zip(
            model_progress, self._lengths, best_rounds, strict=True
        ):
            delta = TrainingProgress(
                *[values[offset:] for values, offset in zip(progress, offsets)]
            )
            models.append({**delta._asdict(), "best_round": best_round})
        self._publish(f"entry-{self._entries:07d}", {"models": models})
        self._entries, self._lengths = self._entries + 1, _lengths(model_progress)

    def read(self) -> tuple[list[TrainingProgress], list[int]]:
        """Return each model's saved progress and best round so far, or empty lists if training has not started."""
        if "setup.json" not in folders.list_names(
            self._folder.spark, self._folder.root
        ):
            return [], []
        model_progress = [
            TrainingProgress.none()
            for _ in self._folder.read_report("setup")["settings"]
        ]
        best_rounds = [0] * len(model_progress)
        for name in self._entry_names():
            for model_index, delta in enumerate(
                self._folder.read_report(name)["models"]
            ):
                delta["trees"] = [
                    {int(node_no): Node(*node) for node_no, node in tree.items()}
                    for tree in delta["trees"]
                ]
                best_rounds[model_index] = delta["best_round"]
                for field, values in model_progress[model_index]._asdict().items():
                    values.extend(delta[field])
        return model_progress, best_rounds

    def rounds(self) -> int:
        """Return the maximum number of rounds completed by any model."""
        return max((len(progress.trees) for progress in self.read()[0]), default=0)

    def best_models(self) -> TreeModels:
        """Return each model truncated at its best round so far. Safe to call while training is running."""
        best_trees = [
            dict(enumerate(progress.trees[:best_round]))
            for progress, best_round in zip(*self.read())
        ]
        return TreeModels(
            self._folder.read_report("setup")["features"], dict(enumerate(best_trees))
        )

    def _entry_names(self) -> list[str]:
        names = folders.list_names(self._folder.spark, self._folder.root)
        return [
            name.removesuffix(".json") for name in names if name.startswith("entry-")
        ]

    def _publish(self, name: str, content: Mapping) -> None:
        spark = self._folder.spark
        path = self._folder.path
        self._folder.publish(
            f"{name}.json",
            lambda tmp: folders.write_text(spark, path(tmp), json.dumps(content)),
        )


def _lengths(model_progress: Sequence[TrainingProgress]) -> list[list[int]]:
    return [list(map(len, progress)) for progress in model_progress]
