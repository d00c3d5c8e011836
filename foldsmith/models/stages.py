"""Persistence for fitted pipeline stages whose state (tables and arrays) cannot be stored in MLlib params."""

from abc import abstractmethod
from typing import Self

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)

from foldsmith.sources.outputs import JobFolder


class PersistableStage(Model, MLReadable, MLWritable):
    """Base class for dataclasses that are saved and loaded like any MLlib model, alone or in a `PipelineModel`."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    @abstractmethod
    def save_state(self, folder: JobFolder) -> None:
        """Write the stage's complete state to `folder`."""

    @classmethod
    @abstractmethod
    def load_state(cls, folder: JobFolder) -> Self:
        """Restore the stage using only the state written by `save_state`."""

    def write(self) -> MLWriter:
        """Return the `MLWriter` used by `save`."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the `MLReader` used by `load`."""
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: PersistableStage) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession)
        self._stage.save_state(JobFolder(self.sparkSession, path))


class _StageReader(MLReader):
    def __init__(self, kind: type[PersistableStage]) -> None:
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> PersistableStage:
        return self._kind.load_state(JobFolder(self.sparkSession, path))
