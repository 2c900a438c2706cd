"""Save and load fitted models."""

from __future__ import annotations

import os
from functools import partial
from typing import Any, TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from desklens.ml.fitting import TicketModel
from desklens.parallel import run_in_parallel
from desklens.sources.files import Location
from desklens.sources.scratch import scratch_path
from desklens.sources.versions import VersionedFolder

Model = TypeVar("Model", bound=TicketModel)

_PIPELINE, _FEATURES = "pipeline", "features.json"


class MissingModelError(FileNotFoundError):
    """Raised when a model was never saved, or one of its artifacts is missing or incomplete."""


class ModelStore:
    """Versioned model storage. Models saved together are published atomically."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike[str]) -> None:
        self.spark = spark
        self.folder = VersionedFolder(Location(spark, os.fspath(root)))

    @classmethod
    def scratch(cls, spark: SparkSession) -> ModelStore:
        """Create an empty store in the shared scratch directory, for one-off runs."""
        return cls(spark, scratch_path(spark, "models"))

    def save(self, *models: TicketModel) -> None:
        """Save a new version of each model, serving previous versions until all writes finish."""
        version = self.folder.next_number()
        write_tasks = {
            model.name: partial(self._write, model, version) for model in models
        }
        self.folder.publish(
            version, {**self._current(), **run_in_parallel(self.spark, write_tasks)}
        )

    def load(self, kind: type[Model]) -> Model:
        """Load the current ``kind`` model, or raise ``MissingModelError`` with what is missing."""
        manifest = self._current().get(kind.name)
        if manifest is None:
            raise MissingModelError(
                f"no {kind.name} model is saved in {self.folder.root.path}"
            )
        model_dir = self.folder.location(manifest["version"]) / kind.name
        for artifact, expected_size in manifest["bytes"].items():
            if (model_dir / artifact).size() < expected_size:
                raise MissingModelError(
                    f"the {kind.name} model cannot be loaded: "
                    f"{(model_dir / artifact).path} is missing or incomplete"
                )
        pipeline = (
            PipelineModel.read().session(self.spark).load((model_dir / _PIPELINE).path)
        )
        return kind(pipeline, (model_dir / _FEATURES).read_json())

    def _current(self) -> dict[str, Any]:
        latest = self.folder.latest()
        return {} if latest is None else latest.record

    def _write(self, model: TicketModel, version: int) -> dict[str, Any]:
        model_dir = self.folder.location(version) / model.name
        model.pipeline.write().session(self.spark).save((model_dir / _PIPELINE).path)
        (model_dir / _FEATURES).create_json(list(model.feature_names))
        stages = [
            f"{_PIPELINE}/stages/{name}"
            for name in (model_dir / _PIPELINE / "stages").names()
        ]
        artifacts = [_FEATURES, f"{_PIPELINE}/metadata", *sorted(stages)]
        return {
            "version": version,
            "bytes": {path: (model_dir / path).size() for path in artifacts},
        }
