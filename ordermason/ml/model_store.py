"""Churn model storage. Saves never overwrite, so a running job keeps the model it loaded."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel

from ordermason.sources import files
from ordermason.sources.journal import Journal
from ordermason.sources.warehouse import Warehouse


class ModelStore:
    """Versioned churn models under ``models/churn``, each with its metrics in ``measures.json``."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.folder = warehouse.folder("models", "churn")
        self._journal = Journal(self.spark, self.folder)

    def save(self, model: PipelineModel, metrics: Mapping) -> int:
        """Save ``model`` as the current version and return its number. Older ones stay loadable."""
        folder = files.new_subfolder(self.folder)
        model.save(f"{folder}/model")
        files.write_json(self.spark, f"{folder}/measures.json", dict(metrics))
        return self._journal.add(self._journal.latest(), {"folder": folder})["number"]

    def current_version(self) -> int:
        """Return the most recently saved version number."""
        if not (latest := self._journal.latest()):
            raise FileNotFoundError(f"No churn model has been saved in {self.folder}.")
        return latest["number"]

    def load(self, version: int | None = None) -> PipelineModel:
        """Load a model and its feature pipeline, defaulting to the current version."""
        return PipelineModel.load(f"{self._folder_of(version)}/model")

    def measures(self, version: int | None = None) -> dict:
        """Return the metrics saved with a model."""
        return files.read_json(self.spark, f"{self._folder_of(version)}/measures.json")

    def _folder_of(self, version: int | None) -> str:
        return self._journal.entry(version or self.current_version())["folder"]
