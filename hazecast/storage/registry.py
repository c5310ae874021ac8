"""Versioned model registry. The latest published version is the active model."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hazecast.errors import ModelNotFound
from hazecast.models.forecaster import Forecaster
from hazecast.storage.files import HadoopPath

log = logging.getLogger(__name__)

_PUBLISHED_MARKER = "_published.json"


class ModelRegistry:
    """Stores models in ``version=N`` directories, which are immutable once published.

    Publishing creates a single marker file, so a run interrupted before then leaves the active model unchanged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.location = HadoopPath(spark, path)
        self._loaded: tuple[int, Forecaster] | None = None

    def versions(self) -> list[int]:
        """Return the published versions, oldest first."""
        return [version for version in self._saved() if self._is_published(version)]

    def current_version(self) -> int | None:
        """Return the latest published version, if any."""
        return next(
            (
                version
                for version in reversed(self._saved())
                if self._is_published(version)
            ),
            None,
        )

    def save(self, forecaster: Forecaster, **attachments: DataFrame) -> int:
        """Save a model and its artifact tables as the next version, without publishing it."""
        version = max(self._saved(), default=0) + 1
        forecaster.save(str(self._folder(version) / "model"))
        for name, df in attachments.items():
            df.write.parquet(str(self._folder(version) / name))
        return version

    def publish(self, version: int, **notes: str) -> None:
        """Publish a saved version for serving."""
        (self._folder(version) / _PUBLISHED_MARKER).create_json(notes)
        log.info("Published model version %d in %s.", version, self.location)

    def load(self, version: int | None = None) -> Forecaster | None:
        """Load a published version. By default, load the latest, or warn and return ``None`` if there is none."""
        version = self.current_version() if version is None else version
        if version is None:
            log.warning(
                "No model has been published in %s, so there will be no forecast.",
                self.location,
            )
            return None
        if not self._is_published(version):
            raise ModelNotFound(f"{self.location} has no published version {version}.")
        if self._loaded is None or self._loaded[0] != version:
            self._loaded = version, Forecaster.load(
                str(self._folder(version) / "model")
            )
        return self._loaded[1]

    def attachment(self, version: int, name: str) -> DataFrame:
        """Read an artifact table saved with a version."""
        return self.spark.read.parquet(str(self._folder(version) / name))

    def notes(self, version: int) -> dict[str, str]:
        """Return the metadata recorded when a version was published."""
        return (self._folder(version) / _PUBLISHED_MARKER).read_json()

    def _folder(self, version: int) -> HadoopPath:
        return self.location / f"version={version}"

    def _saved(self) -> list[int]:
        return sorted(map(int, self.location.partition_values("version")))

    def _is_published(self, version: int) -> bool:
        return (self._folder(version) / _PUBLISHED_MARKER).exists()
