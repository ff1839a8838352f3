"""Version log for artifacts whose earlier versions are retained, such as saved models and completed stages."""

import json
import uuid

from pyspark.sql import SparkSession

from iqloom.sources import filesystem


class VersionLog:
    """A single-writer log of metadata records in `path/_versions`, numbered from 0.

    Readers resolve outputs through the log, so an interrupted run leaves the previous version current, and
    replacing an output never requires a delete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def latest(self) -> int | None:
        file_name = filesystem.last_glob_match(
            self.spark, f"{self.path}/_versions", "*.json"
        )
        return None if file_name is None else int(file_name.removesuffix(".json"))

    def upcoming(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def record(self, version: int | None = None) -> dict:
        """Return the metadata of a version, defaulting to the latest."""
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return json.loads(filesystem.read_bytes(self.spark, self._record_path(version)))

    def new_folder(self, version: int) -> str:
        """Return a folder name that sorts by version and is unique to this write attempt."""
        return f"v{version:012d}-{uuid.uuid4().hex[:12]}"

    def publish(self, version: int, metadata: dict) -> None:
        filesystem.write_bytes(
            self.spark, self._record_path(version), json.dumps(metadata).encode()
        )

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:012d}.json"
