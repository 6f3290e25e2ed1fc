"""File operations that the DataFrame API lacks, for any file system Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count


def write_parquet(
    df: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> int:
    """Write ``df`` as Parquet and return the row count. The folder must not already exist."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.options(
        **options or {}
    ).parquet(folder)
    return observation.get["rows"]


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, including the scheme, for use by other libraries."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def size_bytes(self, folder: str) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else ()
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small file atomically; raise ``FileExistsError`` if the path already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, text)
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(path)

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small file in a single write."""
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
