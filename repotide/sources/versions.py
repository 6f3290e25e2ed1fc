"""Atomic, versioned commits for a folder of Parquet files.

Data is always written to new folders under ``data/``. It becomes visible when a numbered JSON manifest that references
it is committed to ``versions/``. A job that stops before committing leaves the previous version intact, and readers
get snapshot isolation. Only one writer at a time is expected; a commit fails if its version already exists.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from repotide.sources.files import HadoopFileSystem


class VersionedFolder:
    """The data folders and version manifests under one root path."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self.files = HadoopFileSystem(spark, self.folder)
        self._last_seen = 0

    def current(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version number and its manifest, or ``(0, {})`` before the first commit."""
        # Versions are consecutive, so exponential search finds the latest without listing every micro-batch's manifest.
        version, step = self._last_seen, 1
        while step:
            if self.files.exists(self._version_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._last_seen = version
        return version, (
            json.loads(self.files.read_text(self._version_path(version)))
            if version
            else {}
        )

    def publish(self, version: int, manifest: dict[str, Any]) -> None:
        """Commit ``manifest`` as the current version. ``version`` must be the latest version plus one."""
        self.files.create_text(
            self._version_path(version), json.dumps(manifest, indent=2)
        )

    def advertise(self) -> None:
        """Copy the newest version to ``current.json``, for other tools. Its ``path`` is relative to that file."""
        version, manifest = self.current()
        exported_manifest = {
            "version": version,
            "path": f"data/{manifest.pop('data')}",
            **manifest,
        }
        self.files.write_text(
            f"{self.folder}/current.json", json.dumps(exported_manifest, indent=2)
        )

    def data_path(self, folder_name: str) -> str:
        """Return the path of the named data folder."""
        return f"{self.folder}/data/{folder_name}"

    def _version_path(self, version: int) -> str:
        return f"{self.folder}/versions/{version:012d}.json"


def generate_data_folder_name(version: int) -> str:
    """Generate a unique data folder name for ``version``, avoiding collisions with output from interrupted writes."""
    return f"{version:012d}-{uuid.uuid4().hex[:12]}"


def parse_version(folder_name: str) -> int:
    """Parse the version number from a name produced by :func:`generate_data_folder_name`."""
    return int(folder_name.partition("-")[0])


def list_unused_data_folders(spark: SparkSession, folder: str) -> list[str]:
    """List old data folders that the current version does not reference, for ``folder`` and its direct sub-folders.

    Nothing is deleted here, since a reader may still be using an older version. In-progress writes are excluded.
    """
    fs = HadoopFileSystem(spark, folder)
    unused_paths = []
    for table_path in (
        folder,
        *(f"{folder}/{folder_name}" for folder_name in fs.names(folder)),
    ):
        versioned_folder = VersionedFolder(spark, table_path)
        version, manifest = versioned_folder.current()
        for folder_name in fs.names(f"{table_path}/data") if version else ():
            if parse_version(folder_name) < version and folder_name not in json.dumps(
                manifest
            ):
                unused_paths.append(versioned_folder.data_path(folder_name))
    return unused_paths
