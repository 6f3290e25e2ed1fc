"""Inject failures into a running job to simulate cluster loss."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any
from unittest import mock

from pyspark.errors import StreamingQueryException

from repotide.sources.versions import VersionedFolder


class SimulatedFailure(Exception):
    """Raised to simulate an arbitrary mid-job failure."""


def run_with_injected_failures(job: Callable[[], Any]) -> tuple[Any, int]:
    """Fail and restart the job after each table's first commit of each type; return its result and failure count."""
    original_publish = VersionedFolder.publish
    seen_commits = set()
    failure_count = 0

    def publish_then_fail(folder: VersionedFolder, version: int, content: dict) -> None:
        original_publish(folder, version, content)
        commit_key = (folder.folder, *map(bool, content.values()))
        if commit_key not in seen_commits:
            seen_commits.add(commit_key)
            raise SimulatedFailure

    with mock.patch.object(VersionedFolder, "publish", publish_then_fail):
        while True:
            previous_count = len(seen_commits)
            try:
                return job(), failure_count
            except (SimulatedFailure, StreamingQueryException):
                if len(seen_commits) == previous_count:
                    raise
                failure_count += 1
