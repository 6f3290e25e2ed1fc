"""Scheduled daily pipeline: ingest, rescore and export."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from repotide.ingestion.discovery import SearchConfig
from repotide.jobs.export import ExportReport, export_repos
from repotide.jobs.ingest import IngestReport, run_ingest
from repotide.jobs.transform import run_transform
from repotide.sources.inputs import Inputs
from repotide.sources.store import TableStore


@dataclass(frozen=True)
class DailyReport:
    """Per-stage results of a daily run."""

    ingest: IngestReport
    repos_written: int
    export: ExportReport


def run_daily(
    reader: Inputs,
    store: TableStore,
    export_dir: str,
    as_of: datetime,
    search: SearchConfig = SearchConfig(),
) -> DailyReport:
    """Run the ingest, transform and export stages in order, even if no data has landed.

    Each stage commits atomically and is idempotent. To recover from an interruption at any point, rerun with the same
    ``as_of``.
    """
    ingest_report = run_ingest(reader, store, as_of, search)
    repos_written = run_transform(reader, store, as_of)
    return DailyReport(ingest_report, repos_written, export_repos(store, export_dir))
