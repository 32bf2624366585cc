"""Readers: report lines and report files to the common typed report table, CSV and table helpers."""

from snapcast.sources.report_lines import (
    file_versions,
    ingest_lines,
    ingested_versions,
    latest_versions,
    parse_lines,
    skipped_files,
)
from snapcast.sources.tables import read_table

__all__ = [
    "file_versions",
    "ingest_lines",
    "ingested_versions",
    "latest_versions",
    "parse_lines",
    "skipped_files",
    "read_table",
]
