"""Incremental ingest of arriving report file versions with Structured Streaming."""

from snapcast.streaming.files import report_file_stream, start_report_file_stream
from snapcast.streaming.reports import ReportStore, start_report_stream

__all__ = ["ReportStore", "report_file_stream", "start_report_file_stream", "start_report_stream"]
