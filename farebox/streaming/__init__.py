"""Structured Streaming jobs: continuous staging and a continuously updated report."""

from farebox.streaming.stage import stage_stream, staged_rows
from farebox.streaming.report import latest_report, report_stream

__all__ = ["stage_stream", "staged_rows", "report_stream", "latest_report"]
