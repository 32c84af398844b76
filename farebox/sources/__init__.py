"""Sources and sinks: survey tables, staging, publishing and workbook ingest."""

from farebox.sources.tables import SurveyFolder, read_route_network
from farebox.sources.responses import load_responses, check_columns, response_schema
from farebox.sources.publish import (
    elect,
    elected,
    latest_complete,
    mark_complete,
    new_run_path,
    work_location,
)
from farebox.sources.staging import stage_once

__all__ = [
    "SurveyFolder",
    "read_route_network",
    "load_responses",
    "check_columns",
    "response_schema",
    "elect",
    "elected",
    "latest_complete",
    "mark_complete",
    "new_run_path",
    "work_location",
    "stage_once",
]
