"""Readers and writers: Parquet tables, CSV, NDJSON and raw JSON lines."""

from triage.sources.files import read_csv, read_ndjson, write_csv, write_ndjson
from triage.sources.json_lines import parse_json_lines, reject_reason
from triage.sources.tables import broadcast_if_small, collect_small, read_table

__all__ = [
    "broadcast_if_small", "collect_small", "parse_json_lines", "read_csv", "read_ndjson",
    "read_table", "reject_reason", "write_csv", "write_ndjson",
]
