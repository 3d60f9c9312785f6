"""Where data comes from: table scans, the schema registry and the shared
storage folder jobs write intermediate and published tables to."""

from revcell.sources.tables import scan_table, scan_day, scan_days, days_present
from revcell.sources.registry import (
    Field,
    RecordSchema,
    latest_schemas,
    registry_schemas,
    parse_record_schema,
)
from revcell.sources.storage import shared_dir, new_job_dir

__all__ = [
    "scan_table", "scan_day", "scan_days", "days_present",
    "Field", "RecordSchema", "latest_schemas", "registry_schemas", "parse_record_schema",
    "shared_dir", "new_job_dir",
]
