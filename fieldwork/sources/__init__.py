"""Table schemas, loaders, file ingest and versioned table storage."""

from fieldwork.sources.tables import (
    EQUIPMENT_TYPES_SCHEMA,
    JOB_REVISIONS_SCHEMA,
    JOBS_SCHEMA,
    SCHEMAS,
    TIME_SEGMENTS_SCHEMA,
    Tables,
    load_table,
    read_table,
    write_and_reload,
    write_table,
)

__all__ = [
    "EQUIPMENT_TYPES_SCHEMA",
    "JOB_REVISIONS_SCHEMA",
    "JOBS_SCHEMA",
    "SCHEMAS",
    "TIME_SEGMENTS_SCHEMA",
    "Tables",
    "load_table",
    "read_table",
    "write_and_reload",
    "write_table",
]
