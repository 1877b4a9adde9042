"""Table schemas, loaders, validation and ingest jobs."""

from leadflow.sources.tables import (
    ASSIGNMENTS_SCHEMA,
    CALLS_SCHEMA,
    DEMOS_SCHEMA,
    LEADS_SCHEMA,
    OBJECTIONS_SCHEMA,
    SCHEMAS,
    TABLE_NAMES,
    FunnelTables,
    SchemaMismatch,
    catalog_tables,
    conform,
    read_table,
    read_tables,
    require_columns,
    table_path,
)

__all__ = [
    "ASSIGNMENTS_SCHEMA",
    "CALLS_SCHEMA",
    "DEMOS_SCHEMA",
    "LEADS_SCHEMA",
    "OBJECTIONS_SCHEMA",
    "SCHEMAS",
    "TABLE_NAMES",
    "FunnelTables",
    "SchemaMismatch",
    "catalog_tables",
    "conform",
    "read_table",
    "read_tables",
    "require_columns",
    "table_path",
]
