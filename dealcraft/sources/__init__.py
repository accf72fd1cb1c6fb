"""Reading the CRM exports and writing job outputs."""

from dealcraft.sources.outputs import (
    read_csv_table,
    read_optional_parquet,
    table_is_complete,
    write_csv_table,
    write_parquet_table,
)
from dealcraft.sources.tables import (
    CRM_SCHEMAS,
    CrmTables,
    LINE_ID,
    load_crm_tables,
    read_table,
    require_columns,
)

__all__ = [
    "CRM_SCHEMAS",
    "CrmTables",
    "LINE_ID",
    "load_crm_tables",
    "read_csv_table",
    "read_optional_parquet",
    "read_table",
    "require_columns",
    "table_is_complete",
    "write_csv_table",
    "write_parquet_table",
]
