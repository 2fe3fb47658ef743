"""Sources and sinks: the exports as CSV or Parquet, and guarded replacement of catalog tables."""

from strata.sources.exports import read_csv, read_export, write_csv
from strata.sources.tables import SchemaChanged, read_table, replace_table, table_version

__all__ = [
    "SchemaChanged",
    "read_csv",
    "read_export",
    "read_table",
    "replace_table",
    "table_version",
    "write_csv",
]
