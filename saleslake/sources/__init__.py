"""Sources and sinks: files, catalog tables, JDBC and JSON records."""

from saleslake.sources.catalog import ensure_database, insert_overwrite, read_table, save_table
from saleslake.sources.export import to_json_records, write_json_lines
from saleslake.sources.files import from_rows, read_csv, read_json, read_lines, read_parquet, write_parquet

__all__ = [
    "ensure_database",
    "from_rows",
    "insert_overwrite",
    "read_csv",
    "read_json",
    "read_lines",
    "read_parquet",
    "read_table",
    "save_table",
    "to_json_records",
    "write_json_lines",
    "write_parquet",
]
