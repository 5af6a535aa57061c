"""Reading and writing the tables."""

from cadence.sources.tables import (
    read_csv_table,
    read_history_files,
    read_table,
    write_csv_table,
    write_parquet_table,
)

__all__ = ["read_csv_table", "read_history_files", "read_table", "write_csv_table",
           "write_parquet_table"]
