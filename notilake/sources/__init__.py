"""Readers and writers: raw inputs, delivered files, lake tables."""

from notilake.sources.files import (
    read_csv_drop_malformed,
    read_csv_inferred,
    read_parquet_leaves,
    read_parquet_table,
    read_sheet_export,
    stage_csv_files,
    write_csv,
    write_parquet,
    write_parquet_partitioned,
)
from notilake.sources.inputs import NOTIFICATION_COLUMNS, load_input
from notilake.sources.storage import lake_root, scratch_dir

__all__ = [
    "NOTIFICATION_COLUMNS",
    "lake_root",
    "load_input",
    "read_csv_drop_malformed",
    "read_csv_inferred",
    "read_parquet_leaves",
    "read_parquet_table",
    "read_sheet_export",
    "scratch_dir",
    "stage_csv_files",
    "write_csv",
    "write_parquet",
    "write_parquet_partitioned",
]
