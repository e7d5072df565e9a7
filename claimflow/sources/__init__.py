"""Reading and writing tables, and the session's shared work folder."""

from claimflow.sources.files import (
    read_csv_text,
    read_parquet,
    read_table,
    write_csv_text,
    write_parquet,
)
from claimflow.sources.workspace import checkpoint_root, new_folder

__all__ = [
    "checkpoint_root",
    "new_folder",
    "read_csv_text",
    "read_parquet",
    "read_table",
    "write_csv_text",
    "write_parquet",
]
