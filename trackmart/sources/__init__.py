"""Reading and writing: input tables, text lines, JSON lines, Parquet and catalog tables."""

from trackmart.sources.files import (
    read_lines,
    write_lines,
    read_csv_strings,
    read_playlist_pages,
    page_items,
    write_ndjson,
    load_ndjson,
    write_parquet,
    load_parquet,
    read_table,
    materialize,
)
from trackmart.sources.inputs import read_input
from trackmart.sources.storage import work_dir, new_run_dir

__all__ = [
    "read_lines", "write_lines", "read_csv_strings", "read_playlist_pages", "page_items",
    "write_ndjson", "load_ndjson", "write_parquet", "load_parquet", "read_table",
    "materialize", "read_input", "work_dir", "new_run_dir",
]
