"""Readers and writers: Parquet tables, raw text drops, SQL over named frames."""

from tellerframe.sources.holdings import (
    clean_holdings,
    drop_header,
    field_widths,
    header_line,
    read_holdings,
)
from tellerframe.sources.tables import (
    load_table,
    read_table,
    run_sql,
    save_table,
)

__all__ = [
    "clean_holdings",
    "drop_header",
    "field_widths",
    "header_line",
    "load_table",
    "read_holdings",
    "read_table",
    "run_sql",
    "save_table",
]
