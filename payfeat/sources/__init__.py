"""Reading, validating and writing the tables the jobs work on."""

from payfeat.sources.tables import (
    SchemaMismatch,
    read_declared,
    read_table,
    table_path,
    work_root,
    write_table,
)
from payfeat.sources.payments import as_payments, read_payments, read_snapshot_dates

__all__ = [
    "SchemaMismatch",
    "read_declared",
    "read_table",
    "table_path",
    "work_root",
    "write_table",
    "as_payments",
    "read_payments",
    "read_snapshot_dates",
]
