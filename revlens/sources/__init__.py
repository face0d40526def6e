"""Readers and writers: declared-schema tables, CSV stages, per-bank outputs, JDBC, snapshots."""

from revlens.sources.files import (
    read_by_bank,
    read_stage_csv,
    write_by_bank,
    write_stage,
    write_stage_csv,
)
from revlens.sources.jdbc import read_jdbc, write_jdbc
from revlens.sources.snapshots import VersionedTable
from revlens.sources.tables import load_richest_stage, pad_to_schema, read_table, table_path
from revlens.sources.workspace import checkpoint_root, new_run_dir

__all__ = [
    "VersionedTable",
    "checkpoint_root",
    "load_richest_stage",
    "new_run_dir",
    "pad_to_schema",
    "read_by_bank",
    "read_jdbc",
    "read_stage_csv",
    "read_table",
    "table_path",
    "write_by_bank",
    "write_jdbc",
    "write_stage",
    "write_stage_csv",
]
