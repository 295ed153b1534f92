"""Typed readers for the source tables and the stage store."""

from timelines.sources.tables import SCHEMAS, read_csv, read_table, table_path
from timelines.sources.stages import (
    StageStore, export_csv, load_artifact, save_artifact, write_table)

__all__ = ["SCHEMAS", "read_csv", "read_table", "table_path", "StageStore", "export_csv",
           "load_artifact", "save_artifact", "write_table"]
