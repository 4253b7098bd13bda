"""Declared schemas, table readers, catalog sinks, delimited import, JSON-lines export."""

from spanscore.sources.schemas import SCHEMAS, schema_of
from spanscore.sources.tables import Workspace, read_table

__all__ = ["SCHEMAS", "schema_of", "Workspace", "read_table"]
