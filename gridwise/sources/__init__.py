"""Reading the grid tables and uploads; writing derived tables and exports."""

from gridwise.sources.tables import TABLE_SCHEMAS, load_table, load_tables, register_views
from gridwise.sources.store import TableStore, default_store

__all__ = ["TABLE_SCHEMAS", "TableStore", "default_store", "load_table", "load_tables",
           "register_views"]
