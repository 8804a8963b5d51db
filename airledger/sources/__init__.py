"""Table sources and sinks: Parquet directories and relational databases."""

from airledger.sources.layout import SchemaError
from airledger.sources.store import Changeset, Store
from airledger.sources.tables import Frames, ParquetFolder, Source, Tables, open_tables
from airledger.sources.warehouse import ConcurrentWriteError, Warehouse, open_store

__all__ = [
    "Changeset",
    "ConcurrentWriteError",
    "Frames",
    "ParquetFolder",
    "SchemaError",
    "Source",
    "Store",
    "Tables",
    "Warehouse",
    "open_store",
    "open_tables",
]
