"""Read access to a set of logbook tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.operators.frames import create_empty_df
from airledger.schemas import Table
from airledger.sources import files
from airledger.sources.layout import conform_to_schema, resolve_source_columns


class Tables(ABC):
    """Base class for table sources. Reads always conform to the declared schema."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table is available in this source."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the result.

        Raises:
            SchemaError: If a required column is missing or a column has the wrong type.
        """

    @abstractmethod
    def absent_columns(self, table: Table) -> frozenset[str]:
        """Return the optional columns missing from this source, which ``read`` fills with null."""

    def check(self, table: Table) -> None:
        """Validate the table without fetching rows, raising the same errors as ``read``."""
        self.read(table)

    def read_where(self, table: Table, condition: Column, *columns: str) -> DataFrame:
        """Fetch only the rows matching ``condition`` and the given columns (all by default)."""
        return self.read(table).filter(condition).select(*columns or ["*"])

    def read_columns(self, table: Table, *columns: str) -> DataFrame:
        """Fetch only the given columns for all rows."""
        return self.read(table).select(*columns)

    def highest(self, table: Table, column: str) -> DataFrame:
        """Return column values that include the maximum. Databases return only the maximum."""
        return self.read(table).select(column)

    def read_in_order(self, table: Table) -> DataFrame:
        """Read the table with an ``arrival`` column for sorting rows in insertion order.

        Raises:
            ValueError: If this source does not track insertion order.
        """
        raise ValueError(
            f"{type(self).__name__} keeps no order of arrival for {table.name}"
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it does not exist."""
        return (
            self.read(table)
            if self.has(table)
            else create_empty_df(self.spark, table.types)
        )

    def refresh(self) -> None:
        """Invalidate cached reads so the next job sees changes made by other writers."""


class ParquetFolder(Tables):
    """A directory with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self._opened: dict[Table, DataFrame] = {}
        self._schemas: dict[Table, StructType] = {}

    def has(self, table: Table) -> bool:
        return files.exists(self.spark, self._path(table))

    def read(self, table: Table) -> DataFrame:
        if table not in self._opened:
            reader = self.spark.read.schema(self._file_schema(table))
            self._opened[table] = conform_to_schema(
                reader.parquet(self._path(table)), table
            )
        return self._opened[table]

    def absent_columns(self, table: Table) -> frozenset[str]:
        return _absent(table, self._delivered_schema(table).names)

    def refresh(self) -> None:
        self._opened.clear()
        self._schemas.clear()

    def read_in_order(self, table: Table) -> DataFrame:
        """Read the table with an ``arrival`` column, assuming files arrive in file name order."""
        arrival = F.struct("_metadata.file_path", "_metadata.row_index")
        return self.read(table).withColumn("arrival", arrival)

    def read_stream(self, table: Table, **options: str) -> DataFrame:
        """Stream the table's existing and new files, validating the schema as in a batch read."""
        path = self._path(table)
        is_empty = files.is_empty_folder(self.spark, path)
        schema = table.schema if is_empty else self._file_schema(table)
        if files.is_file(self.spark, path):
            # The streaming file source rejects a single-file path but accepts an equivalent glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(schema).options(**options)
        return conform_to_schema(reader.parquet(path), table)

    def _file_schema(self, table: Table) -> StructType:
        """Return one file's schema plus any missing optional columns, which others may contain."""
        inferred = self._delivered_schema(table)
        missing = self.absent_columns(table)
        return StructType(
            [*inferred, *(field for field in table.schema if field.name in missing)]
        )

    def _delivered_schema(self, table: Table) -> StructType:
        if table not in self._schemas:
            self._schemas[table] = self.spark.read.parquet(self._path(table)).schema
        return self._schemas[table]

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"


class Frames(Tables):
    """Tables backed by DataFrames from any source that Spark can read."""

    def __init__(self, spark: SparkSession, frames: Mapping[Table, DataFrame]) -> None:
        super().__init__(spark)
        self._frames = {
            table: conform_to_schema(df, table) for table, df in frames.items()
        }
        self._absent = {
            table: _absent(table, df.columns) for table, df in frames.items()
        }

    def has(self, table: Table) -> bool:
        return table in self._frames

    def read(self, table: Table) -> DataFrame:
        return self._frames[table]

    def absent_columns(self, table: Table) -> frozenset[str]:
        return self._absent[table]


def _absent(table: Table, source_columns: list[str]) -> frozenset[str]:
    return table.optional.difference(resolve_source_columns(table, source_columns))


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return a ``Tables`` instance unchanged, or open a path as a ``ParquetFolder``."""
    return source if isinstance(source, Tables) else ParquetFolder(spark, source)
