"""A versioned table store backed by partitioned Parquet files.

Plain Parquet has no transactions, and a failed overwrite leaves the directory empty. Data is
therefore always written to new directories, and a job commits by creating a small JSON manifest
that lists the writes making up each partition of each table::

    <root>/versions/0000000007.json
    <root>/logbook_entry/<write id>/part=<day or range of ids>/part-*.parquet

Readers use the latest manifest. A failed job leaves only orphan files, so rerunning it is the only
recovery needed. Files are never deleted.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airledger.functions.numbers import floor_div
from airledger.functions.times import DAY
from airledger.operators.frames import create_empty_df, align_to_schema, union_all
from airledger.schemas import (
    BIGINT,
    FLIGHT_AIRPORT,
    LOADED_TABLES,
    TIMESTAMP,
    UPSTREAM_TABLES,
    Table,
)
from airledger.scratch import new_scratch_path
from airledger.session import default_settings, run_concurrently
from airledger.sources import files
from airledger.sources.store import InsertedRows, Store, TableChange
from airledger.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

_INHERITED_TABLES = (*UPSTREAM_TABLES, FLIGHT_AIRPORT, *LOADED_TABLES)
_PARTITION_COLUMN = "part"
# Default partition for rows with no partition value.
_NULL_PARTITION = "none"
# Each task writes few partitions, so keeping a writer open for each avoids a sort and spill.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Maps each partition of a table to the ids of the writes that contain its data.
Partitions = dict[str, list[str]]


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. The failed job changed nothing and can be retried.

    Conflict detection is best-effort, not a lock: on file systems where a rename can overwrite a
    file, two simultaneous commits may both succeed. Run only one writer at a time.
    """


class _WriteResult(NamedTuple):
    partitions: Partitions
    rows: int


class Warehouse(Store):
    """A copy-on-write store over the tables in ``source``, located at ``root``.

    A table is read from the source until its first modification copies it into the warehouse. The
    source is never modified.
    """

    def __init__(self, spark: SparkSession, root: str, source: Source) -> None:
        super().__init__(spark)
        self.root = str(root).rstrip("/")
        self.source = open_tables(spark, source)
        self.version = 0
        self.marks: dict[str, int] = {}
        self._tables: dict[str, Partitions] = {}
        self.refresh()

    @classmethod
    def create(cls, spark: SparkSession, root: str, source: Source) -> "Warehouse":
        """Open a warehouse. If it is new, ``LOADED_TABLES`` start empty regardless of source."""
        warehouse = cls(spark, root, source)
        if warehouse.version == 0:
            warehouse._record({table.name: {} for table in LOADED_TABLES}, {})
        return warehouse

    def has(self, table: Table) -> bool:
        return (
            self.source.has(table)
            if self._inherits(table)
            else table.name in self._tables
        )

    def read(self, table: Table) -> DataFrame:
        if self._inherits(table):
            return self.source.read(table)
        return self._read(table, self._tables.get(table.name, {}))

    def read_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to. May include other rows as well."""
        partitions = self._tables.get(table.name)
        if not partitions:
            return self.read(table)
        return self._read(
            table, _select_partitions(partitions, _collect_partition_names(table, df))
        )

    def absent_columns(self, table: Table) -> frozenset[str]:
        return (
            self.source.absent_columns(table) if self._inherits(table) else frozenset()
        )

    def check(self, table: Table) -> None:
        if self._inherits(table):
            self.source.check(table)

    def read_where(self, table: Table, condition: Column, *columns: str) -> DataFrame:
        return self._reader(table).read_where(table, condition, *columns)

    def read_columns(self, table: Table, *columns: str) -> DataFrame:
        return self._reader(table).read_columns(table, *columns)

    def read_in_order(self, table: Table) -> DataFrame:
        return self._reader(table).read_in_order(table)

    def highest(self, table: Table, column: str) -> DataFrame:
        return self._reader(table).highest(table, column)

    def refresh(self) -> None:
        self.source.refresh()
        if versions := files.list_names(self.spark, f"{self.root}/versions"):
            manifest_json = files.read_text(
                self.spark, f"{self.root}/versions/{versions[-1]}"
            )
            self._adopt(json.loads(manifest_json))

    def publish(
        self, changes: Mapping[Table, TableChange], progress_markers: Mapping[str, int]
    ) -> dict[Table, InsertedRows]:
        insert_tables = [table for table, change in changes.items() if change.additions]
        with default_settings(self.spark, _WRITE_SETTINGS):
            results = run_concurrently(
                self.spark,
                [
                    partial(self._carry_over, table, change)
                    for table, change in changes.items()
                ]
                + [
                    partial(self._write, table, changes[table].added)
                    for table in insert_tables
                ],
            )
        table_partitions = {
            table.name: partitions for table, partitions in zip(changes, results)
        }
        inserted = {}
        for table, result in zip(insert_tables, results[len(changes) :]):
            table_partitions[table.name] = _merge_partitions(
                table_partitions[table.name], result.partitions
            )
            inserted[table] = InsertedRows(
                self._read(table, result.partitions), result.rows
            )
        self._record(table_partitions, progress_markers)
        return inserted

    def _inherits(self, table: Table) -> bool:
        return table.name not in self._tables and table in _INHERITED_TABLES

    def _reader(self, table: Table) -> Tables:
        return self.source if self._inherits(table) else super()

    def _carry_over(self, table: Table, change: TableChange) -> Partitions:
        """Return the partitions after deletes and updates, rewriting only the affected ones."""
        if change.cleared:
            return {}
        if self._inherits(table):
            return self._write(
                table, change.remaining(self.source.read(table))
            ).partitions
        existing = self._tables.get(table.name, {})
        affected = (
            _select_partitions(existing, self._affected(table, change))
            if existing
            else {}
        )
        if not affected:
            return existing
        rewritten = self._write(table, change.remaining(self._read(table, affected)))
        return _merge_partitions(
            _select_partitions(existing, existing.keys() - affected),
            rewritten.partitions,
        )

    def _affected(self, table: Table, change: TableChange) -> set[str]:
        """Find partitions with deletes or updates, scanning the table only if they are unknown."""
        affected_dfs = []
        if change.deleted_near is not None:
            affected_dfs.append(change.deleted_near)
        elif change.deleted_keys is not None:
            affected_dfs.append(change.deleted(self.read(table)))
        if change.revisions:
            affected_dfs.append(change.updated(self.read(table)))
        return (
            _collect_partition_names(table, union_all(affected_dfs))
            if affected_dfs
            else set()
        )

    def _write(self, table: Table, df: DataFrame) -> _WriteResult:
        write_id = uuid.uuid4().hex
        observation = Observation()
        output = align_to_schema(df, table.types).withColumn(
            _PARTITION_COLUMN, _partition_value(table)
        )
        if table.partition_by and table.types[table.partition_by] != BIGINT:
            # Rebalance so that each task does not write a file per day. Ids are already clustered.
            output = output.hint("rebalance", _PARTITION_COLUMN)
        metrics = F.count("*").alias("rows"), F.collect_set(_PARTITION_COLUMN).alias(
            "partitions"
        )
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        writer = output.observe(observation, *metrics).write.partitionBy(
            _PARTITION_COLUMN
        )
        writer.option("compression", codec).parquet(
            f"{self.root}/{table.name}/{write_id}"
        )
        return _WriteResult(
            {name: [write_id] for name in observation.get["partitions"]},
            observation.get["rows"],
        )

    def _read(self, table: Table, partitions: Partitions) -> DataFrame:
        if not partitions:
            return create_empty_df(self.spark, table.types)
        paths = (
            f"{self.root}/{table.name}/{write_id}/{_PARTITION_COLUMN}={name}"
            for name, write_ids in partitions.items()
            for write_id in write_ids
        )
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _record(
        self,
        table_partitions: Mapping[str, Partitions],
        progress_markers: Mapping[str, int],
    ) -> None:
        manifest = {
            "version": self.version + 1,
            "marks": {**self.marks, **progress_markers},
            "tables": {**self._tables, **table_partitions},
        }
        path = f"{self.root}/versions/{manifest['version']:010d}.json"
        try:
            files.create_text_atomically(
                self.spark, path, json.dumps(manifest, sort_keys=True)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(f"Another job has written {path}") from error
        self._adopt(manifest)

    def _adopt(self, manifest: dict) -> None:
        self.version, self.marks, self._tables = (
            manifest["version"],
            manifest["marks"],
            manifest["tables"],
        )


def open_store(spark: SparkSession, source: Source) -> Store:
    """Refresh and return an existing store, or create a scratch warehouse over a read-only source.

    The scratch warehouse is created in the checkpoint directory and is intended for dry runs. To
    persist a job's output, pass a ``Warehouse`` or a ``Database``.
    """
    if isinstance(source, Store):
        source.refresh()
        return source
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), source)
    log.info("Changed tables go to %s", warehouse.root)
    return warehouse


def _partition_value(table: Table) -> Column:
    """Build the expression for a row's partition value: a UTC date or an id range index."""
    if table.partition_by is None:
        return F.lit(_NULL_PARTITION)
    value = F.col(table.partition_by)
    dtype = table.types[table.partition_by]
    if dtype == BIGINT:
        value = floor_div(value, table.ids_per_partition)
    elif dtype == TIMESTAMP:
        value = F.date_from_unix_date(floor_div(F.unix_seconds(value), DAY).cast("int"))
    return F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))


def _collect_partition_names(table: Table, df: DataFrame) -> set[str]:
    return {name for (name,) in df.select(_partition_value(table)).distinct().collect()}


def _select_partitions(partitions: Partitions, names: Iterable[str]) -> Partitions:
    return {name: partitions[name] for name in names if name in partitions}


def _merge_partitions(existing: Partitions, new: Partitions) -> Partitions:
    return existing | {
        name: existing.get(name, []) + write_ids for name, write_ids in new.items()
    }
