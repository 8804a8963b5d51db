"""Write access to the stored tables: a job stages its changes and commits them atomically."""

import logging
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import created_timestamp
from airledger.operators.frames import create_empty_df, align_to_schema, union_all
from airledger.operators.joins import lookup_join, materialize_for_size_stats
from airledger.schemas import Table
from airledger.sources.tables import Tables

log = logging.getLogger(__name__)

Revision = Callable[[DataFrame], DataFrame]


class InsertBatch(NamedTuple):
    """Rows to insert, aligned to the table's schema, and the names of the null-filled columns."""

    rows: DataFrame
    unset: frozenset[str]


@dataclass
class TableChange:
    """Staged deletes, updates and inserts for one table."""

    cleared: bool = False
    deleted_keys: DataFrame | None = None
    deleted_near: DataFrame | None = None
    revisions: list[Revision] = field(default_factory=list)
    revised_columns: list[str] = field(default_factory=list)
    consulted_columns: set[str] = field(default_factory=set)
    additions: list[InsertBatch] = field(default_factory=list)

    @property
    def added(self) -> DataFrame:
        return union_all(batch.rows for batch in self.additions)

    def remaining(self, existing: DataFrame) -> DataFrame:
        """Return the existing rows with the staged deletes and updates applied."""
        if self.deleted_keys is not None:
            keys = self.deleted_keys
            existing = lookup_join(existing, keys, keys.columns, "left_anti")
        for transform in self.revisions:
            existing = transform(existing)
        return existing

    def updated(self, existing: DataFrame) -> DataFrame | None:
        """Return the non-deleted rows whose values change, or None if no updates are staged."""
        if not self.revisions:
            return None
        values = F.struct(*self.revised_columns)
        transformed = self.remaining(existing.withColumn("_before", values))
        return transformed.filter(values != F.col("_before")).drop("_before")

    def deleted(self, existing: DataFrame) -> DataFrame | None:
        """Return the existing rows to delete, or None if no deletes are staged."""
        if self.deleted_keys is None:
            return None
        return lookup_join(
            existing, self.deleted_keys, self.deleted_keys.columns, "left_semi"
        )


@dataclass(frozen=True)
class InsertedRows:
    """The rows a commit inserted into a table, read back from storage."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class Commit:
    """The rows inserted into each table by a committed changeset."""

    spark: SparkSession
    added: Mapping[Table, InsertedRows]

    def rows(self, table: Table) -> DataFrame:
        if table in self.added:
            return self.added[table].rows
        return create_empty_df(self.spark, table.types)

    def count(self, table: Table) -> int:
        return self.added[table].count if table in self.added else 0


class Store(Tables):
    """A writable set of tables. Supports only one writer at a time."""

    @abstractmethod
    def publish(
        self, changes: Mapping[Table, TableChange], progress_markers: Mapping[str, int]
    ) -> dict[Table, InsertedRows]:
        """Atomically apply all changes and record the progress markers."""


class Changeset:
    """A job's staged changes. Nothing is written to the store until ``commit``."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.run_time = datetime.now(UTC).replace(tzinfo=None)
        self._changes: dict[Table, TableChange] = defaultdict(TableChange)

    def read(self, table: Table, *columns: str) -> DataFrame:
        """Read the given columns (all by default) with the staged changes applied."""
        if table not in self._changes:
            return (
                self.store.read_columns(table, *columns)
                if columns
                else self.store.read(table)
            )
        change = self._changes[table]
        if change.cleared:
            existing = create_empty_df(self.store.spark, table.types)
        elif columns:
            required_columns = sorted(change.consulted_columns.union(columns))
            existing = change.remaining(
                self.store.read_columns(table, *required_columns)
            )
        else:
            existing = change.remaining(self.store.read(table))
        dfs = [*(batch.rows for batch in change.additions), existing]
        return union_all(df.select(*columns) if columns else df for df in dfs)

    def highest(self, table: Table, column: str) -> DataFrame:
        """Like ``Tables.highest``, but with the staged changes applied."""
        if table in self._changes:
            return self.read(table, column)
        return self.store.highest(table, column)

    def append(self, table: Table, df: DataFrame) -> None:
        """Stage rows for insertion. ``created`` defaults to the run timestamp.

        Other missing columns get their default value in a database and are null in other stores.
        """
        if "created" in table.types and "created" not in df.columns:
            df = df.withColumn("created", created_timestamp(self.run_time))
        unset = frozenset(table.types).difference(df.columns)
        self._changes[table].additions.append(
            InsertBatch(align_to_schema(df, table.types), unset)
        )

    def update(
        self,
        table: Table,
        columns: Sequence[str],
        transform: Revision,
        using: Sequence[str] = (),
    ) -> None:
        """Update ``columns`` in all rows, including those already staged for insertion.

        ``transform`` may receive any subset of the table's rows, with at least ``columns`` and
        ``using``. It must return one row per input row and pass through any other columns.
        """
        change = self._changes[table]
        change.revisions.append(transform)
        change.revised_columns = list(
            dict.fromkeys([*change.revised_columns, *columns])
        )
        change.consulted_columns.update(columns, using)
        change.additions = [
            InsertBatch(
                align_to_schema(transform(df), table.types), unset.difference(columns)
            )
            for df, unset in change.additions
        ]

    def update_from(self, table: Table, updates: DataFrame, on: str = "id") -> None:
        """Update matching rows from ``updates``, which must be unique on the join key ``on``."""
        columns = [column for column in updates.columns if column != on]
        lookup = materialize_for_size_stats(updates).select(
            on, F.struct(*columns).alias("_new")
        )

        def apply_updates(df: DataFrame) -> DataFrame:
            is_unique_key = table.key == (on,)
            joined = (
                df.join(lookup, on, "left")
                if is_unique_key
                else lookup_join(df, lookup, on)
            )
            merged = joined.withColumn("_new", F.coalesce("_new", F.struct(*columns)))
            return merged.select(
                [f"_new.{c}" if c in columns else c for c in df.columns]
            )

        self.update(table, columns, apply_updates, using=[on])

    def delete(
        self, table: Table, keys: DataFrame, near: DataFrame | None = None
    ) -> None:
        """Delete the existing rows that match a row of ``keys`` on all of its columns.

        Args:
            near: Rows in the same partitions as the rows to delete. Used for partition pruning
                when ``keys`` does not include the partition column.
        """
        if table in self._changes:
            raise ValueError(
                f"Delete from {table.name} before making other changes to it"
            )
        change = self._changes[table]
        change.deleted_keys, change.consulted_columns = keys.distinct(), set(
            keys.columns
        )
        change.deleted_near = (
            keys if table.partition_by in (None, *keys.columns) else near
        )

    def clear(self, table: Table) -> None:
        """Delete all rows."""
        self._changes[table] = TableChange(cleared=True)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.clear(table)
        self.append(table, df)

    def commit(self, progress_markers: Mapping[str, int] | None = None) -> Commit:
        """Commit the staged changes and log the number of rows inserted into each changed table.

        Args:
            progress_markers: Counters to save in the same commit, such as a streaming batch id.
        """
        changes, self._changes = dict(self._changes), defaultdict(TableChange)
        inserted = (
            self.store.publish(changes, progress_markers or {})
            if changes or progress_markers
            else {}
        )
        commit = Commit(self.store.spark, inserted)
        for table in changes:
            log.info("Wrote %s: %d rows added", table.name, commit.count(table))
        return commit
