"""Append and upsert tables with exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame

from wardlight.functions.quoting import literal
from wardlight.operators.joins import estimate_size_bytes
from wardlight.sources import files
from wardlight.sources.store import Store

MAX_PENDING_BATCHES = 100
PARTITIONS_PER_STATEMENT = 500


class PartitionedTable:
    """A catalog table whose partitions are registered only after their folders are fully written."""

    def __init__(
        self,
        store: Store,
        name: str,
        columns: str,
        comment: str,
        partition_ddl: str = "batch_id bigint",
    ):
        self.store, self.name = store, name
        self._partition_column = partition_ddl.split()[0]
        files.make_folder(store.spark, store.folder(name))
        store.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {store.qualified(name)} ({columns}) USING parquet "
            f"PARTITIONED BY ({partition_ddl}) COMMENT {literal(comment)} LOCATION {literal(store.folder(name))}"
        )

    def attach(self, locations: Mapping[int, str] | Mapping[str, str]) -> None:
        """Register partitions from a mapping of partition value to location, skipping existing partitions."""
        name = self.store.qualified(self.name)
        column = self._partition_column
        for chunk in batched(locations.items(), PARTITIONS_PER_STATEMENT):
            partitions = (
                f"PARTITION ({column} = {literal(value)}) LOCATION {literal(path)}"
                for value, path in chunk
            )
            self.store.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )

    def last_attached(self) -> int:
        """Return the highest numeric partition value, or -1 if there is none. Reads only catalog metadata."""
        partitions = self.store.spark.sql(
            f"SHOW PARTITIONS {self.store.qualified(self.name)}"
        ).collect()
        return max(
            (int(partition.split("=")[1]) for (partition,) in partitions), default=-1
        )


class AppendTable(PartitionedTable):
    """An append-only table with one partition per batch."""

    def __init__(self, store: Store, name: str, columns: str, comment: str):
        super().__init__(store, name, columns, comment)
        self.batches = store.versions(name)
        if self.batches:
            # Batches are registered in order, so only trailing ones can be missing after a crash or catalog loss.
            last_id = self.last_attached()
            self.attach(
                {
                    batch_id: self.batches[batch_id]
                    for batch_id in sorted(self.batches)
                    if batch_id > last_id
                }
            )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch idempotently, skipping the write if it is already committed."""
        if batch_id not in self.batches:
            self.batches[batch_id] = self.store.write(self.name, batch_id, df)
        self.attach({batch_id: self.batches[batch_id]})

    @property
    def next_batch_id(self) -> int:
        return max(self.batches, default=-1) + 1

    def read(self, *, start: int = 0, before: int | None = None) -> DataFrame:
        """Read the batches from ``start`` (inclusive) to ``before`` (exclusive)."""
        end = self.next_batch_id if before is None else before
        return (
            self.store.table(self.name)
            .filter(f"batch_id >= {start} AND batch_id < {end}")
            .drop("batch_id")
        )


class UpsertTable:
    """A merge-on-read table with one row per key and an amortized write cost proportional to batch size.

    ``merge_sql`` is a query over ``{rows}`` that reduces rows with the table's schema to one per key. It
    must be associative, as last-write-wins and sums are, because it is applied incrementally.

    To avoid rewriting a large table for every small batch, batches are stored as deltas alongside the
    latest snapshot, and the view ``name`` merges the two. Once the pending batches reach half the
    snapshot's size, the next batch compacts them into a new snapshot.
    """

    def __init__(
        self, store: Store, name: str, columns: str, comment: str, merge_sql: str
    ):
        self.store = store
        self.name = name
        self._comment = comment
        self._merge = merge_sql
        self._snapshots = AppendTable(
            store, f"{name}_snapshots", columns, f"Whole copies of {name}."
        )
        self._changes = AppendTable(
            store, f"{name}_changes", columns, f"Changes to {name} between snapshots."
        )
        self._define_view()

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch idempotently, skipping the write if it is already committed."""
        if batch_id >= max(self._snapshots.next_batch_id, self._changes.next_batch_id):
            snapshot_df = self._snapshots.read(start=self._last_snapshot)
            pending_df = self._changes.read(start=self._last_snapshot + 1)
            snapshot_due = (
                not self._snapshots.batches
                or batch_id - self._last_snapshot > MAX_PENDING_BATCHES
            )
            target = self._changes
            if snapshot_due or 2 * estimate_size_bytes(
                pending_df
            ) >= estimate_size_bytes(snapshot_df):
                target = self._snapshots
                df = df.unionByName(snapshot_df).unionByName(pending_df)
            target.append(batch_id, df.sparkSession.sql(self._merge, rows=df))
        self._define_view()

    def read(self) -> DataFrame:
        return self.store.table(self.name)

    def unmerged(self) -> DataFrame:
        """Return the latest snapshot plus pending batches, so callers can filter by key before merging."""
        return self._snapshots.read(start=self._last_snapshot).union(
            self._changes.read(start=self._last_snapshot + 1)
        )

    @property
    def _last_snapshot(self) -> int:
        return self._snapshots.next_batch_id - 1

    def _define_view(self) -> None:
        def select_batches(table: AppendTable, condition: str) -> str:
            return f"SELECT * EXCEPT (batch_id) FROM {self.store.qualified(table.name)} WHERE batch_id {condition}"

        query = select_batches(self._snapshots, f"= {self._last_snapshot}")
        first_id = self._last_snapshot + 1
        last_id = self._changes.next_batch_id - 1
        if first_id <= last_id:
            pending_query = select_batches(
                self._changes, f"BETWEEN {first_id} AND {last_id}"
            )
            query = self._merge.format(rows=f"({query} UNION ALL {pending_query})")
        view = self.store.qualified(self.name)
        self.store.spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT {literal(self._comment)} AS {query}"
        )
