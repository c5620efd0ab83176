"""Versioned Parquet catalog tables that a failed job cannot leave partially written.

Plain Parquet has no transactions, so each write goes to a new version folder and the catalog entry is
updated once that folder is committed. Readers see either the old or the new version, and a restarted job
recovers its progress from the version numbers, even if the catalog was lost with the session.

This module never deletes files, so long-running reads of superseded versions stay valid. Each table assumes
a single writer. Undeclared columns are written but hidden from the catalog schema, so a load can commit its
own metadata atomically with the data.
"""

from __future__ import annotations

import hashlib
import logging
import os
from collections.abc import Callable
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.quoting import quote_identifier, literal
from wardlight.schema import Table
from wardlight.session import is_local, new_scratch_path, unique_name
from wardlight.sources import files

log = logging.getLogger(__name__)

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key."
_LAYOUT = "wardlight.layout"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class Store:
    """A catalog schema and the storage location of its tables."""

    spark: SparkSession
    schema: str
    location: str

    @classmethod
    def open(cls, spark: SparkSession, schema: str | None = None) -> Store:
        """Open ``schema``, creating it if it does not exist.

        If no name is given, create a scratch schema in the shared folder for a run that will not be resumed.
        """
        if schema is None:
            location = new_scratch_path(spark, "run")
            schema = location.rsplit("/", 1)[1]
            spark.sql(
                f"CREATE SCHEMA {quote_identifier(schema)} LOCATION {literal(location)}"
            )
            log.info("No schema was named, so this run stores its tables in %s", schema)
        else:
            is_default_dir = (
                spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
                == f"file:{os.getcwd()}/spark-warehouse"
            )
            if (
                is_default_dir
                and not is_local(spark)
                and not spark.catalog.databaseExists(quote_identifier(schema))
            ):
                raise RuntimeError(
                    "Set spark.sql.warehouse.dir to a folder that all executors share."
                )
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)}")
            location = spark.catalog.getDatabase(schema).locationUri
        return cls(spark, schema, location)

    def qualified(self, name: str) -> str:
        return quote_identifier(self.schema, name)

    def folder(self, name: str) -> str:
        """Return a table's data folder. Table names have no dots, so it cannot collide with a managed table's."""
        return f"{self.location}/wardlight.data/{name}"

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def served_version(self, name: str) -> str | None:
        """Return the version folder registered in the catalog, or None if the table points elsewhere."""
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).collect()
        locations = [row.data_type for row in details if row.col_name == "Location"]
        return {
            basename(folder): folder for folder in self.versions(name).values()
        }.get(basename("".join(locations)))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def properties(self, name: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        )

    def versions(self, name: str) -> dict[int, str]:
        """Return a table's committed folders, keyed by version number."""
        markers = files.glob_paths(self.spark, self.folder(name), "[0-9]*/_SUCCESS")
        folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return {
            int(folder.rsplit("/", 1)[1].split("_")[0]): folder for folder in folders
        }

    def latest(self, name: str, *, before: int | None = None) -> DataFrame | None:
        """Read the latest version, or the latest one preceding ``before``. Return None if there is none."""
        versions = self.versions(name)
        candidates = [
            version for version in versions if before is None or version < before
        ]
        return (
            self.spark.read.parquet(versions[max(candidates)]) if candidates else None
        )

    def write(
        self,
        name: str,
        version: int,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        buckets: int = 0,
        compression: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> str:
        """Write a version folder and commit it with a ``_SUCCESS`` marker once ``check`` passes.

        Each attempt uses a unique folder, so a failed write never blocks a retry. ``buckets`` enables bucketing
        by the first column. ``compression`` sets the codec unless the session configures one.
        """
        folder = f"{self.folder(name)}/{unique_name(f'{version:08d}')}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        if compression:
            writer = writer.option(
                "compression", self.spark.conf.get(_CODEC_SETTING, compression)
            )
        if buckets:
            # Bucketing requires saveAsTable. Use a temporary external table, since dropping it keeps the files.
            temp_table = self.qualified(unique_name("bucketing"))
            writer.bucketBy(buckets, rows.columns[0]).saveAsTable(
                temp_table, format="parquet", path=folder
            )
            self.spark.sql(f"DROP TABLE {temp_table}")
        else:
            writer.parquet(folder, partitionBy=partition_by)
        if check:
            check(self.spark.read.schema(rows.schema).parquet(folder))
        files.touch(self.spark, f"{folder}/_SUCCESS")
        return folder

    def replace(
        self, name: str, rows: DataFrame, comment: str, *, version: int | None = None
    ) -> DataFrame:
        """Publish ``rows`` as a table with no declared columns or keys. See :meth:`publish`."""
        return self.publish(Table(name, comment, ()), rows, version=version)

    def publish(
        self,
        table: Table,
        rows: DataFrame,
        *,
        version: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace a table's contents with ``rows``, register its comments and keys, and return the published table.

        An already committed ``version`` is not rewritten, which makes retries idempotent.
        ``check`` validates the written data; if it raises, the previous version stays in place.
        """
        return self.register(
            table, self.stage(table, rows, version=version, check=check), rows
        )

    def stage(
        self,
        table: Table,
        rows: DataFrame,
        *,
        version: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> str:
        """Run the write phase of :meth:`publish` and return the folder to pass to :meth:`register`."""
        versions = self.versions(table.name)
        target_version = max(versions, default=-1) + 1 if version is None else version
        return versions.get(target_version) or self.write(
            table.name,
            target_version,
            rows,
            buckets=table.buckets,
            compression=table.compression,
            check=check,
        )

    def reopen(self, table: Table) -> DataFrame | None:
        """Register a table's latest version in the catalog and read it. Return None if there is none."""
        versions = self.versions(table.name)
        return self.register(table, versions[max(versions)]) if versions else None

    def register(
        self, table: Table, folder: str, schema_df: DataFrame | None = None
    ) -> DataFrame:
        """Register existing Parquet files as a catalog table and return it as a DataFrame.

        ``schema_df`` supplies the files' schema, which avoids schema inference. An existing table or view of the
        same name not created by this library is preserved, with its data, as ``<name>_replaced_<suffix>``.
        """
        rows = self.spark.read.parquet(folder) if schema_df is None else schema_df
        name = self.qualified(table.name)
        ddl = _build_table_ddl(table, rows)
        keys = _build_key_properties(table)
        digest = hashlib.sha256(repr((ddl, keys)).encode()).hexdigest()
        properties = ", ".join(
            f"{literal(key)} = {literal(value)}"
            for key, value in {**keys, _LAYOUT: digest}.items()
        )
        definition = f"{ddl} LOCATION {literal(folder)} TBLPROPERTIES ({properties})"
        if not self.has(table.name):
            self.spark.sql(f"CREATE TABLE {name} {definition}")
        elif (stored_digest := self.properties(table.name).get(_LAYOUT)) == digest:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(folder)}")
        else:
            self._swap(table.name, definition, keep_old=stored_digest is None)
        return self.table(table.name)

    def _swap(self, name: str, definition: str, keep_old: bool) -> None:
        """Swap in a new table definition. Both catalog entries exist throughout, so a crash loses neither."""
        new_name, backup_name = (
            self.qualified(unique_name(f"{name}_{state}"))
            for state in ("incoming", "replaced")
        )
        object_type = (
            "VIEW"
            if self.spark.catalog.getTable(self.qualified(name)).tableType == "VIEW"
            else "TABLE"
        )
        self.spark.sql(f"CREATE TABLE {new_name} {definition}")
        self.spark.sql(
            f"ALTER {object_type} {self.qualified(name)} RENAME TO {backup_name}"
        )
        self.spark.sql(f"ALTER TABLE {new_name} RENAME TO {self.qualified(name)}")
        if keep_old:
            log.warning(
                "%s was not made by this library, and is kept as %s",
                self.qualified(name),
                backup_name,
            )
        else:
            # Tables created by this library are external, so dropping one does not delete its files.
            self.spark.sql(f"DROP TABLE {backup_name}")


def _build_table_ddl(table: Table, rows: DataFrame) -> str:
    comments = {
        field.name: f" COMMENT {literal(field.comment)}" for field in table.fields
    }
    visible_columns = [
        (name, dtype) for name, dtype in rows.dtypes if name in comments or not comments
    ]
    columns_ddl = ", ".join(
        f"{quote_identifier(name)} {dtype}{comments.get(name, '')}"
        for name, dtype in visible_columns
    )
    bucket_clause = (
        f"CLUSTERED BY ({table.key}) INTO {table.buckets} BUCKETS "
        if table.buckets
        else ""
    )
    return (
        f"({columns_ddl}) USING parquet {bucket_clause}COMMENT {literal(table.comment)}"
    )


def _build_key_properties(table: Table) -> dict[str, str]:
    """Encode primary and foreign keys as table properties, since Parquet tables do not support constraints."""
    fk_props = {
        FOREIGN_KEY + column: f"{parent.name}.{parent.key}"
        for column, parent in table.foreign_keys.items()
    }
    return {PRIMARY_KEY: table.key, **fk_props} if table.fields else {}
