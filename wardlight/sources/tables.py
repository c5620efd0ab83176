"""Access to a job's input tables."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.quoting import quote_identifier
from wardlight.operators.joins import Salt
from wardlight.schema import FACT_ENCOUNTERS, TABLES, Table


def table_path(folder: str | os.PathLike, name: str) -> str:
    return f"{os.fspath(folder)}/{name}.parquet"


class Tables:
    """Declared tables, looked up by name and opened lazily.

    ``schema`` is set when all tables are in the catalog. It is required to persist views and SQL functions over
    them, which are created in that schema. ``schema_of`` resolves each table's schema when they span several.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        schema: str | None = None,
        open_as_stored: Callable[[str], DataFrame] | None = None,
        schema_of: Callable[[str], str] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._schema_of = schema_of or (lambda name: schema)
        self._open = cache(open_table)
        self._open_as_stored = open_as_stored or self._open
        self._salts: dict[str, Salt] = {}
        self._finding_salts = threading.Lock()

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str | os.PathLike) -> Tables:
        """Read tables from ``<folder>/<name>.parquet`` using their declared schemas."""
        return cls(
            spark,
            lambda name: spark.read.schema(TABLES[name].ddl).parquet(
                table_path(folder, name)
            ),
            open_as_stored=lambda name: spark.read.parquet(table_path(folder, name)),
        )

    @classmethod
    def in_schema(cls, spark: SparkSession, schema: str) -> Tables:
        """Read tables from a catalog schema."""
        return cls(
            spark, lambda name: spark.table(quote_identifier(schema, name)), schema
        )

    @classmethod
    def of(cls, spark: SparkSession, **dataframes: DataFrame) -> Tables:
        """Wrap existing DataFrames, keyed by table name."""
        return cls(spark, dataframes.__getitem__)

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with some tables overridden, e.g. to replace a shared dimension with a custom one."""

        def with_overrides(
            fallback: Callable[[str], DataFrame],
        ) -> Callable[[str], DataFrame]:
            return lambda name: overrides[name] if name in overrides else fallback(name)

        return Tables(
            self.spark,
            with_overrides(self._open),
            open_as_stored=with_overrides(self._open_as_stored),
        )

    def with_own(self, schema: str, *names: str) -> Tables:
        """Return a mixed star schema that reads ``names`` from ``schema`` and leaves the other tables unchanged.

        Views and SQL functions over it are created in ``schema`` and reference the other tables by name.
        """
        if not self.schema:
            raise ValueError(
                "Only tables in the catalog can be mixed with those of another schema"
            )

        def resolve_schema(name: str) -> str:
            return schema if name in names else self._schema_of(name)

        def open_table(name: str) -> DataFrame:
            return self.spark.table(quote_identifier(resolve_schema(name), name))

        return Tables(self.spark, open_table, schema, schema_of=resolve_schema)

    def sql_name(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a catalog table for use in SQL."""
        return quote_identifier(self._schema_of(name), name)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    @property
    def fact(self) -> DataFrame:
        return self[FACT_ENCOUNTERS.name]

    def fact_salt(self, column: str) -> Salt:
        """Return the join salt for a fact table foreign key. The first call computes all salts in one pass."""
        with self._finding_salts:
            if not self._salts:
                columns = [
                    column
                    for column in FACT_ENCOUNTERS.foreign_keys
                    if column in self.fact.columns
                ]
                self._salts.update(
                    zip(
                        columns, Salt.find(self.fact, *([column] for column in columns))
                    )
                )
        return self._salts[column]

    def verified(self, table: Table) -> DataFrame:
        """Validate the table's stored schema and return the table in declared column order.

        Raises ``ValueError`` if column names or types differ from the declaration. Parquet writers annotate
        timestamps without a time zone inconsistently, so ``timestamp`` and ``timestamp_ntz`` are treated as equal.
        """

        def normalize_dtypes(dtypes: Iterable[tuple[str, str]]) -> set[tuple[str, str]]:
            return {(name, dtype.removesuffix("_ntz")) for name, dtype in dtypes}

        actual = normalize_dtypes(self._open_as_stored(table.name).dtypes)
        expected = normalize_dtypes((field.name, field.type) for field in table.fields)
        if actual != expected:
            raise ValueError(
                f"{table.name} does not match its declaration: "
                f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
            )
        return self[table.name].selectExpr(*table.columns)


Source = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the tables for ``source``, either a folder of Parquet tables or an existing :class:`Tables`."""
    return source if isinstance(source, Tables) else Tables.in_folder(spark, source)
