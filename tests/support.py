"""Building small tables, and comparing results with DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from wardlight.facilities.bronze import HEADER
from wardlight.schema import TABLES
from wardlight.sources.store import Store

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# With this setting no table counts as small, so every operator takes its route for large data.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write rows as the declared table ``name``. Columns that a row leaves out are null."""
    schema = pa.schema(
        (field.name, ARROW_TYPES[field.type]) for field in TABLES[name].fields
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **rows: Sequence[Mapping]) -> str:
    """Write all declared tables; those that are not given are empty."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, rows.get(name, []))
    return str(folder)


def write_landing_file(
    folder: Path,
    name: str,
    lines: list[str],
    minute: int = 0,
    header: str = ",".join(HEADER),
) -> str:
    """Put a CSV file with Windows line ends into a landing folder, as if at the given minute."""
    (folder / name).write_bytes(
        "".join(f"{line}\r\n" for line in [header, *lines]).encode()
    )
    os.utime(folder / name, (1_800_000_000 + 60 * minute,) * 2)
    return str(folder)


def run_reference_query(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """The column names and rows of DuckDB SQL over the tables in ``folder``."""
    with duckdb.connect() as database:
        for name in TABLES:
            path = Path(folder) / f"{name}.parquet"
            database.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = database.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def expected_rows(folder: str, query: str) -> list[tuple]:
    return run_reference_query(folder, query)[1]


def diff_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> list:
    """The first few differences between two bags of rows. Floats may differ by rounding error."""

    def in_order(rows: Iterable[Sequence]) -> list[tuple]:
        def key(row: tuple) -> tuple:
            exact = [repr(value) for value in row if not isinstance(value, float)]
            return (
                exact,
                [value is None for value in row],
                [value for value in row if isinstance(value, float)],
            )

        return sorted(map(tuple, rows), key=key)

    def same(one: object, other: object) -> bool:
        if isinstance(one, float) and isinstance(other, float):
            return math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-9)
        return one == other and type(one) is type(other)

    got, wanted = in_order(actual), in_order(expected)
    found = [
        (a, b)
        for a, b in zip(got, wanted)
        if len(a) != len(b) or not all(map(same, a, b))
    ][:3]
    return (
        found
        if len(got) == len(wanted)
        else [f"{len(got)} rows, expected {len(wanted)}", *found]
    )


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[Sequence] | DataFrame
) -> None:
    found = diff_rows(
        actual.collect(),
        expected.collect() if isinstance(expected, DataFrame) else expected,
    )
    assert not found, found


def get_executed_plan(rows: DataFrame) -> str:
    """The physical plan as it was executed."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession):
    """Gives a list that, once the block ends, holds the plan of every query that ran in it."""
    history = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def executions() -> dict[int, object]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        listed = history.executionsList(max(history.executionsCount() - 300, 0), 300)
        return {
            one.executionId(): one for one in map(listed.apply, range(listed.size()))
        }

    last_before = max(executions(), default=-1)
    yield plans
    plans += [
        one.physicalPlanDescription()
        for number, one in executions().items()
        if number > last_before
    ]


class Stopped(Exception):
    """Stands in for the death of the application."""


def run_with_crashes(
    job: Callable[[], DataFrame], writes_per_attempt: int = 1, stops: int = 100
) -> tuple[DataFrame, int]:
    """Rerun ``job`` until it finishes, stopping it after every few writes. Returns the result and the stops.

    A stop comes at the worst moment: the folder is complete, but the catalog and the job do not know yet.
    """
    write = Store.write
    for attempt in range(stops):
        writes = count(1)

        def write_then_stop(*arguments, writes=writes, **options) -> str:
            number = next(writes)
            if number <= writes_per_attempt:
                folder = write(*arguments, **options)
            if number >= writes_per_attempt:
                raise Stopped
            return folder

        with patch.object(Store, "write", write_then_stop):
            try:
                return job(), attempt
            except (Stopped, StreamingQueryException) as error:
                if not isinstance(error, Stopped) and Stopped.__name__ not in str(
                    error
                ):
                    raise
    return job(), stops


def drop_catalog_entries(spark: SparkSession, schema: str) -> None:
    """Drop a schema's catalog entries but not its files, as happens when a session without a metastore ends."""
    for table in spark.catalog.listTables(schema):
        if not table.isTemporary:
            spark.sql(
                f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {schema}.{table.name}"
            )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
