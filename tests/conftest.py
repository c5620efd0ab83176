from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.awkward_tables import generate_edge_case_rows
from tests.support import NO_BROADCAST_CONF, settings, write_tables
from wardlight.session import build_session, unique_name

# The runtime of small tests is dominated by JVM warm-up and by spawning chmod for every local file.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with data as dirty as their table definitions allow."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory that writes lists of dicts as tables in a temporary directory."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame of known size from rows and a DDL schema."""

    def make_df(rows, ddl: str):
        spark_schema = StructType.fromDDL(ddl)
        records = [dict(zip(spark_schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
        )

    return make_df


@pytest.fixture
def schema() -> str:
    return unique_name("test")


@pytest.fixture(params=["small", "large"])
def either_route(request, spark):
    """Run a test with the defaults, then on the large-table code paths, without broadcasts or partition coalescing."""
    large_table_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf if request.param == "large" else {}):
        yield
