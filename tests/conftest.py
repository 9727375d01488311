import os

import duckdb
import pytest

from matchlake.schemas import INPUT_TABLES
from matchlake.session import build_session, settings
from tests.odd_tables import write_edge_case_tables

# On tiny inputs, plan compilation and file creation dominate the runtime rather than row processing.
JVM_OPTIONS = (
    "-XX:InitialRAMPercentage=10 -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(test_data):
    return os.path.join(test_data, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(test_data):
    return os.path.join(test_data, "sf0.01")


@pytest.fixture(scope="session")
def data_dir(small_dir, tmp_path_factory):
    """Return a directory containing the smallest dataset plus handwritten edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(small_dir, tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so tiny inputs run like large ones."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield
