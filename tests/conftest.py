"""Fixtures shared by all tests."""

import os
from pathlib import Path

import duckdb
import pytest
from hypothesis import HealthCheck, settings

from payglass.cluster import build_session, session_settings
from payglass.sources.tables import SCHEMAS
from tests.support import LandedTables

# Every Hypothesis example triggers Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

_LARGE_SCALE_CONF = {
    "spark.payglass.broadcastBytes": "-1",
    "spark.payglass.rowsPerTask": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that whole jobs run on",
    )
    parser.addoption(
        "--large-scale",
        action="store_true",
        help="run all tests on the plans meant for large inputs",
    )


@pytest.fixture(scope="session")
def spark(request):
    """Create a Spark session in a non-UTC time zone, since results must not depend on the session time zone."""
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(
        "payglass-tests",
        conf | (_LARGE_SCALE_CONF if request.config.getoption("large_scale") else {}),
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small scale", "large scale"])
def any_scale(request, spark):
    """Run a test twice: as configured, and with thresholds that disable broadcasts and treat small groups as hot keys."""
    with session_settings(
        spark, _LARGE_SCALE_CONF if request.param == "large scale" else {}
    ):
        yield


@pytest.fixture(scope="session")
def input_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("tables"))


@pytest.fixture(scope="session")
def landed(input_dir):
    """Provide the input tables as lists of dicts."""
    return LandedTables(input_dir)


@pytest.fixture(scope="session")
def sql(input_dir):
    """Provide a function that runs a DuckDB query on the input tables and returns the rows as dicts."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
    return lambda query: connection.sql(query).to_arrow_table().to_pylist()
