import os
from pathlib import Path

import pytest

from quotemill.session import build_session
from quotemill.sources.tables import Warehouse
from tests import odd_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
    ]
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.driver.extraJavaOptions": " ".join(java_options),
        # Use a zone with daylight saving time; no result should depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    """Return a data directory of typical size and data quality."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a small data directory with many edge-case rows."""
    return odd_market.write(
        tmp_path_factory.mktemp("odd"), odd_market.generate_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_market.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
