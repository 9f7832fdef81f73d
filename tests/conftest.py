from __future__ import annotations

import pytest

from reelrank.session import build_session
from reelrank.sources.inputs import SCHEMAS
from reelrank.sources.tables import Warehouse
from tests import awkward
from tests.support import TINY_LIMITS, add_parquet_file, get_sample_dir, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a DST time zone; results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(request, spark):
    """Run the test on both the small-data and the cluster-scale code paths."""
    with settings(spark, TINY_LIMITS if request.param == "tiny limits" else {}):
        yield


@pytest.fixture
def tiny_limits(spark):
    with settings(spark, TINY_LIMITS):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write each edge-case table as three Parquet files and return the directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.TABLES.items():
        for part in range(3):
            add_parquet_file(data_dir, name, rows[part::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        add_parquet_file(data_dir, name, [])
    return str(data_dir)
