"""Shared test fixtures.

``TEST_DATA_DIR`` is the root directory of the sample tables. ``TEST_TABLES`` selects one of its
subdirectories and defaults to the smallest dataset.
"""

import os
import uuid
from contextlib import nullcontext
from pathlib import Path

import pytest

from tests.support import ExpectedResults, force_large_data_plans
from vitalake.plans.rebuild import rebuild
from vitalake.session import CHECKPOINT_DIR_KEY, create_session, overridden
from vitalake.sources.lake import Lake
from vitalake.sources.raw import RawTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("vitalake-tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.001"))
    )


@pytest.fixture(scope="session")
def expected(data_dir) -> ExpectedResults:
    return ExpectedResults(data_dir)


@pytest.fixture(params=["small", "large"])
def either_plan(request, spark):
    """Run a test with both the small-data and large-data plans, with coalescing off to keep multiple tasks."""
    coalescing_disabled = overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    with coalescing_disabled, (
        force_large_data_plans(spark) if request.param == "large" else nullcontext()
    ):
        yield


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def built_lake(spark, data_dir) -> Lake:
    """Return a lake with every layer built from the sample tables. Tests must not modify its rows."""
    sample_lake = Lake.scratch(spark)
    rebuild(sample_lake, RawTables(spark, data_dir))
    return sample_lake
