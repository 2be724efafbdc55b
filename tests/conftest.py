import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lexloom.joins import BROADCAST_SETTING
from lexloom.models.store import ModelStore
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the smallest dataset plus edge-case texts, nulls and duplicate rows."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path / "models"))


@pytest.fixture
def split_files_at(spark):
    """Yield a function that sets the maximum file split size in bytes for the rest of the test."""
    yield lambda n_bytes: spark.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def forbid_broadcast(spark):
    """Yield a function that disables broadcasting of model tables for the rest of the test."""
    yield lambda: spark.conf.set(BROADCAST_SETTING, "0")
    spark.conf.unset(BROADCAST_SETTING)


@pytest.fixture(params=["broadcast", "join"])
def either_way(request, forbid_broadcast) -> None:
    """Run the test with both model lookup strategies: broadcast and join."""
    if request.param == "join":
        forbid_broadcast()
