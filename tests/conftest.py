"""Shared fixtures. `TEST_DATA_DIR` names the folder that holds the sample exports."""

import os
import random
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from leadwise.session import build_session
from leadwise.sources.schemas import TABLES
from leadwise.sources.store import Store
from tests.support import copy_export_with_changes

HOT_ITEM = "M0104200000000"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "leadwise tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # Keep small shuffles in several partitions so that groups are split as they are at scale.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    log_file = tmp_path_factory.mktemp("derby") / "derby.log"
    session._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_file))
    return session


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def with_settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings: dict[str, str]) -> Iterator[None]:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings


@pytest.fixture
def many_slices(with_settings) -> Iterator[None]:
    """Force many shuffle partitions, even for tiny inputs."""
    no_coalescing = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with with_settings({"spark.sql.shuffle.partitions": "13", **no_coalescing}):
        yield


@pytest.fixture(scope="session", autouse=True)
def short_training() -> Iterator[None]:
    """Limit queries that train a model to ten rounds."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("LEADWISE_ROUNDS", "10")
        yield


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


def _inject_dirty_data(table: pa.Table) -> pa.Table:
    """Inject nulls, malformed strings, invalid numbers, duplicates and one hot item."""
    rng = random.Random(table.num_rows)
    rows = []
    for row in table.to_pylist():
        if "item_name" in row and rng.random() < 0.25:
            row |= {"item_id": HOT_ITEM, "item_name": "螺絲（熱）"}
        for name, value in row.items():
            if name != "row_id" and rng.random() < 0.01:
                row[name] = None
            elif isinstance(value, str) and rng.random() < 0.02:
                row[name] = rng.choice(
                    [f"\u2003{value}\n", f"{value}.0", "NaN", "()", ".0"]
                )
            elif isinstance(value, float) and rng.random() < 0.03:
                row[name] = rng.choice(
                    [-value, value + 0.5, float("inf"), float("nan")]
                )
        for copy_index in range(rng.choice([1] * 15 + [2, 3])):
            rows.append({**row, "row_id": row.get("row_id", 0) * 4 + copy_index})
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


@pytest.fixture(scope="session")
def rough_dir(medium_dir, tmp_path_factory) -> str:
    """Return a copy of the medium sample with dirty data and skew injected."""
    transforms = {
        table: _inject_dirty_data for table in TABLES if table != "workbook_files"
    }
    return copy_export_with_changes(
        medium_dir, tmp_path_factory.mktemp("rough"), **transforms
    )
