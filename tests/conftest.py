"""Shared Spark session and input directory fixtures for job tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from evenkeel.plans.shuffle import SPILL_THRESHOLD_SETTING
from evenkeel.session import build_session
from evenkeel.sources.inputs import SCHEMAS
from evenkeel.sources.literals import create_local_dataframe
from evenkeel.tables.table import Table
from tests.odd_inputs import edge_case_tables
from tests.support import write_input


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("odd")
    for name, rows in edge_case_tables().items():
        write_input(input_dir, name, rows[::2], "even")
        write_input(input_dir, name, rows[1::2], "uneven")
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_input(input_dir, name, [])
    return str(input_dir)


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over realistic, edge-case and empty inputs."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_sorts(spark):
    """Force sorts to spill to disk above 10,000 rows."""
    jvm_conf = spark.sparkContext._conf._jconf
    jvm_conf.set(SPILL_THRESHOLD_SETTING, "10000")
    yield
    jvm_conf.remove(SPILL_THRESHOLD_SETTING)


@pytest.fixture
def frame(spark):
    return lambda rows, schema: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Return a table that does not exist yet, at a path that requires URI escaping."""
    return Table(spark, str(tmp_path / "my tablé"))


@pytest.fixture
def one_file(spark, tmp_path):
    """Return a helper that writes a DataFrame to a single Parquet file and reads it back."""

    def round_trip(df):
        df.coalesce(1).write.parquet(str(tmp_path / "one file"))
        return spark.read.parquet(str(tmp_path / "one file"))

    return round_trip
