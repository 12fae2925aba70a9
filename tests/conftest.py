"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from salesmart import Star, Warehouse, build_session
from salesmart.sources.tables import RAW_TRANSACTIONS
from tests.awkward import write_edge_case_tables
from tests.support import INPUT_TABLES, large_table_paths, write_star, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(temp_dir)
    return str(temp_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_table(temp_dir, table, [])
    return str(temp_dir)


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def frame(spark, tmp_path_factory):
    """Build a DataFrame with a table's schema from dicts; missing columns default to null."""

    def build(table, rows):
        temp_dir = tmp_path_factory.mktemp("rows")
        write_table(temp_dir, table, rows)
        return Warehouse.open(spark, str(temp_dir)).read(table)

    return build


@pytest.fixture
def batches(frame):
    return lambda *rows: frame(RAW_TRANSACTIONS, rows)


@pytest.fixture
def star_of(spark, tmp_path_factory):
    def build(*sales):
        temp_dir = tmp_path_factory.mktemp("star")
        write_star(temp_dir, sales)
        return Star.open(spark, str(temp_dir))

    return build
