"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.messy_data import write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a DST time zone. Results must not depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.maxMetadataStringLength", "10000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(data_root, tmp_path_factory) -> str:
    """Write the smallest sample with injected nulls, duplicates, hot keys and malformed strings."""
    output_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)
