import os
from pathlib import Path

import pytest

from marketyard.session import build_session
from marketyard.sources.warehouse import Warehouse
from tests.marketplaces import EDGE_CASE_DATASET, SMALL_DATASET, write_marketplace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # DST in this time zone skipped the hour after midnight on 2018-11-04, which must not affect any result.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "4g",
        # The suite's thousands of tiny queries run faster with small memory pages and the C2 JIT compiler disabled.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_marketplace(tmp_path_factory.mktemp("small"), SMALL_DATASET)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_marketplace(tmp_path_factory.mktemp("odd"), EDGE_CASE_DATASET)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_marketplace(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def reopen(spark, output_dir):
    """Return a factory that opens a new `Warehouse` on `output_dir`, simulating a process restart."""
    return lambda: Warehouse(spark, output_dir)


@pytest.fixture
def small_files(spark):
    """Configure Spark to write sorted sample data as 24 files, simulating a large table."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def small_with(tmp_path_factory):
    """Return a factory that writes the small dataset with table or feed overrides and returns its directory."""
    return lambda **overrides: write_marketplace(
        tmp_path_factory.mktemp("input"), SMALL_DATASET | overrides
    )
