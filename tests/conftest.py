"""Shared fixtures for the Spark session and test tables."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shopfloor.operators.frames import literal_rows
from tests.awkward_plant import EdgeCasePlantGenerator, write_tables

# The suite runs thousands of tiny Spark jobs, dominated by compilation and small-file I/O rather than row processing.
SMALL_JOB_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST and a large UTC offset, since no result may depend on the time zone."""
    settings = SMALL_JOB_SPARK_CONF | {
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalogue")),
    }
    return SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()


@pytest.fixture
def configure(spark):
    """Override session settings for one test. Teardown also reverts any settings the test changes directly."""
    original_conf = spark.conf.getAll

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in spark.conf.getAll.items():
        if name not in original_conf:
            spark.conf.unset(name)
        elif value != original_conf[name]:
            spark.conf.set(name, original_conf[name])


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCasePlantGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def plant(spark, tmp_path_factory):
    """Return a function that writes extracts containing only the given rows to a new directory."""
    return lambda tables: write_tables(tmp_path_factory.mktemp("plant"), tables)


@pytest.fixture
def frame(spark):
    """Return a function that builds a DataFrame from rows and a schema."""
    return partial(literal_rows, spark)
