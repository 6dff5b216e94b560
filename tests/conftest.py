from __future__ import annotations

import os

import pytest

from aerostrata.plans.quarantine import Quarantine
from aerostrata.session import build_session
from aerostrata.sources.dataset import Dataset
from tests.awkward_tables import generate_edge_case_tables, write_tables

# On tables this small the optimizing JIT compiler costs more than it saves.
LIGHTWEIGHT_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession that retries failed tasks once. Results must not depend on its unusual time zone or charset."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dfile.encoding=US-ASCII {LIGHTWEIGHT_JVM_OPTIONS}",
    }
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Dataset:
    return Dataset(
        spark,
        write_tables(generate_edge_case_tables(), tmp_path_factory.mktemp("awkward")),
    )


@pytest.fixture
def quarantine(spark, folder) -> Quarantine:
    return Quarantine(spark, f"{folder}/quarantine")


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterward."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_at(monkeypatch):
    """Make the next ``times`` calls to a method fail, simulating a job interrupted just before the call."""

    def inject_failure(target: object, method: str, times: int = 1) -> None:
        original_method = getattr(target, method)
        remaining_failures = iter(range(times))

        def failing_wrapper(*args, **kwargs):
            if next(remaining_failures, None) is not None:
                raise InterruptedError("stopped for the test")
            return original_method(*args, **kwargs)

        monkeypatch.setattr(target, method, failing_wrapper)

    return inject_failure
