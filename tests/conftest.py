from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from strikeline.session import build_session
from tests.awkward import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session in a time zone with DST, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            # On tables this small, the optimising JIT compiler (C2) costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_dataset_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest dataset, with edge-case rows appended to each table."""
    return write_edge_case_dataset(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    previous_values = []

    def override_conf(key: str, value: object) -> None:
        previous_values.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, previous_value in reversed(previous_values):
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
