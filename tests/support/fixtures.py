"""Shared pytest fixtures for the Spark session and test extracts."""

from __future__ import annotations

import os
from functools import partial, wraps
from inspect import Signature, signature
from pathlib import Path

import pytest

from claimlake.session import build_session
from claimlake.workspace import run_concurrently
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_extract

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        # Daylight saving and a half-hour offset expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def extracts(sample_dir, awkward_dir, empty_dir) -> list[str]:
    return [sample_dir, awkward_dir, empty_dir]


def on_every_extract(test):
    """Run a test with each of the ``extracts`` as ``folder``, concurrently because query planning dominates runtime."""

    @wraps(test)
    def wrapper(spark, extracts, **kwargs):
        run_concurrently(
            spark,
            *(
                partial(test, spark=spark, folder=folder, **kwargs)
                for folder in extracts
            ),
        )

    parameters = signature(test).parameters.values()
    wrapper.__signature__ = Signature(
        [p.replace(name="extracts") if p.name == "folder" else p for p in parameters]
    )
    return wrapper
