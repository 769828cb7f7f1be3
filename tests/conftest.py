"""Fixtures for the shared Spark session, sample data and a per-test warehouse."""

from __future__ import annotations

import os
import uuid

import pytest

from changewake.operators import skew
from changewake.session import build_session
from changewake.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start in a time zone far from UTC to verify that results do not depend on it.
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("changewake-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def small_keys_get_hot(monkeypatch) -> None:
    """Lower the hot key threshold so small inputs exercise the skew handling code."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
