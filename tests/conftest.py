import uuid

import pytest

from gearlake.session import build_session
from gearlake.sources.lake import Lake
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use an unusual UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins so that joins are planned as for large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})
