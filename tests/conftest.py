import os
from pathlib import Path

import pytest

from aislewise.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Use a large, fractional-hour UTC offset to expose any time zone dependence.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
        # Planning and code generation dominate the runtime of hundreds of tiny queries.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Return a factory that creates a separate session with SQL config overrides."""

    def create_session(overrides):
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return samples.write_shop_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return samples.write_shop_tables(tmp_path_factory.mktemp("empty"))
