import os
from pathlib import Path

import pytest

from planfold.operators import lookups
from planfold.session import build_session
from tests.support.tables import InputTables


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    # Allow one retry per task, to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a moderately sized dataset with all the input tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def tables(spark, tmp_path) -> InputTables:
    return InputTables(tmp_path / "source")


@pytest.fixture
def as_if_large(spark, monkeypatch) -> None:
    """Force the query plans for input that is too large to broadcast and saturates all cores."""
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 16 * 1024)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
