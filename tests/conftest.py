from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from leadledger.session import build_session
from leadledger.sources import batches
from tests.messy_tables import write_messy_tables
from tests.support import LARGE_SCALE_CONF, settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Jobs on small tables finish before the optimising JIT compiler (C2) would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=7)


@pytest.fixture
def large_scale_routes(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["sample", "messy"])
def either_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample tables with default settings and the messy tables with large-scale code paths."""
    if request.param == "messy":
        request.getfixturevalue("large_scale_routes")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def despite_crashes(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[Callable[[], object]], None]:
    """Return a runner that retries an action until it succeeds, injecting a crash after each batch commit."""
    original_write_marker = batches.write_marker

    def write_and_crash(spark: SparkSession, path: str) -> None:
        original_write_marker(spark, path)
        raise OSError("simulated crash")

    def run_with_retries(action: Callable[[], object]) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(batches, "write_marker", write_and_crash)
            for num_crashes in count():
                try:
                    action()
                except (OSError, StreamingQueryException) as error:
                    assert "simulated crash" in str(error) and num_crashes < 30
                else:
                    assert num_crashes > 0
                    return

    return run_with_retries
