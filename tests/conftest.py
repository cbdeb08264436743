"""Shared SparkSession and fixtures for the test suite."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.odd_capture import write_edge_case_capture
from tickloom.session import get_session

_TEST_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_session(
        "tickloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Thousands of distinct query plans would fill the JVM's default code cache.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "3",
            # A large, fractional-hour UTC offset exposes results that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_capture(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_capture(tmp_path_factory.mktemp("odd_capture"))


@pytest.fixture(scope="session")
def threads(spark: SparkSession) -> Iterator[ThreadPoolExecutor]:
    pool = ThreadPoolExecutor(6)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession, threads: ThreadPoolExecutor
):
    """Run a check concurrently for all parametrized cases, each in its own SparkSession.

    A single job on such small data leaves most cores idle, so the first case submits all of them.
    """

    def run(check: Callable[..., None]) -> None:
        for item in request.session.items:
            if item.function is request.function and _TEST_FUTURE_KEY not in item.stash:
                params = item.callspec.params
                item.stash[_TEST_FUTURE_KEY] = threads.submit(
                    check, spark.newSession(), **params
                )
        request.node.stash[_TEST_FUTURE_KEY].result()

    return run
