import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests.support.awkward import awkward_tables
from tests.support.tables import write_data_folder
from txnrisk import build_session
from txnrisk.plans.hot_keys import SMALL_INPUT_CONF_KEY

# Each example runs a Spark job over a batch of cases, so a few are enough. Shrinking is off because it takes minutes.
settings.register_profile(
    "spark",
    max_examples=5,
    phases=[Phase.explicit, Phase.generate],
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# The suite runs thousands of tiny queries, so runtime is dominated by compilation and forking for file operations.
FAST_STARTUP_CONFIG = {
    "spark.driver.extraJavaOptions": (
        "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:+IgnoreUnrecognizedVMOptions "
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "txnrisk-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            # One test triggers executor loss far more often than a real cluster would.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            **FAST_STARTUP_CONFIG,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that splits hot keys at any input size and uses a time zone with DST and a large UTC offset."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_CONF_KEY, "0")
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path of a dataset with enough labels in both classes to measure model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def started_cases(spark):
    pool = ThreadPoolExecutor(max_workers=5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_cases):
    """Run `check(name)` concurrently for all selected cases of this test and re-raise the current case's failure.

    Concurrency helps because small Spark jobs spend most of their time in single-threaded query planning.
    """
    pool, futures = started_cases

    def run_concurrently(check) -> None:
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(check, case.callspec.params["name"])
        futures[request.node].result()

    return run_concurrently
