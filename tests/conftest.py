from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from moodline.operators.joins import BROADCAST_BYTES_SETTING
from moodline.session import build_session
from moodline.sources.word_lists import WordLists
from tests import awkward, crowded
from tests.rows import NEGATIVE_WORDS, POSITIVE_WORDS, STOP_WORDS, add_rows

# Each example is a list of rows and runs a Spark job, so limit examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Many test queries are too short to benefit from the JVM's optimizing JIT compiler.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.ui.showConsoleProgress": "false",
    # A large, fractional-hour UTC offset exposes results that depend on the time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    session = build_session("moodline-tests", "local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark: SparkSession) -> SparkSession:
    """A session with broadcast joins disabled, to simulate production-sized tables."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def lists(spark: SparkSession) -> WordLists:
    return WordLists.from_words(spark, POSITIVE_WORDS, NEGATIVE_WORDS, STOP_WORDS)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory with the sample tables plus the edge-case rows from `tests.awkward`."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward.tables().items():
        add_rows(data_dir, table_name, rows)
        schema = pq.read_schema(next((data_dir / f"{table_name}.parquet").iterdir()))
        sample = pq.read_table(
            Path(sample_dir) / f"{table_name}.parquet", columns=schema.names
        )
        add_rows(data_dir, table_name, sample.cast(schema))
    return str(data_dir)


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory of random rows with many key and timestamp collisions."""
    data_dir = tmp_path_factory.mktemp("crowded")
    for table_name, rows in crowded.tables(seed=1).items():
        add_rows(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def case_pool() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(max_workers=4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request: pytest.FixtureRequest, case_pool) -> Callable:
    """Submit `check(case)` for every `case` of a parametrized test and wait for the current one.

    Jobs on small tables leave most cores idle, so running the cases concurrently is much faster.
    """
    pool, futures = case_pool

    def run(check: Callable[[str], None]) -> None:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, item.callspec.params["case"])
        futures[request.node.nodeid].result()

    return run
