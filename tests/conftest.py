import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from sheetmill.session import build_session
from sheetmill.sinks.warehouse import Warehouse
from tests.support.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, for which the C2 JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not SparkConf().contains("spark.checkpoint.dir"):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["usual", "odd"])
def data_dir(request) -> str:
    """Parametrize a test over the standard dataset and a small edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def pending_results(request, spark, usual_dir) -> Iterator[dict[tuple, Future]]:
    """Submit the queries of a module's selected tests concurrently, since a single query leaves most cores idle."""
    # The standard dataset uses Spark's default planning; all others run with automatic broadcast joins disabled.
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(query: Callable, input_dir: str) -> pa.Table:
        return query(
            spark if input_dir == usual_dir else no_broadcast_session, input_dir
        ).toArrow()

    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [
        (params["query"], request.getfixturevalue(f"{params['data_dir']}_dir"))
        for params in test_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(pending_results, query, data_dir) -> pa.Table:
    """Return the result of running the test's `query` parameter against `data_dir`."""
    return pending_results[query, data_dir].result()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def derby_url(spark, tmp_path) -> str:
    """Return the JDBC URL of a new in-memory database. Spark's bundled Derby runs in the JVM and opens no port."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture
def cluster_sized(spark) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins, so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
