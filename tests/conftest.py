"""Shared Spark session and raw layer fixtures."""

import inspect
import os
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.builders import write_raw_layer
from tillhouse.session import get_session
from tillhouse.sources.raw import RawLayer

LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    # The suite runs thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Share the codegen cache across sessions, and avoid the overhead of checksum files and detailed plan output.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}

# These fixtures modify process-wide state, so tests that use them must run serially.
EXCLUSIVE_FIXTURES = {"monkeypatch", "capsys", "caplog"}
CONCURRENT_TESTS = 6
OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session(
        "tillhouse-tests", shuffle_partitions=8, settings=LOCAL_SETTINGS
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session that simulates large tables by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the raw tables in three sizes: sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def locations(data_dir, tmp_path_factory) -> dict[str, str]:
    """Return the paths of the realistic, edge-case and empty raw layers."""
    return {
        "realistic": str(data_dir / "sf0.01"),
        "awkward": write_raw_layer(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_raw_layer(tmp_path_factory.mktemp("empty"), date_dim=[]),
    }


@pytest.fixture(scope="session")
def awkward(spark, locations) -> RawLayer:
    return RawLayer(spark, locations["awkward"])


@pytest.fixture(scope="session")
def make_raw(spark, tmp_path_factory) -> Callable[..., RawLayer]:
    """Return a factory that writes rows, keyed by table name, and opens them as a `RawLayer`."""
    base_dir = tmp_path_factory.mktemp("layers")
    return lambda **tables: RawLayer(
        spark, write_raw_layer(Path(tempfile.mkdtemp(dir=base_dir)), **tables)
    )


@pytest.fixture(scope="module")
def side_by_side(request, tmp_path_factory) -> None:
    """Run the module's selected tests concurrently, since small Spark jobs leave most cores idle.

    Each test still reports its own outcome. Fixtures other than `tmp_path` must be module-scoped or broader.
    """

    def resolve_argument(test: pytest.Function, name: str):
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    with ThreadPoolExecutor(CONCURRENT_TESTS) as pool:
        for test in request.session.items:
            param_names = inspect.signature(test.function).parameters
            if (
                test.module is request.module
                and param_names
                and EXCLUSIVE_FIXTURES.isdisjoint(param_names)
            ):
                if not test.get_closest_marker("alone"):
                    test.stash[OUTCOME] = pool.submit(
                        test.function,
                        **{name: resolve_argument(test, name) for name in param_names}
                    )


def pytest_configure(config) -> None:
    config.addinivalue_line(
        "markers", "alone: never runs side by side with other tests"
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    if OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME].result()
    return True
