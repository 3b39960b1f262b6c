import inspect
import os
import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from pathlib import Path

import pytest

from rampline.scratch import get_shared_root
from rampline.session import build_session
from rampline.sources.schemas import BY_TABLE
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import add_file

# These fixtures read or modify process-wide state, so tests that use them must run serially.
PROCESS_WIDE_FIXTURES = {"caplog", "capsys", "monkeypatch", "recwarn"}
COMMON_FIXTURES = {"spark", "cluster_like", "sample_dir", "data_dir", "tmp_path"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual time zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # On tiny inputs, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    get_shared_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark):
    """A session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(spark, sample_dir, tmp_path_factory) -> str:
    """A directory containing the sample tables plus generated edge-case rows."""
    folder = tmp_path_factory.mktemp("tables")
    edge_case_tables = generate_edge_case_tables(seed=7)
    for name in BY_TABLE:
        table_dir = add_file(folder, name, edge_case_tables[name])
        shutil.copyfile(f"{sample_dir}/{name}.parquet", table_dir / "sample.parquet")
    return str(folder)


def runs_alone(test: pytest.Function) -> bool:
    return not PROCESS_WIDE_FIXTURES.isdisjoint(test.fixturenames)


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    items.sort(key=runs_alone)


def given(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def get_fixture_names(test: pytest.Function) -> set[str]:
    return inspect.signature(test.function).parameters.keys() - given(test).keys()


@contextmanager
def side_by_side(request, tests: list[pytest.Function], threads: int):
    """Submit tests to a thread pool; each pytest call then only waits for its own future.

    On small tables, jobs mostly wait on short sequential stages, so concurrency saves minutes.
    The tests' fixtures, other than ``tmp_path``, must be module- or session-scoped.
    """

    def resolve_fixture(name: str):
        if name == "tmp_path":
            return request.getfixturevalue("tmp_path_factory").mktemp("t")
        return request.getfixturevalue(name)

    pool, futures = ThreadPoolExecutor(threads), {}
    for test in tests:
        if "started_tests" in test.fixturenames and not runs_alone(test):
            fixtures = {name: resolve_fixture(name) for name in get_fixture_names(test)}
            futures[test] = pool.submit(test.function, **given(test), **fixtures)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def common_tests(request):
    """Submit the tests that use only common fixtures at the start of the session."""
    tests = [
        test
        for test in request.session.items
        if get_fixture_names(test) <= COMMON_FIXTURES
    ]
    with side_by_side(request, tests, threads=6) as futures:
        yield futures


@pytest.fixture(scope="module", autouse=True)
def started_tests(request, common_tests):
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with side_by_side(
        request, [t for t in module_tests if t not in common_tests], threads=4
    ) as futures:
        yield common_tests | futures


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    futures = pyfuncitem.funcargs["started_tests"]
    if pyfuncitem not in futures:
        wait(futures.values())
        return None
    futures[pyfuncitem].result()
    return True
