import contextlib
import os
from pathlib import Path

import pytest

from panelcast.operators.lookup import MAX_ROWS_SETTING
from panelcast.session import start_session
from tests.awkward_tables import make_edge_case_tables, write_source

EDGE_CASES = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"check the jobs on these tables: a folder in TEST_DATA_DIR, a full path, or '{EDGE_CASES}'",
    )


def pytest_generate_tests(metafunc):
    if "source" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables") or metafunc.module.DEFAULT_TABLES
        metafunc.parametrize("source", names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Start the JVM outside the repository so that, as on a cluster, workers cannot import the package.
    with contextlib.chdir(tmp_path_factory.mktemp("jvm")):
        session = start_session("panelcast-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a source directory containing the synthetic edge-case tables."""
    return str(
        write_source(tmp_path_factory.mktemp(EDGE_CASES), make_edge_case_tables())
    )


@pytest.fixture
def source(request) -> str:
    """Return a source directory, parametrized over ``--tables`` or else the test module's ``DEFAULT_TABLES``."""
    if request.param == EDGE_CASES:
        return request.getfixturevalue(EDGE_CASES)
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable broadcasting so that every lookup takes the shuffle path."""
    configure(MAX_ROWS_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def new_tables(spark):
    """Return a function that lists the intermediate tables added to the shared directory since the test began."""
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(shared_dir.glob("panelcast-*/*"))
    return lambda: sorted(
        path.name.rpartition("-")[0]
        for path in set(shared_dir.glob("panelcast-*/*")) - existing_paths
    )
