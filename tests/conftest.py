import os

import duckdb
import pytest

from fleetlens.session import build_session
from fleetlens.testing import duckdb_views


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[8]", "fleetlens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session", name="data_root")
def data_root_fixture() -> str:
    return data_root()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(base_dir: str):
    con = duckdb.connect()
    duckdb_views(con, base_dir)
    return con
