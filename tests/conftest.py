import os
import tempfile

import pytest

from shopstar.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    inside = os.path.join(data_root(), "odd")
    return inside if os.path.isdir(inside) else os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"}
    session = build_session("local[8]", "shopstar-tests", conf)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def rows(df):
    """The rows of ``df`` as a sorted list of tuples (a multiset comparison helper)."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
