import os
import tempfile

import pytest

from streamkeel.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="streamkeel-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
