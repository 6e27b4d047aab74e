import os
import shutil
import tempfile

import pytest

from funnelhouse.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="funnelhouse-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="funnelhouse-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)
