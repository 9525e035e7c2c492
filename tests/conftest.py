import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from trawl.session import build_session
    session = build_session("local[4]", app_name="trawl-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trawl-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf_large():
    return os.path.join(DATA_DIR, "sf0.1")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_DIR, "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="trawl-test-run-")
