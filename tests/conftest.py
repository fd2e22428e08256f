import os
import tempfile

import pytest

from chronotrack.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="chronotrack-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chronotrack-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="chronotrack-work-")
