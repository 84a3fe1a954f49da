import os
import tempfile

import pytest

from churnlens.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, memory="6g", app_name="churnlens-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="churnlens-test-"))
    yield s
    s.stop()
