import os
import tempfile

import pytest

from crmlake.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="crmlake-tests", shuffle_partitions=4,
                            checkpoint_dir=tempfile.mkdtemp(prefix="crmlake-test-"))
    yield session
    session.stop()
