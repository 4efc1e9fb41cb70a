import os
import tempfile

import pytest

from reviewlake.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reviewlake-tests-")
    session = build_session("local[4]", app_name="reviewlake-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"}, fallback_checkpoint_dir=scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def roots():
    base = data_dir()
    return {name: os.path.join(base, name) for name in ("sf0.001", "sf0.01", "odd")}
