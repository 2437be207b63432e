import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> Path:
    """Folder holding the sf0.001 / sf0.01 / sf0.1 table sets (TEST_DATA_DIR)."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from duebook.session import local_session

    session = local_session(cores=4, shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def tables_root():
    return data_dir()
