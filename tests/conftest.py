import os

import pytest

from encore.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "encore-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
