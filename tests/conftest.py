import os

import pytest

from missive.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="missive-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    """The generated tables at one scale, and the small copy with nulls and repeats."""
    return f"{data_root}/{request.param}"
