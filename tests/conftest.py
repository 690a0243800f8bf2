import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from citeweave.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("citeweave-tests", master="local[2]",
                         conf={"spark.sql.shuffle.partitions": "8"})


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")
