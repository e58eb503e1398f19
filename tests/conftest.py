"""Shared fixtures: one local Spark session per test run and the folder of test tables.

The test-table folder (holding sf0.001, sf0.01 and sf0.1) comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
import warnings

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
# Python workers import the library by name.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                                            os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark():
    from cohortlens.session import build_session

    warnings.filterwarnings("ignore")
    s = build_session("local[4]", shuffle_partitions=4, app="cohortlens-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="cohortlens-test-")
