import os
import tempfile

import pytest
from pyspark import cloudpickle

import meridian
from meridian.session import build_session

cloudpickle.register_pickle_by_value(meridian)

# Tests that count stages look them up afterwards; by default Spark forgets skipped ones after 1,000 stages.
os.environ.setdefault("PYSPARK_SUBMIT_ARGS", "--conf spark.ui.retainedStages=100000 pyspark-shell")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="meridian-tests", shuffle_partitions=8,
                      checkpoint_dir=tempfile.mkdtemp(prefix="meridian-tests-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
