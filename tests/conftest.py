import os

import pytest

from lustra.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(cores=8, shuffle_partitions=8, app="lustra-tests")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    alt = os.path.join(data_dir, "odd")
    return alt if os.path.isdir(alt) else path
