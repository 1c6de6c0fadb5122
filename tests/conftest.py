import os
import tempfile

import pytest

from streamscope.session import build_session


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="streamscope-tests-")
    s = build_session("local[4]", 4, extra={"spark.checkpoint.dir": scratch + "/ckpt"})
    s.sparkContext.setCheckpointDir(scratch + "/ckpt")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")
