import os
import tempfile
import time

import pytest

from quarry.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="quarry-test-")
    session = build_session(
        "quarry-tests", master="local[4]", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "6g"})
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"
