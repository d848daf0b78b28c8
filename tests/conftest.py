import os
import tempfile

import pytest

from reelmart.session import build_session


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "reelmart-tests", master="local[4]",
        extra={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4",
               "spark.sql.streaming.stateStore.maintenanceInterval": "1s",
               "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="reelmart-tests-warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) \
            and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="reelmart-test-")
