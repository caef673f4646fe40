import os
import tempfile

import pytest

from textstats.session import build_session


def data_dir(scale: str) -> str:
    """A corpus folder of the test data, found under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="textstats-test-")
    session = build_session("textstats-tests", master="local[4]", **{
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": checkpoints,
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="textstats-case-")
