import os

import pytest

from loanbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.local.dir": str(folder / "local"),
        "loanbook.output.dir": str(folder / "output"),
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
