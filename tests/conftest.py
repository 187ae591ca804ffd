import os

import pytest

from tidemark.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(cores=4, shuffle_partitions=8, app="tidemark-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def segmented(spark):
    """Force hot-key segmentation on tiny inputs: every key is heavy, with many buckets."""
    spark.conf.set("tidemark.scan.shareFactor", "1000")
    spark.conf.set("tidemark.scan.buckets", "7")
    yield
    spark.conf.unset("tidemark.scan.shareFactor")
    spark.conf.unset("tidemark.scan.buckets")
