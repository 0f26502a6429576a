import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from restock.session import local_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="restock-test-")
    s = local_session(master="local[4]", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": ckpt})
    yield s


@pytest.fixture(scope="session")
def scratch(spark):
    return tempfile.mkdtemp(prefix="restock-out-")
