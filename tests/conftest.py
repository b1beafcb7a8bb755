import os
import tempfile

import pytest

from helpers import data_root
from tillsight.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillsight-tests-")
    session = local_session(cores=4, shuffle_partitions=4, checkpoint_dir=os.path.join(scratch, "ckpt"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
