import os
import tempfile

import pytest
from compare import DATA

from statloom.session import local_session


@pytest.fixture(scope="session")
def spark():
    # The checkpoint folder applies only when the environment does not name one.
    session = local_session(cores="*", shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="statloom-test-"))
    yield session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(DATA, request.param)


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(DATA, "sf0.001")
