import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from kasbook.session import build_session

    session = build_session(master="local[4]", app_name="kasbook-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.support import scale_dir

    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    from tests.support import scale_dir

    return scale_dir("sf0.01")
