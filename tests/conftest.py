import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from millrace.session import local_session

    session = local_session(cores="*", shuffle_partitions=8, app="millrace-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from compare import data_root

    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    from compare import duck

    return duck(sf001)
