import pytest

from slotledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", partitions=8, app="slotledger-tests")
    yield session
    session.stop()
