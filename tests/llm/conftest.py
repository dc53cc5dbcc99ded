import pytest

from shoptally.session import overridden
from tests.llm.corpora import NO_BROADCAST_CONF


@pytest.fixture
def nothing_fits(spark):
    with overridden(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")
