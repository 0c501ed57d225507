import pytest

from feedgauge.llm import frames
from feedgauge.llm.tables import distribute_package


@pytest.fixture(autouse=True)
def importable_by_workers(spark):
    distribute_package(spark)


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Disable broadcasting so that every lookup uses a salted shuffle, as on a large corpus."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
