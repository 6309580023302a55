import pytest

from latewatch.llm import cluster


@pytest.fixture
def only_shuffles(without_broadcasts, monkeypatch):
    """Force shuffle joins by disabling lookup table broadcasts in the corpus operators."""
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", -1)
