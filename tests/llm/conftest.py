"""Shared fixtures for the corpus operator tests."""

import pytest

from shelfcast.llm import corpus, joins


@pytest.fixture
def too_large_to_broadcast(monkeypatch):
    """Set the broadcast thresholds to zero so that small tables use the non-broadcast code paths."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BITMAPS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_GROUPS", 0)
