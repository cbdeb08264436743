"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest

from tickloom.operators.lookup import lookup_table


@pytest.fixture
def without_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat every lookup table as too large to broadcast, simulating a large corpus."""
    monkeypatch.setattr(lookup_table, "__defaults__", (-1,))
