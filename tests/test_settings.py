"""Tests for loading and validating company settings."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from ledgermill.model import Calendar, MarginPolicy, Rules
from ledgermill.settings import Settings, read_settings


@pytest.fixture
def read(tmp_path):
    def read_from_text(text):
        (tmp_path / "settings.toml").write_text(text)
        return read_settings(tmp_path / "settings.toml")

    return read_from_text


def test_example_settings_match_defaults():
    assert (
        read_settings(Path(__file__).parents[1] / "examples/settings.toml")
        == Settings()
    )


def test_omitted_settings_use_defaults(read):
    text = "ledger.calendar.last_year = 2026\nmargins = { floor = 0.1, targets = [] }"
    assert read(text) == Settings(
        ledger=Rules(Calendar(2022, 2026)), margins=MarginPolicy(Decimal("0.1"), {})
    )


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("ledger.curency = 'CHF'", "curency"),
        ("margins.targets = [{ year = 2024, margin = 0.1 }]", "period"),
        ("budget.profiles.flat = { ids = [6200] }", "quoted text"),
        ("budget.profiles.flat = { prefixes = '62' }", "quoted text"),
        ("ledger.chart = []", "last rule"),
    ],
)
def test_invalid_settings_raise_value_error(read, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        read(text)
