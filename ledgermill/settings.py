"""Load a company's accounting rules, budget assumptions and margin policy from a TOML file.

`examples/settings.toml` lists every key with its default value. Omitted keys use their defaults.
"""

from __future__ import annotations

import tomllib
from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal
from pathlib import Path

from ledgermill.model import (
    AccountRange,
    AccountRule,
    Assumptions,
    Calendar,
    MarginPolicy,
    Rules,
)


@dataclass(frozen=True)
class Settings:
    ledger: Rules = field(default_factory=Rules)
    budget: Assumptions = field(default_factory=Assumptions)
    margins: MarginPolicy = field(default_factory=MarginPolicy)


def read_settings(path: str | Path) -> Settings:
    """Read settings from a local file. Unknown keys raise ValueError instead of being ignored."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"), parse_float=Decimal)
    try:
        return Settings(
            **_apply_converters(
                config,
                ledger=_rules,
                budget=_parse_assumptions,
                margins=_parse_margin_policy,
            )
        )
    except (TypeError, KeyError) as error:
        raise ValueError(f"{path} has a missing or unknown key: {error}") from error


def _rules(config: dict) -> Rules:
    def parse_chart(rules: list[dict]) -> tuple[AccountRule, ...]:
        return tuple(
            AccountRule(**_apply_converters(rule, accounts=_parse_account_range))
            for rule in rules
        )

    return Rules(
        **_apply_converters(
            config, calendar=lambda years: Calendar(**years), chart=parse_chart
        )
    )


def _parse_assumptions(config: dict) -> Assumptions:
    def parse_year_factors(factors: dict) -> dict[int, Decimal]:
        return {int(year): factor for year, factor in factors.items()}

    def parse_profiles(ranges: dict) -> dict[str, AccountRange]:
        return {
            name: _parse_account_range(accounts) for name, accounts in ranges.items()
        }

    return Assumptions(
        **_apply_converters(
            config, year_factors=parse_year_factors, profiles=parse_profiles
        )
    )


def _parse_margin_policy(config: dict) -> MarginPolicy:
    def parse_targets(entries: list[dict]) -> dict[tuple[int, int], Decimal]:
        return {(entry["year"], entry["period"]): entry["margin"] for entry in entries}

    return MarginPolicy(**_apply_converters(config, targets=parse_targets))


def _parse_account_range(config: dict) -> AccountRange:
    return AccountRange(
        **_apply_converters(config, prefixes=_parse_strings, ids=_parse_strings)
    )


def _parse_strings(values: object) -> tuple[str, ...]:
    if not isinstance(values, list) or not all(
        isinstance(value, str) for value in values
    ):
        raise ValueError(
            f"account ids and prefixes are lists of quoted text, not {values!r}"
        )
    return tuple(values)


def _apply_converters(config: dict, **converters: Callable) -> dict:
    """Return a copy of `config` with each converter applied to the value of its key, if present."""
    converted = {
        key: convert(config[key])
        for key, convert in converters.items()
        if key in config
    }
    return {**config, **converted}
