"""A full set of small synthetic input tables with deliberate data quality issues.

Amounts are sampled from a few small values to produce sums of zero, actuals equal to plan,
ranking ties and half-cent rounding cases. One duplicated posting makes up a third of the journal.
"""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pyarrow.parquet as pq

from ledgermill.sources.schemas import JOURNAL
from tests.support import make_arrow_table, make_correction

ACCOUNTS = [
    ("4000", "Shared", "Erlös"),
    ("4100", "Sales", None),
    ("4200", "Sales", "Aufwand"),
    ("4", " ", ""),
    ("5000", "Shared", "Aufwand"),
    ("5100", "Packing", "Aufwand"),
    ("5200", "Lost", "Aufwand"),
    ("6000", "Wages", "Aufwand"),
    ("6200", "Pensions", "Aufwand"),
    ("0670", "Packing", "Aufwand"),
    ("70000", "x" * 101, "Aufwand"),
    ("6990", "Never used", "Aufwand"),
]
COST_CENTERS = [
    ("K1", "Twin", "Shop", "E1"),
    ("k1", "Twin", "Shop", None),
    ("K2", 'Say "hi",\nthen', "shop", "E2"),
    ("\U0001f600", "Smile", "Shop ", "E3"),
    ("￮", "Ring", "Shop ", "E4"),
    ("K9", "Never used", "Attic", None),
]
PRODUCTS = [
    ("P1", "Twin", "Ware", "Volumen"),
    ("P10", "Twin", "Ware", "Standard"),
    ("P2", "Rare", None, "Hochmarge"),
    ("P3", "Gemeinkosten", "Ware", "volumen"),
    ("PRD-900", "Gemeinkosten", "Intern", "n/a"),
]
PRODUCT_WEIGHTS = [
    ("4000", "P1", "0.5"),
    ("4000", "P2", "0.5"),
    ("4100", "P10", "1.2"),
    ("4100", "P3", "-0.2"),
    ("5000", "P1", "0.3333"),
    ("5000", "P2", "0"),
    ("5000", "gone", "0.6667"),
    ("5200", "gone", "1"),
    ("6200", "P2", "9.9999"),
    ("9999", "P1", "1"),
]
PLAN_DRIVERS = [
    ("4000", "Shop", "0.05", "Tee, grün"),
    ("4000", "shop", "-0.15", ' "so" '),
    ("6200", "Shop", "100.10", "Rente"),
    ("6000", "Shop ", "0", "Lohn"),
    ("9999", "Nowhere", "7", "Rest"),
]
CENTER_WEIGHTS = [
    ("Shop", "K1", "0.5"),
    ("Shop", "K2", "0.5"),
    ("shop", "K1", "0.25"),
    ("shop", "gone", "-0.5"),
    ("Shop ", "\U0001f600", "0"),
    ("Shop ", "￮", "1"),
    ("Cellar", "K9", "1"),
]
POSTING_TEXTS = [
    "Miete",
    "Miete ",
    "",
    "a,b",
    'q"q',
    "\\",
    "two\nlines",
    "é",
    "é",
    "y" * 201,
]


def write_edge_case_tables(
    output_dir: Path, num_postings: int = 2000, seed: int = 0
) -> None:
    """Write all ten tables to `output_dir`, each as a directory of two Parquet files."""
    rng = random.Random(seed)
    journal = [_random_posting(rng, num_postings) for _ in range(num_postings)]
    hot_key_posting = (
        "2023-06-30",
        "HOT",
        "5000",
        "K1",
        "0.01",
        "S",
        "again",
        "Ist",
        2023,
        6,
    )
    corrections = [
        make_correction(
            change_id,
            rng.randrange(3),
            f"V{rng.randrange(60)}",
            rng.choice([None, row, row]),
        )
        for change_id, row in enumerate(journal[: num_postings // 20])
    ]
    seasons = [
        (profile, month, rng.choice(["0", "0.5", "1", "1.25"]))
        for profile in ("revenue", "cost", "flat")
        for month in rng.sample(range(1, 13), 10)
    ]
    tables = {
        "journal": [*journal, *journal[::50], *[hot_key_posting] * (num_postings // 2)],
        "journal_corrections": [*corrections, *corrections[::7]],
        "journal_csv": [("empty.csv", 1, ",".join(JOURNAL))]
        + [
            (f"{n % 3}.csv", n // 3 + 1, _fuzzed_csv_line(rng, row))
            for n, row in enumerate(journal[:300])
        ],
        "accounts": ACCOUNTS,
        "cost_centers": COST_CENTERS,
        "products": PRODUCTS,
        "product_weights": PRODUCT_WEIGHTS,
        "plan_drivers": PLAN_DRIVERS,
        "plan_seasons": seasons,
        "center_weights": CENTER_WEIGHTS,
    }
    for name, rows in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            file = output_dir / f"{name}.parquet" / f"{part}.parquet"
            pq.write_table(make_arrow_table(name, rows[part::2]), file)


def _random_posting(rng: random.Random, num_vouchers: int) -> tuple:
    def sample_value(common_values: list, *edge_values: object) -> object:
        return rng.choice(
            [None, *edge_values] if rng.random() < 0.08 else common_values
        )

    year = rng.choice([2022, 2023, 2024])
    month = rng.choice([*range(1, 13), 1, 2, 3])
    use_hot_keys = rng.random() < 0.5
    accounts = ["4100", "6000"] if use_hot_keys else [row[0] for row in ACCOUNTS[:-1]]
    return (
        sample_value(
            [f"{year}-{month:02d}-{rng.choice([1, 28]):02d}"],
            "2021-12-31",
            "2025-01-01",
        ),
        f"V{rng.randrange(num_vouchers)}",
        sample_value(accounts, "9999", "4000 ", ""),
        sample_value(
            ["K1"] if use_hot_keys else [row[0] for row in COST_CENTERS[:-1]],
            "K1 ",
            "x" * 11,
        ),
        sample_value(
            ["1", "2"] if use_hot_keys else ["1", "1", "-1", "0", "1.05", "0.01"],
            "99.99",
            "-20",
        ),
        sample_value(["H", "S"], "h", "HS"),
        sample_value(POSTING_TEXTS),
        sample_value(["Ist", "Ist", "Plan"], "ist", "Vorschau"),
        sample_value([year], year + 1),
        sample_value([month], 13, 0),
    )


def _fuzzed_csv_line(rng: random.Random, row: tuple) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator=rng.choice(["", "\r"])).writerow(
        row
    )
    line = buffer.getvalue()
    return line[: rng.randrange(len(line))] if rng.random() < 0.1 else line
