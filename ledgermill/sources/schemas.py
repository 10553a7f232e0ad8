"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from ledgermill.model import POSTING_AMOUNT, WEIGHT

JOURNAL = {
    "posting_date": "date",
    "voucher": "string",
    "account_id": "string",
    "costcenter_id": "string",
    "amount": POSTING_AMOUNT,
    "side": "string",
    "posting_text": "string",
    "scenario_id": "string",
    "fiscal_year": "int",
    "fiscal_period": "int",
}


def _string_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


SCHEMAS = {
    "journal": JOURNAL,
    "journal_csv": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "journal_corrections": {
        "change_id": "bigint",
        "changed_at": "timestamp",
        "is_deleted": "boolean",
        **JOURNAL,
    },
    "accounts": _string_columns("account_id", "account_name", "account_type"),
    "cost_centers": _string_columns(
        "costcenter_id", "costcenter_name", "area", "cost_owner_id"
    ),
    "products": _string_columns(
        "product_id", "product_name", "product_type", "margin_class"
    ),
    "product_weights": {
        **_string_columns("account_id", "product_id"),
        "weight": WEIGHT,
    },
    "center_weights": {**_string_columns("area", "costcenter_id"), "weight": WEIGHT},
    "plan_drivers": {
        **_string_columns("account_id", "area"),
        "monthly_base": POSTING_AMOUNT,
        "text_stem": "string",
    },
    "plan_seasons": {
        "season_profile": "string",
        "month_no": "int",
        "factor": "decimal(3,2)",
    },
}

# The tables that the bookkeeping system delivers as CSV extracts.
MASTER_TABLES = ("accounts", "cost_centers", "products")
EXTRACT_TABLES = ("journal", *MASTER_TABLES)

# The tables that a budget is built from.
BUDGET_TABLES = ("plan_drivers", "plan_seasons", "center_weights")

# Maximum length, in Unicode code points, of each string column in the extracts.
TEXT_LIMITS = {
    "voucher": 20,
    "account_id": 4,
    "costcenter_id": 10,
    "side": 1,
    "posting_text": 200,
    "scenario_id": 10,
    "account_name": 100,
    "account_type": 20,
    "costcenter_name": 100,
    "area": 50,
    "cost_owner_id": 10,
    "product_id": 10,
    "product_name": 100,
    "product_type": 20,
    "margin_class": 20,
}


def get_schema_ddl(table: str, **overrides: str) -> str:
    """Return an input table's schema as a DDL string, applying any column type `overrides`."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in (SCHEMAS[table] | overrides).items()
    )
