"""Tests comparing measures with a brute-force reference under random groupings and filters."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import pytest

from ledgermill.operators.mart.dimensions import dim_date
from ledgermill.operators.mart.ledger import read_ledger
from ledgermill.operators.measures.evaluation import evaluate
from ledgermill.operators.periods import GRAINS
from ledgermill.operators.selection import Not, accepts
from tests.support import MAX_CONCURRENT_QUERIES

TIME_COLUMNS = ("year", "quarter", "quarter_name", "month", "month_name", "year_month")
ACCOUNT_COLUMNS = ("account_id", "account_name", "account_category", "pl_line")
COST_CENTER_COLUMNS = ("costcenter_id", "area", "cost_owner_id")
PRODUCT_COLUMNS = ("product_id", "product_name", "product_type", "margin_class")
GROUPING_COLUMNS = (
    *ACCOUNT_COLUMNS,
    *COST_CENTER_COLUMNS,
    *PRODUCT_COLUMNS,
    "scenario_id",
    "cost_type_id",
    "month_name",
)

FILTER_VALUES = {
    "year": [2023, (2022, 2024), Not(2024)],
    "quarter_name": ["Q2"],
    "month": [(2, 7), Not(12)],
    "year_month": [("2023-11", "2024-02")],
    "pl_line": ["OpEx", ("Umsatz", "COGS")],
    "account_category": [Not("Personalkosten")],
    "account_name": [("Shared", "Wages")],
    "area": ["Shop"],
    "cost_owner_id": [(None, "E2")],
    "product_name": [Not("Rare")],
    "margin_class": [("Volumen", "Standard"), "Hochmarge"],
    "scenario_id": ["Ist", "Plan"],
    "cost_type_id": ["fix"],
}


@dataclass(frozen=True)
class FilterContext:
    """The `group` key values and `where` filters applied to `tables` for one result row."""

    tables: dict
    group: dict
    where: dict

    def members(self, table, attributes):
        rows = self.tables[table]
        for conditions in (self.group, self.where):
            for name in conditions.keys() & {*attributes}:
                rows = [row for row in rows if accepts(conditions, name, row[name])]
        return rows

    def rows(self):
        return self.members("rows", {*self.group, *self.where})

    def total(self, **pins):
        amounts = [row["signed_amount"] for row in self.pinned(**pins).rows()]
        return sum(amounts) if amounts else None

    def ungrouped(self, *attributes):
        return replace(
            self, group={k: v for k, v in self.group.items() if k not in attributes}
        )

    def ignoring(self, *attributes):
        where = {k: v for k, v in self.where.items() if k not in attributes}
        return replace(self.ungrouped(*attributes), where=where)

    def pinned(self, **pins):
        ctx = self.ignoring(*pins)
        return replace(ctx, where=ctx.where | pins)

    def months(self):
        return {
            (row["year"], row["month"]) for row in self.members("months", TIME_COLUMNS)
        }

    def in_months(self, months):
        return self.ignoring(*TIME_COLUMNS).pinned(
            year_month=[f"{y}-{m:02d}" for y, m in months]
        )

    def year_ago(self):
        return self.in_months((year - 1, month) for year, month in self.months())

    def since_january(self, through=None):
        year, month = max(self.months(), default=(0, 0))
        return self.in_months((year, offset + 1) for offset in range(through or month))


def revenue(ctx):
    return ctx.total(scenario_id="Ist", pl_line="Umsatz")


def contribution(ctx):
    return ctx.total(scenario_id="Ist", cost_type_id="variabel")


def share(numerator, denominator):
    return (
        None
        if numerator is None or not denominator
        else pytest.approx(float(numerator / denominator))
    )


def best_product_revenue(ctx):
    ungrouped_ctx = ctx.ungrouped(*PRODUCT_COLUMNS)
    names = {
        product["product_name"]
        for product in ungrouped_ctx.members("products", PRODUCT_COLUMNS)
    }
    revenues = {revenue(ungrouped_ctx.pinned(product_name=name)) for name in names} - {
        None
    }
    return max(revenues, default=None)


def accounts_off_plan(ctx):
    def exceeds_tolerance(name):
        ytd_ctx = ctx.pinned(account_name=name).since_january()
        actual, plan = (
            ytd_ctx.total(scenario_id=scenario) or 0 for scenario in ("Ist", "Plan")
        )
        return plan != 0 and abs(actual - plan) * 40 > abs(plan)

    return sum(
        map(
            exceeds_tolerance,
            {row["account_name"] for row in ctx.members("accounts", ACCOUNT_COLUMNS)},
        )
    )


def last_actual(ctx):
    rows = ctx.ignoring(*TIME_COLUMNS).pinned(scenario_id="Ist").rows()
    return max((row["full_date"] for row in rows), default=None)


def only_owner(ctx):
    owners = {
        center["cost_owner_id"]
        for center in ctx.members("centers", COST_CENTER_COLUMNS)
    } - {None}
    return owners.pop() if len(owners) == 1 else None


REFERENCE_MEASURES = {
    "rev_act": revenue,
    "rev_act_ytd": lambda ctx: revenue(ctx.since_january()),
    "rev_py": lambda ctx: revenue(ctx.year_ago()),
    "rev_act_prev_fy": lambda ctx: revenue(ctx.since_january(through=12).year_ago()),
    "cm_py_ytd": lambda ctx: contribution(ctx.since_january().year_ago()),
    "gross_plan": lambda ctx: ctx.total(scenario_id="Plan", pl_line=("Umsatz", "COGS")),
    "staff_act": lambda ctx: ctx.total(
        scenario_id="Ist", account_category="Personalkosten"
    ),
    "ebit_plan_fy": lambda ctx: ctx.since_january(through=12).total(scenario_id="Plan"),
    "category_act": lambda ctx: ctx.ignoring(
        "account_id", "account_name", "pl_line"
    ).total(scenario_id="Ist"),
    "cm_share_selected": lambda ctx: share(
        contribution(ctx), contribution(ctx.ungrouped(*PRODUCT_COLUMNS))
    ),
    "cm_share_volumen": lambda ctx: share(
        contribution(ctx.pinned(margin_class="Volumen")),
        contribution(ctx.ignoring(*PRODUCT_COLUMNS)),
    ),
    "rev_peak": best_product_revenue,
    "accounts_out": accounts_off_plan,
    "data_as_of": last_actual,
    "cost_only": lambda ctx: all(
        a["sign"] < 0 for a in ctx.members("accounts", ACCOUNT_COLUMNS)
    ),
    "cost_owner": only_owner,
    "n_months": lambda ctx: len(ctx.months()),
}

# Filter values that the measures above apply regardless of the query's filters.
MEASURE_FILTER_VALUES = {
    "scenario_id": ("Ist", "Plan"),
    "pl_line": ("Umsatz", "COGS"),
    "account_category": ("Personalkosten",),
    "cost_type_id": ("variabel",),
    "margin_class": ("Volumen",),
}


def drawn_question(seed):
    rng = random.Random(seed)
    filter_columns = rng.sample(list(FILTER_VALUES), rng.randint(1, 3))
    return {
        "by": rng.sample(GROUPING_COLUMNS, seed % 3),
        "grain": list(GRAINS)[seed % 4],
        "where": {
            column: rng.choice(FILTER_VALUES[column]) for column in filter_columns
        },
        "every_period": rng.random() < 0.4,
    }


# Fixed cases with groupings and filters that the measures override, followed by random cases.
QUERY_CASES = [
    {"by": [], "grain": "year", "where": {"pl_line": "OpEx"}},
    {"by": ["pl_line"], "grain": "quarter", "where": {"cost_owner_id": None}},
    {
        "by": ["costcenter_id"],
        "grain": "month",
        "where": {"scenario_id": "Ist", "year": 2023},
    },
    *map(drawn_question, range(9)),
]


@pytest.fixture(scope="module")
def ledger(spark, odd_tables):
    return read_ledger(spark, str(odd_tables))


@pytest.fixture(scope="module")
def tables(spark, ledger):
    dfs = {
        "rows": ledger.rows(),
        "months": dim_date(spark, ledger.calendar).where("day = 1"),
        "accounts": ledger.accounts,
        "centers": ledger.cost_centers,
        "products": ledger.products,
    }
    return {name: df.toArrow().to_pylist() for name, df in dfs.items()}


@pytest.fixture(scope="module")
def answers(ledger):
    def run_query(query):
        return evaluate(ledger, list(REFERENCE_MEASURES), **query).collect()

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return [pool.submit(run_query, query) for query in QUERY_CASES]


@pytest.mark.parametrize("number", range(len(QUERY_CASES)))
def test_measures_match_reference_implementation(tables, answers, number):
    query = QUERY_CASES[number]
    rows = answers[number].result()
    keys = [*query["by"], *GRAINS[query["grain"]]]
    where = query["where"]

    groups = [tuple(row[key] for key in keys) for row in rows]
    overridden_columns = {
        column
        for column, values in MEASURE_FILTER_VALUES.items()
        if not all(accepts(where, column, value) for value in values)
    }
    output_ctx = FilterContext(tables, {}, where).ignoring(
        *overridden_columns - {*keys}
    )
    ledger_groups = {tuple(row[key] for key in keys) for row in output_ctx.rows()}
    assert len(groups) == len({*groups})
    assert (
        ledger_groups <= {*groups}
        if query.get("every_period") or not keys
        else ledger_groups == {*groups}
    )

    for row in random.Random(number).sample(sorted(rows, key=str), min(len(rows), 8)):
        ctx = FilterContext(tables, {key: row[key] for key in keys}, where)
        expected = {
            name: reference_fn(ctx) for name, reference_fn in REFERENCE_MEASURES.items()
        }
        assert {name: row[name] for name in REFERENCE_MEASURES} == expected, (
            query,
            ctx.group,
        )
