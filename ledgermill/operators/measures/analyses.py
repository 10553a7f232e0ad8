"""Standard analyses: sets of measures that are reported together.

Each is called as `analysis(ledger, by, grain, where)` and returns the result of `evaluate`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ledgermill.model import ACTUAL, REVENUE
from ledgermill.operators.mart.ledger import Ledger
from ledgermill.operators.measures.evaluation import RequestedMeasures, evaluate
from ledgermill.operators.measures.totals import EveryPeriod
from ledgermill.operators.selection import Selection, pinned

ACTUALS = {"scenario_id": ACTUAL}


@dataclass(frozen=True)
class Analysis:
    """A set of measures with fixed filters and a setting for which periods to include."""

    measures: RequestedMeasures
    where: Selection = field(default_factory=dict)
    every_period: EveryPeriod = False

    def __call__(
        self,
        ledger: Ledger,
        by: Sequence[str] = (),
        grain: str = "month",
        where: Selection | None = None,
    ) -> DataFrame:
        filters = pinned(where, **self.where)
        return evaluate(ledger, self.measures, by, grain, filters, self.every_period)


def _expand_patterns(base_names: str, *patterns: str) -> list[str]:
    """Format all patterns with each whitespace-separated base name in turn."""
    return [pattern.format(name) for name in base_names.split() for pattern in patterns]


scenario_totals = Analysis(["amount_act", "amount_plan"])

pl_lines = Analysis(_expand_patterns("rev cogs gross opex ebit", "{}_act", "{}_plan"))

plan_variance = Analysis(
    [
        *_expand_patterns("ebit opex", "{}_act", "{}_plan", "{}_var", "{}_var_pct"),
        "on_plan",
    ]
)

ebit_against_plan = Analysis(
    [
        *_expand_patterns("act plan var var_pct", "ebit_{}"),
        *_expand_patterns("act plan var", "ebit_{}_ytd"),
    ],
    every_period=True,
)

natural_variance = Analysis("""cost_only amount_act amount_plan amount_py
    var_nat var_py_nat var_nat_pct var_py_nat_pct""".split())

ebit_margin = Analysis(_expand_patterns("rev ebit ebit_margin", "{}_act", "{}_plan"))

revenue_usage = Analysis(
    "rev_act cogs_act_abs opex_act_abs ebit_act cogs_share opex_share ebit_share".split(),
    ACTUALS,
)

contribution_margin = Analysis(
    [*_expand_patterns("rev cm cm_margin", "{}_act", "{}_plan"), "cm_margin_var_pp"]
)

year_to_date = Analysis(
    _expand_patterns(
        "rev cogs gross opex staff nonstaff ebit", "{}_act_ytd", "{}_plan_ytd"
    ),
    every_period=True,
)

ytd_variance = Analysis(
    _expand_patterns("rev gross opex ebit", "{}_var_ytd", "{}_var_ytd_pct"),
    every_period=True,
)

ytd_ratios = Analysis(
    [
        *_expand_patterns(
            "ebit_margin gross_margin opex_ratio staff_ratio",
            "{}_act_ytd",
            "{}_plan_ytd",
        ),
        "nonstaff_ratio_act_ytd",
    ],
    every_period=True,
)

break_even = Analysis(
    {
        **{name: f"{name}_ytd" for name in ("gross_margin_act", "gross_margin_plan")},
        **{
            name: name
            for name in _expand_patterns("break_even safety", "{}_act", "{}_plan")
        },
    },
    every_period=True,
)

cost_mix = Analysis(
    [
        *_expand_patterns("staff nonstaff opex", "{}_act_ytd_abs"),
        *_expand_patterns("staff nonstaff", "{}_intensity"),
    ],
    every_period=True,
)

full_year_budget = Analysis(["ebit_act_ytd", "ebit_plan_fy"], every_period=True)

prior_year_variance = Analysis(
    ["amount_act", "amount_py", "var_py", "var_py_pct"],
    ACTUALS,
    every_period="with_figures",
)

yoy_growth = Analysis(
    _expand_patterns("rev cogs gross opex ebit", "{}_yoy"), every_period=True
)

ytd_yoy_growth = Analysis(
    _expand_patterns("rev gross ebit", "{}_py_ytd", "{}_ytd_yoy"), every_period=True
)

prior_year_ratios = Analysis(
    [
        *_expand_patterns("ebit_margin gross_margin opex_ratio", "{}_py_ytd"),
        *_expand_patterns("staff nonstaff", "{}_intensity_py"),
        *_expand_patterns("act py var_py_pp", "cm_margin_{}"),
    ],
    every_period=True,
)

annual_growth_vs_plan = Analysis(
    """prior_year rev_act rev_plan rev_act_prev_fy rev_plan_prev_fy rev_growth_fy plan_growth_fy
    growth_gap rev_growth_fy_pct plan_growth_fy_pct growth_gap_pct""".split(),
    {"pl_line": REVENUE},
    every_period=True,
)
