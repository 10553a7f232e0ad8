"""Catalog of all measures in the reporting model, keyed by name.

Names are built from: act (actual), plan, py (prior year), ytd (year to date), fy (full year),
var (variance), pct (fraction of the base), pp (percentage points), yoy (year-over-year growth),
nat (natural sign) and cm (contribution margin). Costs are negative, so a positive variance is
favourable on every line.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import partial
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import (
    beyond_tolerance,
    change,
    difference,
    growth,
    money,
    negated_if,
    only_value,
    point_gap,
    proportion,
    ratio,
    relative,
    variance,
)
from ledgermill.functions.dates import CALENDAR_ATTRIBUTES
from ledgermill.model import (
    ACTUAL,
    COGS,
    MARGIN_CLASSES,
    NONSTAFF,
    OPEX,
    OVERHEAD_NAME,
    PLAN,
    REVENUE,
    STAFF,
    VARIABLE,
    Rate,
)
from ledgermill.operators.mart.dimensions import CLASSIFICATION_COLUMNS
from ledgermill.operators.measures.definitions import (
    Label,
    MasterData,
    Measure,
    Summary,
    Total,
    formula,
    full_year,
    prior_year,
    year_to_date,
)
from ledgermill.sources.schemas import SCHEMAS

# Allowed relative deviation from plan for an account's YTD amount and an area's monthly OpEx.
ACCOUNT_TOLERANCE = Decimal("0.025")
AREA_MONTH_TOLERANCE = Decimal("0.05")

SCENARIO_SUFFIXES = {"act": ACTUAL, "plan": PLAN}

# Base totals for all monetary measures, followed by the subset that forms the P&L cascade.
LINES = {
    "rev": Total().pinned("pl_line", REVENUE),
    "cogs": Total().pinned("pl_line", COGS),
    "gross": Total().pinned("pl_line", REVENUE, COGS),
    "opex": Total().pinned("pl_line", OPEX),
    "staff": Total().pinned("account_category", STAFF),
    "nonstaff": Total().pinned("account_category", NONSTAFF),
    "ebit": Total(),
    "cm": Total().pinned("cost_type_id", VARIABLE),
}
CASCADE = ("rev", "cogs", "gross", "opex", "ebit")

PRODUCT_ATTRIBUTES = frozenset(("product_key", *SCHEMAS["products"]))
ACCOUNT_ATTRIBUTES = frozenset(
    ("account_key", "account_id", "account_name", *CLASSIFICATION_COLUMNS)
)

Measures = dict[str, Measure]


def build_catalog(
    account_tolerance: Rate = ACCOUNT_TOLERANCE,
    area_month_tolerance: Rate = AREA_MONTH_TOLERANCE,
) -> Mapping[str, Measure]:
    """Build a read-only mapping of all measures, using the given tolerances for outlier counts."""
    m: Measures = {}
    _add_sums(m)
    _add_plan_variances(m)
    _add_prior_year_changes(m)
    _add_annual_growth(m)
    _add_natural_variances(m)
    _add_structure(m)
    _add_product_margins(m)
    _add_margin_classes(m)
    _add_outlier_counts(m, account_tolerance, area_month_tolerance)
    _add_context(m)
    return MappingProxyType(m)


def _add_sums(m: Measures) -> None:
    for line, total in LINES.items():
        for suffix, scenario in SCENARIO_SUFFIXES.items():
            m[f"{line}_{suffix}"] = total.pinned("scenario_id", scenario)
            m[f"{line}_{suffix}_ytd"] = year_to_date(m[f"{line}_{suffix}"])
        m[f"{line}_py"] = prior_year(m[f"{line}_act"])
        m[f"{line}_py_ytd"] = prior_year(m[f"{line}_act_ytd"])
    m["ebit_plan_fy"] = full_year(m["ebit_plan"])
    # When grouped by account, the sum over all lines is that account's amount rather than EBIT.
    for suffix in ("act", "plan", "py"):
        m[f"amount_{suffix}"] = m[f"ebit_{suffix}"]
    cost_names = "cogs_act opex_act opex_plan opex_act_ytd opex_plan_ytd staff_act_ytd nonstaff_act_ytd"
    for name in cost_names.split():
        m[f"{name}_abs"] = formula(F.abs, m[name])


def _add_plan_variances(m: Measures) -> None:
    """Add plan variances. Missing actuals give a null period variance but count as zero for YTD.

    Gross profit is the exception: its YTD variance is also null until the first actual is posted.
    """
    for line in CASCADE:
        m[f"{line}_var"] = formula(variance, m[f"{line}_act"], m[f"{line}_plan"])
        m[f"{line}_var_pct"] = formula(relative, m[f"{line}_var"], m[f"{line}_plan"])
        actual = m[f"{line}_act_ytd"]
        plan = m[f"{line}_plan_ytd"]
        ytd_variance = formula(
            variance if line == "gross" else difference, actual, plan
        )
        m[f"{line}_var_ytd"] = formula(money, ytd_variance)
        m[f"{line}_var_ytd_pct"] = formula(relative, ytd_variance, plan)
    m["var_plan"], m["var_plan_pct"] = m["ebit_var"], m["ebit_var_pct"]
    m["on_plan"] = formula(
        lambda ebit_variance: F.zeroifnull(ebit_variance) >= 0, m["ebit_var"]
    )


def _add_prior_year_changes(m: Measures) -> None:
    m["var_py"] = m["ebit_var_py"] = formula(variance, m["ebit_act"], m["ebit_py"])
    m["var_py_pct"] = m["ebit_var_py_pct"] = formula(
        relative, m["var_py"], m["ebit_py"]
    )
    for line in CASCADE:
        m[f"{line}_yoy"] = formula(growth, m[f"{line}_act"], m[f"{line}_py"])
        m[f"{line}_ytd_yoy"] = year_to_date(m[f"{line}_yoy"])


def _add_annual_growth(m: Measures) -> None:
    """Add revenue growth measures that compare full years, even if the later one is incomplete."""
    for prefix, revenue in (("rev", "rev_act"), ("plan", "rev_plan")):
        this_year = full_year(m[revenue])
        last_year = m[f"{revenue}_prev_fy"] = prior_year(this_year)
        m[f"{prefix}_growth_fy"] = formula(change, this_year, last_year)
        m[f"{prefix}_growth_fy_pct"] = formula(growth, this_year, last_year)
    m["growth_gap"] = formula(
        lambda actual, plan: money(actual - plan),
        m["rev_growth_fy"],
        m["plan_growth_fy"],
    )
    m["growth_gap_pct"] = formula(relative, m["growth_gap"], m["plan_growth_fy"])


def _add_natural_variances(m: Measures) -> None:
    """Add variances negated for groups with only cost accounts, counting those without postings."""
    m["cost_only"] = MasterData("accounts", lambda sign: F.max(sign) < 0, "sign")
    m["var_nat"] = formula(negated_if, m["cost_only"], m["var_plan"])
    m["var_nat_pct"] = formula(relative, m["var_nat"], m["amount_plan"])
    m["var_py_nat"] = formula(negated_if, m["cost_only"], m["var_py"])
    m["var_py_nat_pct"] = formula(relative, m["var_py_nat"], m["amount_py"])


def _add_structure(m: Measures) -> None:
    for suffix in SCENARIO_SUFFIXES:
        revenue = m[f"rev_{suffix}_ytd"]
        for line in ("ebit", "gross"):
            m[f"{line}_margin_{suffix}_ytd"] = formula(
                relative, m[f"{line}_{suffix}_ytd"], revenue
            )
        for line in ("opex", "staff", "nonstaff"):
            cost = m[f"{line}_{suffix}_ytd"]
            m[f"{line}_ratio_{suffix}_ytd"] = formula(proportion, cost, revenue)
        break_even = formula(
            ratio, m[f"opex_{suffix}_ytd_abs"], m[f"gross_margin_{suffix}_ytd"]
        )
        m[f"break_even_{suffix}"] = break_even
        m[f"safety_{suffix}"] = _margin_of_safety(
            revenue, m[f"gross_{suffix}_ytd"], m[f"opex_{suffix}_ytd"]
        )

    m["ebit_share"] = m["ebit_margin_act"] = formula(
        relative, m["ebit_act"], m["rev_act"]
    )
    m["ebit_margin_plan"] = _when_present(
        m["ebit_act"], formula(relative, m["ebit_plan"], m["rev_plan"])
    )
    for line in ("cogs", "opex"):
        m[f"{line}_share"] = formula(proportion, m[f"{line}_act"], m["rev_act"])
    m["share_of_revenue"] = formula(proportion, m["amount_act"], m["rev_act"])
    for ratio_name in ("ebit_margin", "gross_margin", "opex_ratio"):
        m[f"{ratio_name}_py_ytd"] = prior_year(m[f"{ratio_name}_act_ytd"])
    for line in ("staff", "nonstaff"):
        m[f"{line}_intensity"] = formula(
            proportion, m[f"{line}_act_ytd"], m["opex_act_ytd"]
        )
        m[f"{line}_intensity_py"] = prior_year(m[f"{line}_intensity"])

    category_total = Total(ignoring=ACCOUNT_ATTRIBUTES - {"account_category"})
    m["category_act"] = category_total.pinned("scenario_id", ACTUAL)
    share = formula(proportion, m["amount_act"], m["category_act"])
    m["category_share"] = _when_present(Label("account_name"), share)


def _add_product_margins(m: Measures) -> None:
    for suffix in SCENARIO_SUFFIXES:
        m[f"cm_margin_{suffix}"] = formula(
            relative, m[f"cm_{suffix}"], m[f"rev_{suffix}"]
        )
    m["cm_margin_py"] = prior_year(m["cm_margin_act"])
    m["cm_margin_var_pp"] = formula(point_gap, m["cm_margin_act"], m["cm_margin_plan"])
    m["cm_margin_var_py_pp"] = formula(point_gap, m["cm_margin_act"], m["cm_margin_py"])

    selected_total = Total(pins=m["cm_act"].pins, across=PRODUCT_ATTRIBUTES)
    m["cm_share_selected"] = formula(ratio, m["cm_act"], selected_total)
    product_grain = ("product_name",)
    for line in ("rev", "cm"):
        m[f"{line}_peak"] = Summary(
            F.max, m[f"{line}_act"], product_grain, PRODUCT_ATTRIBUTES
        )

    non_overhead_margin = formula(
        lambda name, margin: F.when(name != OVERHEAD_NAME, margin),
        Label("product_name"),
        m["cm_margin_act"],
    )
    m["n_products"] = formula(
        F.zeroifnull, Summary(F.count, non_overhead_margin, product_grain)
    )
    m["cm_margin_max"] = Summary(F.max, non_overhead_margin, product_grain)
    m["cm_margin_min"] = Summary(F.min, non_overhead_margin, product_grain)
    m["cm_spread_pp"] = formula(point_gap, m["cm_margin_max"], m["cm_margin_min"])


def _add_margin_classes(m: Measures) -> None:
    """Add margin class measures. Share denominators cover all products, ignoring product filters."""
    for margin_class in MARGIN_CLASSES:
        name = margin_class.lower()
        for line in ("cm", "rev"):
            actual = m[f"{line}_act"]
            m[f"{line}_{name}"] = actual.pinned("margin_class", margin_class)
            all_products_total = Total(pins=actual.pins, ignoring=PRODUCT_ATTRIBUTES)
            m[f"{line}_share_{name}"] = formula(
                ratio, m[f"{line}_{name}"], all_products_total
            )
        m[f"leverage_{name}"] = formula(
            ratio, m[f"cm_share_{name}"], m[f"rev_share_{name}"]
        )


def _add_outlier_counts(
    m: Measures, account_tolerance: Rate, area_month_tolerance: Rate
) -> None:
    """Add outlier counts. Accounts are grouped by name; area-month counts are null instead of 0."""
    is_account_outlier = formula(
        partial(beyond_tolerance, tolerance=account_tolerance),
        formula(F.zeroifnull, m["ebit_act_ytd"]),
        m["ebit_plan_ytd"],
    )
    outlier_count = Summary(F.count_if, is_account_outlier, ("account_name",))
    m["accounts_out"] = formula(F.zeroifnull, outlier_count)
    m["accounts_total"] = MasterData(
        "accounts", F.count_distinct, "account_name", ignoring=ACCOUNT_ATTRIBUTES
    )

    is_area_month_outlier = formula(
        partial(beyond_tolerance, tolerance=area_month_tolerance),
        m["opex_act"],
        m["opex_plan"],
    )
    area_month_grain = ("area", "year", "month")
    m["cells_out"] = formula(
        F.nullifzero, Summary(F.count_if, is_area_month_outlier, area_month_grain)
    )
    m["cells_total"] = formula(
        F.nullifzero, Summary(F.count, m["opex_act"], area_month_grain)
    )


def _add_context(m: Measures) -> None:
    m["n_areas"] = MasterData("cost_centers", F.count_distinct, "area")
    m["single_area"] = MasterData("cost_centers", only_value, "area")
    m["cost_owner"] = MasterData("cost_centers", only_value, "cost_owner_id")
    m["n_months"] = MasterData(
        "calendar", lambda day: F.count_if(day == 1).cast("int"), "day"
    )
    m["prior_year"] = MasterData("calendar", F.max, "prior_year")
    latest_date = Total(
        function="max", column="full_date", ignoring=frozenset(CALENDAR_ATTRIBUTES)
    )
    m["data_as_of"] = latest_date.pinned("scenario_id", ACTUAL)


def _margin_of_safety(revenue: Measure, gross: Measure, opex: Measure) -> Measure:
    """Return the fraction of revenue above break-even, as a single ratio of exact sums.

    This equals the fraction of gross profit left after OpEx, or 100% if break-even is undefined.
    """

    def denominator(revenue: Column, gross: Column, opex: Column) -> Column:
        return F.when((revenue != 0) & (gross != 0), gross).otherwise(revenue)

    def numerator(revenue: Column, gross: Column, opex: Column) -> Column:
        signed_opex = F.when(gross != 0, negated_if(revenue < 0, F.abs(opex)))
        return variance(denominator(revenue, gross, opex), signed_opex)

    return formula(
        ratio,
        *(formula(func, revenue, gross, opex) for func in (numerator, denominator)),
    )


def _when_present(required: Measure, measure: Measure) -> Measure:
    """Return `measure` where `required` is not null, and null otherwise."""
    return formula(
        lambda required_col, value: F.when(required_col.isNotNull(), value),
        required,
        measure,
    )


CATALOG = build_catalog()
