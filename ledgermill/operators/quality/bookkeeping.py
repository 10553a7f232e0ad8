"""Detect postings that load successfully but are likely bookkeeping errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import (
    to_decimal,
    negated_if,
    as_journal_total,
    sum_where,
)
from ledgermill.functions.dates import in_calendar
from ledgermill.functions.postings import is_actual, is_credit, is_debit
from ledgermill.model import DEFAULT_RULES, Rate, Rules
from ledgermill.operators.joins import skew_aware_join
from ledgermill.operators.mart.dimensions import classify_accounts
from ledgermill.operators.numbering import add_row_numbers
from ledgermill.sources.scratch import materialize

PEER_GROUP = ("account_id", "costcenter_id")

# Log-scale histogram bands, each 9% wider than the previous one. Fewer than 500 cover all amounts.
BANDS_PER_DOUBLING = 8

# Matches a voucher's last sequence of digits and any suffix.
NUMBER_AND_SUFFIX = r"(?<![0-9])([0-9]++)[^0-9]*+\z"


def period_cutoff(journal: DataFrame) -> DataFrame:
    """Summarise actuals whose fiscal period does not match their posting date.

    These cause discrepancies between reports by calendar month and margins by fiscal period.
    """
    return (
        journal.where(
            is_actual() & F.isnotnull("fiscal_year") & F.isnotnull("fiscal_period")
        )
        .withColumns({"year": F.year("posting_date"), "month": F.month("posting_date")})
        .where("fiscal_year <> year OR fiscal_period <> month")
        .groupBy("year", "month", "fiscal_year", "fiscal_period")
        .agg(
            F.count("*").alias("postings"),
            as_journal_total(F.zeroifnull(sum_where(is_credit(), "amount"))).alias(
                "credits"
            ),
            as_journal_total(F.zeroifnull(sum_where(is_debit(), "amount"))).alias(
                "debits"
            ),
        )
    )


def side_conflicts(
    journal: DataFrame, accounts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise actuals whose debit/credit flag contradicts the account sign, per account and year.

    The ledger ignores the flag. `ebit_effect` is the change in EBIT if the flag were used instead.
    """
    is_in_scope = (
        is_actual()
        & F.isnotnull("amount")
        & in_calendar("posting_date", rules.calendar)
    )
    side_totals = (
        journal.where(is_in_scope)
        .groupBy("account_id", F.year("posting_date").alias("year"), "side")
        .agg(F.count("*").alias("postings"), F.sum("amount").alias("amount"))
    )
    is_income = F.col("sign") > 0
    is_conflict = F.when(is_income, is_debit()).otherwise(is_credit())
    ebit_delta = negated_if(is_income, F.col("amount") * 2)
    return (
        side_totals.join(classify_accounts(accounts, rules.chart), "account_id")
        .groupBy("account_id", "year")
        .agg(
            F.sum("postings").alias("postings"),
            sum_where(is_conflict, "postings").alias("conflicts"),
            as_journal_total(sum_where(is_conflict, "amount")).alias("conflict_amount"),
            as_journal_total(sum_where(is_conflict, ebit_delta)).alias("ebit_effect"),
        )
        .where("conflicts > 0")
    )


def voucher_gaps(journal: DataFrame) -> DataFrame:
    """Find ranges of missing numbers in each voucher series, which may indicate a lost delivery.

    A voucher's number is its last sequence of digits, and its series is the preceding prefix.
    Suffixes such as "/NACHTRAG" are ignored. A voucher with no digits, or whose number has more
    than 18 significant digits, is reported in a separate row with only `unnumbered_voucher` set.

    This is a gaps-and-islands query. Each number n emits the boundaries n and n + 1, so a boundary
    emitted by only one distinct number starts or ends a consecutive range. Only those boundaries
    are sorted, and no series has to be processed in a single task.
    """
    full_match, digits = (
        F.regexp_extract("voucher", NUMBER_AND_SUFFIX, group) for group in (0, 1)
    )
    number = digits.try_cast("decimal(18,0)").cast("bigint")
    series = F.left(
        "voucher",
        F.length("voucher") - F.nvl2("number", F.length(full_match), F.lit(0)),
    )
    boundaries = materialize(
        journal.dropna(subset="voucher")
        .select("voucher", number.alias("number"))
        .select(series.alias("series"), "number")
        .select("*", F.explode(F.array("number", F.col("number") + 1)).alias("edge"))
        .groupBy("series", "edge")
        .agg(F.equal_null(F.min("number"), F.max("number")).alias("claimed_once"))
        .where("claimed_once")
        .drop("claimed_once")
    )
    # Range starts and ends alternate, so positions (2, 3), (4, 5), ... each delimit a gap.
    gaps = (
        add_row_numbers(
            boundaries.dropna(subset="edge"), "position", ["series", "edge"]
        )
        .groupBy("series", F.shiftright("position", 1))
        .agg(
            F.min("edge").alias("first_missing"),
            (F.max("edge") - 1).alias("last_missing"),
        )
        .select("series", "first_missing", "last_missing")
        .withColumn("missing", F.col("last_missing") - F.col("first_missing") + 1)
        .where("missing > 0")
    )
    unnumbered = boundaries.where(F.isnull("edge")).select(
        F.col("series").alias("unnumbered_voucher")
    )
    return gaps.unionByName(unnumbered, allowMissingColumns=True)


def unusual_postings(
    journal: DataFrame, factor: Rate = 20, min_rows: int = 12
) -> DataFrame:
    """Find actuals above `factor` times the exact median for their account and cost centre.

    A group needs at least `min_rows` positive amounts; even-sized groups use the lower median. To
    avoid sorting entire groups, a histogram locates the band containing the median, and counts per
    distinct amount in that band give the exact value. The second step only runs for groups whose
    maximum amount could be an outlier.
    """
    postings = (
        journal.where(is_actual() & (F.col("amount") > 0))
        .dropna(subset=PEER_GROUP)
        .select("voucher", "posting_date", *PEER_GROUP, "amount")
    )
    candidate_groups = (
        _find_median_bands(postings)
        .where(F.col("group_rows") >= min_rows)
        .where(F.col("highest") > F.col("band_lowest") * to_decimal(factor))
        .select(*PEER_GROUP, "band", "rank", "group_rows")
    )
    amounts_in_band = (
        skew_aware_join(postings, materialize(candidate_groups), PEER_GROUP)
        .where(_amount_band() == F.col("band"))
        .groupBy(
            *PEER_GROUP, F.col("amount").alias("median_amount"), "rank", "group_rows"
        )
        .count()
    )
    medians = _locate_rank(amounts_in_band, "median_amount").drop("rank", "count")
    return (
        skew_aware_join(postings, materialize(medians), PEER_GROUP)
        .where(F.col("amount") > F.col("median_amount") * to_decimal(factor))
        .select(*postings.columns, "median_amount", "group_rows")
    )


def _amount_band() -> Column:
    return F.floor(F.log2("amount") * BANDS_PER_DOUBLING)


def _find_median_bands(postings: DataFrame) -> DataFrame:
    """Find the `band` containing each group's median and the median's `rank` within that band."""
    group_window = Window.partitionBy(*PEER_GROUP).orderBy("band")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        postings.groupBy(*PEER_GROUP, _amount_band().alias("band"))
        .agg(
            F.count("*").alias("count"),
            F.min("amount").alias("band_lowest"),
            F.max("amount").alias("band_highest"),
        )
        .withColumn("group_rows", F.sum("count").over(full_window))
        .withColumn("highest", F.max("band_highest").over(full_window))
        .withColumn("rank", F.ceil(F.col("group_rows") / 2))
    )
    return _locate_rank(histogram, "band")


def _locate_rank(counts: DataFrame, order_col: str) -> DataFrame:
    """Return each group's row containing the `rank`-th posting, with `rank` relative to that row."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*PEER_GROUP).orderBy(order_col)
    )
    relative_ranks = counts.withColumn(
        "rank", F.col("rank") - (cumulative_count - F.col("count"))
    )
    return relative_ranks.where("rank BETWEEN 1 AND count")
