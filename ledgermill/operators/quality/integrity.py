"""Integrity checks that explain why the fact load silently drops postings.

A posting must pass six rules. `date`, `scenario` and `amount` are row-level validations;
`account`, `cost_center` and `product` check referential integrity against the master data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.arithmetic import money, as_journal_total, sum_where
from ledgermill.functions.columns import all_of, is_true
from ledgermill.functions.postings import validation_rules, passes_validation_rules
from ledgermill.model import DEFAULT_RULES, WEIGHT_TOTAL, Rules
from ledgermill.operators.joins import (
    join_totals,
    skew_aware_join,
    sum_by_keys,
    union_all,
)
from ledgermill.operators.mart.allocation import with_product_shares
from ledgermill.operators.mart.star import DIMENSION_TABLES, FACT_TABLE
from ledgermill.sizing import should_broadcast_ids, broadcast_if_small, is_small
from ledgermill.sources.scratch import materialize
from ledgermill.sources.store import Snapshot
from ledgermill.sources.tables import Books

# Maps each rule to the column it validates, in reporting order.
VALIDATED_COLUMNS = {
    "date": "posting_date",
    "account": "account_id",
    "cost_center": "costcenter_id",
    "scenario": "scenario_id",
    "amount": "amount",
    "product": "product_id",
}


def check_references(books: Books, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the posting count and unweighted total per violated rule and invalid value.

    A posting counts under every rule it violates. The journal is aggregated in one pass by account,
    cost centre and row-level violation, and only those aggregates are joined to the master data.
    """
    row_checks = validation_rules(rules.calendar)
    row_violations = (
        F.when(~is_true(passed), _violation_struct(rule))
        for rule, passed in row_checks.items()
    )
    candidates = F.array(
        _violation_struct("account"), _violation_struct("cost_center"), *row_violations
    )
    candidate_totals = materialize(
        books.journal.select("amount", F.inline(candidates))
        .where(F.isnotnull("rule_name"))
        .groupBy("rule_name", "bad_value")
        .agg(F.count("*").alias("postings"), F.sum("amount").alias("amount"))
    )

    per_account = candidate_totals.where(F.col("rule_name") == "account").select(
        F.col("bad_value").alias("account_id"), "postings", "amount"
    )
    shares = with_product_shares(
        per_account, books.product_weights, rules.overhead_product
    )
    per_product = shares.select(
        F.inline(F.array(_violation_struct("product"))), "postings", "amount"
    )
    master_tables = {
        "account": books.accounts,
        "cost_center": books.cost_centers,
        "product": books.products,
    }
    valid_keys = union_all(
        table.select(F.inline(F.array(_violation_struct(rule))))
        for rule, table in master_tables.items()
    )
    keys = ["rule_name", "bad_value"]
    violations = candidate_totals.unionByName(per_product).join(
        valid_keys, keys, "anti"
    )
    totals = sum_by_keys(violations, keys, ["postings", "amount"])
    return totals.withColumn("amount", as_journal_total("amount"))


def rejected_postings(books: Books, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return journal rows that produce no ledger rows, with the names of the rules they violate."""
    centers = _known_centers(books)
    postings = skew_aware_join(
        books.journal,
        centers,
        ["costcenter_id"],
        "left",
        small=should_broadcast_ids(centers),
    )
    checks = {
        **validation_rules(rules.calendar),
        "account": F.col("_account_known"),
        "cost_center": F.col("_center_known"),
    }
    is_accepted = all_of([*checks.values(), F.isnotnull("_known_weight")])
    checks["product"] = F.col("_products_known")
    violated_rules = F.array(
        *(F.when(~is_true(checks[rule]), rule) for rule in VALIDATED_COLUMNS)
    )
    return (
        _with_account_weights(postings, books, rules)
        .where(~is_true(is_accepted))
        .select(
            *books.journal.columns,
            F.array_compact(violated_rules).alias("broken_rules"),
        )
    )


def ledger_reconciliation(books: Books, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reconcile the journal total to the fact table total exactly, per scenario and year.

    journal_amount - dropped_amount + weight_gap - unknown_product_amount = fact_amount
    """
    keys = ["scenario_id", "year", "account_id", "_is_formal"]
    postings = books.journal.where(F.isnotnull("amount")).withColumns(
        {
            "year": F.year("posting_date"),
            "_is_formal": passes_validation_rules(rules.calendar),
        }
    )
    centers = _known_centers(books)
    if not is_small(centers):
        postings = sum_by_keys(postings, [*keys, "costcenter_id"], ["amount"])
    joined = postings.join(broadcast_if_small(centers), "costcenter_id", "left")
    account_totals = _with_account_weights(
        sum_by_keys(joined, [*keys, "_center_known"], ["amount"]), books, rules
    )

    is_accepted = is_true(
        F.col("_is_formal") & F.col("_account_known") & F.col("_center_known")
    )
    amount = as_journal_total("amount")
    weight = F.col("_weight")
    known_weight = F.zeroifnull("_known_weight")
    aggregates = {
        "journal_amount": F.sum(amount),
        "dropped_amount": sum_where(~is_accepted, amount),
        "weight_gap": sum_where(is_accepted, amount * (weight - 1)),
        "unknown_product_amount": sum_where(
            is_accepted, amount * (weight - known_weight)
        ),
        "fact_amount": sum_where(is_accepted, amount * known_weight),
    }
    return account_totals.groupBy("scenario_id", "year").agg(
        *(money(F.zeroifnull(expr)).alias(name) for name, expr in aggregates.items())
    )


def check_foreign_keys(mart: Snapshot) -> DataFrame:
    """Count the distinct and orphaned values of each foreign key in the stored fact table.

    Each check reads only its own key column, so every key column is scanned once overall.
    """
    fact = mart.read(FACT_TABLE)
    is_orphan = F.isnull("known")
    reports = []
    for key, dimension in DIMENSION_TABLES.items():
        dimension_keys = mart.read(dimension).select(key, F.lit(True).alias("known"))
        key_counts = fact.groupBy(key).count().join(dimension_keys, key, "left")
        reports.append(
            key_counts.agg(
                F.lit(key).alias("foreign_key"),
                F.count("*").alias("keys_used"),
                F.count_if(is_orphan).alias("orphan_keys"),
                F.zeroifnull(sum_where(is_orphan, "count")).alias("orphan_rows"),
            )
        )
    return union_all(reports).withColumn("ok", F.col("orphan_keys") == 0)


def _violation_struct(rule: str) -> Column:
    value = F.col(VALIDATED_COLUMNS[rule]).cast("string")
    return F.struct(F.lit(rule).alias("rule_name"), value.alias("bad_value"))


def _known_centers(books: Books) -> DataFrame:
    return books.cost_centers.select(
        "costcenter_id", F.lit(True).alias("_center_known")
    )


def _with_account_weights(df: DataFrame, books: Books, rules: Rules) -> DataFrame:
    """Add account-level allocation weights to `df` without splitting rows by product.

    `_weight` is the sum of the account's weights, and `_known_weight` the part assigned to known
    products, or null if there is none. `_account_known` and `_products_known` are validity flags.
    """
    products = books.products.select("product_id", F.lit(True).alias("known"))
    account_weights = (
        books.product_weights.join(products, "product_id", "left")
        .groupBy("account_id")
        .agg(
            F.sum("weight").alias("_weight"),
            sum_where(F.col("known"), "weight").alias("_known_weight"),
            F.every(F.isnotnull("known")).alias("_products_known"),
        )
    )
    accounts = books.accounts.select("account_id", F.lit(True).alias("_account_known"))
    overhead = books.products.agg(
        F.some(F.col("product_id") == rules.overhead_product).alias("_overhead_known")
    )
    df = skew_aware_join(df, accounts, ["account_id"], "left")
    df = skew_aware_join(
        df,
        account_weights,
        ["account_id"],
        "left",
        small=is_small(books.product_weights),
    )

    full_weight = F.lit(1).cast(WEIGHT_TOTAL)
    uses_overhead = F.isnull("_weight") & F.col("_overhead_known")
    return join_totals(df, overhead).withColumns(
        {
            "_weight": F.ifnull("_weight", full_weight),
            "_known_weight": F.when(uses_overhead, full_weight).otherwise(
                F.col("_known_weight")
            ),
            "_products_known": F.ifnull("_products_known", "_overhead_known"),
        }
    )
