"""Suggest an account for each posting using a decision list (Yarowsky, 1994).

A posting's features are each word of its text and its cost centre (both combined with its
debit/credit side), the side alone, and a default feature shared by all postings. Each feature
seen in training maps to its most frequent account, and a posting's most reliable feature
determines the prediction. Each rule is a single row that a bookkeeper can interpret.

Texts and cost centres repeat often, but their combinations rarely do. The distinct values of
each are therefore scored once, separately, and the two results are joined back to the postings.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.columns import is_true
from ledgermill.functions.postings import is_actual
from ledgermill.operators.joins import skew_aware_join, sum_by_keys, union_all
from ledgermill.session import run_concurrently
from ledgermill.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}]+"


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0))


def _place(cost_center: Column) -> Column:
    """Return tokens for the cost centre, side-only (empty string) and default (null) features."""
    return F.array(F.concat(F.lit("at "), cost_center), F.lit(""), F.lit(None))


# Tokenizer for each source column. These columns and the side are the model's only inputs.
FEATURE_EXTRACTORS: dict[str, Callable[[Column], Column]] = {
    "posting_text": _words,
    "costcenter_id": _place,
}


def learn_account_rules(postings: DataFrame) -> DataFrame:
    """Learn a `suggested_account_id` and its `reliability` for each feature (`clue`).

    Reliability is smoothed by adding one to the denominator, so that a feature seen only once
    does not outrank a well-supported one.
    """
    keyed_postings = _with_join_keys(postings)
    partial_counts = union_all(
        _with_features(
            keyed_postings.groupBy(*_join_key_columns(source), "account_id").count(),
            source,
        ).select("clue", "account_id", "count")
        for source in FEATURE_EXTRACTORS
    )
    feature_counts = sum_by_keys(partial_counts, ["clue", "account_id"], ["count"])
    return feature_counts.groupBy("clue").agg(
        F.max(F.struct("count", "account_id"))["account_id"].alias(
            "suggested_account_id"
        ),
        (F.max("count") / (F.sum("count") + 1)).alias("reliability"),
    )


def suggest_accounts(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `suggested_account_id` to `postings`. It is null only if there are no rules."""
    keyed_postings = _with_join_keys(postings)
    scoring_jobs = (
        partial(_select_best_rules, keyed_postings, rules, source)
        for source in FEATURE_EXTRACTORS
    )
    rules_per_source = run_concurrently(postings.sparkSession, scoring_jobs)
    for source, source_rules in zip(FEATURE_EXTRACTORS, rules_per_source, strict=True):
        keyed_postings = skew_aware_join(
            keyed_postings, source_rules, _join_key_columns(source), "left"
        )
    best_rule = F.greatest(*(f"_rule_of_{source}" for source in FEATURE_EXTRACTORS))
    return keyed_postings.select(
        *postings.columns, best_rule.suggested_account_id.alias("suggested_account_id")
    )


def review_accounts(
    journal: DataFrame, accounts: DataFrame, training_cutoff: date
) -> DataFrame:
    """Suggest an account for each actual posting that is recent, undated or lacks a known account.

    The model is trained on all other actuals: those with a known account dated before
    `training_cutoff`. Output rows where `account_known` is true serve as a holdout set.
    """
    known_accounts = accounts.select("account_id", F.lit(True).alias("known"))
    actuals = skew_aware_join(
        journal.where(is_actual()), known_accounts, ["account_id"], "left"
    ).select(*journal.columns, F.isnotnull("known").alias("account_known"))
    is_training = is_true(
        F.col("account_known") & (F.col("posting_date") < training_cutoff)
    )
    rules = materialize(learn_account_rules(actuals.where(is_training)))
    return suggest_accounts(actuals.where(~is_training), rules)


def _with_join_keys(postings: DataFrame) -> DataFrame:
    """Add non-null copies of the side and feature source columns for use as join keys."""
    join_keys = {
        f"_{name}": F.ifnull(name, F.lit("")) for name in ("side", *FEATURE_EXTRACTORS)
    }
    return postings.withColumns(join_keys)


def _join_key_columns(source: str) -> list[str]:
    return ["_side", f"_{source}"]


def _with_features(df: DataFrame, source: str) -> DataFrame:
    tokens = df.withColumn(
        "token", F.explode(FEATURE_EXTRACTORS[source](F.col(f"_{source}")))
    )
    feature = F.ifnull(F.concat("_side", F.lit(": "), "token"), F.lit("any"))
    return tokens.withColumn("clue", feature)


def _select_best_rules(
    keyed_postings: DataFrame, rules: DataFrame, source: str
) -> DataFrame:
    """Select the most reliable rule for each distinct combination of `source` and side."""
    features = _with_features(
        keyed_postings.select(_join_key_columns(source)).distinct(), source
    )
    best_rule = F.max(F.struct("reliability", "suggested_account_id")).alias(
        f"_rule_of_{source}"
    )
    return materialize(
        skew_aware_join(features, rules, ["clue"])
        .groupBy(_join_key_columns(source))
        .agg(best_rule)
    )
