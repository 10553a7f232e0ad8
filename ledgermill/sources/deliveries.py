"""External journal CSV files, validated per line so that a bad record does not fail the load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.columns import any_of, case_when
from ledgermill.functions.csv_fields import (
    decimal_pattern,
    get_field,
    full_match,
    split_fields,
    strip_carriage_return,
)
from ledgermill.model import POSTING_AMOUNT
from ledgermill.operators.numbering import add_row_numbers
from ledgermill.sources.schemas import JOURNAL, TEXT_LIMITS

# Regex patterns for dates, amounts, and fiscal years and periods. Dates in year 0 are invalid.
DATE_FORMAT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
AMOUNT_FORMAT = decimal_pattern(POSTING_AMOUNT)
PERIOD_FORMAT = r"[0-9]{1,4}"

HEADER_LINE = 1


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `file_name`, `line_no` and `line_text`. Large files are split."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    numbered = add_row_numbers(
        lines,
        "line_no",
        ["block", "position"],
        ["file_name"],
        keep=["file_name", "line_text"],
    )
    return numbered.select("file_name", "line_no", "line_text")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ten string fields and add the first rejection `reason`, if any.

    Fields are mapped by position and are not trimmed. IDs are not checked against master data.
    """
    # Wrap the split in a generator so it runs once, not once per reference in a downstream filter.
    fields = F.explode(F.array(split_fields("record", len(JOURNAL))))
    return (
        lines.withColumn("record", strip_carriage_return("line_text"))
        .withColumn("fields", fields)
        .withColumns(
            {name: get_field("fields", index) for index, name in enumerate(JOURNAL)}
        )
        .select(*lines.columns, *JOURNAL, _first_rejection_reason().alias("reason"))
    )


def is_accepted() -> Column:
    """Return a predicate for lines that passed validation.

    Header lines are neither accepted nor rejected.
    """
    return (F.col("line_no") != HEADER_LINE) & F.isnull("reason")


def is_rejected() -> Column:
    return (F.col("line_no") != HEADER_LINE) & F.isnotnull("reason")


def accepted_postings(validated: DataFrame) -> DataFrame:
    """Return the accepted lines cast to the journal schema, without deduplicating."""
    typed_columns = [F.col(name).cast(dtype) for name, dtype in JOURNAL.items()]
    return validated.where(is_accepted()).select(typed_columns)


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their file name, line number and rejection reason."""
    return validated.where(is_rejected()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def _first_rejection_reason() -> Column:
    is_date = full_match("posting_date", DATE_FORMAT) & F.isnotnull(
        F.try_to_date("posting_date")
    )
    text_columns = [name for name in JOURNAL if name in TEXT_LIMITS]
    rejection_rules = {
        "blank": F.col("record") == "",
        "shape": F.isnull("fields"),
        "missing": F.array_contains("fields", ""),
        "date": ~is_date,
        "amount": ~full_match("amount", AMOUNT_FORMAT),
        "period": ~full_match("fiscal_year", PERIOD_FORMAT)
        | ~full_match("fiscal_period", PERIOD_FORMAT),
        "too_long": any_of(F.length(name) > TEXT_LIMITS[name] for name in text_columns),
    }
    return case_when(
        (condition, reason) for reason, condition in rejection_rules.items()
    )
