"""Strict CSV line parsing. Spark's reader repairs bad quoting, which validation must report."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.columns import ColumnOrName, as_column

# RFC 4180 fields. The quantifiers are possessive, so a long field needs no backtracking stack.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_PLAIN_CONTENT = r'[^",\r\n]*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|{_PLAIN_CONTENT})'
_CONTENT_BEFORE_COMMA = rf'"?((?<="){_QUOTED_CONTENT}|{_PLAIN_CONTENT})"?,'


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def decimal_pattern(dtype: str) -> str:
    """Return a regex for plain numbers that fit a type such as decimal(18,2) without rounding."""
    precision, scale = map(int, re.findall(r"\d+", dtype))
    return rf"-?[0-9]{{1,{precision - scale}}}(\.[0-9]{{1,{scale}}})?"


def parse_decimal(text: ColumnOrName, dtype: str) -> Column:
    """Parse `text` as decimal type `dtype`. Text not matching `decimal_pattern` fails the job."""
    text = as_column(text)
    error = F.raise_error(F.concat(text, F.lit(f" is no plain {dtype}")))
    return F.when(~full_match(text, decimal_pattern(dtype)), error).otherwise(
        text.try_cast(dtype)
    )


def strip_carriage_return(line: ColumnOrName) -> Column:
    """Remove the single trailing carriage return left by a Windows (CRLF) line ending."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(record: ColumnOrName, num_fields: int) -> Column:
    """Split `record` into an array; null unless it has `num_fields` correctly quoted fields."""
    record = as_column(record)
    well_formed = full_match(record, rf"{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}")
    unquoted = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CONTENT_BEFORE_COMMA)
    )
    fields = F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))
    return F.when(well_formed, fields)


def get_field(fields: ColumnOrName, index: int) -> Column:
    """Return the field at 0-based `index` of a `split_fields` array, unescaping doubled quotes."""
    return F.replace(F.get(fields, index), F.lit('""'), F.lit('"'))
