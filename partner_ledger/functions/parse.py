"""Lenient parsers for values that arrive as text (CSV cells, JSON fields).

All return null instead of failing, so one bad row never aborts a job under
ANSI mode; callers turn the nulls into reject reasons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with at most two fractional digits, optionally signed.
PLAIN_MONEY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
# A plain decimal number of any scale.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DIGITS_PATTERN = r"^[0-9]+$"


def leading_int_text(value: Column) -> Column:
    """The leading optionally signed integer of a trimmed value, as text ('' if none)."""
    return F.regexp_extract(F.trim(value), r"^([+-]?[0-9]+)", 1)


def leading_int(value: Column) -> Column:
    """Leading integer as int: '12abc' is 12, '1,250' is 1, '3.9' is 3, blank or missing is 0.

    A value whose leading integer does not fit an int gives null.
    """
    text = F.coalesce(leading_int_text(value), F.lit(""))
    return F.when(text == "", F.lit(0)).otherwise(_try_int(text))


def _try_int(text: Column) -> Column:
    return text.try_cast("int")


def leading_int_in_range(value: Column) -> Column:
    """False when the value's leading integer lies outside the int range."""
    text = F.coalesce(leading_int_text(value), F.lit(""))
    return (text == "") | _try_int(text).isNotNull()


def plain_decimal(value: Column) -> Column:
    """Parse a plain decimal number into decimal(10,2) (rounded), else null."""
    text = F.trim(value)
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("decimal(38,10)").try_cast("decimal(10,2)"))


def iso_date(value: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, else null ('2026-02-31' is null)."""
    return F.when(value.rlike(ISO_DATE_PATTERN), F.try_to_date(value, "yyyy-MM-dd"))


def digits_to_long(value: Column) -> Column:
    """An all-digit text as bigint, else null."""
    return F.when(value.rlike(DIGITS_PATTERN), value.try_cast("bigint"))
