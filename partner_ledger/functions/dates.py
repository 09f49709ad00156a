"""Calendar expressions used across the ledger, all built-in and codegen'd."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value)).cast("date")


def lit_ts(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def month_start(d: Column) -> Column:
    return F.trunc(d, "MM")


def month_end(d: Column) -> Column:
    return F.last_day(d)


def month_key(d: Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(d, "yyyy-MM")


def long_date(d: Column) -> Column:
    """English long form such as 'March 5, 2026'."""
    return F.date_format(d, "MMMM d, yyyy")


def month_year(d: Column) -> Column:
    """Full month and year such as 'April 2026'."""
    return F.date_format(d, "MMMM yyyy")


def iso_date(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)
