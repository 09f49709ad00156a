"""Ordered arrays per group, built in two levels so a hot group is split.

Several results nest a partner's bookings (or an invoice's lines) into one
array sorted by date. Collecting and sorting a partner that holds a large share
of all bookings in one task would make that task the bottleneck. Instead the
rows are first collected and sorted per (group, bucket), where the bucket is a
calendar month of the sort date, in parallel across many tasks; the second
level only orders the month pieces of a group and concatenates them, which is
linear in the array it must produce anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_arrays(df: DataFrame, group: str, sort_col: str, tie_col: str, value: Column, name: str,
                   descending: bool = False, keep: Column | None = None) -> DataFrame:
    """Per ``group``: array of ``value`` ordered by (``sort_col``, ``tie_col``).

    ``sort_col`` is a date, timestamp or integer (integers are bucketed by
    ranges of 65,536 values); with ``descending`` its order is
    reversed while ``tie_col`` stays ascending; null sort values come last.
    ``keep`` filters the rows that enter the array (groups with no kept row get
    no output row; callers left-join and default to an empty array).
    """
    rows = df if keep is None else df.filter(keep)
    kind = dict(rows.dtypes)[sort_col]
    if kind == "date":
        point = F.datediff(F.col(sort_col), F.lit("1970-01-01").cast("date")).cast("bigint")
        bucket = (F.year(sort_col) * 12 + F.month(sort_col)).cast("bigint")
    elif kind in ("bigint", "int"):
        point = F.col(sort_col).cast("bigint")
        bucket = F.shiftright(point, 16)
    else:
        point = F.unix_micros(F.col(sort_col).cast("timestamp"))
        bucket = (F.year(sort_col) * 12 + F.month(sort_col)).cast("bigint")
    month = bucket
    sign = -1 if descending else 1
    last = F.lit(2 ** 62).cast("bigint")
    keyed = rows.select(
        group, F.coalesce(month * sign, last).alias("_bucket"),
        F.struct(F.coalesce(point * sign, last).alias("k1"), F.col(tie_col).alias("k2"), value.alias("v")).alias("_e"))
    pieces = keyed.groupBy(group, "_bucket").agg(F.sort_array(F.collect_list("_e")).alias("_piece"))
    whole = pieces.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct("_bucket", "_piece"))).alias("_pieces"))
    return whole.select(group, F.transform(F.flatten(F.transform("_pieces", lambda p: p["_piece"])),
                                           lambda e: e["v"]).alias(name))
