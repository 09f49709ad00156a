"""Ids for rows that requests create.

Requests name rows by id, also rows that don't exist. A new row must not answer to such a name, so its id is neither in
use nor mentioned by any request. It depends only on the request, the log and the rows in use, not on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_offset(api_requests: DataFrame, taken: DataFrame) -> DataFrame:
    """One row with ``offset``: added to any request's id, it gives an id that is free.

    ``taken`` holds the ids in use as ``id``. Every number in a path or body counts as named, whatever it stands for.
    Above the ids in use, numbers are divided into ranges as wide as the request ids; the first range without a named
    number is taken. That is the lowest one or follows a range with one, so ranges are never listed.
    """
    text = F.concat_ws(" ", "path", "body")
    named = api_requests.select(F.explode(F.regexp_extract_all(text, F.lit("([0-9]+)"))).alias("n")).select(
        F.col("n").try_cast("bigint").alias("n")).where("n is not null")
    top = taken.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("top"))
    width = api_requests.agg((F.coalesce(F.max("request_id"), F.lit(0)) + 1).cast("bigint").alias("width"))
    limits = top.crossJoin(width)
    used = named.crossJoin(F.broadcast(limits)).where("n > top").select(
        F.expr("(n - top - 1) div width").alias("range")).distinct()
    first = limits.sparkSession.range(1).select(F.col("id").alias("range"))
    free = first.unionByName(used.select((F.col("range") + 1).alias("range"))).join(used, "range", "left_anti")
    return free.agg(F.min("range").alias("range")).crossJoin(limits).select(
        (F.col("top") + 1 + F.col("range") * F.col("width")).alias("offset"))


def with_new_ids(rows: DataFrame, api_requests: DataFrame, taken: DataFrame, name: str = "id") -> DataFrame:
    """``rows`` (with their ``request_id``) and a free id for each, as column ``name``."""
    return rows.crossJoin(F.broadcast(free_offset(api_requests, taken))).withColumn(
        name, F.col("offset") + F.col("request_id")).drop("offset")
