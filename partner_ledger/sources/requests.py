"""The HTTP write-request log as a typed change feed.

Every admin screen, partner portal and API write arrives as a row of
``api_requests``. This module removes stored copies (one row per
``request_id``), classifies each row by method and path into a route, extracts
the path parameter and parses the JSON body once, as a ``map<string,string>``
(numbers keep their text, so ``1800.0`` stays ``'1800.0'``) plus a variant for
type checks. Operators then filter the routes they apply.

Order of application is (received_at, request_id); ``seq`` holds that pair as a
struct, which Spark compares field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partner_ledger.functions.parse import digits_to_long

# Routes of the write requests: (route, method, path pattern, path-parameter group).
ROUTES = (
    ("booking_api", "POST", r"^/api/bookings$", None),
    ("booking_portal", "POST", r"^/verification/submit-booking/([^/]+)$", 1),
    ("booking_admin", "POST", r"^/api/admin/bookings$", None),
    ("booking_update", "PUT", r"^/api/admin/bookings/([^/]+)$", 1),
    ("booking_delete", "DELETE", r"^/api/admin/bookings/([^/]+)$", 1),
    ("partner_insert", "POST", r"^/api/admin/partners$", None),
    ("partner_update", "PUT", r"^/api/admin/partners/([^/]+)$", 1),
    ("partner_delete", "DELETE", r"^/api/admin/partners/([^/]+)$", 1),
    ("submission", "POST", r"^/verification/([^/]+)$", 1),
    ("notification_read", "POST", r"^/api/notifications/([^/]+)/read$", 1),
    ("notification_read_all", "POST", r"^/api/notifications/read-all$", None),
    ("notification_delete", "DELETE", r"^/api/notifications/([^/]+)$", 1),
    ("template_patch", "PUT", r"^/api/email-templates/([^/]+)$", 1),
    ("note_add", "POST", r"^/api/partners/([^/]+)/notes$", 1),
    ("note_delete", "DELETE", r"^/api/notes/([^/]+)$", 1),
)

BOOKING_CHANNELS = {"booking_api": "api", "booking_portal": "portal", "booking_admin": "admin"}


def _route_column() -> Column:
    expr = None
    for route, method, pattern, _ in ROUTES:
        cond = (F.col("method") == method) & F.col("path").rlike(pattern)
        expr = F.when(cond, F.lit(route)) if expr is None else expr.when(cond, F.lit(route))
    return expr


def _param_column() -> Column:
    expr = None
    for route, _, pattern, group in ROUTES:
        if group is None:
            continue
        value = F.regexp_extract(F.col("path"), pattern, group)
        cond = F.col("route") == route
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def request_log(api_requests: DataFrame, routes: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct requests with ``route``, ``param``, ``param_id``, ``body_map``, ``body_var`` and ``seq``.

    ``routes`` restricts the result early, so a job reads and parses only the
    requests it applies. Copies of a request are identical rows, so any one of
    them may stand for it.
    """
    df = api_requests.select("request_id", "received_at", "method", "path", "body")
    if routes is not None:
        # A plain predicate on the method reaches the Parquet scan; the route regexes cannot.
        methods = sorted({method for route, method, _, _ in ROUTES if route in routes})
        df = df.filter(F.col("method").isin(methods))
    df = df.withColumn("route", _route_column())
    if routes is not None:
        df = df.filter(F.col("route").isin(list(routes)))
    df = df.dropDuplicates(["request_id"])
    return (df.withColumn("param", _param_column())
            .withColumn("param_id", digits_to_long(F.col("param")))
            .withColumn("body_map", F.from_json("body", "map<string,string>"))
            .withColumn("body_var", F.expr("try_parse_json(body)"))
            .withColumn("seq", F.struct("received_at", "request_id")))


def field(name: str) -> Column:
    """Text of a top-level body field (numbers as written), null if absent or null."""
    return F.element_at(F.col("body_map"), F.lit(name))


def field_kind(name: str) -> Column:
    """JSON type of a body field: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN', 'VOID', ... or null."""
    return F.expr(f"schema_of_variant(try_variant_get(body_var, '$.{name}'))")


def is_object() -> Column:
    """True when the body is a JSON object."""
    return F.col("body_map").isNotNull()


def is_string(name: str) -> Column:
    return F.coalesce(field_kind(name) == "STRING", F.lit(False))
