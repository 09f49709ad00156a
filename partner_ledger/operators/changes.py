"""Admin changes from the request log, applied to snapshots as set operations.

The request log is a sequence, but most of its effects need no sequential
loop: "the first delete after the add finds the note" is a min over an order,
"the last edit wins" is a max_by, "present at that point" is a comparison of
request order with creation or deletion order. Each function returns the
per-request outcome and the new snapshot; nothing is updated in place.

The one truly sequential rule, unique partner emails under inserts and
updates, is resolved by iterating to a fixpoint (see ``upsert_partners``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partner_ledger.functions.parse import PLAIN_NUMBER_PATTERN, iso_date
from partner_ledger.operators.identity import with_new_ids
from partner_ledger.rules import BOOKING_STATUSES, COMMISSION_TYPES
from partner_ledger.session import materialize
from partner_ledger.sources.requests import field, is_object, is_string, request_log

# -- notes -----------------------------------------------------------------------------------------------------------


def note_outcomes(api_requests: DataFrame, partners: DataFrame) -> DataFrame:
    """Per note request: op, note_id, ok; plus seq, partner_id, note and received_at for adds."""
    req = request_log(api_requests, ("note_add", "note_delete"))
    known = partners.select(F.col("id").alias("_pid"))
    adds = (req.filter(F.col("route") == "note_add")
            .join(known, F.col("param_id") == F.col("_pid"), "left")
            .select("request_id", "received_at", "seq", F.lit("add").alias("op"),
                    F.col("request_id").alias("note_id"), F.col("param_id").alias("partner_id"),
                    field("note").alias("note"),
                    (is_object() & is_string("note") & F.col("_pid").isNotNull()).alias("ok")))
    good = adds.filter("ok").select(F.col("note_id"), F.col("seq").alias("_add_seq"))
    deletes = req.filter(F.col("route") == "note_delete").select(
        "request_id", "received_at", "seq", F.col("param_id").alias("note_id"))
    hits = deletes.join(good, "note_id", "inner").filter(F.col("seq") > F.col("_add_seq"))
    first = hits.groupBy("note_id").agg(F.min("seq").alias("_first"))
    dels = (deletes.join(first, "note_id", "left")
            .select("request_id", "received_at", "seq", F.lit("delete").alias("op"), "note_id",
                    F.lit(None).cast("bigint").alias("partner_id"), F.lit(None).cast("string").alias("note"),
                    F.coalesce(F.col("seq") == F.col("_first"), F.lit(False)).alias("ok")))
    return adds.unionByName(dels)


def update_notes(api_requests: DataFrame, partners: DataFrame) -> DataFrame:
    return note_outcomes(api_requests, partners).select("request_id", "op", "note_id", "ok")


def surviving_notes(api_requests: DataFrame, partners: DataFrame) -> DataFrame:
    """The notes table after all requests: id, partner_id, note, created_by, created_at."""
    out = note_outcomes(api_requests, partners)
    removed = out.filter((F.col("op") == "delete") & F.col("ok")).select("note_id")
    return (out.filter((F.col("op") == "add") & F.col("ok")).join(removed, "note_id", "left_anti")
            .select(F.col("note_id").alias("id"), "partner_id", "note", F.lit("admin").alias("created_by"),
                    F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at")))


NOTES_CTE = """r AS (
  SELECT DISTINCT ON (request_id) request_id, received_at, method, path, body FROM api_requests
), adds AS (
  SELECT r.request_id AS note_id, r.received_at, CAST(regexp_extract(r.path, '^/api/partners/([0-9]+)/notes$', 1) AS BIGINT)
         AS partner_id, try_cast(r.body AS JSON) ->> 'note' AS note
  FROM r JOIN partners p ON p.id = try_cast(regexp_extract(r.path, '^/api/partners/([0-9]+)/notes$', 1) AS BIGINT)
  WHERE r.method = 'POST' AND regexp_matches(r.path, '^/api/partners/[0-9]+/notes$')
    AND COALESCE(json_type(try_cast(r.body AS JSON)) = 'OBJECT', false)
    AND COALESCE(json_type(try_cast(r.body AS JSON), '$.note') = 'VARCHAR', false)
), dels AS (
  SELECT request_id, received_at, try_cast(regexp_extract(path, '^/api/notes/([0-9]+)$', 1) AS BIGINT) AS note_id
  FROM r WHERE method = 'DELETE' AND regexp_matches(path, '^/api/notes/[^/]+$')
), alive AS (
  SELECT a.* FROM adds a WHERE NOT EXISTS (
    SELECT 1 FROM dels d WHERE d.note_id = a.note_id AND (d.received_at, d.request_id) > (a.received_at, a.note_id))
)"""

NOTES_FEED_SQL = f"""
WITH {NOTES_CTE}
SELECT CAST(row_number() OVER (ORDER BY a.received_at DESC, a.note_id DESC) AS INTEGER) AS rank, a.note_id,
       a.partner_id, p.name AS partner_name, a.note, 'admin' AS created_by, a.received_at AS created_at
FROM alive a JOIN partners p ON p.id = a.partner_id
ORDER BY a.received_at DESC, a.note_id DESC LIMIT 50
"""

PARTNER_NOTES_SQL = f"""
WITH {NOTES_CTE}
SELECT note_id, partner_id, note, 'admin' AS created_by, received_at AS created_at FROM alive WHERE partner_id = 1
ORDER BY created_at DESC, note_id DESC
"""


def notes_feed(notes: DataFrame, partners: DataFrame, limit: int = 50) -> DataFrame:
    """The newest ``limit`` notes with partner name and 1-based rank."""
    order = [F.col("created_at").desc(), F.col("id").desc()]
    top = notes.orderBy(*order).limit(limit)
    return (top.join(partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name")),
                     "partner_id", "left")
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", F.col("id").alias("note_id"), "partner_id", "partner_name", "note", "created_by",
                    "created_at"))


def partner_notes(notes: DataFrame, partner_id: int) -> DataFrame:
    return (notes.filter(F.col("partner_id") == partner_id)
            .select(F.col("id").alias("note_id"), "partner_id", "note", "created_by", "created_at")
            .orderBy(F.col("created_at").desc(), F.col("note_id").desc()))


UPDATE_NOTES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, received_at, method, path, body FROM api_requests
), adds AS (
  SELECT r.request_id, r.received_at, 'add' AS op, r.request_id AS note_id,
         COALESCE(json_type(try_cast(r.body AS JSON)) = 'OBJECT', false)
           AND COALESCE(json_type(try_cast(r.body AS JSON), '$.note') = 'VARCHAR', false)
           AND p.id IS NOT NULL AS ok
  FROM r LEFT JOIN partners p
    ON p.id = try_cast(regexp_extract(r.path, '^/api/partners/([0-9]+)/notes$', 1) AS BIGINT)
  WHERE r.method = 'POST' AND regexp_matches(r.path, '^/api/partners/[^/]+/notes$')
), dels AS (
  SELECT request_id, received_at, 'delete' AS op,
         try_cast(regexp_extract(path, '^/api/notes/([0-9]+)$', 1) AS BIGINT) AS note_id
  FROM r WHERE method = 'DELETE' AND regexp_matches(path, '^/api/notes/[^/]+$')
), hits AS (
  SELECT d.note_id, arg_min(d.request_id, (d.received_at, d.request_id)) AS first_request
  FROM dels d JOIN adds a ON a.note_id = d.note_id AND a.ok
  WHERE (d.received_at, d.request_id) > (a.received_at, a.request_id) GROUP BY d.note_id
)
SELECT request_id, op, note_id, ok FROM adds
UNION ALL
SELECT d.request_id, d.op, d.note_id, COALESCE(d.request_id = h.first_request, false) AS ok
FROM dels d LEFT JOIN hits h ON h.note_id = d.note_id
"""

# -- notifications ---------------------------------------------------------------------------------------------------


def update_notifications(api_requests: DataFrame, notifications: DataFrame) -> DataFrame:
    """Final read state of every notification not deleted by the request log.

    A request touches a notification only once it exists (created_at <=
    received_at). Deletion removes it for good, so the final read flag is the
    stored flag or any read / read-all request at or after its creation.
    """
    req = request_log(api_requests, ("notification_read", "notification_read_all", "notification_delete"))
    n = notifications.select("id", "is_read", "created_at")
    by_id = req.filter(F.col("route") != "notification_read_all").select(
        "route", "received_at", F.col("param_id").alias("id"))
    touched = (by_id.join(n.select("id", "created_at"), "id", "inner")
               .filter(F.col("received_at") >= F.col("created_at"))
               .groupBy("id").agg(F.count_if(F.col("route") == "notification_delete").alias("_deletes"),
                                  F.count_if(F.col("route") == "notification_read").alias("_reads")))
    last_all = req.filter(F.col("route") == "notification_read_all").agg(F.max("received_at").alias("_last_all"))
    out = n.join(touched, "id", "left").crossJoin(F.broadcast(last_all))
    read = (F.col("is_read") | F.coalesce(F.col("_reads") > 0, F.lit(False))
            | F.coalesce(F.col("_last_all") >= F.col("created_at"), F.lit(False)))
    return (out.filter(F.coalesce(F.col("_deletes"), F.lit(0)) == 0)
            .select("id", read.alias("is_read")))


UPDATE_NOTIFICATIONS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, received_at, method, path FROM api_requests
), reads AS (
  SELECT received_at, try_cast(regexp_extract(path, '^/api/notifications/([0-9]+)/read$', 1) AS BIGINT) AS id
  FROM r WHERE method = 'POST' AND regexp_matches(path, '^/api/notifications/[^/]+/read$')
), dels AS (
  SELECT received_at, try_cast(regexp_extract(path, '^/api/notifications/([0-9]+)$', 1) AS BIGINT) AS id
  FROM r WHERE method = 'DELETE' AND regexp_matches(path, '^/api/notifications/[^/]+$')
), alls AS (
  SELECT max(received_at) AS t FROM r WHERE method = 'POST' AND path = '/api/notifications/read-all'
)
SELECT n.id, n.is_read
       OR EXISTS (SELECT 1 FROM reads x WHERE x.id = n.id AND x.received_at >= n.created_at)
       OR COALESCE((SELECT t FROM alls) >= n.created_at, false) AS is_read
FROM notifications n
WHERE NOT EXISTS (SELECT 1 FROM dels d WHERE d.id = n.id AND d.received_at >= n.created_at)
"""

# -- templates -------------------------------------------------------------------------------------------------------

TEMPLATE_FIELDS = ("name", "description", "subject", "html_body", "variables", "is_active", "send_trigger",
                   "send_delay_days")


def patch_templates_full(api_requests: DataFrame, templates: DataFrame) -> DataFrame:
    """The templates snapshot after all partial edits; a null or absent field keeps the stored value."""
    req = (request_log(api_requests, ("template_patch",)).filter(is_object())
           .select(F.col("param").alias("template_key"), "seq", "received_at", "body_map"))
    aggs = [F.max("seq").alias("_last")]
    for name in TEMPLATE_FIELDS:
        value = F.element_at(F.col("body_map"), F.lit(name))
        aggs.append(F.max_by(value, F.when(value.isNotNull(), F.col("seq"))).alias("_" + name))
    edits = req.groupBy("template_key").agg(*aggs)
    t = templates.join(edits, "template_key", "left")
    parsed = {
        "variables": F.from_json(F.col("_variables"), T.ArrayType(T.StringType())),
        "is_active": F.col("_is_active").try_cast("boolean"),
        "send_delay_days": F.col("_send_delay_days").try_cast("int"),
    }
    cols = []
    for c in templates.columns:
        if c in TEMPLATE_FIELDS:
            new = parsed.get(c, F.col("_" + c))
            cols.append(F.coalesce(new, F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("_last.received_at"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return t.select(*cols)


def patch_templates(api_requests: DataFrame, templates: DataFrame) -> DataFrame:
    return patch_templates_full(api_requests, templates).select("template_key", "subject", "html_body", "is_active",
                                                                "updated_at")


PATCH_TEMPLATES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, received_at, regexp_extract(path, '^/api/email-templates/([^/]+)$', 1)
         AS template_key, try_cast(body AS JSON) AS j
  FROM api_requests WHERE method = 'PUT' AND regexp_matches(path, '^/api/email-templates/[^/]+$')
), o AS (SELECT * FROM r WHERE json_type(j) = 'OBJECT'),
e AS (
  SELECT template_key, max(received_at) AS last_at,
         arg_max(j ->> 'subject', (received_at, request_id)) FILTER (WHERE j ->> 'subject' IS NOT NULL) AS subject,
         arg_max(j ->> 'html_body', (received_at, request_id)) FILTER (WHERE j ->> 'html_body' IS NOT NULL) AS html_body,
         arg_max(j ->> 'is_active', (received_at, request_id)) FILTER (WHERE j ->> 'is_active' IS NOT NULL) AS is_active
  FROM o GROUP BY template_key
)
SELECT t.template_key, COALESCE(e.subject, t.subject) AS subject, COALESCE(e.html_body, t.html_body) AS html_body,
       COALESCE(try_cast(e.is_active AS BOOLEAN), t.is_active) AS is_active, COALESCE(e.last_at, t.updated_at) AS updated_at
FROM email_templates t LEFT JOIN e ON e.template_key = t.template_key
"""

# -- bookings --------------------------------------------------------------------------------------------------------


def _money_or_null(text_col):
    """Numeric text as decimal(10,2); 0 becomes null; non-numeric gives null and a flag."""
    t = F.trim(text_col)
    value = F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("decimal(38,10)").try_cast("decimal(10,2)"))
    return F.nullif(value, F.lit(0).cast("decimal(10,2)")), t.isNotNull() & ~t.rlike(PLAIN_NUMBER_PATTERN)


def booking_edit_outcomes(api_requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per booking PUT: booking_id, accepted and the new values; deletes make a booking unknown afterwards."""
    req = request_log(api_requests, ("booking_update", "booking_delete"))
    puts = req.filter(F.col("route") == "booking_update").select(
        "request_id", "received_at", "seq", F.col("param_id").alias("booking_id"), "body_map", "body_var")
    first_delete = (req.filter(F.col("route") == "booking_delete")
                    .groupBy(F.col("param_id").alias("booking_id")).agg(F.min("seq").alias("_deleted_at")))
    existing = bookings.select(F.col("id").alias("booking_id"), F.lit(True).alias("_exists"))
    expected, expected_bad = _money_or_null(field("expected_net_revenue"))
    final, _ = _money_or_null(field("final_net_revenue"))
    date = iso_date(field("retreat_date"))
    status = field("status")
    known = F.col("_exists").isNotNull() & (F.col("_deleted_at").isNull() | (F.col("seq") < F.col("_deleted_at")))
    accepted = (is_object() & known & field("guest_name").isNotNull() & date.isNotNull()
                & F.coalesce(status.isin(*BOOKING_STATUSES), F.lit(False)) & expected.isNotNull() & ~expected_bad)
    return (puts.join(existing, "booking_id", "left").join(first_delete, "booking_id", "left")
            .select("request_id", "received_at", "seq", "booking_id", accepted.alias("accepted"),
                    F.when(accepted, field("guest_name")).alias("guest_name"),
                    F.when(accepted, date).alias("retreat_date"),
                    F.when(accepted, status).alias("status"),
                    F.when(accepted, expected).alias("expected_net_revenue"),
                    F.when(accepted, final).alias("final_net_revenue")))


def update_bookings(api_requests: DataFrame, bookings: DataFrame) -> DataFrame:
    return booking_edit_outcomes(api_requests, bookings).select(
        "request_id", "booking_id", "accepted", "status", "expected_net_revenue", "final_net_revenue")


def update_bookings_snapshot(api_requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings after the edits (last accepted edit wins) and deletions."""
    edits = (booking_edit_outcomes(api_requests, bookings).filter("accepted")
             .groupBy(F.col("booking_id").alias("id")).agg(F.max_by(F.struct(
                 "guest_name", "retreat_date", "status", "expected_net_revenue", "final_net_revenue", "received_at"),
                 F.col("seq")).alias("e")))
    deleted = (request_log(api_requests, ("booking_delete",)).select(F.col("param_id").alias("id")))
    b = bookings.join(deleted, "id", "left_anti").join(edits, "id", "left")
    hit = F.col("e").isNotNull()
    replaced = ("guest_name", "retreat_date", "status", "expected_net_revenue", "final_net_revenue")
    return b.select(*[
        F.when(hit, F.col("e." + c)).otherwise(F.col(c)).alias(c) if c in replaced else
        F.when(hit, F.col("e.received_at")).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c)
        for c in bookings.columns])


UPDATE_BOOKINGS_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, received_at, method, path, body FROM api_requests
), puts AS (
  SELECT request_id, received_at, try_cast(regexp_extract(path, '^/api/admin/bookings/([0-9]+)$', 1) AS BIGINT)
         AS booking_id, try_cast(body AS JSON) AS j
  FROM r WHERE method = 'PUT' AND regexp_matches(path, '^/api/admin/bookings/[^/]+$')
), dels AS (
  SELECT try_cast(regexp_extract(path, '^/api/admin/bookings/([0-9]+)$', 1) AS BIGINT) AS booking_id,
         min((received_at, request_id)) AS first_del
  FROM r WHERE method = 'DELETE' AND regexp_matches(path, '^/api/admin/bookings/[^/]+$') GROUP BY 1
), v AS (
  SELECT p.*, COALESCE(json_type(j) = 'OBJECT', false) AS ok,
         b.id IS NOT NULL AND (d.first_del IS NULL OR (p.received_at, p.request_id) < d.first_del) AS known,
         trim(j ->> 'expected_net_revenue') AS et, trim(j ->> 'final_net_revenue') AS ft,
         j ->> 'retreat_date' AS rd, j ->> 'status' AS st, j ->> 'guest_name' AS g
  FROM puts p LEFT JOIN retreat_bookings b ON b.id = p.booking_id LEFT JOIN dels d ON d.booking_id = p.booking_id
), w AS (
  SELECT *, nullif(CASE WHEN regexp_matches(et, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                        THEN try_cast(et AS DECIMAL(10,2)) END, 0) AS e,
         nullif(CASE WHEN regexp_matches(ft, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                     THEN try_cast(ft AS DECIMAL(10,2)) END, 0) AS f,
         CASE WHEN regexp_matches(rd, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_cast(rd AS DATE) END AS d
  FROM v
), a AS (
  SELECT *, ok AND known AND g IS NOT NULL AND d IS NOT NULL
            AND COALESCE(st IN ('scheduled', 'completed', 'canceled', 'rescheduled'), false) AND e IS NOT NULL AS accepted
  FROM w
)
SELECT request_id, booking_id, accepted, CASE WHEN accepted THEN st END AS status,
       CASE WHEN accepted THEN e END AS expected_net_revenue, CASE WHEN accepted THEN f END AS final_net_revenue
FROM a
"""


def _first_effective_delete(api_requests: DataFrame, route: str, existing_ids: DataFrame) -> DataFrame:
    """Per delete request: target id, seq, and whether it found the row (first delete of an existing id)."""
    req = request_log(api_requests, (route,)).select("request_id", "seq", F.col("param_id").alias("target"))
    first = req.groupBy("target").agg(F.min("seq").alias("_first"))
    return (req.join(first, "target", "left").join(existing_ids.select(F.col("id").alias("target"),
                                                                       F.lit(True).alias("_exists")), "target", "left")
            .select("request_id", "seq", "target",
                    (F.coalesce(F.col("_exists"), F.lit(False)) & (F.col("seq") == F.col("_first"))).alias("existed")))


def delete_bookings(api_requests: DataFrame, bookings: DataFrame, line_items: DataFrame,
                    notifications: DataFrame, email_log: DataFrame) -> dict[str, DataFrame]:
    """Remove bookings with their line items and notifications; unlink the email log; keep invoices."""
    reqs = _first_effective_delete(api_requests, "booking_delete", bookings)
    gone = materialize(reqs.filter("existed").select(F.col("target").alias("booking_id"), "request_id"))
    li = line_items.join(gone, "booking_id", "left")
    nt = notifications.join(gone.withColumnRenamed("booking_id", "related_booking_id"), "related_booking_id", "left")
    el = email_log.join(gone.withColumnRenamed("booking_id", "related_booking_id"), "related_booking_id", "left")
    counts_li = li.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("line_items_removed"))
    counts_nt = nt.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("notifications_removed"))
    counts_el = el.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("email_links_cleared"))
    zero = F.lit(0).cast("bigint")
    report = (reqs.join(counts_li, "request_id", "left").join(counts_nt, "request_id", "left")
              .join(counts_el, "request_id", "left")
              .select("request_id", F.col("target").alias("booking_id"), "existed",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("line_items_removed", "notifications_removed", "email_links_cleared")]))
    new_el = el.select(*[F.when(F.col("request_id").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col(c))
                         .alias(c) if c == "related_booking_id" else F.col(c) for c in email_log.columns])
    return {
        "report": report,
        "retreat_bookings": bookings.join(gone.select(F.col("booking_id").alias("id")), "id", "left_anti"),
        "invoice_line_items": li.filter(F.col("request_id").isNull()).select(*line_items.columns),
        "notifications": nt.filter(F.col("request_id").isNull()).select(*notifications.columns),
        "email_log": new_el,
    }


DELETE_BOOKINGS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, received_at,
         try_cast(regexp_extract(path, '^/api/admin/bookings/([0-9]+)$', 1) AS BIGINT) AS booking_id
  FROM api_requests WHERE method = 'DELETE' AND regexp_matches(path, '^/api/admin/bookings/[^/]+$')
), f AS (
  SELECT r.*, b.id IS NOT NULL AND (received_at, request_id) = min((received_at, request_id))
         OVER (PARTITION BY booking_id) AS existed
  FROM r LEFT JOIN retreat_bookings b ON b.id = r.booking_id
)
SELECT request_id, booking_id, existed,
       CASE WHEN existed THEN (SELECT count(*) FROM invoice_line_items l WHERE l.booking_id = f.booking_id) ELSE 0 END
         AS line_items_removed,
       CASE WHEN existed THEN (SELECT count(*) FROM notifications n WHERE n.related_booking_id = f.booking_id) ELSE 0 END
         AS notifications_removed,
       CASE WHEN existed THEN (SELECT count(*) FROM email_log e WHERE e.related_booking_id = f.booking_id) ELSE 0 END
         AS email_links_cleared
FROM f
"""

# -- partners --------------------------------------------------------------------------------------------------------


def delete_partners(api_requests: DataFrame, partners: DataFrame, bookings: DataFrame, invoices: DataFrame,
                    line_items: DataFrame, forms: DataFrame, traffic: DataFrame, notifications: DataFrame,
                    email_log: DataFrame) -> dict[str, DataFrame]:
    """Remove partners with everything that depends on them; count per request.

    A row reachable from several deleted partners is charged to the earliest
    request that removes it, so counts add up to the rows removed.
    """
    reqs = _first_effective_delete(api_requests, "partner_delete", partners)
    gone = materialize(reqs.filter("existed").select(
        F.col("target").alias("_pid"), F.col("request_id").alias("_rid"), F.col("seq").alias("_seq")))

    def owned(df: DataFrame, key: str) -> DataFrame:
        return df.join(gone, F.col(key) == F.col("_pid"), "left")

    b = owned(bookings, "partner_id")
    i = owned(invoices, "partner_id")
    f = owned(forms, "partner_id")
    t = owned(traffic, "partner_id")
    e = owned(email_log, "partner_id")
    removed_b = (
        b.filter(F.col("_rid").isNotNull()).select(F.col("id").alias("_bid"), F.col("_seq").alias("_bseq")))
    removed_i = (
        i.filter(F.col("_rid").isNotNull()).select(F.col("id").alias("_iid"), F.col("_seq").alias("_iseq")))
    seq_to_rid = gone.select(F.col("_seq").alias("_rseq"), F.col("_rid").alias("_rrid"))

    def earliest(*cols):
        return F.least(*cols)

    li = (line_items.join(removed_i, F.col("invoice_id") == F.col("_iid"), "left")
          .join(removed_b, F.col("booking_id") == F.col("_bid"), "left")
          .withColumn("_seq", earliest(F.col("_iseq"), F.col("_bseq"))))
    by_partner = gone.select(F.col("_pid").alias("_npid"), F.col("_seq").alias("_pseq"))
    nt = (notifications.join(by_partner, F.col("related_partner_id") == F.col("_npid"), "left")
          .join(removed_b, F.col("related_booking_id") == F.col("_bid"), "left")
          .join(removed_i, F.col("related_invoice_id") == F.col("_iid"), "left")
          .withColumn("_seq", earliest(F.col("_pseq"), F.col("_bseq"), F.col("_iseq"))))

    # Every removed row, tagged with what it is and the request that removed it; one aggregate counts them all.
    # Removed bookings and invoices are counted from the sets already materialised above, not rescanned.
    removed = [
        (removed_b, "_bseq", "bookings_removed"),
        (removed_i, "_iseq", "invoices_removed"),
        (li.filter(F.col("_seq").isNotNull()), "_seq", "line_items_removed"),
        (f.filter(F.col("_rid").isNotNull()), "_seq", "forms_removed"),
        (t.filter(F.col("_rid").isNotNull()), "_seq", "traffic_removed"),
        (nt.filter(F.col("_seq").isNotNull()), "_seq", "notifications_removed"),
        (e.filter(F.col("_rid").isNotNull()), "_seq", "email_log_removed"),
    ]
    names = [name for _, _, name in removed]
    tagged = None
    for df, seq_col, name in removed:
        part = df.select(F.col(seq_col).alias("_cseq"), F.lit(name).alias("_kind"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = (tagged.groupBy("_cseq").agg(*[F.count_if(F.col("_kind") == n).alias(n) for n in names])
              .join(seq_to_rid, F.col("_cseq") == F.col("_rseq")).select(F.col("_rrid").alias("request_id"), *names))
    zero = F.lit(0).cast("bigint")
    report = (reqs.select("request_id", F.col("target").alias("partner_id"), "existed")
              .join(counts, "request_id", "left")
              .select("request_id", "partner_id", "existed", *[F.coalesce(n, zero).alias(n) for n in names]))
    keep = F.col("_rid").isNull()
    return {
        "report": report,
        "partners": partners.join(gone.select(F.col("_pid").alias("id")), "id", "left_anti"),
        "retreat_bookings": b.filter(keep).select(*bookings.columns),
        "invoices": i.filter(keep).select(*invoices.columns),
        "invoice_line_items": li.filter(F.col("_seq").isNull()).select(*line_items.columns),
        "verification_forms": f.filter(keep).select(*forms.columns),
        "traffic_reports": t.filter(keep).select(*traffic.columns),
        "notifications": nt.filter(F.col("_seq").isNull()).select(*notifications.columns),
        "email_log": _unlink_email_log(e.filter(keep).select(*email_log.columns), removed_b, removed_i),
    }


def _unlink_email_log(email_log: DataFrame, removed_bookings: DataFrame, removed_invoices: DataFrame) -> DataFrame:
    """Other partners' log rows keep their row but lose links to removed bookings and invoices."""
    gone_b = removed_bookings.select(F.col("_bid").alias("related_booking_id"), F.lit(True).alias("_gb"))
    gone_i = removed_invoices.select(F.col("_iid").alias("related_invoice_id"), F.lit(True).alias("_gi"))
    j = email_log.join(gone_b, "related_booking_id", "left").join(gone_i, "related_invoice_id", "left")
    return j.select(*[
        F.when(F.col("_gb"), F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c) if c == "related_booking_id" else
        F.when(F.col("_gi"), F.lit(None).cast("bigint")).otherwise(F.col(c)).alias(c) if c == "related_invoice_id" else
        F.col(c) for c in email_log.columns])


DELETE_PARTNERS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, received_at,
         try_cast(regexp_extract(path, '^/api/admin/partners/([0-9]+)$', 1) AS BIGINT) AS partner_id
  FROM api_requests WHERE method = 'DELETE' AND regexp_matches(path, '^/api/admin/partners/[^/]+$')
), f AS (
  SELECT r.*, p.id IS NOT NULL AND (received_at, request_id) = min((received_at, request_id))
         OVER (PARTITION BY partner_id) AS existed
  FROM r LEFT JOIN partners p ON p.id = r.partner_id
), g AS (SELECT partner_id, request_id, (received_at, request_id) AS s FROM f WHERE existed),
rb AS (SELECT b.id, g.s FROM retreat_bookings b JOIN g ON g.partner_id = b.partner_id),
ri AS (SELECT i.id, g.s FROM invoices i JOIN g ON g.partner_id = i.partner_id),
li AS (
  SELECT l.id, least(ri.s, rb.s) AS s FROM invoice_line_items l LEFT JOIN ri ON ri.id = l.invoice_id
  LEFT JOIN rb ON rb.id = l.booking_id WHERE ri.s IS NOT NULL OR rb.s IS NOT NULL
),
nt AS (
  SELECT n.id, least(g.s, rb.s, ri.s) AS s FROM notifications n LEFT JOIN g ON g.partner_id = n.related_partner_id
  LEFT JOIN rb ON rb.id = n.related_booking_id LEFT JOIN ri ON ri.id = n.related_invoice_id
  WHERE g.s IS NOT NULL OR rb.s IS NOT NULL OR ri.s IS NOT NULL
)
SELECT f.request_id, f.partner_id, f.existed,
       (SELECT count(*) FROM rb WHERE rb.s = (f.received_at, f.request_id)) AS bookings_removed,
       (SELECT count(*) FROM ri WHERE ri.s = (f.received_at, f.request_id)) AS invoices_removed,
       (SELECT count(*) FROM li WHERE li.s = (f.received_at, f.request_id)) AS line_items_removed,
       CASE WHEN f.existed THEN (SELECT count(*) FROM verification_forms x WHERE x.partner_id = f.partner_id) ELSE 0 END
         AS forms_removed,
       CASE WHEN f.existed THEN (SELECT count(*) FROM traffic_reports x WHERE x.partner_id = f.partner_id) ELSE 0 END
         AS traffic_removed,
       (SELECT count(*) FROM nt WHERE nt.s = (f.received_at, f.request_id)) AS notifications_removed,
       CASE WHEN f.existed THEN (SELECT count(*) FROM email_log x WHERE x.partner_id = f.partner_id) ELSE 0 END
         AS email_log_removed
FROM f
"""


def _partner_requests(api_requests: DataFrame, partners: DataFrame) -> DataFrame:
    """Partner inserts and updates with static validation and parsed values; each insert has a free id."""
    req = with_new_ids(request_log(api_requests, ("partner_insert", "partner_update")), api_requests, partners, "new_id")
    insert = F.col("route") == "partner_insert"
    rate_t = F.trim(field("commission_rate"))
    flat_t = F.trim(field("flat_rate_amount"))
    rate = rate_t.try_cast("decimal(38,10)").try_cast("decimal(5,2)")
    flat = flat_t.try_cast("decimal(38,10)").try_cast("decimal(10,2)")
    ctype = field("commission_type")
    name, email = field("name"), field("email")
    numbers_ok = ((rate_t.isNull() | (rate_t.rlike(PLAIN_NUMBER_PATTERN) & rate.isNotNull()))
                  & (flat_t.isNull() | (flat_t.rlike(PLAIN_NUMBER_PATTERN) & flat.isNotNull())))
    names_ok = F.when(insert, F.coalesce((name != "") & (email != ""), F.lit(False))) \
        .otherwise(name.isNotNull() & email.isNotNull())
    type_ok = ctype.isNull() | F.coalesce(ctype.isin(*COMMISSION_TYPES), F.lit(False))
    static_ok = is_object() & names_ok & numbers_ok & type_ok
    static_reason = (F.when(~is_object(), F.lit("body is not a JSON object"))
                     .when(~F.coalesce(names_ok, F.lit(False)), F.lit("name and email are required"))
                     .when(~F.coalesce(numbers_ok, F.lit(False)), F.lit("rate or amount is not a number"))
                     .when(~type_ok, F.lit("commission_type is not valid")))
    return req.select(
        "request_id", "received_at", "seq",
        F.when(insert, F.lit("insert")).otherwise(F.lit("update")).alias("op"),
        F.when(insert, F.col("new_id")).otherwise(F.col("param_id")).alias("partner_id"),
        static_ok.alias("static_ok"), static_reason.alias("static_reason"), name.alias("name"), email.alias("email"),
        field("contact_info").alias("contact_info"),
        F.when(insert, F.coalesce(rate, F.lit("15.00").cast("decimal(5,2)"))).otherwise(rate).alias("commission_rate"),
        F.when(insert, F.coalesce(ctype, F.lit("percentage"))).otherwise(ctype).alias("commission_type"),
        flat.alias("flat_rate_amount"))


def partner_upsert_outcomes(api_requests: DataFrame, partners: DataFrame,
                            deletions: DataFrame | None = None) -> DataFrame:
    """Accept or reject every partner insert and update in log order.

    ``deletions`` (``partner_id``, ``gone``) tells at which request a partner disappears, which frees its email; without
    it partners stay.

    Whether a request may take an email depends on who holds that email at that
    moment, which depends on earlier acceptances. A request's outcome depends
    only on strictly earlier requests, so iterating "recompute every outcome
    from the previous round's outcomes" reaches the sequential result and then
    stops changing: after round k the first k requests are final, and the only
    fixpoint is the sequential one. Rounds usually number two or three; a chain of
    dependent requests takes as many as it is long.
    """
    if deletions is None:
        deletions = partners.sparkSession.createDataFrame(
            [], "partner_id bigint, gone struct<received_at: timestamp_ntz, request_id: bigint>")
    known = (partners.select(F.col("id").alias("partner_id"), F.lit(True).alias("_exists"))
             .join(deletions, "partner_id", "left"))
    present = (F.col("op") == "insert") | (F.col("_exists").isNotNull()
                                           & (F.col("gone").isNull() | (F.col("seq") < F.col("gone"))))
    reqs = materialize(_partner_requests(api_requests, partners).join(known, "partner_id", "left").withColumn(
        "present", F.coalesce(present, F.lit(False))).drop("_exists", "gone"))
    base_events = partners.select(F.col("id").alias("h_pid"), F.col("email").alias("h_email"),
                                  F.struct(F.lit(None).cast("timestamp_ntz").alias("received_at"),
                                           F.lit(None).cast("bigint").alias("request_id")).alias("h_seq"))
    base_events = materialize(base_events.unionByName(deletions.select(
        F.col("partner_id").alias("h_pid"), F.lit(None).cast("string").alias("h_email"), F.col("gone").alias("h_seq"))))
    able = F.coalesce(F.col("static_ok"), F.lit(False)) & F.col("present")
    accepted = reqs.select("request_id", able.alias("accepted"))
    previous = None
    while True:
        clash = _email_clashes(reqs, reqs.join(accepted, "request_id"), base_events)
        nxt = materialize(reqs.join(clash, "request_id", "left").select(
            "request_id", (able & F.col("_clash").isNull()).alias("accepted")))
        if previous is not None:
            changed = nxt.join(previous.withColumnRenamed("accepted", "_prev"), "request_id") \
                .filter(F.col("accepted") != F.col("_prev")).limit(1).count()
            if changed == 0:
                break
        previous = nxt
        accepted = nxt
    reason = (F.when(F.col("accepted"), F.lit(None).cast("string"))
              .when(F.col("static_reason").isNotNull(), F.col("static_reason"))
              .when(~F.col("present"), F.lit("unknown partner id"))
              .otherwise(F.lit("email belongs to another partner")))
    return reqs.join(accepted, "request_id").withColumn("reject_reason", reason).drop(
        "static_ok", "static_reason", "present")


def _email_clashes(reqs: DataFrame, acc: DataFrame, base_events: DataFrame) -> DataFrame:
    """Requests whose email another partner holds at that moment.

    Holders are the stored partners and the accepted requests in ``acc``; each
    email-setting event holds its email until the same partner's next event.
    Running sums over each email's changes of hands tell how many partners hold
    it, and whether the requesting one does, so holders and requests for one
    email are never paired.
    """
    events = base_events.unionByName(acc.filter("accepted").select(
        F.col("partner_id").alias("h_pid"), F.col("email").alias("h_email"), F.col("seq").alias("h_seq")))
    w = Window.partitionBy("h_pid").orderBy(F.col("h_seq").asc_nulls_first())
    spans = events.withColumn("h_until", F.lead("h_seq").over(w)).filter(F.col("h_email").isNotNull())

    def change(at: str, by: int) -> DataFrame:
        return spans.select(F.col("h_email").alias("email"), F.col("h_pid").alias("partner_id"), F.col(at).alias("seq"),
                            F.lit(by).alias("_change"), F.lit(None).cast("bigint").alias("request_id"))

    asked = reqs.filter(F.col("email").isNotNull()).select(
        "email", "partner_id", "seq", F.lit(0).alias("_change"), "request_id")
    moves = asked.unionByName(change("h_seq", 1)).unionByName(change("h_until", -1).filter(F.col("seq").isNotNull()))
    # A change counts only for later requests, so at one moment the request comes first.
    order = [F.col("seq.received_at").asc_nulls_first(), F.col("seq.request_id").asc_nulls_first(),
             F.col("request_id").isNull()]
    until_now = (Window.unboundedPreceding, Window.currentRow)
    holders = F.sum("_change").over(Window.partitionBy("email").orderBy(*order).rowsBetween(*until_now))
    own = F.sum("_change").over(Window.partitionBy("email", "partner_id").orderBy(*order).rowsBetween(*until_now))
    return (moves.withColumns({"_holders": holders, "_own": own})
            .filter(F.col("request_id").isNotNull() & (F.col("_holders") > F.col("_own")))
            .select("request_id").distinct().withColumn("_clash", F.lit(True)))


def upsert_partners(api_requests: DataFrame, partners: DataFrame) -> DataFrame:
    return partner_upsert_outcomes(api_requests, partners).select("request_id", "op", "partner_id", "accepted")


def upserted_partners(outcomes: DataFrame, partners: DataFrame) -> DataFrame:
    """Partners after all accepted inserts and updates (the last accepted change of a partner wins)."""
    out = outcomes.filter("accepted")
    fields = ("name", "email", "contact_info", "commission_rate", "commission_type", "flat_rate_amount")
    last = out.groupBy("partner_id").agg(F.max_by(F.struct(*fields, "received_at", "op"), F.col("seq")).alias("c"),
                                         F.min_by(F.col("received_at"), F.col("seq")).alias("_first_at"))
    merged = partners.withColumnRenamed("id", "partner_id").join(last, "partner_id", "full")
    hit = F.col("c").isNotNull()
    cols = [F.col("partner_id").alias("id")]
    for c in partners.columns:
        if c == "id":
            continue
        if c in fields:
            cols.append(F.when(hit, F.col("c." + c)).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, F.col("c.received_at")).otherwise(F.col(c)).alias(c))
        elif c == "created_at":
            cols.append(F.coalesce(F.col(c), F.col("_first_at")).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


# -- generic appends -------------------------------------------------------------------------------------------------


def absent_rows(target: DataFrame, rows: DataFrame, key: list[str], order: list[str | Column]) -> DataFrame:
    """The rows whose key isn't in ``target``, one for each key: the first by ``order``."""
    first = rows.groupBy(*key).agg(F.min_by(F.struct(*rows.columns), F.struct(*order)).alias("_row"))
    return first.join(target.select(*key), key, "left_anti").select("_row.*")


def insert_if_absent(target: DataFrame, rows: DataFrame, key: list[str] | str,
                     order: list[str | Column] | None = None) -> DataFrame:
    """Idempotent load: add ``rows`` whose key is not in ``target``; existing keys win.

    Repeated keys among the new rows keep the first by ``order`` (by default the least by all columns, so the choice
    does not depend on partitioning). Loading the same rows twice adds nothing the second time.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return target.unionByName(absent_rows(target, rows.select(*target.columns), keys, order or target.columns))


def log_email_activity(email_log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Append delivery results to the email log; a missing status is recorded as 'sent'.

    ``deliveries`` carries the log's columns except ``id`` (missing ones are
    null). New ids are the current maximum plus Spark's partition-based unique
    id, so numbering needs no global sort.
    """
    present = set(deliveries.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast(email_log.schema[c].dataType).alias(c)
            for c in email_log.columns if c != "id"]
    rows = deliveries.select(*cols).withColumn("status", F.coalesce("status", F.lit("sent")))
    top = email_log.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("_max_id"))
    new = rows.crossJoin(F.broadcast(top)).withColumn(
        "id", F.col("_max_id") + F.monotonically_increasing_id() + 1).drop("_max_id")
    return email_log.unionByName(new.select(*email_log.columns))
