"""Lists, searches and equi-joins behind the admin and partner screens.

Each function returns one DataFrame ordered as the screen shows it. Ordering is
a global sort; ties are broken by ids so results are deterministic. Joins to
``partners`` are plain equi-joins and Catalyst picks the strategy: the partner
table is a dimension, broadcast when its measured size allows, shuffled
otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partner_ledger.functions.dates import lit_date, long_date, month_end, month_key, month_start
from partner_ledger.functions.text import contains_ci
from partner_ledger.operators.billing import billable_bookings
from partner_ledger.rules import DEFAULT_RULES, OUTSTANDING_STATUSES, Rules


def _partner_info(partners: DataFrame) -> DataFrame:
    return partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"),
                           F.col("email").alias("partner_email"))


def days_overdue(as_of: dt.date, status: Column | None = None, due: Column | None = None) -> Column:
    """Days past due of an outstanding invoice at ``as_of``; 0 otherwise (no grace)."""
    status = F.col("status") if status is None else status
    due = F.col("due_date") if due is None else due
    return F.when(status.isin(*OUTSTANDING_STATUSES) & (due < lit_date(as_of)),
                  F.datediff(lit_date(as_of), due)).otherwise(F.lit(0)).cast("int")


def partner_list(partners: DataFrame, ids: Iterable[int] | None = None) -> DataFrame:
    """Partners with their terms by name (then id), optionally only ``ids``."""
    df = partners if ids is None else partners.filter(F.col("id").isin(list(ids)))
    return df.select("id", "name", "email", "commission_rate", "commission_type", "flat_rate_amount") \
        .orderBy("name", "id")


PARTNER_LIST_SQL = """
SELECT id, name, email, commission_rate, commission_type, flat_rate_amount FROM partners ORDER BY name, id
"""


def booking_severity(status: Column | None = None) -> Column:
    status = F.col("status") if status is None else status
    return (F.when(status == "scheduled", "info").when(status == "completed", "success")
            .when(status == "canceled", "danger").when(status == "rescheduled", "warning")
            .otherwise("secondary"))


def shown_revenue() -> Column:
    return F.coalesce(F.col("final_net_revenue"), F.col("expected_net_revenue"),
                      F.lit(0).cast("decimal(10,2)")).cast("decimal(10,2)")


def booking_list(bookings: DataFrame, partner_id: int | None = None) -> DataFrame:
    """Bookings newest first with the revenue to show and a display severity."""
    df = bookings if partner_id is None else bookings.filter(F.col("partner_id") == partner_id)
    return df.select("id", "partner_id", "guest_name", "retreat_date", "status",
                     shown_revenue().alias("shown_revenue"), booking_severity().alias("severity")) \
        .orderBy(F.col("retreat_date").desc(), "id")


BOOKING_LIST_SQL = """
SELECT id, partner_id, guest_name, retreat_date, status,
       CAST(COALESCE(final_net_revenue, expected_net_revenue, 0) AS DECIMAL(10,2)) AS shown_revenue,
       CASE status WHEN 'scheduled' THEN 'info' WHEN 'completed' THEN 'success' WHEN 'canceled' THEN 'danger'
                   WHEN 'rescheduled' THEN 'warning' ELSE 'secondary' END AS severity
FROM retreat_bookings
ORDER BY retreat_date DESC, id
"""


def invoice_severity(as_of: dt.date) -> Column:
    return (F.when(days_overdue(as_of) > 0, "danger").when(F.col("status") == "paid", "success")
            .when(F.col("status") == "sent", "info").otherwise("warning"))


def invoice_aging(invoices: DataFrame, as_of: dt.date, partner_id: int | None = None) -> DataFrame:
    """Every invoice aged at ``as_of``, newest first."""
    df = invoices if partner_id is None else invoices.filter(F.col("partner_id") == partner_id)
    return df.select("id", "partner_id", "amount", "status", "due_date",
                     days_overdue(as_of).alias("days_overdue"), invoice_severity(as_of).alias("severity"),
                     "created_at") \
        .orderBy(F.col("created_at").desc(), "id").drop("created_at")


INVOICE_AGING_SQL = """
WITH a AS (
  SELECT *, CAST(CASE WHEN status IN ('pending', 'sent') AND due_date < DATE '2026-03-10'
                      THEN DATE '2026-03-10' - due_date ELSE 0 END AS INTEGER) AS d
  FROM invoices
)
SELECT id, partner_id, amount, status, due_date, d AS days_overdue,
       CASE WHEN d > 0 THEN 'danger' WHEN status = 'paid' THEN 'success' WHEN status = 'sent' THEN 'info'
            ELSE 'warning' END AS severity
FROM a
ORDER BY created_at DESC NULLS LAST, id
"""


def upcoming_bookings(bookings: DataFrame, partners: DataFrame, as_of: dt.date,
                      days: int | None = DEFAULT_RULES.upcoming_days) -> DataFrame:
    """Scheduled bookings after ``as_of`` and within ``days`` (unbounded when None)."""
    cond = (F.col("status") == "scheduled") & (F.col("retreat_date") > lit_date(as_of))
    if days is not None:
        cond = cond & (F.col("retreat_date") <= F.date_add(lit_date(as_of), days))
    return (bookings.filter(cond)
            .join(_partner_info(partners), "partner_id", "inner")
            .select("id", "partner_id", "guest_name", "retreat_date", "expected_net_revenue",
                    "partner_name", "partner_email")
            .orderBy("retreat_date", "id"))


UPCOMING_BOOKINGS_SQL = """
SELECT b.id, b.partner_id, b.guest_name, b.retreat_date, b.expected_net_revenue,
       p.name AS partner_name, p.email AS partner_email
FROM retreat_bookings b JOIN partners p ON p.id = b.partner_id
WHERE b.status = 'scheduled' AND b.retreat_date > DATE '2026-03-10'
  AND b.retreat_date <= DATE '2026-03-10' + INTERVAL 30 DAY
ORDER BY b.retreat_date, b.id
"""


def bookings_needing_verification(bookings: DataFrame, partners: DataFrame, as_of: dt.date) -> DataFrame:
    """Scheduled bookings whose date has passed, with days elapsed."""
    return (bookings.filter((F.col("status") == "scheduled") & (F.col("retreat_date") <= lit_date(as_of)))
            .join(_partner_info(partners), "partner_id", "inner")
            .select("id", "partner_id", "guest_name", "retreat_date", "partner_name", "partner_email",
                    F.datediff(lit_date(as_of), F.col("retreat_date")).alias("days_elapsed"))
            .orderBy("retreat_date", "id"))


BOOKINGS_NEEDING_VERIFICATION_SQL = """
SELECT b.id, b.partner_id, b.guest_name, b.retreat_date, p.name AS partner_name, p.email AS partner_email,
       CAST(DATE '2026-03-10' - b.retreat_date AS INTEGER) AS days_elapsed
FROM retreat_bookings b JOIN partners p ON p.id = b.partner_id
WHERE b.status = 'scheduled' AND b.retreat_date <= DATE '2026-03-10'
ORDER BY b.retreat_date, b.id
"""


def billable_partners(partners: DataFrame, bookings: DataFrame, as_of: dt.date,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Partners the invoicing run will process, by name."""
    billable = billable_bookings(bookings, as_of, rules).select(F.col("partner_id").alias("id"))
    return partners.join(billable, "id", "left_semi").select("id", "name").orderBy("name", "id")


BILLABLE_PARTNERS_SQL = """
SELECT id, name FROM partners p
WHERE EXISTS (SELECT 1 FROM retreat_bookings b WHERE b.partner_id = p.id AND b.status = 'completed'
              AND b.invoiced = false AND b.retreat_date <= DATE '2026-03-10' - INTERVAL 30 DAY)
ORDER BY name, id
"""


def invoice_links(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """(booking_id, invoice_id) pairs of both invoice generations, without repeats.

    Legacy invoices name their booking; consolidated ones reach bookings through
    their line items.
    """
    legacy = invoices.filter(F.col("booking_id").isNotNull()).select("booking_id", F.col("id").alias("invoice_id"))
    lines = line_items.select("booking_id", "invoice_id")
    return legacy.unionByName(lines).distinct()


LINKS_CTE = """links AS (
  SELECT booking_id, id AS invoice_id FROM invoices WHERE booking_id IS NOT NULL
  UNION SELECT booking_id, invoice_id FROM invoice_line_items
)"""


def uninvoiced_bookings(bookings: DataFrame, partners: DataFrame, invoices: DataFrame,
                        line_items: DataFrame) -> DataFrame:
    """Completed bookings on no invoice of either generation, oldest first."""
    linked = invoice_links(invoices, line_items).select(F.col("booking_id").alias("id"))
    return (bookings.filter(F.col("status") == "completed")
            .join(linked, "id", "left_anti")
            .join(_partner_info(partners), "partner_id", "inner")
            .select("id", "partner_id", "guest_name", "retreat_date", "final_net_revenue",
                    "partner_name", "partner_email")
            .orderBy("retreat_date", "id"))


UNINVOICED_BOOKINGS_SQL = f"""
WITH {LINKS_CTE}
SELECT b.id, b.partner_id, b.guest_name, b.retreat_date, b.final_net_revenue,
       p.name AS partner_name, p.email AS partner_email
FROM retreat_bookings b JOIN partners p ON p.id = b.partner_id
WHERE b.status = 'completed' AND b.id NOT IN (SELECT booking_id FROM links WHERE booking_id IS NOT NULL)
ORDER BY b.retreat_date, b.id
"""


def invoiced_bookings(bookings: DataFrame, partners: DataFrame, invoices: DataFrame,
                      line_items: DataFrame) -> DataFrame:
    """Completed bookings with the invoices that bill them, latest sent first."""
    inv = invoices.select(F.col("id").alias("invoice_id"), F.col("amount").alias("invoice_amount"),
                          F.col("status").alias("invoice_status"), "due_date", "paid_date", "sent_date")
    return (bookings.filter(F.col("status") == "completed")
            .select(F.col("id").alias("booking_id"), "partner_id", "guest_name", "retreat_date")
            .join(invoice_links(invoices, line_items), "booking_id", "inner")
            .join(inv, "invoice_id", "inner")
            .join(_partner_info(partners), "partner_id", "inner")
            .orderBy(F.col("sent_date").desc_nulls_first(), "invoice_id", "booking_id")
            .select("booking_id", "invoice_id", "partner_id", "guest_name", "retreat_date", "partner_name",
                    "invoice_amount", "invoice_status", "due_date", "paid_date"))


INVOICED_BOOKINGS_SQL = f"""
WITH {LINKS_CTE}
SELECT b.id AS booking_id, i.id AS invoice_id, b.partner_id, b.guest_name, b.retreat_date,
       p.name AS partner_name, i.amount AS invoice_amount, i.status AS invoice_status, i.due_date, i.paid_date
FROM retreat_bookings b JOIN links l ON l.booking_id = b.id JOIN invoices i ON i.id = l.invoice_id
JOIN partners p ON p.id = b.partner_id
WHERE b.status = 'completed'
ORDER BY i.sent_date DESC NULLS FIRST, i.id, b.id
"""


def invoice_details(invoices: DataFrame, partners: DataFrame, bookings: DataFrame, line_items: DataFrame,
                    as_of: dt.date, status: str | None = None, partner_id: int | None = None) -> DataFrame:
    """One row per (invoice, booking) link with partner, guest and days overdue."""
    inv = invoices
    if status is not None:
        inv = inv.filter(F.col("status") == status)
    if partner_id is not None:
        inv = inv.filter(F.col("partner_id") == partner_id)
    inv = inv.select(F.col("id").alias("invoice_id"), "partner_id", "amount", "status", "due_date", "created_at")
    book = bookings.select(F.col("id").alias("booking_id"), "guest_name", "retreat_date", "final_net_revenue")
    return (inv.join(invoice_links(invoices, line_items), "invoice_id", "inner")
            .join(book, "booking_id", "inner")
            .join(partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name")),
                  "partner_id", "inner")
            .withColumn("days_overdue", days_overdue(as_of))
            .orderBy(F.col("created_at").desc(), "invoice_id", "booking_id")
            .select("invoice_id", "partner_id", "amount", "status", "partner_name", "booking_id", "guest_name",
                    "retreat_date", "final_net_revenue", "days_overdue"))


INVOICE_DETAILS_SQL = f"""
WITH {LINKS_CTE}
SELECT i.id AS invoice_id, i.partner_id, i.amount, i.status, p.name AS partner_name, b.id AS booking_id,
       b.guest_name, b.retreat_date, b.final_net_revenue,
       CAST(CASE WHEN i.status IN ('pending', 'sent') AND i.due_date < DATE '2026-03-10'
                 THEN DATE '2026-03-10' - i.due_date ELSE 0 END AS INTEGER) AS days_overdue
FROM invoices i JOIN links l ON l.invoice_id = i.id JOIN retreat_bookings b ON b.id = l.booking_id
JOIN partners p ON p.id = i.partner_id
ORDER BY i.created_at DESC NULLS LAST, i.id, b.id
"""


def invoice_search(details: DataFrame, term: str = "ka", status: str = "overdue") -> DataFrame:
    """Filter invoice details by a name fragment and a status (or 'overdue', or 'all')."""
    match = contains_ci(F.col("partner_name"), term) | contains_ci(F.col("guest_name"), term)
    if status == "all":
        keep = F.lit(True)
    elif status == "overdue":
        keep = F.col("days_overdue") > 0
    else:
        keep = F.col("status") == status
    return details.filter(match & keep).select("invoice_id", "booking_id", "partner_name", "guest_name", "status",
                                               "days_overdue")


INVOICE_SEARCH_SQL = f"""
WITH {LINKS_CTE}, d AS (
  SELECT i.id AS invoice_id, b.id AS booking_id, p.name AS partner_name, b.guest_name, i.status,
         CAST(CASE WHEN i.status IN ('pending', 'sent') AND i.due_date < DATE '2026-03-10'
                   THEN DATE '2026-03-10' - i.due_date ELSE 0 END AS INTEGER) AS days_overdue
  FROM invoices i JOIN links l ON l.invoice_id = i.id JOIN retreat_bookings b ON b.id = l.booking_id
  JOIN partners p ON p.id = i.partner_id
)
SELECT * FROM d
WHERE (contains(lower(partner_name), 'ka') OR contains(lower(guest_name), 'ka')) AND days_overdue > 0
"""


def verification_worklist(forms: DataFrame, partners: DataFrame, bookings: DataFrame, as_of: dt.date,
                          tokens: Iterable[str] | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each open form, its partner's bookings inside the verification window."""
    open_forms = forms.filter(F.col("status").isin("sent", "overdue"))
    if tokens is not None:
        open_forms = open_forms.filter(F.col("unique_token").isin(list(tokens)))
    open_forms = (open_forms.select("unique_token", F.col("id").alias("form_id"), "partner_id")
                  .join(partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name")),
                        "partner_id", "inner"))
    lo = F.add_months(lit_date(as_of), -rules.window_months_back)
    hi = F.add_months(lit_date(as_of), rules.window_months_ahead)
    window = bookings.filter(F.col("retreat_date").between(lo, hi)).select(
        F.col("id").alias("booking_id"), "partner_id", "guest_name", "retreat_date", "status",
        "expected_net_revenue")
    deadline = F.date_add(F.trunc(lit_date(as_of), "MM"), rules.form_deadline_day - 1)
    return (open_forms.join(window, "partner_id", "inner")
            .select("unique_token", "form_id", "partner_id", "partner_name", "booking_id", "guest_name",
                    "retreat_date", "status", "expected_net_revenue", deadline.alias("deadline"))
            .orderBy("unique_token", "retreat_date", "booking_id"))


VERIFICATION_WORKLIST_SQL = """
SELECT f.unique_token, f.id AS form_id, f.partner_id, p.name AS partner_name, b.id AS booking_id, b.guest_name,
       b.retreat_date, b.status, b.expected_net_revenue, DATE '2026-03-15' AS deadline
FROM verification_forms f JOIN partners p ON p.id = f.partner_id
JOIN retreat_bookings b ON b.partner_id = f.partner_id
WHERE f.status IN ('sent', 'overdue')
  AND b.retreat_date BETWEEN DATE '2025-12-10' AND DATE '2027-03-10'
ORDER BY f.unique_token, b.retreat_date, b.id
"""


def latest_form(partners: DataFrame, forms: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each partner's form with the greatest report month, overdue flag and label."""
    latest = forms.groupBy("partner_id").agg(F.max_by(
        F.struct("report_month", "status", "sent_date", "submitted_date"), F.col("report_month")).alias("f"))
    cutoff = F.date_sub(lit_date(as_of), rules.form_alert_grace_days).cast("timestamp_ntz")
    overdue = F.coalesce((F.col("form_status") == "sent") & (F.col("sent_date") < cutoff), F.lit(False))
    return (partners.select(F.col("id").alias("partner_id"))
            .join(latest, "partner_id", "left")
            .select("partner_id", F.col("f.report_month").alias("report_month"),
                    F.col("f.status").alias("form_status"), F.col("f.sent_date").alias("sent_date"),
                    F.col("f.submitted_date").alias("submitted_date"))
            .withColumn("form_overdue", overdue)
            .withColumn("label", F.when(F.col("form_overdue"), "Overdue")
                        .when(F.col("form_status") == "submitted", "Submitted")
                        .when(F.col("report_month").isNotNull(), "Sent")))


LATEST_FORM_SQL = """
WITH l AS (
  SELECT partner_id, arg_max(struct_pack(report_month, status, sent_date, submitted_date), report_month) AS f
  FROM verification_forms GROUP BY partner_id
), j AS (
  SELECT p.id AS partner_id, l.f.report_month AS report_month, l.f.status AS form_status,
         l.f.sent_date AS sent_date, l.f.submitted_date AS submitted_date
  FROM partners p LEFT JOIN l ON l.partner_id = p.id
), o AS (
  SELECT *, COALESCE(form_status = 'sent' AND sent_date < TIMESTAMP '2026-03-07 00:00:00', false) AS form_overdue
  FROM j
)
SELECT *, CASE WHEN form_overdue THEN 'Overdue' WHEN form_status = 'submitted' THEN 'Submitted'
               WHEN report_month IS NOT NULL THEN 'Sent' END AS label
FROM o
"""


def traffic_for_month(traffic: DataFrame, partners: DataFrame, month: dt.date) -> DataFrame:
    """The month's traffic with partner name and email, by name."""
    return (traffic.filter(F.col("report_month") == lit_date(month))
            .join(_partner_info(partners), "partner_id", "inner")
            .select("partner_id", "partner_name", "partner_email", "report_month", "traffic_delivered",
                    "warm_leads_sent")
            .orderBy("partner_name", "partner_id"))


TRAFFIC_FOR_MONTH_SQL = """
SELECT t.partner_id, p.name AS partner_name, p.email AS partner_email, t.report_month, t.traffic_delivered,
       t.warm_leads_sent
FROM traffic_reports t JOIN partners p ON p.id = t.partner_id
WHERE t.report_month = DATE '2026-02-01'
ORDER BY p.name, t.partner_id
"""


def traffic_with_defaults(partners: DataFrame, traffic: DataFrame, month: dt.date) -> DataFrame:
    """Every partner's traffic and leads for the month, 0 when absent."""
    month_rows = traffic.filter(F.col("report_month") == lit_date(month)).select(
        "partner_id", "traffic_delivered", "warm_leads_sent")
    return (partners.select(F.col("id").alias("partner_id"))
            .join(month_rows, "partner_id", "left")
            .select("partner_id", F.coalesce("traffic_delivered", F.lit(0)).cast("int").alias("traffic_delivered"),
                    F.coalesce("warm_leads_sent", F.lit(0)).cast("int").alias("warm_leads_sent")))


TRAFFIC_WITH_DEFAULTS_SQL = """
SELECT p.id AS partner_id, CAST(COALESCE(t.traffic_delivered, 0) AS INTEGER) AS traffic_delivered,
       CAST(COALESCE(t.warm_leads_sent, 0) AS INTEGER) AS warm_leads_sent
FROM partners p LEFT JOIN traffic_reports t ON t.partner_id = p.id AND t.report_month = DATE '2026-02-01'
"""


def payment_worklist(invoices: DataFrame) -> DataFrame:
    """Sent invoices with a provider id, oldest sent first."""
    return (invoices.filter((F.col("status") == "sent") & F.col("provider_invoice_id").isNotNull())
            .select("id", "partner_id", "provider_invoice_id", "amount", "sent_date")
            .orderBy(F.col("sent_date").asc_nulls_first(), "id"))


PAYMENT_WORKLIST_SQL = """
SELECT id, partner_id, provider_invoice_id, amount, sent_date FROM invoices
WHERE status = 'sent' AND provider_invoice_id IS NOT NULL
ORDER BY sent_date ASC NULLS FIRST, id
"""


def template_list(templates: DataFrame, template_key: str | None = None) -> DataFrame:
    """Templates by name, or the one with ``template_key``."""
    df = templates if template_key is None else templates.filter(F.col("template_key") == template_key)
    return df.select("id", "template_key", "name", "subject", "is_active", "send_trigger", "send_delay_days",
                     "variables").orderBy("name", "id")


TEMPLATE_LIST_SQL = """
SELECT id, template_key, name, subject, is_active, send_trigger, send_delay_days, variables FROM email_templates
ORDER BY name, id
"""


def booking_calendar(bookings: DataFrame, as_of: dt.date) -> DataFrame:
    """Per booking, the calendar facts the screens and jobs use."""
    d = F.col("retreat_date")
    a = lit_date(as_of)
    return bookings.select(
        "id", (d < a).alias("has_passed"), F.datediff(d, a).alias("days_until"),
        F.date_add(d, 30).alias("net30_date"), (a >= F.date_add(d, 30)).alias("net30_expired"),
        month_key(d).alias("month_key"), month_start(d).alias("month_start"), month_end(d).alias("month_end"),
        long_date(d).alias("display_date"))


BOOKING_CALENDAR_SQL = """
SELECT id, retreat_date < DATE '2026-03-10' AS has_passed,
       CAST(retreat_date - DATE '2026-03-10' AS INTEGER) AS days_until,
       CAST(retreat_date + INTERVAL 30 DAY AS DATE) AS net30_date,
       DATE '2026-03-10' >= CAST(retreat_date + INTERVAL 30 DAY AS DATE) AS net30_expired,
       strftime(retreat_date, '%Y-%m') AS month_key, CAST(date_trunc('month', retreat_date) AS DATE) AS month_start,
       CAST(last_day(retreat_date) AS DATE) AS month_end,
       strftime(retreat_date, '%B ') || CAST(day(retreat_date) AS VARCHAR) || strftime(retreat_date, ', %Y')
         AS display_date
FROM retreat_bookings
"""


def _ranked_top(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows by ``order`` with their 1-based rank.

    The limit is applied first (a top-k sort that keeps at most ``limit`` rows
    per partition), so the ranking window only ever sees ``limit`` rows.
    """
    return df.orderBy(*order).limit(limit).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def notification_feed(notifications: DataFrame, partners: DataFrame, unread: bool = True,
                      limit: int | None = None) -> DataFrame:
    """The newest notifications (unread only, or all) with the related partner's name."""
    limit = limit if limit is not None else (50 if unread else 100)
    df = notifications.filter(F.col("is_read") == F.lit(False)) if unread else notifications
    order = [F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    top = _ranked_top(df.select("id", "type", "title", "message", "is_read", "created_at", "related_partner_id"),
                      order, limit)
    names = partners.select(F.col("id").alias("related_partner_id"), F.col("name").alias("partner_name"))
    return (top.join(names, "related_partner_id", "left")
            .select("rank", "id", "type", "title", "message", "is_read", "created_at", "partner_name")
            .orderBy("rank"))


NOTIFICATION_FEED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n.created_at DESC NULLS FIRST, n.id DESC) AS INTEGER) AS rank, n.id, n.type,
       n.title, n.message, n.is_read, n.created_at, p.name AS partner_name
FROM notifications n LEFT JOIN partners p ON p.id = n.related_partner_id
WHERE n.is_read = false
ORDER BY n.created_at DESC NULLS FIRST, n.id DESC LIMIT 50
"""


def email_activity_feed(email_log: DataFrame, partners: DataFrame, limit: int = 100) -> DataFrame:
    """The newest logged messages overall with the partner's name where known."""
    order = [F.col("sent_at").desc_nulls_first(), F.col("id").desc()]
    top = _ranked_top(email_log.select("id", "partner_id", "template_key", "recipient_email", "subject", "sent_at",
                                       "status"), order, limit)
    names = partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"))
    return (top.join(names, "partner_id", "left")
            .select("rank", "id", "partner_id", "partner_name", "template_key", "recipient_email", "subject",
                    "sent_at", "status")
            .orderBy("rank"))


EMAIL_ACTIVITY_FEED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY e.sent_at DESC NULLS FIRST, e.id DESC) AS INTEGER) AS rank, e.id, e.partner_id,
       p.name AS partner_name, e.template_key, e.recipient_email, e.subject, e.sent_at, e.status
FROM email_log e LEFT JOIN partners p ON p.id = e.partner_id
ORDER BY e.sent_at DESC NULLS FIRST, e.id DESC LIMIT 100
"""


def partner_email_activity(email_log: DataFrame, limit: int = 50) -> DataFrame:
    """Each partner's newest ``limit`` logged messages, ranked within the partner.

    A rank filter over a window partitioned by partner lets Spark keep only
    ``limit`` rows per partner in each task before the shuffle, so a partner
    with a large share of the log sends at most ``limit`` rows per task.
    """
    w = Window.partitionBy("partner_id").orderBy(F.col("sent_at").desc_nulls_first(), F.col("id").desc())
    return (email_log.filter(F.col("partner_id").isNotNull())
            .select("partner_id", "id", "recipient_email", "subject", "sent_at", "status")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= limit)
            .select("partner_id", "rank", "id", "recipient_email", "subject", "sent_at", "status"))


PARTNER_EMAIL_ACTIVITY_SQL = """
SELECT partner_id, rank, id, recipient_email, subject, sent_at, status FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY partner_id ORDER BY sent_at DESC NULLS FIRST, id DESC) AS INTEGER)
         AS rank
  FROM email_log WHERE partner_id IS NOT NULL
) WHERE rank <= 50
"""
