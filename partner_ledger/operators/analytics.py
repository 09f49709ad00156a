"""Dashboard aggregates and per-partner summaries.

Several measures are computed in one pass with filtered aggregates
(``count_if``, ``sum(when(...))``), which Spark splits into a partial aggregate
before the shuffle and a final one after it. Per-partner summaries aggregate
bookings and invoices separately by ``partner_id`` and only then join them to
partners, so neither side multiplies the other and the joins carry one row per
partner rather than one per booking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partner_ledger.functions.dates import lit_date
from partner_ledger.functions.text import contains_ci
from partner_ledger.operators.listings import booking_severity, days_overdue, invoice_severity, latest_form, \
    shown_revenue
from partner_ledger.operators.nesting import ordered_arrays
from partner_ledger.rules import DEFAULT_RULES, OUTSTANDING_STATUSES, Rules

SUM = "decimal(20,2)"


def _sum_if(cond: Column, value: str | Column, kind: str = SUM) -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(cond, col)).cast(kind)


def _booking_measures(as_of: dt.date) -> list[Column]:
    a = lit_date(as_of)
    scheduled = F.col("status") == "scheduled"
    upcoming = scheduled & (F.col("retreat_date") > a)
    return [
        F.count_if(upcoming).alias("upcoming_count"),
        F.count_if(scheduled & (F.col("retreat_date") <= a)).alias("needs_verification_count"),
        F.count_if(F.col("status") == "completed").alias("completed_count"),
        F.count_if(F.col("status") == "canceled").alias("canceled_count"),
        F.count_if(F.col("status") == "rescheduled").alias("rescheduled_count"),
        _sum_if(upcoming, "expected_net_revenue").alias("upcoming_revenue"),
        _sum_if(F.col("status") == "completed", "final_net_revenue").alias("completed_revenue"),
    ]


def booking_stats(bookings: DataFrame, as_of: dt.date) -> DataFrame:
    """One row of booking counts by state and upcoming and completed revenue."""
    return bookings.agg(*_booking_measures(as_of))


BOOKING_STATS_SQL = """
SELECT count(*) FILTER (WHERE status = 'scheduled' AND retreat_date > DATE '2026-03-10') AS upcoming_count,
       count(*) FILTER (WHERE status = 'scheduled' AND retreat_date <= DATE '2026-03-10') AS needs_verification_count,
       count(*) FILTER (WHERE status = 'completed') AS completed_count,
       count(*) FILTER (WHERE status = 'canceled') AS canceled_count,
       count(*) FILTER (WHERE status = 'rescheduled') AS rescheduled_count,
       CAST(sum(expected_net_revenue) FILTER (WHERE status = 'scheduled' AND retreat_date > DATE '2026-03-10')
            AS DECIMAL(20,2)) AS upcoming_revenue,
       CAST(sum(final_net_revenue) FILTER (WHERE status = 'completed') AS DECIMAL(20,2)) AS completed_revenue
FROM retreat_bookings
"""


def _invoice_measures() -> list[Column]:
    s = F.col("status")
    return [
        F.count_if(s == "pending").alias("pending_count"),
        F.count_if(s == "sent").alias("sent_count"),
        F.count_if(s == "paid").alias("paid_count"),
        _sum_if(s == "paid", "amount").alias("paid_amount"),
        _sum_if(s.isin(*OUTSTANDING_STATUSES), "amount").alias("outstanding_amount"),
    ]


def invoice_stats(invoices: DataFrame) -> DataFrame:
    """One row of invoice counts by status and paid and outstanding amounts."""
    return invoices.agg(*_invoice_measures())


INVOICE_STATS_SQL = """
SELECT count(*) FILTER (WHERE status = 'pending') AS pending_count,
       count(*) FILTER (WHERE status = 'sent') AS sent_count,
       count(*) FILTER (WHERE status = 'paid') AS paid_count,
       CAST(sum(amount) FILTER (WHERE status = 'paid') AS DECIMAL(20,2)) AS paid_amount,
       CAST(sum(amount) FILTER (WHERE status IN ('pending', 'sent')) AS DECIMAL(20,2)) AS outstanding_amount
FROM invoices
"""


def partner_metrics(partners: DataFrame, bookings: DataFrame, invoices: DataFrame, as_of: dt.date,
                    partner_id: int | None = None) -> DataFrame:
    """Per partner, idle ones included: booking counts, revenue, invoice counts and amounts."""
    a = lit_date(as_of)
    if partner_id is not None:
        partners = partners.filter(F.col("id") == partner_id)
        bookings = bookings.filter(F.col("partner_id") == partner_id)
        invoices = invoices.filter(F.col("partner_id") == partner_id)
    b = bookings.groupBy("partner_id").agg(
        F.count_if((F.col("status") == "scheduled") & (F.col("retreat_date") > a)).alias("upcoming_count"),
        F.count_if(F.col("status") == "completed").alias("completed_count"),
        F.count_if(F.col("status") == "canceled").alias("canceled_count"),
        _sum_if(F.col("status") == "completed", "final_net_revenue").alias("total_revenue"))
    i = invoices.groupBy("partner_id").agg(
        F.count_if(F.col("status") == "paid").alias("paid_invoices"),
        F.count_if(F.col("status").isin(*OUTSTANDING_STATUSES)).alias("outstanding_invoices"),
        _sum_if(F.col("status") == "paid", "amount").alias("total_commission_paid"),
        _sum_if(F.col("status").isin(*OUTSTANDING_STATUSES), "amount").alias("outstanding_commission"))
    zero = F.lit(0).cast("bigint")
    return (partners.select(F.col("id").alias("partner_id"), "name", "email")
            .join(b, "partner_id", "left").join(i, "partner_id", "left")
            .select("partner_id", "name", "email",
                    *[F.coalesce(c, zero).alias(c) for c in ("upcoming_count", "completed_count", "canceled_count")],
                    "total_revenue",
                    *[F.coalesce(c, zero).alias(c) for c in ("paid_invoices", "outstanding_invoices")],
                    "total_commission_paid", "outstanding_commission"))


PARTNER_METRICS_SQL = """
WITH b AS (
  SELECT partner_id,
         count(*) FILTER (WHERE status = 'scheduled' AND retreat_date > DATE '2026-03-10') AS upcoming_count,
         count(*) FILTER (WHERE status = 'completed') AS completed_count,
         count(*) FILTER (WHERE status = 'canceled') AS canceled_count,
         CAST(sum(final_net_revenue) FILTER (WHERE status = 'completed') AS DECIMAL(20,2)) AS total_revenue
  FROM retreat_bookings GROUP BY partner_id
), i AS (
  SELECT partner_id, count(*) FILTER (WHERE status = 'paid') AS paid_invoices,
         count(*) FILTER (WHERE status IN ('pending', 'sent')) AS outstanding_invoices,
         CAST(sum(amount) FILTER (WHERE status = 'paid') AS DECIMAL(20,2)) AS total_commission_paid,
         CAST(sum(amount) FILTER (WHERE status IN ('pending', 'sent')) AS DECIMAL(20,2)) AS outstanding_commission
  FROM invoices GROUP BY partner_id
)
SELECT p.id AS partner_id, p.name, p.email, COALESCE(b.upcoming_count, 0) AS upcoming_count,
       COALESCE(b.completed_count, 0) AS completed_count, COALESCE(b.canceled_count, 0) AS canceled_count,
       b.total_revenue, COALESCE(i.paid_invoices, 0) AS paid_invoices,
       COALESCE(i.outstanding_invoices, 0) AS outstanding_invoices, i.total_commission_paid, i.outstanding_commission
FROM partners p LEFT JOIN b ON b.partner_id = p.id LEFT JOIN i ON i.partner_id = p.id
"""


def partner_status_overview(partners: DataFrame, forms: DataFrame, bookings: DataFrame, invoices: DataFrame,
                            as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The admin overview per partner; each side is aggregated alone, then joined."""
    a = lit_date(as_of)
    b = bookings.groupBy("partner_id").agg(
        F.count_if((F.col("status") == "scheduled") & (F.col("retreat_date") > a)).alias("upcoming_count"),
        F.count_if((F.col("status") == "scheduled") & (F.col("retreat_date") <= a))
        .alias("needs_verification_count"),
        F.count_if(F.col("status") == "completed").alias("completed_count"),
        _sum_if(F.col("status") == "completed", "final_net_revenue").alias("total_revenue"))
    outstanding = F.col("status").isin(*OUTSTANDING_STATUSES)
    overdue = outstanding & (F.col("due_date") < F.date_sub(a, rules.payment_alert_grace_days))
    i = invoices.groupBy("partner_id").agg(
        F.count_if(outstanding).alias("outstanding_count"),
        F.count_if(overdue).alias("overdue_count"),
        _sum_if(overdue, "amount").alias("overdue_amount"),
        _sum_if(F.col("status") == "paid", "amount").alias("commission_paid"))
    lf = latest_form(partners, forms, as_of, rules).select(
        "partner_id", "form_status", "form_overdue", F.col("submitted_date").alias("last_activity"))
    zero = F.lit(0).cast("bigint")
    rate = F.coalesce(F.col("commission_rate"), F.lit(rules.default_commission_rate).cast("decimal(5,2)"))
    completed = F.coalesce(F.col("completed_count"), zero)
    total_owed = F.when(F.col("commission_type") == "flat_rate",
                        (completed.cast("decimal(20,0)") * F.coalesce(F.col("flat_rate_amount"),
                                                                      F.lit(0).cast("decimal(10,2)"))))\
        .otherwise(F.col("total_revenue") * rate * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(24,4)")
    return (partners.select(F.col("id").alias("partner_id"), "name", "email", "commission_type",
                            "commission_rate", "flat_rate_amount")
            .join(lf, "partner_id", "left").join(b, "partner_id", "left").join(i, "partner_id", "left")
            .select("partner_id", "name", "email", "commission_type", "form_status",
                    F.coalesce("form_overdue", F.lit(False)).alias("form_overdue"),
                    *[F.coalesce(c, zero).alias(c) for c in
                      ("upcoming_count", "needs_verification_count", "completed_count", "outstanding_count",
                       "overdue_count")],
                    "overdue_amount", "total_revenue", total_owed.alias("total_owed"), "commission_paid",
                    "last_activity"))


PARTNER_STATUS_OVERVIEW_SQL = """
WITH l AS (
  SELECT partner_id, arg_max(struct_pack(status, sent_date, submitted_date), report_month) AS f
  FROM verification_forms GROUP BY partner_id
), b AS (
  SELECT partner_id,
         count(*) FILTER (WHERE status = 'scheduled' AND retreat_date > DATE '2026-03-10') AS upcoming_count,
         count(*) FILTER (WHERE status = 'scheduled' AND retreat_date <= DATE '2026-03-10') AS needs_verification_count,
         count(*) FILTER (WHERE status = 'completed') AS completed_count,
         sum(final_net_revenue) FILTER (WHERE status = 'completed') AS total_revenue
  FROM retreat_bookings GROUP BY partner_id
), i AS (
  SELECT partner_id, count(*) FILTER (WHERE status IN ('pending', 'sent')) AS outstanding_count,
         count(*) FILTER (WHERE status IN ('pending', 'sent') AND due_date < DATE '2026-03-03') AS overdue_count,
         sum(amount) FILTER (WHERE status IN ('pending', 'sent') AND due_date < DATE '2026-03-03') AS overdue_amount,
         sum(amount) FILTER (WHERE status = 'paid') AS commission_paid
  FROM invoices GROUP BY partner_id
)
SELECT p.id AS partner_id, p.name, p.email, p.commission_type, l.f.status AS form_status,
       COALESCE(l.f.status = 'sent' AND l.f.sent_date < TIMESTAMP '2026-03-07 00:00:00', false) AS form_overdue,
       COALESCE(b.upcoming_count, 0) AS upcoming_count,
       COALESCE(b.needs_verification_count, 0) AS needs_verification_count,
       COALESCE(b.completed_count, 0) AS completed_count, COALESCE(i.outstanding_count, 0) AS outstanding_count,
       COALESCE(i.overdue_count, 0) AS overdue_count, CAST(i.overdue_amount AS DECIMAL(20,2)) AS overdue_amount,
       CAST(b.total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(CASE WHEN p.commission_type = 'flat_rate'
                 THEN COALESCE(b.completed_count, 0) * COALESCE(p.flat_rate_amount, 0)
                 ELSE b.total_revenue * COALESCE(p.commission_rate, 15.00) * 0.01 END AS DECIMAL(24,4)) AS total_owed,
       CAST(i.commission_paid AS DECIMAL(20,2)) AS commission_paid, l.f.submitted_date AS last_activity
FROM partners p LEFT JOIN l ON l.partner_id = p.id LEFT JOIN b ON b.partner_id = p.id
LEFT JOIN i ON i.partner_id = p.id
"""


def partner_search(overview: DataFrame, term: str = "cedar", segment: str = "payment_overdue") -> DataFrame:
    """Filter the status overview by a name or email fragment and a segment."""
    match = contains_ci(F.col("name"), term) | contains_ci(F.col("email"), term)
    segments = {
        "verification_overdue": F.col("form_overdue"),
        "payment_overdue": F.col("overdue_count") > 0,
        "all_paid_up": F.col("outstanding_count") == 0,
        "needs_verification": F.col("needs_verification_count") > 0,
        "all": F.lit(True),
    }
    if segment not in segments:
        raise ValueError(f"unknown segment {segment!r}")
    return overview.filter(match & segments[segment]).select("partner_id", "name", "email", "overdue_count",
                                                             "outstanding_count")


PARTNER_SEARCH_SQL = """
WITH i AS (
  SELECT partner_id, count(*) FILTER (WHERE status IN ('pending', 'sent')) AS outstanding_count,
         count(*) FILTER (WHERE status IN ('pending', 'sent') AND due_date < DATE '2026-03-03') AS overdue_count
  FROM invoices GROUP BY partner_id
)
SELECT p.id AS partner_id, p.name, p.email, COALESCE(i.overdue_count, 0) AS overdue_count,
       COALESCE(i.outstanding_count, 0) AS outstanding_count
FROM partners p LEFT JOIN i ON i.partner_id = p.id
WHERE (contains(lower(p.name), 'cedar') OR contains(lower(p.email), 'cedar')) AND COALESCE(i.overdue_count, 0) > 0
"""


def monthly_revenue(bookings: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed revenue, a fixed-rate commission and count per 'yyyy-MM' month."""
    since = F.add_months(lit_date(as_of), -rules.trend_months)
    factor = F.lit(rules.summary_commission_factor).cast("decimal(2,2)")
    return (bookings.filter((F.col("status") == "completed") & (F.col("retreat_date") >= since))
            .groupBy(F.date_format("retreat_date", "yyyy-MM").alias("month"))
            .agg(F.sum("final_net_revenue").cast(SUM).alias("total_revenue"),
                 F.sum(F.col("final_net_revenue") * factor).cast("decimal(22,4)").alias("commission_revenue"),
                 F.count(F.lit(1)).alias("booking_count"))
            .orderBy("month"))


MONTHLY_REVENUE_SQL = """
SELECT strftime(retreat_date, '%Y-%m') AS month, CAST(sum(final_net_revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(final_net_revenue * 0.15) AS DECIMAL(22,4)) AS commission_revenue, count(*) AS booking_count
FROM retreat_bookings
WHERE status = 'completed' AND retreat_date >= DATE '2025-03-10'
GROUP BY 1
ORDER BY 1
"""


def financial_totals(monthly: DataFrame) -> DataFrame:
    """Totals over monthly revenue rows, with revenue per booking (0 without bookings)."""
    totals = monthly.agg(
        F.coalesce(F.sum(F.coalesce("total_revenue", F.lit(0))), F.lit(0)).cast(SUM).alias("total_revenue"),
        F.coalesce(F.sum(F.coalesce("commission_revenue", F.lit(0))), F.lit(0)).cast("decimal(22,4)")
        .alias("total_commission"),
        F.coalesce(F.sum("booking_count"), F.lit(0)).cast("bigint").alias("total_bookings"))
    per = F.when(F.col("total_bookings") == 0, F.lit(0).cast(SUM)).otherwise(
        F.round(F.col("total_revenue").cast("decimal(20,2)") / F.col("total_bookings").cast("decimal(20,0)"), 2)
        .cast(SUM))
    return totals.withColumn("revenue_per_booking", per)


FINANCIAL_TOTALS_SQL = """
WITH m AS (
  SELECT sum(final_net_revenue) AS r, sum(final_net_revenue * 0.15) AS c, count(*) AS n
  FROM retreat_bookings WHERE status = 'completed' AND retreat_date >= DATE '2025-03-10'
), t AS (
  SELECT CAST(COALESCE(r, 0) AS DECIMAL(20,2)) AS total_revenue, CAST(COALESCE(c, 0) AS DECIMAL(22,4)) AS total_commission,
         n AS total_bookings, CAST(COALESCE(r, 0) * 100 AS HUGEINT) AS cents
  FROM m
)
SELECT total_revenue, total_commission, total_bookings,
       CAST(CASE WHEN total_bookings = 0 THEN 0
                 ELSE sign(cents) * ((2 * abs(cents) + total_bookings) // (2 * total_bookings)) / 100.0 END
            AS DECIMAL(20,2)) AS revenue_per_booking
FROM t
"""


def payment_status_summary(invoices: DataFrame) -> DataFrame:
    """Invoice count and total amount per stored status (null included)."""
    return invoices.groupBy("status").agg(F.count(F.lit(1)).alias("count"),
                                          F.sum("amount").cast(SUM).alias("total_amount"))


PAYMENT_STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount FROM invoices GROUP BY status
"""


def invoice_summary(invoices: DataFrame, partners: DataFrame, line_items: DataFrame) -> DataFrame:
    """Consolidated invoices with partner, line count and sorted distinct guest names."""
    # Names are de-duplicated by a parallel distinct before they are gathered per invoice.
    names = (line_items.select("invoice_id", "guest_name").filter(F.col("guest_name").isNotNull()).distinct()
             .groupBy("invoice_id").agg(F.array_join(F.array_sort(F.collect_list("guest_name")), ", ")
                                        .alias("guest_names")))
    lines = line_items.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("line_count")).join(
        names, "invoice_id", "left")
    return (invoices.filter(F.col("billing_cycle").isNotNull())
            .select(F.col("id").alias("invoice_id"), "partner_id", "billing_cycle", "amount", "status", "due_date")
            .join(partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"),
                                  F.col("email").alias("partner_email")), "partner_id", "left")
            .join(lines, "invoice_id", "left")
            .select("invoice_id", "partner_id", "partner_name", "partner_email", "billing_cycle", "amount", "status",
                    "due_date", F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
                    "guest_names"))


INVOICE_SUMMARY_SQL = """
WITH l AS (
  SELECT invoice_id, count(*) AS line_count, string_agg(DISTINCT guest_name, ', ' ORDER BY guest_name) AS guest_names
  FROM invoice_line_items GROUP BY invoice_id
)
SELECT i.id AS invoice_id, i.partner_id, p.name AS partner_name, p.email AS partner_email, i.billing_cycle, i.amount,
       i.status, i.due_date, COALESCE(l.line_count, 0) AS line_count, l.guest_names
FROM invoices i LEFT JOIN partners p ON p.id = i.partner_id LEFT JOIN l ON l.invoice_id = i.id
WHERE i.billing_cycle IS NOT NULL
"""


def notification_counts(notifications: DataFrame) -> DataFrame:
    return notifications.agg(F.count_if(F.col("is_read") == F.lit(False)).alias("unread_count"),
                             F.count(F.lit(1)).alias("total_count"))


NOTIFICATION_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE is_read = false) AS unread_count, count(*) AS total_count FROM notifications
"""


def dashboard_overview(partners: DataFrame, bookings: DataFrame, invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: partner count, booking stats, invoice stats and outstanding count.

    Each side is a one-row aggregate; joining single rows is the only cross join.
    """
    p = partners.agg(F.count(F.lit(1)).alias("partner_count"))
    b = booking_stats(bookings, as_of).select("upcoming_count", "needs_verification_count", "completed_count",
                                              "upcoming_revenue", "completed_revenue")
    i = invoice_stats(invoices)
    return (p.crossJoin(b).crossJoin(i)
            .withColumn("outstanding_count", F.col("pending_count") + F.col("sent_count")))


DASHBOARD_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM partners) AS partner_count, b.upcoming_count, b.needs_verification_count,
       b.completed_count, b.upcoming_revenue, b.completed_revenue, i.pending_count, i.sent_count, i.paid_count,
       i.paid_amount, i.outstanding_amount, i.pending_count + i.sent_count AS outstanding_count
FROM (""" + BOOKING_STATS_SQL + """) b, (""" + INVOICE_STATS_SQL + """) i
"""


def partner_profiles(partners: DataFrame, bookings: DataFrame, invoices: DataFrame, as_of: dt.date,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per partner, one nested profile with its bookings and invoices.

    Both arrays are built by ``ordered_arrays``: sorted per partner and month
    first, then concatenated, so a partner with a large share of the bookings
    does not sort them all in one task.
    """
    b = ordered_arrays(bookings, "partner_id", "retreat_date", "id",
                       F.struct(F.col("id"), "guest_name", "retreat_date", "status",
                                shown_revenue().alias("shown_revenue"), booking_severity().alias("severity")),
                       "bookings", descending=True)
    i = ordered_arrays(invoices, "partner_id", "created_at", "id",
                       F.struct("id", "amount", "status", "due_date", days_overdue(as_of).alias("days_overdue"),
                                invoice_severity(as_of).alias("severity")),
                       "invoices", descending=True)
    empty_b = F.array().cast(b.schema["bookings"].dataType)
    empty_i = F.array().cast(i.schema["invoices"].dataType)
    return (partners.select(F.col("id").alias("partner_id"), "name",
                            F.coalesce("commission_rate", F.lit(rules.default_commission_rate))
                            .cast("decimal(5,2)").alias("rate"),
                            F.coalesce("commission_type", F.lit("percentage")).alias("type"), "flat_rate_amount")
            .join(b, "partner_id", "left").join(i, "partner_id", "left")
            .select("partner_id", "name", "rate", "type", "flat_rate_amount",
                    F.coalesce("bookings", empty_b).alias("bookings"),
                    F.coalesce("invoices", empty_i).alias("invoices"))
            .withColumn("booking_count", F.size("bookings"))
            .withColumn("invoice_count", F.size("invoices")))


def top_partners(partners: DataFrame, bookings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` partners with the most completed revenue (nulls first), with rank."""
    done = bookings.filter(F.col("status") == "completed").groupBy("partner_id").agg(
        F.sum("final_net_revenue").cast(SUM).alias("total_revenue"),
        F.count(F.lit(1)).alias("booking_count"),
        F.sum("final_net_revenue").alias("_rev_raw"))
    joined = done.join(partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"),
                                       "commission_rate"), "partner_id", "inner")
    earned = (F.col("_rev_raw") * F.col("commission_rate") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(22,4)")
    order = [F.col("total_revenue").desc_nulls_first(), F.col("partner_id").asc()]
    top = joined.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "partner_id", "partner_name", "total_revenue", earned.alias("commission_earned"),
                    "booking_count"))


TOP_PARTNERS_SQL = """
WITH d AS (
  SELECT b.partner_id, p.name AS partner_name, CAST(sum(b.final_net_revenue) AS DECIMAL(20,2)) AS total_revenue,
         CAST(sum(b.final_net_revenue) * p.commission_rate * 0.01 AS DECIMAL(22,4)) AS commission_earned,
         count(*) AS booking_count
  FROM retreat_bookings b JOIN partners p ON p.id = b.partner_id
  WHERE b.status = 'completed' GROUP BY b.partner_id, p.name, p.commission_rate
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, partner_id) AS INTEGER) AS rank, *
FROM d ORDER BY total_revenue DESC NULLS FIRST, partner_id LIMIT 10
"""


def partner_statement(invoices: DataFrame, partners: DataFrame) -> DataFrame:
    """Per partner and month of issue: invoices issued, amount billed, paid and still outstanding.

    The month is the billing cycle for consolidated invoices and the month of
    creation for per-booking ones, so both generations land on one statement.
    """
    month = F.coalesce(F.col("billing_cycle"), F.trunc(F.to_date("created_at"), "MM"))
    per = (invoices.withColumn("month", month).filter(F.col("month").isNotNull())
           .groupBy("partner_id", "month").agg(
               F.count(F.lit(1)).alias("invoice_count"),
               F.sum("amount").cast(SUM).alias("billed_amount"),
               _sum_if(F.col("status") == "paid", "amount").alias("paid_amount"),
               _sum_if(F.col("status").isin(*OUTSTANDING_STATUSES), "amount").alias("outstanding_amount")))
    names = partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"))
    return per.join(names, "partner_id", "inner").select(
        "partner_id", "partner_name", "month", "invoice_count", "billed_amount", "paid_amount", "outstanding_amount")


PARTNER_STATEMENT_SQL = """
WITH i AS (
  SELECT *, COALESCE(billing_cycle, CAST(date_trunc('month', created_at) AS DATE)) AS month FROM invoices
)
SELECT i.partner_id, p.name AS partner_name, i.month, count(*) AS invoice_count,
       CAST(sum(i.amount) AS DECIMAL(20,2)) AS billed_amount,
       CAST(sum(i.amount) FILTER (WHERE i.status = 'paid') AS DECIMAL(20,2)) AS paid_amount,
       CAST(sum(i.amount) FILTER (WHERE i.status IN ('pending', 'sent')) AS DECIMAL(20,2)) AS outstanding_amount
FROM i JOIN partners p ON p.id = i.partner_id
WHERE i.month IS NOT NULL
GROUP BY i.partner_id, p.name, i.month
"""


def email_delivery_summary(email_log: DataFrame) -> DataFrame:
    """Per template and day sent: messages logged, and how many were sent, failed or bounced."""
    return (email_log.filter(F.col("sent_at").isNotNull())
            .groupBy("template_key", F.to_date("sent_at").alias("day")).agg(
                F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("status") == "sent").alias("sent"),
                F.count_if(F.col("status") == "failed").alias("failed"),
                F.count_if(F.col("status") == "bounced").alias("bounced")))


EMAIL_DELIVERY_SUMMARY_SQL = """
SELECT template_key, CAST(sent_at AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE status = 'sent') AS sent, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'bounced') AS bounced
FROM email_log WHERE sent_at IS NOT NULL
GROUP BY template_key, CAST(sent_at AS DATE)
"""


def verification_submission_rates(forms: DataFrame, deadline_day: int = 15) -> DataFrame:
    """Per report month: forms, those submitted, and those submitted by ``deadline_day`` of the next month."""
    submitted = F.coalesce(F.col("status") == "submitted", F.lit(False))
    deadline = F.date_add(F.add_months(F.trunc("report_month", "month"), 1), deadline_day - 1)
    on_time = submitted & F.coalesce(F.to_date("submitted_date") <= deadline, F.lit(False))
    counts = forms.groupBy("report_month").agg(
        F.count("*").alias("forms"), F.count_if(submitted).alias("submitted"), F.count_if(on_time).alias("on_time"))
    return counts.select("report_month", "forms", "submitted", "on_time",
                         (F.col("forms") - F.col("submitted")).alias("unreturned"),
                         (F.col("submitted") / F.col("forms")).alias("submission_rate"),
                         (F.col("on_time") / F.col("forms")).alias("on_time_rate"))


def partner_funnel(traffic: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per partner and month: what the delivered traffic led to, with conversion rates per warm lead.

    A booking counts in the month in which it was reported. Each side is summed before they meet.
    """
    keys = ["partner_id", "month"]
    none = F.lit(0).cast("bigint")
    delivered = traffic.groupBy("partner_id", F.trunc("report_month", "month").alias("month")).agg(
        F.sum("traffic_delivered").alias("traffic"), F.sum("warm_leads_sent").alias("leads"))
    done = F.col("status") == "completed"
    reported = bookings.filter(F.col("reported_date").isNotNull()).groupBy(
        "partner_id", F.trunc("reported_date", "month").alias("month")).agg(
        F.count("*").alias("bookings"), F.count_if(done).alias("completed"),
        F.sum(F.when(done, F.col("final_net_revenue"))).alias("revenue"))
    leads = F.when(F.col("leads") > 0, F.col("leads"))
    counted = F.coalesce("bookings", none)
    revenue = F.coalesce(F.col("revenue").cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)"))
    return delivered.join(reported, keys, "full").select(
        *keys, F.coalesce("traffic", none).alias("traffic_delivered"), F.coalesce("leads", none).alias("warm_leads_sent"),
        counted.alias("bookings"), F.coalesce("completed", none).alias("completed"), revenue.alias("revenue"),
        (counted / leads).alias("booking_rate"), (revenue.cast("double") / leads).alias("revenue_per_lead"))
