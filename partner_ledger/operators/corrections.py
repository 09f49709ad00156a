"""Checks of what was charged and paid, across both generations of invoices, and what follows from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partner_ledger.functions.dates import lit_date
from partner_ledger.functions.money import percent_of, round_cents
from partner_ledger.functions.text import same_name
from partner_ledger.operators.payments import PAID_WEBHOOK, receipts
from partner_ledger.rules import DEFAULT_RULES, Rules

CANCELED_WEBHOOK = "INVOICING.INVOICE.CANCELLED"
TOTAL = "decimal(20,2)"


def charges(invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Every amount charged for a booking: a line of a consolidated invoice, or a whole per-booking invoice.

    ``place`` orders a booking's charges by invoice, lines before whole invoices.
    """
    whole = invoices.where("booking_id is not null").select(
        "booking_id", F.col("id").alias("invoice_id"), "status", "amount",
        F.struct(F.col("id").alias("invoice"), F.lit(1).alias("whole"), F.col("id").alias("charge")).alias("place"))
    lines = line_items.join(invoices.select(F.col("id").alias("invoice_id"), "status"), "invoice_id").select(
        "booking_id", "invoice_id", "status", F.col("line_item_amount").alias("amount"),
        F.struct(F.col("invoice_id").alias("invoice"), F.lit(0).alias("whole"), F.col("id").alias("charge")).alias("place"),
        "revenue", "commission_type", "commission_rate", "flat_rate_amount")
    return lines.unionByName(whole, allowMissingColumns=True)


def billing_corrections(bookings: DataFrame, invoices: DataFrame, line_items: DataFrame,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bookings whose charges differ from what is due now, with the amount to correct and why.

    Nothing is due for a booking that isn't completed, or that was reported twice: then only the lowest id counts. Else
    its first charge decides, at the terms applied then and the revenue stored now.
    """
    billed = charges(invoices, line_items).where(~F.col("status").eqNullSafe("failed")).groupBy("booking_id").agg(
        F.sum("amount").cast(TOTAL).alias("billed"), F.count("*").alias("times"), F.min_by(F.struct(
            "amount", "revenue", "commission_type", "commission_rate", "flat_rate_amount"), "place").alias("first"))
    rows = bookings.select(F.col("id").alias("booking_id"), "partner_id", "status", "final_net_revenue", "retreat_date",
                           same_name(F.col("guest_name")).alias("guest")).join(billed, "booking_id")
    completed = F.coalesce(F.col("status") == "completed", F.lit(False))
    alike = Window.partitionBy("partner_id", "retreat_date", "guest", completed)
    repeated = completed & (F.col("booking_id") > F.min("booking_id").over(alike))
    flat = (F.col("first.commission_type") == "flat_rate") & F.col("first.flat_rate_amount").isNotNull()
    rate = F.coalesce("first.commission_rate", F.lit(rules.default_commission_rate).cast("decimal(5,2)"))
    now = F.when(flat, F.col("first.flat_rate_amount")).otherwise(
        round_cents(percent_of(F.col("final_net_revenue"), rate)))
    changed = F.col("first.revenue").isNotNull() & (F.col("final_net_revenue") != F.col("first.revenue"))
    due = F.when(~completed | F.col("repeated"), F.lit(0)).when(changed, now).otherwise(F.col("first.amount"))
    reason = (F.when(~completed, "not_completed").when(F.col("repeated"), "duplicate")
              .when(F.col("times") > 1, "charged_twice").otherwise("revenue_changed"))
    return rows.withColumn("repeated", repeated).withColumn("due", due.cast(TOTAL)).where("due <> billed").select(
        "booking_id", "partner_id", reason.alias("reason"), "billed", "due",
        (F.col("due") - F.col("billed")).cast(TOTAL).alias("correction"))


BILLING_CORRECTIONS_SQL = r"""
WITH charge AS (
  SELECT l.booking_id, l.invoice_id, 0 AS kind, l.id, l.line_item_amount AS amount, l.revenue, l.commission_type AS t,
         l.commission_rate AS r, l.flat_rate_amount AS f
  FROM invoice_line_items l JOIN invoices i ON i.id = l.invoice_id WHERE i.status IS DISTINCT FROM 'failed'
  UNION ALL
  SELECT booking_id, id, 1, id, amount, NULL, NULL, NULL, NULL FROM invoices
  WHERE booking_id IS NOT NULL AND status IS DISTINCT FROM 'failed'
), charged AS (
  SELECT b.id, b.partner_id, b.retreat_date, b.status, b.final_net_revenue AS final,
         lower(trim(regexp_replace(b.guest_name, '\s+', ' ', 'g'))) AS guest,
         (SELECT sum(amount) FROM charge c WHERE c.booking_id = b.id) AS billed,
         (SELECT count(*) FROM charge c WHERE c.booking_id = b.id) AS times
  FROM retreat_bookings b WHERE b.id IN (SELECT booking_id FROM charge)
), first_charge AS (
  SELECT DISTINCT ON (booking_id) * FROM charge ORDER BY booking_id, invoice_id, kind, id
), judged AS (
  SELECT c.*, c.status = 'completed' AND EXISTS (
           SELECT 1 FROM charged o WHERE o.id < c.id AND o.status = 'completed' AND o.partner_id = c.partner_id
             AND o.retreat_date = c.retreat_date AND o.guest = c.guest) AS repeated,
         CASE WHEN x.kind = 1 OR c.final IS NULL OR c.final = x.revenue THEN x.amount
              WHEN x.t = 'flat_rate' AND x.f IS NOT NULL THEN x.f
              ELSE round(c.final * COALESCE(x.r, 15.00) * 0.01, 2) END AS now
  FROM charged c JOIN first_charge x ON x.booking_id = c.id
), result AS (
  SELECT *, CAST(CASE WHEN status IS DISTINCT FROM 'completed' OR repeated THEN 0 ELSE now END AS DECIMAL(20,2)) AS due
  FROM judged
)
SELECT id AS booking_id, partner_id,
       CASE WHEN status IS DISTINCT FROM 'completed' THEN 'not_completed' WHEN repeated THEN 'duplicate'
            WHEN times > 1 THEN 'charged_twice' ELSE 'revenue_changed' END AS reason,
       CAST(billed AS DECIMAL(20,2)) AS billed, due, CAST(due - billed AS DECIMAL(20,2)) AS correction
FROM result WHERE due <> billed
"""


def provider_reports(events: DataFrame) -> DataFrame:
    """What the payment provider ever said about each of its invoice ids, and since when it reports it paid."""
    paid = ((F.col("source") == "webhook") & (F.col("event_type") == PAID_WEBHOOK)) | (
        (F.col("source") == "status") & (F.col("resource.status") == "PAID"))
    canceled = (F.col("source") == "webhook") & (F.col("event_type") == CANCELED_WEBHOOK)
    return events.where("resource.id is not null").groupBy(F.col("resource.id").alias("provider_invoice_id")).agg(
        (F.count_if(paid) > 0).alias("reported_paid"), (F.count_if(canceled) > 0).alias("reported_canceled"),
        F.min(F.when(paid, F.col("event_ts"))).alias("reported_paid_at"))


def payment_ledger_audit(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Every disagreement between the invoices and the payment provider, looked at from both sides."""
    ours = invoices.where("provider_invoice_id is not null").select(
        "provider_invoice_id", F.col("id").alias("invoice_id"), "status", "amount")
    paid = F.coalesce(F.col("status") == "paid", F.lit(False))
    issue = (F.when(F.col("invoice_id").isNull(), "unknown_invoice").when(F.col("reported_paid").isNull(), "never_reported")
             .when(F.col("reported_paid") & ~paid, "payment_not_recorded")
             .when(~F.col("reported_paid") & paid, "payment_not_confirmed"))
    return ours.join(provider_reports(events), "provider_invoice_id", "full").withColumn("issue", issue).where(
        "issue is not null").select("provider_invoice_id", "invoice_id", "issue", "status", "amount", "reported_paid_at")


PAYMENT_LEDGER_AUDIT_SQL = """
WITH e AS (
  SELECT resource.id AS pid, event_ts, COALESCE(source = 'webhook' AND event_type = 'INVOICING.INVOICE.PAID', false)
         OR COALESCE(source = 'status' AND resource.status = 'PAID', false) AS paid
  FROM payment_events WHERE resource.id IS NOT NULL
), k AS (SELECT pid, bool_or(paid) AS paid, min(event_ts) FILTER (WHERE paid) AS paid_at FROM e GROUP BY pid),
i AS (SELECT * FROM invoices WHERE provider_invoice_id IS NOT NULL)
SELECT pid AS provider_invoice_id, NULL AS invoice_id, 'unknown_invoice' AS issue, NULL AS status, NULL AS amount,
       paid_at AS reported_paid_at
FROM k WHERE pid NOT IN (SELECT provider_invoice_id FROM i)
UNION ALL
SELECT provider_invoice_id, id, 'never_reported', status, amount, NULL FROM i
WHERE provider_invoice_id NOT IN (SELECT pid FROM k)
UNION ALL
SELECT i.provider_invoice_id, i.id, 'payment_not_recorded', i.status, i.amount, k.paid_at
FROM i JOIN k ON k.pid = i.provider_invoice_id WHERE k.paid AND i.status IS DISTINCT FROM 'paid'
UNION ALL
SELECT i.provider_invoice_id, i.id, 'payment_not_confirmed', i.status, i.amount, NULL
FROM i JOIN k ON k.pid = i.provider_invoice_id WHERE NOT k.paid AND i.status = 'paid'
"""


def retried_invoices(invoices: DataFrame, line_items: DataFrame, events: DataFrame, partners: DataFrame,
                     as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What becomes of each failed invoice, with its provider id and, where the provider reports it paid, since when."""
    receipt = receipts(events).groupBy("invoice_id").agg(F.min_by("provider_invoice_id", "order").alias("receipt"))
    failed = invoices.where("status = 'failed'").select(
        F.col("id").alias("invoice_id"), "partner_id", "amount", "provider_invoice_id").join(
        receipt, "invoice_id", "left").withColumn("provider_invoice_id", F.coalesce("provider_invoice_id", "receipt"))
    # A failed invoice's booking may be billed by any invoice that didn't fail, or by the first one that did.
    on = charges(invoices, line_items).select("booking_id", "invoice_id", F.col("status").eqNullSafe("failed").alias("bad"))
    billed = on.groupBy("booking_id").agg((F.count_if(~F.col("bad")) > 0).alias("elsewhere"),
                                          F.min(F.when(F.col("bad"), F.col("invoice_id"))).alias("first"))
    again = on.where("bad").join(billed, "booking_id").where("elsewhere or first < invoice_id").select(
        "invoice_id", F.lit(True).alias("billed")).distinct()
    known = partners.select(F.col("id").alias("partner_id"), F.lit(True).alias("known"))
    outcome = (F.when(F.col("reported_paid"), "paid").when(F.col("reported_canceled"), "canceled")
               .when(F.col("billed"), "already_billed").when(F.col("known").isNull(), "no_partner")
               .when(F.col("provider_invoice_id").isNotNull(), "resend").otherwise("create"))
    due = F.when(F.col("outcome").isin("resend", "create"), F.date_add(lit_date(as_of), rules.payment_term_days))
    return (failed.join(provider_reports(events), "provider_invoice_id", "left").join(again, "invoice_id", "left")
            .join(known, "partner_id", "left").withColumn("outcome", outcome)
            .select("invoice_id", "partner_id", "provider_invoice_id", "outcome", "amount", due.alias("due_date"),
                    "reported_paid_at"))


def retry_failed_invoices(invoices: DataFrame, line_items: DataFrame, events: DataFrame, partners: DataFrame,
                          as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return retried_invoices(invoices, line_items, events, partners, as_of, rules).drop("reported_paid_at")


RETRY_FAILED_INVOICES_SQL = """
WITH r AS (
  SELECT try_cast(regexp_extract(resource.invoice_number, '^INV-([0-9]+)$', 1) AS BIGINT) AS invoice_id,
         arg_min(resource.id, (received_at, event_id)) AS pid
  FROM payment_events WHERE source = 'create' AND regexp_matches(resource.invoice_number, '^INV-[0-9]+$') GROUP BY 1
), f AS (
  SELECT i.*, COALESCE(i.provider_invoice_id, r.pid) AS pid FROM invoices i LEFT JOIN r ON r.invoice_id = i.id
  WHERE i.status = 'failed'
), b AS (
  SELECT id AS invoice_id, booking_id, status FROM invoices WHERE booking_id IS NOT NULL
  UNION ALL SELECT i.id, l.booking_id, i.status FROM invoice_line_items l JOIN invoices i ON i.id = l.invoice_id
), o AS (
  SELECT f.id AS invoice_id, f.partner_id, f.pid AS provider_invoice_id, f.amount,
         CASE WHEN EXISTS (SELECT 1 FROM payment_events e WHERE e.resource.id = f.pid
                           AND (e.source = 'webhook' AND e.event_type = 'INVOICING.INVOICE.PAID'
                                OR e.source = 'status' AND e.resource.status = 'PAID')) THEN 'paid'
              WHEN EXISTS (SELECT 1 FROM payment_events e WHERE e.resource.id = f.pid AND e.source = 'webhook'
                           AND e.event_type = 'INVOICING.INVOICE.CANCELLED') THEN 'canceled'
              WHEN EXISTS (SELECT 1 FROM b x JOIN b y ON y.booking_id = x.booking_id WHERE x.invoice_id = f.id
                           AND y.invoice_id <> f.id AND (y.status IS DISTINCT FROM 'failed' OR y.invoice_id < f.id))
                THEN 'already_billed'
              WHEN f.partner_id NOT IN (SELECT id FROM partners) THEN 'no_partner'
              WHEN f.pid IS NOT NULL THEN 'resend' ELSE 'create' END AS outcome
  FROM f
)
SELECT invoice_id, partner_id, provider_invoice_id, outcome, amount,
       CASE WHEN outcome IN ('resend', 'create') THEN DATE '2026-03-13' END AS due_date
FROM o
"""


def rebook_rescheduled(bookings: DataFrame) -> DataFrame:
    """The follow-up booking of each rescheduled retreat that has none yet.

    Bookings are counted by partner, guest and date first, so no booking is ever paired with another.
    """
    guest = same_name(F.col("guest_name")).alias("guest")
    sources = bookings.where("status = 'rescheduled' and rescheduled_date is not null").select(
        F.col("id").alias("source_id"), "partner_id", "guest_name", guest, F.col("rescheduled_date").alias("retreat_date"),
        "expected_net_revenue")
    key = ["partner_id", "guest", "retreat_date"]
    held = bookings.select("partner_id", guest, "retreat_date", "id").groupBy(*key).agg(
        F.min("id").alias("least"), F.max("id").alias("greatest"))
    alone = F.col("least").isNull() | ((F.col("least") == F.col("source_id")) & (F.col("greatest") == F.col("source_id")))
    first = sources.join(held, key, "left").where(alone).groupBy(*key).agg(F.min_by(
        F.struct("source_id", "guest_name", "expected_net_revenue"), "source_id").alias("s"))
    return first.select("s.source_id", "partner_id", "s.guest_name", "retreat_date", "s.expected_net_revenue",
                        F.lit("scheduled").alias("status"))


REBOOK_RESCHEDULED_SQL = r"""
WITH b AS (SELECT *, lower(trim(regexp_replace(guest_name, '\s+', ' ', 'g'))) AS guest FROM retreat_bookings),
s AS (
  SELECT b.* FROM b WHERE status = 'rescheduled' AND rescheduled_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM b o WHERE o.id <> b.id AND o.partner_id = b.partner_id AND o.guest = b.guest
      AND o.retreat_date = b.rescheduled_date)
)
SELECT DISTINCT ON (partner_id, guest, rescheduled_date) id AS source_id, partner_id, guest_name,
       rescheduled_date AS retreat_date, expected_net_revenue, 'scheduled' AS status
FROM s ORDER BY partner_id, guest, rescheduled_date, id
"""
