"""Payment-provider documents, receipts, status polls and webhooks.

The provider is reached outside Spark; its messages arrive as rows of
``payment_events`` (create receipts, status polls and webhooks), stored with
redeliveries and copies. Each job reduces the events to one decision per
invoice with a min/max aggregate keyed by invoice or provider id (partial
aggregation happens before the shuffle), then joins that to the invoices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partner_ledger.functions.dates import iso_date, lit_ts, month_year
from partner_ledger.functions.money import two_decimals
from partner_ledger.rules import DEFAULT_RULES, Rules

PAID_WEBHOOK = "INVOICING.INVOICE.PAID"
PAYMENT_LINK_BASE = "https://payments.example.com/invoice/"


def receipts(events: DataFrame) -> DataFrame:
    """Create receipts naming one of our invoices: invoice_id, provider id, href, event_ts, order."""
    number = F.col("resource.invoice_number")
    return (events.filter((F.col("source") == "create") & F.col("resource").isNotNull()
                          & number.rlike(r"^INV-[0-9]+$"))
            .select(F.regexp_extract(number, r"^INV-([0-9]+)$", 1).try_cast("bigint").alias("invoice_id"),
                    F.col("resource.id").alias("provider_invoice_id"), F.col("resource.href").alias("href"),
                    "event_ts", F.struct("received_at", "event_id").alias("order")))


def mark_invoices_sent_changes(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Per pending invoice with a receipt: the earliest receipt's provider id, sent date and link."""
    first = receipts(events).groupBy("invoice_id").agg(F.min_by(
        F.struct("provider_invoice_id", "href", "event_ts"), F.col("order")).alias("r"))
    pending = invoices.filter(F.col("status") == "pending").select(F.col("id").alias("invoice_id"), "partner_id",
                                                                   "amount", "billing_cycle", "due_date")
    pid = F.col("r.provider_invoice_id")
    return pending.join(first, "invoice_id", "inner").select(
        "invoice_id", "partner_id", "amount", "billing_cycle", "due_date", pid.alias("provider_invoice_id"),
        F.col("r.event_ts").alias("sent_date"),
        F.coalesce(F.col("r.href"), F.concat(F.lit(PAYMENT_LINK_BASE), pid)).alias("payment_link"))


def mark_invoices_sent(invoices: DataFrame, events: DataFrame) -> DataFrame:
    return mark_invoices_sent_changes(invoices, events).select("invoice_id", "provider_invoice_id", "sent_date",
                                                               "payment_link")


MARK_INVOICES_SENT_SQL = """
WITH r AS (
  SELECT CAST(regexp_extract(resource.invoice_number, '^INV-([0-9]+)$', 1) AS BIGINT) AS invoice_id,
         arg_min(struct_pack(pid := resource.id, href := resource.href, ts := event_ts), (received_at, event_id)) AS x
  FROM payment_events
  WHERE source = 'create' AND resource IS NOT NULL AND regexp_matches(resource.invoice_number, '^INV-[0-9]+$')
  GROUP BY 1
)
SELECT i.id AS invoice_id, r.x.pid AS provider_invoice_id, r.x.ts AS sent_date,
       COALESCE(r.x.href, 'https://payments.example.com/invoice/' || r.x.pid) AS payment_link
FROM invoices i JOIN r ON r.invoice_id = i.id WHERE i.status = 'pending'
"""


def apply_sent(invoices: DataFrame, changes: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Invoices snapshot with the receipts applied."""
    c = changes.select(F.col("invoice_id").alias("id"), F.col("provider_invoice_id").alias("_pid"),
                       F.col("sent_date").alias("_sent"))
    hit = F.col("_pid").isNotNull()
    j = invoices.join(c, "id", "left")
    return j.select(*[
        F.when(hit, F.col("_pid")).otherwise(F.col(c_)).alias(c_) if c_ == "provider_invoice_id" else
        F.when(hit, F.lit("sent")).otherwise(F.col(c_)).alias(c_) if c_ == "status" else
        F.when(hit, F.col("_sent")).otherwise(F.col(c_)).alias(c_) if c_ == "sent_date" else
        F.when(hit, lit_ts(run_ts)).otherwise(F.col(c_)).alias(c_) if c_ == "updated_at" else F.col(c_)
        for c_ in invoices.columns])


def poll_reconcile(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Sent invoices with a provider id, their latest polled status and whether it is PAID."""
    polls = (events.filter((F.col("source") == "status") & F.col("resource").isNotNull())
             .groupBy(F.col("resource.id").alias("provider_invoice_id"))
             .agg(F.max_by(F.col("resource.status"), F.struct("received_at", "event_id")).alias("provider_status")))
    work = invoices.filter((F.col("status") == "sent") & F.col("provider_invoice_id").isNotNull()).select(
        F.col("id").alias("invoice_id"), "provider_invoice_id", "partner_id", "amount")
    return (work.join(polls, "provider_invoice_id", "left")
            .select("invoice_id", "partner_id", "amount", "provider_status",
                    F.coalesce(F.col("provider_status") == "PAID", F.lit(False)).alias("paid")))


def payment_poll_reconcile(invoices: DataFrame, events: DataFrame) -> DataFrame:
    return poll_reconcile(invoices, events).select("invoice_id", "provider_status", "paid")


PAYMENT_POLL_RECONCILE_SQL = """
WITH p AS (
  SELECT resource.id AS pid, arg_max(resource.status, (received_at, event_id)) AS provider_status
  FROM payment_events WHERE source = 'status' AND resource IS NOT NULL GROUP BY 1
)
SELECT i.id AS invoice_id, p.provider_status, COALESCE(p.provider_status = 'PAID', false) AS paid
FROM invoices i LEFT JOIN p ON p.pid = i.provider_invoice_id
WHERE i.status = 'sent' AND i.provider_invoice_id IS NOT NULL
"""


def paid_webhooks(events: DataFrame) -> DataFrame:
    """Earliest PAID webhook time per provider id."""
    return (events.filter((F.col("source") == "webhook") & (F.col("event_type") == PAID_WEBHOOK)
                          & F.col("resource").isNotNull())
            .groupBy(F.col("resource.id").alias("provider_invoice_id"))
            .agg(F.min("event_ts").alias("paid_date")))


def webhook_changes(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Invoices a PAID webhook turns paid: id, partner, previous status and paid date."""
    not_paid = invoices.filter(~F.coalesce(F.col("status") == "paid", F.lit(False))).select(
        F.col("id").alias("invoice_id"), "partner_id", "provider_invoice_id", F.col("status").alias("previous_status"),
        "amount")
    return not_paid.join(paid_webhooks(events), "provider_invoice_id", "inner").select(
        "invoice_id", "partner_id", "amount", "previous_status", "paid_date")


def payment_webhook_apply(invoices: DataFrame, events: DataFrame) -> DataFrame:
    return webhook_changes(invoices, events).select("invoice_id", "previous_status", "paid_date")


PAYMENT_WEBHOOK_APPLY_SQL = """
WITH w AS (
  SELECT resource.id AS pid, min(event_ts) AS paid_date FROM payment_events
  WHERE source = 'webhook' AND event_type = 'INVOICING.INVOICE.PAID' AND resource IS NOT NULL GROUP BY 1
)
SELECT i.id AS invoice_id, i.status AS previous_status, w.paid_date
FROM invoices i JOIN w ON w.pid = i.provider_invoice_id
WHERE i.status IS DISTINCT FROM 'paid'
"""


def apply_paid(invoices: DataFrame, paid: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Invoices snapshot with ``paid`` (invoice_id, paid_date) rows marked paid."""
    p = paid.select(F.col("invoice_id").alias("id"), F.col("paid_date").alias("_paid_at"), F.lit(True).alias("_hit"))
    j = invoices.join(p, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(*[
        F.when(hit, F.lit("paid")).otherwise(F.col(c)).alias(c) if c == "status" else
        F.when(hit, F.col("_paid_at")).otherwise(F.col(c)).alias(c) if c == "paid_date" else
        F.when(hit, lit_ts(run_ts)).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c)
        for c in invoices.columns])


def invoice_documents(invoices: DataFrame, line_items: DataFrame, partners: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One nested payment document per pending consolidated invoice."""
    described = F.when(
        (F.col("commission_type") == "flat_rate") & F.col("flat_rate_amount").isNotNull(),
        F.concat(F.lit("Flat rate: $"), two_decimals(F.col("flat_rate_amount"))),
    ).otherwise(F.concat(two_decimals(F.coalesce("commission_rate", F.lit(rules.default_commission_rate))),
                         F.lit("% of $"), two_decimals(F.col("revenue"))))
    from partner_ledger.operators.nesting import ordered_arrays
    entry = F.struct(
        F.struct(F.concat(F.lit("Retreat - "), F.col("guest_name")).alias("name"), F.lit("1").alias("quantity"),
                 two_decimals(F.col("line_item_amount")).alias("value")).alias("item"),
        F.concat(F.col("guest_name"), F.lit(" on "), iso_date(F.col("retreat_date")), F.lit(": "),
                 described).alias("text"))
    per_invoice = ordered_arrays(line_items, "invoice_id", "retreat_date", "booking_id", entry, "es")
    head = (invoices.filter(F.col("billing_cycle").isNotNull() & (F.col("status") == "pending"))
            .select(F.col("id").alias("invoice_id"), "partner_id", "created_at", "due_date", "billing_cycle", "amount"))
    people = partners.select(F.col("id").alias("partner_id"), F.col("name").alias("recipient_name"),
                             F.col("email").alias("recipient_email"))
    es = F.coalesce(F.col("es"), F.array().cast(per_invoice.schema["es"].dataType))
    count = F.size(es)
    note = F.concat(F.lit("Monthly commission invoice for "), month_year(F.col("billing_cycle")), F.lit("\n"),
                    count.cast("string"), F.lit(" completed retreat"), F.when(count > 1, F.lit("s")).otherwise(F.lit("")))
    return (head.join(people, "partner_id", "inner").join(per_invoice, "invoice_id", "left")
            .select("invoice_id", F.concat(F.lit("INV-"), F.col("invoice_id").cast("string")).alias("invoice_number"),
                    F.to_date("created_at").alias("invoice_date"), "due_date",
                    F.lit(rules.currency_code).alias("currency_code"), "recipient_name", "recipient_email",
                    note.alias("note"), F.transform(es, lambda e: e["item"]).alias("items"),
                    F.transform(es, lambda e: e["text"]).alias("descriptions"),
                    two_decimals(F.col("amount")).alias("total")))


def legacy_invoice_documents(invoices: DataFrame, bookings: DataFrame, partners: DataFrame,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The one-item document of each per-booking invoice whose booking and partner exist."""
    b = bookings.select(F.col("id").alias("booking_id"), "guest_name", "retreat_date")
    people = partners.select(F.col("id").alias("partner_id"), F.col("name").alias("recipient_name"),
                             F.col("email").alias("recipient_email"))
    value = two_decimals(F.col("amount"))
    return (invoices.filter(F.col("booking_id").isNotNull())
            .select(F.col("id").alias("invoice_id"), "booking_id", "partner_id", "created_at", "due_date", "amount")
            .join(b, "booking_id", "inner").join(people, "partner_id", "inner")
            .select("invoice_id", F.concat(F.lit("INV-"), F.col("invoice_id").cast("string")).alias("invoice_number"),
                    F.to_date("created_at").alias("invoice_date"), "due_date",
                    F.lit(rules.currency_code).alias("currency_code"), "recipient_name", "recipient_email",
                    F.concat(F.lit("Commission for retreat booking - Guest: "), F.col("guest_name"), F.lit(", Date: "),
                             iso_date(F.col("retreat_date"))).alias("note"),
                    F.lit("Commission - Retreat Booking").alias("item_name"), F.lit("1").alias("quantity"),
                    value.alias("value"), value.alias("total")))


LEGACY_INVOICE_DOCUMENTS_SQL = """
SELECT i.id AS invoice_id, 'INV-' || CAST(i.id AS VARCHAR) AS invoice_number, CAST(i.created_at AS DATE) AS invoice_date,
       i.due_date, 'USD' AS currency_code, p.name AS recipient_name, p.email AS recipient_email,
       'Commission for retreat booking - Guest: ' || b.guest_name || ', Date: ' || strftime(b.retreat_date, '%Y-%m-%d')
         AS note,
       'Commission - Retreat Booking' AS item_name, '1' AS quantity, CAST(i.amount AS VARCHAR) AS value,
       CAST(i.amount AS VARCHAR) AS total
FROM invoices i JOIN retreat_bookings b ON b.id = i.booking_id JOIN partners p ON p.id = i.partner_id
"""
