"""Messages that stored templates send by themselves, some days after an invoice or form reaches a certain state."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partner_ledger.functions.dates import lit_date, long_date, month_year
from partner_ledger.functions.money import two_decimals
from partner_ledger.operators.reporting import FORM_LINK_BASE, render_templates
from partner_ledger.rules import DEFAULT_RULES, Rules

FORM_TRIGGER = "form_unreturned"


def trigger_events(invoices: DataFrame, forms: DataFrame) -> DataFrame:
    """Everything that can set off a message: trigger, invoice or form, partner, since when, and whole days from when."""
    def of(trigger: str, rows: DataFrame, since: str) -> DataFrame:
        return rows.where(F.col(since).isNotNull()).select(
            F.lit(trigger).alias("send_trigger"), F.col("id").alias("ref_id"), "partner_id",
            F.col(since).cast("timestamp_ntz").alias("since"))

    return reduce(DataFrame.unionByName, [
        of("invoice_created", invoices, "created_at"),
        of("invoice_paid", invoices.where("status = 'paid'"), "paid_date"),
        of("payment_overdue", invoices.where("status in ('pending', 'sent')"), "due_date"),
        of(FORM_TRIGGER, forms.where("status = 'sent'"), "sent_date")])


def due_messages(templates: DataFrame, email_log: DataFrame, invoices: DataFrame, forms: DataFrame, partners: DataFrame,
                 since: dt.date, as_of: dt.date) -> DataFrame:
    """Messages that fell due from ``since`` to ``as_of`` and aren't in the log as sent."""
    active = templates.where("is_active").select(
        F.col("id").alias("template_id"), "template_key", "send_trigger", F.coalesce("send_delay_days", F.lit(0)).alias("delay"))
    due_on = F.date_add(F.to_date("since"), F.col("delay"))
    due = (trigger_events(invoices, forms).join(F.broadcast(active), "send_trigger").withColumn("due_on", due_on)
           .where(F.col("due_on").between(lit_date(since), lit_date(as_of)))
           .join(partners.select(F.col("id").alias("partner_id"), F.col("email").alias("recipient_email")), "partner_id"))
    sent = email_log.where("status = 'sent'")
    by_invoice = sent.select("template_key", F.col("related_invoice_id").alias("ref_id")).distinct()
    by_partner = sent.groupBy("template_key", "partner_id").agg(F.max("sent_at").alias("last_sent"))
    is_form = F.col("send_trigger") == FORM_TRIGGER
    of_forms = due.where(is_form).join(by_partner, ["template_key", "partner_id"], "left").where(
        "last_sent is null or last_sent < since").drop("last_sent")
    of_invoices = due.where(~is_form).join(by_invoice, ["template_key", "ref_id"], "left_anti")
    return of_forms.unionByName(of_invoices)


def triggered_messages(templates: DataFrame, email_log: DataFrame, invoices: DataFrame, forms: DataFrame,
                       partners: DataFrame, since: dt.date, as_of: dt.date) -> DataFrame:
    return due_messages(templates, email_log, invoices, forms, partners, since, as_of).select(
        "template_id", "template_key", "ref_id", "partner_id", "recipient_email", "due_on")


TRIGGERED_MESSAGES_SQL = """
WITH e AS (
  SELECT 'invoice_created' AS t, id AS ref_id, partner_id, created_at AS since FROM invoices
  UNION ALL SELECT 'invoice_paid', id, partner_id, paid_date FROM invoices WHERE status = 'paid'
  UNION ALL SELECT 'payment_overdue', id, partner_id, due_date FROM invoices WHERE status IN ('pending', 'sent')
  UNION ALL SELECT 'form_unreturned', id, partner_id, sent_date FROM verification_forms WHERE status = 'sent'
)
SELECT m.id AS template_id, m.template_key, e.ref_id, e.partner_id, p.email AS recipient_email,
       CAST(e.since AS DATE) + COALESCE(m.send_delay_days, 0) AS due_on
FROM e JOIN email_templates m ON m.send_trigger = e.t AND m.is_active JOIN partners p ON p.id = e.partner_id
WHERE CAST(e.since AS DATE) + COALESCE(m.send_delay_days, 0) BETWEEN DATE '2026-02-11' AND DATE '2026-03-10'
  AND NOT EXISTS (
    SELECT 1 FROM email_log l WHERE l.template_key = m.template_key AND l.status = 'sent'
      AND CASE WHEN e.t = 'form_unreturned' THEN l.partner_id = e.partner_id AND l.sent_at >= e.since
               ELSE l.related_invoice_id = e.ref_id END)
"""


def filled_messages(due: DataFrame, templates: DataFrame, invoices: DataFrame, forms: DataFrame, partners: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``due`` messages with subject and body, or the reason why their template can't be filled."""
    def facts(rows: DataFrame, form: bool, **values) -> DataFrame:
        pairs = [part for name, value in values.items() for part in (F.lit(name), value)]
        return rows.select(F.col("id").alias("ref_id"), F.lit(form).alias("form"), F.create_map(*pairs).alias("facts"))

    month = F.coalesce("billing_cycle", F.trunc("created_at", "MM"))
    deadline = F.date_add(F.add_months("report_month", 1), rules.form_deadline_day - 1)
    known = facts(invoices, False, invoice_number=F.concat(F.lit("INV-"), F.col("id").cast("string")),
                  month=month_year(month), amount=two_decimals(F.col("amount")), due_date=long_date(F.col("due_date")))
    known = known.unionByName(facts(
        forms, True, month=month_year(F.col("report_month")), deadline=long_date(deadline),
        link=F.concat(F.lit(FORM_LINK_BASE), F.col("unique_token"))))
    names = partners.select(F.col("id").alias("partner_id"), F.create_map(F.lit("partner_name"), F.col("name")).alias("who"))
    rows = due.withColumns({"form": F.col("send_trigger") == FORM_TRIGGER, "message_id": F.concat_ws(
        ":", "template_id", "ref_id")}).join(known, ["ref_id", "form"]).join(names, "partner_id")
    texts = render_templates(templates, rows.select("message_id", "template_key", F.map_concat("facts", "who").alias("data")))
    return rows.drop("facts", "who", "form").join(texts.drop("template_key"), "message_id")
