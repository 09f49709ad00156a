"""Daily admin alerts for overdue verification forms and overdue payments.

Candidates are filtered scans; suppression is an anti-join against the
notifications raised since 00:00 of the day before the run (so a daily job
re-alerts every second day, as the screens expect). Verification alerts are one
per partner, payment alerts one per invoice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partner_ledger.functions.dates import lit_date, lit_ts, midnight
from partner_ledger.functions.money import two_decimals
from partner_ledger.rules import DEFAULT_RULES, OUTSTANDING_STATUSES, Rules

VERIFICATION_TYPE = "verification_overdue"
PAYMENT_TYPE = "payment_overdue"


def _recent(notifications: DataFrame, kind: str, run_ts: dt.datetime) -> DataFrame:
    since = midnight(run_ts.date() - dt.timedelta(days=1))
    return notifications.filter((F.col("type") == kind) & (F.col("created_at") > lit_ts(since)))


def overdue_verification_alerts(forms: DataFrame, partners: DataFrame, notifications: DataFrame,
                                run_ts: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """At most one alert per partner with a form still 'sent' more than the grace period after sending."""
    cutoff = lit_ts(run_ts - dt.timedelta(days=rules.form_alert_grace_days))
    late = (forms.filter((F.col("status") == "sent") & (F.col("sent_date") < cutoff))
            .select("partner_id").distinct())
    recent = _recent(notifications, VERIFICATION_TYPE, run_ts).select(F.col("related_partner_id").alias("partner_id"))
    names = partners.select(F.col("id").alias("partner_id"), "name")
    return (late.join(names, "partner_id", "inner").join(recent, "partner_id", "left_anti")
            .select("partner_id", F.lit("Verification Form Overdue").alias("title"),
                    F.concat(F.col("name"), F.lit(" has not returned a verification form sent more than "),
                             F.lit(str(rules.form_alert_grace_days)), F.lit(" days ago.")).alias("message")))


OVERDUE_VERIFICATION_ALERTS_SQL = """
SELECT DISTINCT f.partner_id, 'Verification Form Overdue' AS title,
       p.name || ' has not returned a verification form sent more than 3 days ago.' AS message
FROM verification_forms f JOIN partners p ON p.id = f.partner_id
WHERE f.status = 'sent' AND f.sent_date < TIMESTAMP '2026-03-07 12:00:00'
  AND NOT EXISTS (SELECT 1 FROM notifications n WHERE n.type = 'verification_overdue'
                  AND n.related_partner_id = f.partner_id AND n.created_at > TIMESTAMP '2026-03-09 00:00:00')
"""


def overdue_payment_alerts(invoices: DataFrame, partners: DataFrame, notifications: DataFrame,
                           run_ts: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One alert per outstanding invoice more than the grace period past due."""
    cutoff = F.date_sub(lit_date(run_ts.date()), rules.payment_alert_grace_days)
    late = invoices.filter(F.col("status").isin(*OUTSTANDING_STATUSES) & (F.col("due_date") < cutoff)).select(
        F.col("id").alias("invoice_id"), "partner_id", "amount")
    recent = _recent(notifications, PAYMENT_TYPE, run_ts).select(F.col("related_invoice_id").alias("invoice_id"))
    names = partners.select(F.col("id").alias("partner_id"), "name")
    return (late.join(names, "partner_id", "inner").join(recent, "invoice_id", "left_anti")
            .select("invoice_id", "partner_id", F.lit("Payment Overdue").alias("title"),
                    F.concat(F.col("name"), F.lit(" has an overdue payment of $"), two_decimals(F.col("amount")),
                             F.lit(" (Invoice #"), F.col("invoice_id").cast("string"), F.lit(")")).alias("message")))


OVERDUE_PAYMENT_ALERTS_SQL = """
SELECT i.id AS invoice_id, i.partner_id, 'Payment Overdue' AS title,
       p.name || ' has an overdue payment of $' || CAST(i.amount AS VARCHAR) || ' (Invoice #' || CAST(i.id AS VARCHAR) || ')'
         AS message
FROM invoices i JOIN partners p ON p.id = i.partner_id
WHERE i.status IN ('pending', 'sent') AND i.due_date < DATE '2026-03-03'
  AND NOT EXISTS (SELECT 1 FROM notifications n WHERE n.type = 'payment_overdue' AND n.related_invoice_id = i.id
                  AND n.created_at > TIMESTAMP '2026-03-09 00:00:00')
"""


def daily_alerts(forms: DataFrame, invoices: DataFrame, partners: DataFrame, notifications: DataFrame,
                 run_ts: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Both alert kinds as notification rows (unread, created at ``run_ts``), without ids."""
    v = overdue_verification_alerts(forms, partners, notifications, run_ts, rules).select(
        F.lit(VERIFICATION_TYPE).alias("type"), "title", "message", F.col("partner_id").alias("related_partner_id"),
        F.lit(None).cast("bigint").alias("related_invoice_id"))
    p = overdue_payment_alerts(invoices, partners, notifications, run_ts, rules).select(
        F.lit(PAYMENT_TYPE).alias("type"), "title", "message", F.col("partner_id").alias("related_partner_id"),
        F.col("invoice_id").alias("related_invoice_id"))
    return v.unionByName(p).select(
        "type", "title", "message", "related_partner_id", F.lit(None).cast("bigint").alias("related_booking_id"),
        "related_invoice_id", F.lit(False).alias("is_read"), lit_ts(run_ts).alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("read_at"))


def daily_alert_run(forms: DataFrame, invoices: DataFrame, partners: DataFrame, notifications: DataFrame,
                    run_ts: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return daily_alerts(forms, invoices, partners, notifications, run_ts, rules).select(
        "type", "related_partner_id", "related_invoice_id")


DAILY_ALERT_RUN_SQL = f"""
SELECT 'verification_overdue' AS type, partner_id AS related_partner_id, CAST(NULL AS BIGINT) AS related_invoice_id
FROM ({OVERDUE_VERIFICATION_ALERTS_SQL}) v
UNION ALL
SELECT 'payment_overdue' AS type, partner_id AS related_partner_id, invoice_id AS related_invoice_id
FROM ({OVERDUE_PAYMENT_ALERTS_SQL}) p
"""
