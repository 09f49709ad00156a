"""Ready-to-run jobs: each reads the snapshot tables under a folder and returns
the result of one operator at its default parameters.

Every function takes ``(spark, base)``, where ``base`` holds the ``<table>.parquet``
snapshots, plus keyword parameters with the defaults a monthly run uses.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from partner_ledger.operators import alerts, analytics, audit, billing, changes, corrections, intake, listings, \
    outlook, payments, pseudonyms, reporting, traffic, triggers, verification
from partner_ledger.operators.identity import with_new_ids
from partner_ledger.rules import DEFAULT_AS_OF, DEFAULT_RULES, DEFAULT_RUN_TS, Rules, previous_month
from partner_ledger.plans import monthly
from partner_ledger.sources import sinks
from partner_ledger.streaming import feeds
from partner_ledger.sources.tables import TABLE_NAMES, Ledger, load_table

DEFAULT_MONTH = previous_month(DEFAULT_AS_OF)


# -- billing ---------------------------------------------------------------------------------------------------------

def billable_bookings(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed, uninvoiced bookings old enough to bill at as_of."""
    t = Ledger(spark, base)
    return billing.billable_bookings(t.retreat_bookings, as_of, rules)


def commission_lines(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every billable booking priced at its partner's terms."""
    t = Ledger(spark, base)
    return billing.commission_lines(t.retreat_bookings, t.partners, as_of, rules)


def invoicing_run(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Outcome of the monthly invoicing run per partner with billable bookings."""
    t = Ledger(spark, base)
    return billing.invoicing_outcomes(t.retreat_bookings, t.partners, t.invoices, as_of, rules)


def cycle_invoices(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The pending consolidated invoices the run would create for the next cycle."""
    t = Ledger(spark, base)
    return billing.cycle_invoices(t.retreat_bookings, t.partners, t.invoices, as_of, rules)


def post_line_items(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The priced lines attached to the cycle's new invoices."""
    t = Ledger(spark, base)
    return billing.post_line_items(t.retreat_bookings, t.partners, t.invoices, as_of, rules)


def invoice_line_reconciliation(spark: SparkSession, base: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Consolidated invoices checked against their stored lines."""
    t = Ledger(spark, base)
    return billing.line_reconciliation(t.invoices, t.invoice_line_items, rules)


# -- listings and joins ----------------------------------------------------------------------------------------------

def partner_list(spark: SparkSession, base: str, ids=None) -> DataFrame:
    """Partners and their terms, by name."""
    return listings.partner_list(Ledger(spark, base).partners, ids)


def booking_list(spark: SparkSession, base: str, partner_id: int | None = None) -> DataFrame:
    """Bookings newest first, with the revenue to show and a severity."""
    return listings.booking_list(Ledger(spark, base).retreat_bookings, partner_id)


def invoice_aging(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                  partner_id: int | None = None) -> DataFrame:
    """Every invoice with days overdue and a severity at as_of."""
    return listings.invoice_aging(Ledger(spark, base).invoices, as_of, partner_id)


def upcoming_bookings(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                      days: int | None = DEFAULT_RULES.upcoming_days) -> DataFrame:
    """Scheduled bookings in the days after as_of, with partner contact."""
    t = Ledger(spark, base)
    return listings.upcoming_bookings(t.retreat_bookings, t.partners, as_of, days)


def bookings_needing_verification(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Past scheduled bookings still awaiting confirmation."""
    t = Ledger(spark, base)
    return listings.bookings_needing_verification(t.retreat_bookings, t.partners, as_of)


def billable_partners(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Partners the invoicing run will process."""
    t = Ledger(spark, base)
    return listings.billable_partners(t.partners, t.retreat_bookings, as_of)


def uninvoiced_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Completed bookings on no invoice of either generation."""
    t = Ledger(spark, base)
    return listings.uninvoiced_bookings(t.retreat_bookings, t.partners, t.invoices, t.invoice_line_items)


def invoiced_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Completed bookings with the invoices that bill them."""
    t = Ledger(spark, base)
    return listings.invoiced_bookings(t.retreat_bookings, t.partners, t.invoices, t.invoice_line_items)


def invoice_details(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF, status: str | None = None,
                    partner_id: int | None = None) -> DataFrame:
    """Each invoice and billed booking with partner, guest and days overdue."""
    t = Ledger(spark, base)
    return listings.invoice_details(t.invoices, t.partners, t.retreat_bookings, t.invoice_line_items, as_of,
                                    status, partner_id)


def invoice_search(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF, term: str = "ka",
                   status: str = "overdue") -> DataFrame:
    """Invoice details filtered by a name fragment and a status."""
    return listings.invoice_search(invoice_details(spark, base, as_of), term, status)


def verification_worklist(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF, tokens=None) -> DataFrame:
    """Open forms with their partner's bookings in the verification window."""
    t = Ledger(spark, base)
    return listings.verification_worklist(t.verification_forms, t.partners, t.retreat_bookings, as_of, tokens)


def latest_form(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each partner's latest verification form and whether it is overdue."""
    t = Ledger(spark, base)
    return listings.latest_form(t.partners, t.verification_forms, as_of)


def traffic_for_month(spark: SparkSession, base: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """A month's traffic and leads per partner, by name."""
    t = Ledger(spark, base)
    return listings.traffic_for_month(t.traffic_reports, t.partners, month)


def traffic_with_defaults(spark: SparkSession, base: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Every partner's traffic and leads for a month, zero when missing."""
    t = Ledger(spark, base)
    return listings.traffic_with_defaults(t.partners, t.traffic_reports, month)


def payment_worklist(spark: SparkSession, base: str) -> DataFrame:
    """Sent invoices whose provider status must be checked."""
    return listings.payment_worklist(Ledger(spark, base).invoices)


def template_list(spark: SparkSession, base: str, template_key: str | None = None) -> DataFrame:
    """Stored message templates by name."""
    return listings.template_list(Ledger(spark, base).email_templates, template_key)


def booking_calendar(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Calendar facts per booking: passed, days until, net-30 and month bounds."""
    return listings.booking_calendar(Ledger(spark, base).retreat_bookings, as_of)


# -- aggregates ------------------------------------------------------------------------------------------------------

def booking_stats(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row of booking counts and revenue at as_of."""
    return analytics.booking_stats(Ledger(spark, base).retreat_bookings, as_of)


def invoice_stats(spark: SparkSession, base: str) -> DataFrame:
    """One row of invoice counts and paid and outstanding amounts."""
    return analytics.invoice_stats(Ledger(spark, base).invoices)


def partner_metrics(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                    partner_id: int | None = None) -> DataFrame:
    """Per partner: booking counts, revenue and invoice totals."""
    t = Ledger(spark, base)
    return analytics.partner_metrics(t.partners, t.retreat_bookings, t.invoices, as_of, partner_id)


def partner_status_overview(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The admin overview per partner."""
    t = Ledger(spark, base)
    return analytics.partner_status_overview(t.partners, t.verification_forms, t.retreat_bookings, t.invoices, as_of)


def partner_search(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF, term: str = "cedar",
                   segment: str = "payment_overdue") -> DataFrame:
    """The overview filtered by a name or email fragment and a segment."""
    return analytics.partner_search(partner_status_overview(spark, base, as_of), term, segment)


def monthly_revenue(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Completed revenue and fixed-rate commission per month over the trend window."""
    return analytics.monthly_revenue(Ledger(spark, base).retreat_bookings, as_of)


def financial_totals(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Totals over the monthly revenue rows."""
    return analytics.financial_totals(monthly_revenue(spark, base, as_of))


def payment_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Invoice count and amount per status."""
    return analytics.payment_status_summary(Ledger(spark, base).invoices)


def invoice_summary(spark: SparkSession, base: str) -> DataFrame:
    """Consolidated invoices with line counts and guest names."""
    t = Ledger(spark, base)
    return analytics.invoice_summary(t.invoices, t.partners, t.invoice_line_items)


def notification_counts(spark: SparkSession, base: str) -> DataFrame:
    """Unread and total admin notifications."""
    return analytics.notification_counts(Ledger(spark, base).notifications)


def dashboard_overview(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row of dashboard totals."""
    t = Ledger(spark, base)
    return analytics.dashboard_overview(t.partners, t.retreat_bookings, t.invoices, as_of)


def only(df: DataFrame, partner_id: int | None, column: str = "partner_id") -> DataFrame:
    """The rows of one partner, or all if none is named."""
    return df if partner_id is None else df.filter(F.col(column) == partner_id)


def partner_profiles(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                     partner_id: int | None = None) -> DataFrame:
    """One nested profile per partner, or of one partner, with its bookings and invoices."""
    t = Ledger(spark, base)
    return analytics.partner_profiles(only(t.partners, partner_id, "id"), only(t.retreat_bookings, partner_id),
                                      only(t.invoices, partner_id), as_of)


def top_partners(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The partners with the most completed revenue."""
    t = Ledger(spark, base)
    return analytics.top_partners(t.partners, t.retreat_bookings, k)


# -- request log: verification, intake, admin changes ----------------------------------------------------------------

def decode_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Verification submissions decoded into one decision per booking."""
    return verification.decode_submissions(Ledger(spark, base).api_requests)


def close_forms(spark: SparkSession, base: str) -> DataFrame:
    """The outcome of every verification submission."""
    t = Ledger(spark, base)
    return verification.close_forms(t.api_requests, t.verification_forms)


def apply_verifications(spark: SparkSession, base: str) -> DataFrame:
    """Booking values after the accepted verification decisions."""
    t = Ledger(spark, base)
    return verification.apply_verifications(t.api_requests, t.verification_forms, t.retreat_bookings)


def verification_run(spark: SparkSession, base: str) -> DataFrame:
    """Per submission: accepted, and how many decisions applied."""
    t = Ledger(spark, base)
    return verification.verification_outcomes(t.api_requests, t.verification_forms, t.retreat_bookings)


def booking_intake(spark: SparkSession, base: str) -> DataFrame:
    """Every booking-creation request accepted or rejected with a reason."""
    t = Ledger(spark, base)
    return intake.booking_intake(t.api_requests, t.partners, t.verification_forms)


def update_notes(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every note addition and deletion."""
    t = Ledger(spark, base)
    return changes.update_notes(t.api_requests, t.partners)


def notes_feed(spark: SparkSession, base: str, limit: int = 50) -> DataFrame:
    """The newest surviving partner notes."""
    t = Ledger(spark, base)
    return changes.notes_feed(changes.surviving_notes(t.api_requests, t.partners), t.partners, limit)


def partner_notes(spark: SparkSession, base: str, partner_id: int = 1) -> DataFrame:
    """One partner's surviving notes, newest first."""
    t = Ledger(spark, base)
    return changes.partner_notes(changes.surviving_notes(t.api_requests, t.partners), partner_id)


def update_notifications(spark: SparkSession, base: str) -> DataFrame:
    """Read state of every notification left after the request log."""
    t = Ledger(spark, base)
    return changes.update_notifications(t.api_requests, t.notifications)


def patch_templates(spark: SparkSession, base: str) -> DataFrame:
    """Templates after the partial edits of the request log."""
    t = Ledger(spark, base)
    return changes.patch_templates(t.api_requests, t.email_templates)


def update_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Outcome and resulting values of every admin booking edit."""
    t = Ledger(spark, base)
    return changes.update_bookings(t.api_requests, t.retreat_bookings)


def delete_bookings(spark: SparkSession, base: str) -> DataFrame:
    """What each booking deletion removed or unlinked."""
    t = Ledger(spark, base)
    return changes.delete_bookings(t.api_requests, t.retreat_bookings, t.invoice_line_items, t.notifications,
                                   t.email_log)["report"]


def delete_partners(spark: SparkSession, base: str) -> DataFrame:
    """What each partner deletion removed."""
    t = Ledger(spark, base)
    return changes.delete_partners(t.api_requests, t.partners, t.retreat_bookings, t.invoices, t.invoice_line_items,
                                   t.verification_forms, t.traffic_reports, t.notifications, t.email_log)["report"]


def upsert_partners(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every partner creation and update."""
    t = Ledger(spark, base)
    return changes.upsert_partners(t.api_requests, t.partners)


def request_log_replay(spark: SparkSession, base: str) -> DataFrame:
    """Apply requests of every kind in order of arrival and commit the tables; the result is which were applied."""
    out = monthly.run_request_changes(spark, base, sinks.work_dir(spark, "replay"))
    return spark.read.parquet(f"{out}/request_outcomes.parquet").select("request_id", "applied")


def booking_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every booking, with the request that made it and how long it lasted."""
    out = monthly.run_booking_history(spark, base, sinks.work_dir(spark, "history"))
    return spark.read.parquet(f"{out}/booking_history.parquet")


# -- payments --------------------------------------------------------------------------------------------------------

def mark_invoices_sent(spark: SparkSession, base: str) -> DataFrame:
    """Pending invoices a provider receipt marks sent, with the payment link."""
    t = Ledger(spark, base)
    return payments.mark_invoices_sent(t.invoices, t.payment_events)


def payment_poll_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Sent invoices with the provider's latest polled status."""
    t = Ledger(spark, base)
    return payments.payment_poll_reconcile(t.invoices, t.payment_events)


def payment_webhook_apply(spark: SparkSession, base: str) -> DataFrame:
    """Invoices a PAID webhook marks paid."""
    t = Ledger(spark, base)
    return payments.payment_webhook_apply(t.invoices, t.payment_events)


def invoice_documents(spark: SparkSession, base: str) -> DataFrame:
    """Payment documents of the pending consolidated invoices."""
    t = Ledger(spark, base)
    return payments.invoice_documents(t.invoices, t.invoice_line_items, t.partners)


def legacy_invoice_documents(spark: SparkSession, base: str) -> DataFrame:
    """Payment documents of the per-booking invoices."""
    t = Ledger(spark, base)
    return payments.legacy_invoice_documents(t.invoices, t.retreat_bookings, t.partners)


def billing_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Bookings charged wrongly, with the amount to correct and why."""
    t = Ledger(spark, base)
    return corrections.billing_corrections(t.retreat_bookings, t.invoices, t.invoice_line_items)


def payment_ledger_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every disagreement between our invoices and the payment provider's reports."""
    t = Ledger(spark, base)
    return corrections.payment_ledger_audit(t.invoices, t.payment_events)


def retry_failed_invoices(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What becomes of each failed invoice when collection is tried again."""
    t = Ledger(spark, base)
    return corrections.retry_failed_invoices(t.invoices, t.invoice_line_items, t.payment_events, t.partners, as_of)


def rebook_rescheduled(spark: SparkSession, base: str) -> DataFrame:
    """Follow-up bookings for rescheduled retreats that have none yet."""
    return corrections.rebook_rescheduled(Ledger(spark, base).retreat_bookings)


def billing_forecast(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What each coming invoicing run will bill each partner."""
    t = Ledger(spark, base)
    return outlook.billing_forecast(t.retreat_bookings, t.partners, t.invoices, as_of)


def receivables_history(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What each partner owed at every past month end, by days overdue."""
    return outlook.receivables_history(Ledger(spark, base).invoices, as_of)


def revenue_leakage(spark: SparkSession, base: str) -> DataFrame:
    """Reported revenue that each partner later canceled or reduced, compared with all others."""
    return outlook.revenue_leakage(Ledger(spark, base).retreat_bookings)


# -- alerts ----------------------------------------------------------------------------------------------------------

def overdue_verification_alerts(spark: SparkSession, base: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Partners to alert about forms left unsubmitted."""
    t = Ledger(spark, base)
    return alerts.overdue_verification_alerts(t.verification_forms, t.partners, t.notifications, run_ts)


def overdue_payment_alerts(spark: SparkSession, base: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Invoices to alert about as overdue."""
    t = Ledger(spark, base)
    return alerts.overdue_payment_alerts(t.invoices, t.partners, t.notifications, run_ts)


def daily_alert_run(spark: SparkSession, base: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """All alerts the daily run raises."""
    t = Ledger(spark, base)
    return alerts.daily_alert_run(t.verification_forms, t.invoices, t.partners, t.notifications, run_ts)


# -- reports and forms -----------------------------------------------------------------------------------------------

def form_secret(spark: SparkSession) -> str:
    """Secret behind form tokens: the session setting ``partner_ledger.form_secret``.

    Where it is unset the session gets a random one, so nobody can compute tokens; they then differ between sessions.
    """
    secret = spark.conf.get("partner_ledger.form_secret", None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set("partner_ledger.form_secret", secret)
    return secret


def monthly_reports(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                    month: dt.date | None = None, partner_id: int | None = None) -> DataFrame:
    """One nested monthly report per partner, or that of one partner."""
    t = Ledger(spark, base)
    return reporting.monthly_reports(only(t.partners, partner_id, "id"), only(t.traffic_reports, partner_id),
                                     only(t.retreat_bookings, partner_id),
                                     month or previous_month(as_of), as_of)


def issue_forms(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF, month: dt.date | None = None,
                run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """New verification forms for the reporting month."""
    t = Ledger(spark, base)
    return reporting.issue_forms(t.partners, t.retreat_bookings, t.verification_forms, month or previous_month(as_of),
                                 as_of, run_ts, form_secret(spark))


def report_run(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF, month: dt.date | None = None,
               run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Per partner: traffic, open bookings and the form token of the month."""
    t = Ledger(spark, base)
    return reporting.report_run(t.partners, t.traffic_reports, t.retreat_bookings, t.verification_forms,
                                month or previous_month(as_of), as_of, run_ts, form_secret(spark))


def verification_reminders(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                           month: dt.date | None = None) -> DataFrame:
    """Reminders for forms of the month still unreturned."""
    t = Ledger(spark, base)
    return reporting.verification_reminders(t.verification_forms, t.partners, month or previous_month(as_of), as_of)


def event_notifications(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                        run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Notifications for invoices created or paid and portal bookings."""
    t = Ledger(spark, base)
    created = billing.assign_new_ids(
        billing.cycle_invoices(t.retreat_bookings, t.partners, t.invoices, as_of), t.invoices, "partner_id")
    paid = payments.poll_reconcile(t.invoices, t.payment_events).where("paid")
    requests = intake.validated_intake(t.api_requests, t.partners, t.verification_forms)
    portal = with_new_ids(requests.where("accepted and channel = 'portal'"), t.api_requests, t.retreat_bookings).select(
        "id", "partner_id", "retreat_date", F.col("received_at").alias("created_at"))
    return reporting.event_notifications(created, paid, portal, t.partners, run_ts).select(
        "type", "title", "related_partner_id", "related_booking_id", "related_invoice_id", "is_read", "message")


def email_outbox(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF, month: dt.date | None = None,
                 run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The partner messages of a monthly run."""
    t = Ledger(spark, base)
    month = month or previous_month(as_of)
    run = reporting.report_run(t.partners, t.traffic_reports, t.retreat_bookings, t.verification_forms, month, as_of,
                               run_ts, form_secret(spark))
    reports = reporting.monthly_reports(t.partners, t.traffic_reports, t.retreat_bookings, month, as_of)
    reminders = reporting.verification_reminders(t.verification_forms, t.partners, month, as_of)
    sent = payments.mark_invoices_sent_changes(t.invoices, t.payment_events)
    return (reporting.report_messages(reports, run, t.partners, month)
            .unionByName(reporting.reminder_messages(reminders, t.partners, month))
            .unionByName(reporting.invoice_messages(sent, t.partners)))


def template_requests(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                      run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Messages of a monthly run as template requests (message_id, template_key, data)."""
    t = Ledger(spark, base)
    month = previous_month(as_of)
    m = F.date_format(F.lit(month), "MMMM yyyy")
    names = t.partners.select(F.col("id").alias("partner_id"), F.col("name").alias("partner_name"))
    run = reporting.report_run(t.partners, t.traffic_reports, t.retreat_bookings, t.verification_forms, month,
                               as_of, run_ts, form_secret(spark)).join(names, "partner_id")
    summary = run.select(
        F.concat(F.lit("monthly_report:"), F.col("partner_id").cast("string")).alias("message_id"),
        F.lit("partner_monthly_summary").alias("template_key"),
        F.create_map(F.lit("partner_name"), F.col("partner_name"), F.lit("month"), m,
                     F.lit("traffic"), F.col("traffic_delivered").cast("string"),
                     F.lit("leads"), F.col("warm_leads_sent").cast("string"),
                     F.lit("link"), F.coalesce(F.concat(F.lit(reporting.FORM_LINK_BASE), F.col("form_token")),
                                               F.lit(reporting.PORTAL_LINK))).alias("data"))
    reminders = reporting.verification_reminders(t.verification_forms, t.partners, month, as_of).join(names, "partner_id")
    nudges = reminders.select(
        F.concat(F.lit("verification_reminder:"), F.col("form_id").cast("string")).alias("message_id"),
        F.lit("verification_nudge").alias("template_key"),
        F.create_map(F.lit("partner_name"), F.col("partner_name"), F.lit("month"), m,
                     F.lit("deadline"), F.date_format("deadline", "MMMM d, yyyy"),
                     F.lit("link"), F.concat(F.lit(reporting.FORM_LINK_BASE), F.col("unique_token"))).alias("data"))
    sent = payments.mark_invoices_sent_changes(t.invoices, t.payment_events)
    issued = sent.select(
        F.concat(F.lit("invoice:"), F.col("invoice_id").cast("string")).alias("message_id"),
        F.lit("invoice_issued").alias("template_key"),
        F.create_map(F.lit("invoice_number"), F.concat(F.lit("INV-"), F.col("invoice_id").cast("string")),
                     F.lit("month"), F.date_format(F.coalesce("billing_cycle", "due_date"), "MMMM yyyy"),
                     F.lit("amount"), F.col("amount").cast("string"),
                     F.lit("due_date"), F.date_format("due_date", "MMMM d, yyyy")).alias("data"))
    late = alerts.overdue_payment_alerts(t.invoices, t.partners, t.notifications, run_ts).join(
        names, "partner_id").join(t.invoices.select(F.col("id").alias("invoice_id"), "amount", "due_date"), "invoice_id")
    lates = late.select(
        F.concat(F.lit("payment_late:"), F.col("invoice_id").cast("string")).alias("message_id"),
        F.lit("payment_late").alias("template_key"),
        F.create_map(F.lit("partner_name"), F.col("partner_name"),
                     F.lit("invoice_number"), F.concat(F.lit("INV-"), F.col("invoice_id").cast("string")),
                     F.lit("amount"), F.col("amount").cast("string"),
                     F.lit("due_date"), F.date_format("due_date", "MMMM d, yyyy")).alias("data"))
    thanks = payments.webhook_changes(t.invoices, t.payment_events).join(names, "partner_id").select(
        F.concat(F.lit("payment_thanks:"), F.col("invoice_id").cast("string")).alias("message_id"),
        F.lit("payment_thanks").alias("template_key"),
        F.create_map(F.lit("partner_name"), F.col("partner_name"), F.lit("amount"), F.col("amount").cast("string"),
                     F.lit("invoice_number"), F.concat(F.lit("INV-"), F.col("invoice_id").cast("string"))).alias("data"))
    acks = (intake.validated_intake(t.api_requests, t.partners, t.verification_forms)
            .filter(F.col("accepted") & (F.col("channel") == "portal"))
            .select(F.concat(F.lit("booking_ack:"), F.col("request_id").cast("string")).alias("message_id"),
                    F.lit("booking_ack").alias("template_key"),
                    F.create_map(F.lit("guest_name"), F.col("guest_name"),
                                 F.lit("retreat_date"), F.date_format("retreat_date", "MMMM d, yyyy")).alias("data")))
    return summary.unionByName(nudges).unionByName(issued).unionByName(lates).unionByName(thanks).unionByName(acks)


def render_templates(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                     run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Stored templates filled for the run's messages, or rejected with a reason."""
    t = Ledger(spark, base)
    return reporting.render_templates(t.email_templates, template_requests(spark, base, as_of, run_ts))


def triggered_messages(spark: SparkSession, base: str, since: dt.date = dt.date(2026, 2, 11),
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Messages whose template trigger and delay fell due in a period and that weren't sent yet."""
    t = Ledger(spark, base)
    return triggers.triggered_messages(t.email_templates, t.email_log, t.invoices, t.verification_forms, t.partners,
                                       since, as_of)


# -- traffic import --------------------------------------------------------------------------------------------------

def traffic_csv_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of every uploaded traffic file."""
    return traffic.traffic_csv_rows(Ledger(spark, base).csv_uploads)


def traffic_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Uploaded traffic rows matched to partners or rejected."""
    t = Ledger(spark, base)
    return traffic.traffic_resolution(t.csv_uploads, t.partners)


def traffic_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The traffic snapshot after all uploads."""
    t = Ledger(spark, base)
    return traffic.traffic_upsert(t.csv_uploads, t.partners, t.traffic_reports)


def traffic_import(spark: SparkSession, base: str) -> DataFrame:
    """Status and row counts of every upload."""
    t = Ledger(spark, base)
    return traffic.traffic_import(t.csv_uploads, t.partners, t.traffic_reports)["summary"]


def traffic_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Uploaded traffic for partners and months that have none stored."""
    t = Ledger(spark, base)
    return traffic.traffic_backfill(t.csv_uploads, t.partners, t.traffic_reports)


# -- audit and export ------------------------------------------------------------------------------------------------

def constraint_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every schema-rule violation in the snapshot."""
    t = Ledger(spark, base)
    return audit.constraint_audit({name: t.table(name) for name in audit.CONSTRAINT_AUDIT_TABLES})


def invoice_export_csv(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Export the invoice list with days overdue as one CSV file, and read that file back."""
    t = Ledger(spark, base)
    rows = t.invoices.select("id", "partner_id", "amount", "status", "due_date", "billing_cycle",
                             listings.days_overdue(as_of).alias("days_overdue"))
    target = out_dir or sinks.work_dir(spark, "invoice-export")
    path = sinks.export_csv(rows, target)
    return sinks.read_csv(spark, path, rows.schema)


def pseudonymised_copy(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Copy all tables without names and contact details, for analysts and testers; returns the copied bookings.

    The copy is published only if none of the stored addresses, contact details and tokens is left in it.
    """
    t = Ledger(spark, base)
    tables = {name: t.table(name) for name in TABLE_NAMES}

    def accept(folder: str) -> None:
        found = pseudonyms.left_over({name: load_table(spark, folder, name) for name in TABLE_NAMES}, tables)
        places = sorted({row.table for row in found.select("table").distinct().collect()})
        if places:
            raise ValueError(f"personal data is left in the copies of {', '.join(places)}")

    target = out_dir or sinks.work_dir(spark, "pseudonymised")
    sinks.commit_snapshot(pseudonyms.pseudonymised(tables, secrets.token_hex(32)), f"{target}/copy", accept=accept)
    return pseudonyms.copied_bookings(load_table(spark, f"{target}/copy", "retreat_bookings"))


# -- streams ---------------------------------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = sinks.work_dir(spark, purpose)
    return f"{root}/state", f"{root}/checkpoint"


def stream_payments(spark: SparkSession, base: str) -> DataFrame:
    """Apply PAID webhooks as payment events arrive; the result is the invoices paid by the feed."""
    state, checkpoint = _stream_dirs(spark, "stream-payments")
    return feeds.stream_payments(spark, base, Ledger(spark, base).invoices, state, checkpoint)


def stream_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Ingest booking requests as they arrive; the result is the intake log of every request."""
    state, checkpoint = _stream_dirs(spark, "stream-bookings")
    t = Ledger(spark, base)
    return feeds.stream_bookings(spark, base, t.partners, t.verification_forms, state, checkpoint)


def stream_verifications(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                         run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Process form submissions as they arrive, then bill the submitting partners."""
    state, checkpoint = _stream_dirs(spark, "stream-verifications")
    t = Ledger(spark, base)
    return feeds.stream_verifications(spark, base, t.verification_forms, t.retreat_bookings, t.partners, t.invoices,
                                      t.invoice_line_items, state, checkpoint, as_of, run_ts)


def stream_traffic_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Import traffic uploads as they arrive; the result is the per-upload summary."""
    state, checkpoint = _stream_dirs(spark, "stream-traffic")
    t = Ledger(spark, base)
    return feeds.stream_traffic_uploads(spark, base, t.partners, t.traffic_reports, state, checkpoint)


def month_end_close(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                    run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run and commit the whole month-end cycle; the result is the number of rows that each step changed."""
    out = monthly.close_month(spark, base, sinks.work_dir(spark, "month-end"), form_secret(spark), as_of, run_ts)
    return spark.read.parquet(f"{out}/close_report.parquet").orderBy("order").drop("order")


def committed_month_close(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                          run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run and commit the whole month-end cycle; the result is each partner's position afterwards."""
    out = monthly.close_month(spark, base, sinks.work_dir(spark, "month-end"), form_secret(spark), as_of, run_ts)
    return spark.read.parquet(f"{out}/partner_positions.parquet")


def log_email_activity(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                       run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The email log rows that a monthly run's messages add, each exactly once."""
    log = Ledger(spark, base).email_log
    new = monthly.unlogged_messages(email_outbox(spark, base, as_of, run_ts=run_ts), log, run_ts)
    return monthly.logged_messages(new, log, run_ts).select(
        "id", "partner_id", "template_key", "recipient_email", "subject", "sent_at", "status", "related_invoice_id")


# -- feeds -----------------------------------------------------------------------------------------------------------

def notification_feed(spark: SparkSession, base: str, unread: bool = True, limit: int | None = None) -> DataFrame:
    """The newest notifications with partner names."""
    t = Ledger(spark, base)
    return listings.notification_feed(t.notifications, t.partners, unread, limit)


def email_activity_feed(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    """The newest logged messages with partner names."""
    t = Ledger(spark, base)
    return listings.email_activity_feed(t.email_log, t.partners, limit)


def partner_email_activity(spark: SparkSession, base: str, limit: int = 50, partner_id: int | None = None) -> DataFrame:
    """Each partner's newest logged messages, or those of one partner."""
    return listings.partner_email_activity(only(Ledger(spark, base).email_log, partner_id), limit)


def verification_submission_rates(spark: SparkSession, base: str, deadline_day: int = 15) -> DataFrame:
    """Per month: how many verification forms came back, and how many by the deadline."""
    return analytics.verification_submission_rates(Ledger(spark, base).verification_forms, deadline_day)


def partner_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per partner and month: traffic, leads, bookings, completed retreats and revenue."""
    t = Ledger(spark, base)
    return analytics.partner_funnel(t.traffic_reports, t.retreat_bookings)


def partner_statement(spark: SparkSession, base: str) -> DataFrame:
    """Per partner and month: invoices issued, paid and outstanding."""
    t = Ledger(spark, base)
    return analytics.partner_statement(t.invoices, t.partners)


def email_delivery_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per template and day: messages sent, failed and bounced."""
    return analytics.email_delivery_summary(Ledger(spark, base).email_log)


def commission_accrual(spark: SparkSession, base: str) -> DataFrame:
    """Per partner and month: commission earned against invoiced."""
    t = Ledger(spark, base)
    return billing.commission_accrual(t.retreat_bookings, t.partners, t.invoices, t.invoice_line_items)


def partner_overview_export_csv(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                                out_dir: str | None = None) -> DataFrame:
    """Export the partner status overview as one CSV file with a header, and read that file back."""
    rows = partner_status_overview(spark, base, as_of).orderBy("partner_id")
    target = out_dir or sinks.work_dir(spark, "partner-overview-export")
    path = sinks.export_csv(rows, target)
    return sinks.read_csv(spark, path, rows.schema)
