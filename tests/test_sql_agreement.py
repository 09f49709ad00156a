"""Each job at its default parameters agrees with independently written SQL."""

import pytest

from partner_ledger.operators import analytics, corrections, listings, outlook, triggers
from partner_ledger.plans import jobs
from tests.oracle import assert_same

CASES = {
    "partner_list": (jobs.partner_list, listings.PARTNER_LIST_SQL),
    "booking_list": (jobs.booking_list, listings.BOOKING_LIST_SQL),
    "invoice_aging": (jobs.invoice_aging, listings.INVOICE_AGING_SQL),
    "upcoming_bookings": (jobs.upcoming_bookings, listings.UPCOMING_BOOKINGS_SQL),
    "bookings_needing_verification": (jobs.bookings_needing_verification,
                                      listings.BOOKINGS_NEEDING_VERIFICATION_SQL),
    "billable_partners": (jobs.billable_partners, listings.BILLABLE_PARTNERS_SQL),
    "uninvoiced_bookings": (jobs.uninvoiced_bookings, listings.UNINVOICED_BOOKINGS_SQL),
    "invoiced_bookings": (jobs.invoiced_bookings, listings.INVOICED_BOOKINGS_SQL),
    "invoice_details": (jobs.invoice_details, listings.INVOICE_DETAILS_SQL),
    "invoice_search": (jobs.invoice_search, listings.INVOICE_SEARCH_SQL),
    "verification_worklist": (jobs.verification_worklist, listings.VERIFICATION_WORKLIST_SQL),
    "latest_form": (jobs.latest_form, listings.LATEST_FORM_SQL),
    "traffic_for_month": (jobs.traffic_for_month, listings.TRAFFIC_FOR_MONTH_SQL),
    "traffic_with_defaults": (jobs.traffic_with_defaults, listings.TRAFFIC_WITH_DEFAULTS_SQL),
    "payment_worklist": (jobs.payment_worklist, listings.PAYMENT_WORKLIST_SQL),
    "template_list": (jobs.template_list, listings.TEMPLATE_LIST_SQL),
    "booking_calendar": (jobs.booking_calendar, listings.BOOKING_CALENDAR_SQL),
    "booking_stats": (jobs.booking_stats, analytics.BOOKING_STATS_SQL),
    "invoice_stats": (jobs.invoice_stats, analytics.INVOICE_STATS_SQL),
    "partner_metrics": (jobs.partner_metrics, analytics.PARTNER_METRICS_SQL),
    "partner_status_overview": (jobs.partner_status_overview, analytics.PARTNER_STATUS_OVERVIEW_SQL),
    "partner_search": (jobs.partner_search, analytics.PARTNER_SEARCH_SQL),
    "monthly_revenue": (jobs.monthly_revenue, analytics.MONTHLY_REVENUE_SQL),
    "financial_totals": (jobs.financial_totals, analytics.FINANCIAL_TOTALS_SQL),
    "payment_status_summary": (jobs.payment_status_summary, analytics.PAYMENT_STATUS_SUMMARY_SQL),
    "invoice_summary": (jobs.invoice_summary, analytics.INVOICE_SUMMARY_SQL),
    "notification_counts": (jobs.notification_counts, analytics.NOTIFICATION_COUNTS_SQL),
    "dashboard_overview": (jobs.dashboard_overview, analytics.DASHBOARD_OVERVIEW_SQL),
    "top_partners": (jobs.top_partners, analytics.TOP_PARTNERS_SQL),
    "notification_feed": (jobs.notification_feed, listings.NOTIFICATION_FEED_SQL),
    "email_activity_feed": (jobs.email_activity_feed, listings.EMAIL_ACTIVITY_FEED_SQL),
    "partner_email_activity": (jobs.partner_email_activity, listings.PARTNER_EMAIL_ACTIVITY_SQL),
    "billing_corrections": (jobs.billing_corrections, corrections.BILLING_CORRECTIONS_SQL),
    "payment_ledger_audit": (jobs.payment_ledger_audit, corrections.PAYMENT_LEDGER_AUDIT_SQL),
    "retry_failed_invoices": (jobs.retry_failed_invoices, corrections.RETRY_FAILED_INVOICES_SQL),
    "rebook_rescheduled": (jobs.rebook_rescheduled, corrections.REBOOK_RESCHEDULED_SQL),
    "billing_forecast": (jobs.billing_forecast, outlook.BILLING_FORECAST_SQL),
    "receivables_history": (jobs.receivables_history, outlook.RECEIVABLES_HISTORY_SQL),
    "revenue_leakage": (jobs.revenue_leakage, outlook.REVENUE_LEAKAGE_SQL),
    "triggered_messages": (jobs.triggered_messages, triggers.TRIGGERED_MESSAGES_SQL),
    "partner_statement": (jobs.partner_statement, analytics.PARTNER_STATEMENT_SQL),
    "email_delivery_summary": (jobs.email_delivery_summary, analytics.EMAIL_DELIVERY_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_agrees_with_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name", ["booking_stats", "partner_status_overview", "invoice_details", "latest_form",
                                  "notification_feed", "email_activity_feed", "partner_email_activity",
                                  "top_partners", "partner_statement", "email_delivery_summary",
                                  "billing_corrections", "payment_ledger_audit", "retry_failed_invoices",
                                  "rebook_rescheduled", "billing_forecast", "receivables_history", "revenue_leakage",
                                  "triggered_messages"])
def test_job_agrees_with_sql_on_odd_rows(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)


ORDERED = ["partner_list", "booking_list", "invoice_aging", "upcoming_bookings", "bookings_needing_verification",
           "billable_partners", "uninvoiced_bookings", "invoiced_bookings", "invoice_details", "verification_worklist",
           "traffic_for_month", "payment_worklist", "template_list", "monthly_revenue", "top_partners",
           "notification_feed", "email_activity_feed"]


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_job_keeps_the_sql_order(spark, sf_dir, name):
    from tests.oracle import duck, normalise
    job, sql = CASES[name]
    got = [tuple(normalise(v) for v in r) for r in job(spark, sf_dir).collect()]
    want = [tuple(normalise(v) for v in r) for r in duck(sf_dir).execute(sql).fetchall()]
    assert got == want
