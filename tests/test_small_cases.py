"""Hand-worked small cases of the billing domain, on rows the tests build."""

import datetime as dt
import json
from decimal import Decimal

from partner_ledger.operators import alerts, analytics, listings, payments
from partner_ledger.sources.tables import SCHEMAS, conform

AS_OF = dt.date(2026, 3, 10)
RUN_TS = dt.datetime(2026, 3, 10, 12, 0)


def _df(spark, name, rows, schema):
    return conform(spark.createDataFrame(rows, schema), name)


def _partners(spark):
    return _df(spark, "partners", [(1, "Alpha", "a@example.com"), (2, "Beta", "b@example.com")],
               "id long, name string, email string")


def test_repeated_paid_webhook_changes_once_at_the_earlier_time(spark):
    invoices = _df(spark, "invoices", [(1, 1, Decimal("10"), "PP-1", "sent", dt.date(2026, 3, 1)),
                                       (2, 1, Decimal("10"), "PP-2", "paid", dt.date(2026, 3, 1))],
                   "id long, partner_id long, amount decimal(10,2), provider_invoice_id string, status string, "
                   "due_date date")
    t1, t2 = dt.datetime(2026, 3, 5, 8), dt.datetime(2026, 3, 6, 8)
    events = spark.createDataFrame(
        [("e1", "webhook", "INVOICING.INVOICE.PAID", ("PP-1", "PAID", "INV-1", None), t2, t2),
         ("e1", "webhook", "INVOICING.INVOICE.PAID", ("PP-1", "PAID", "INV-1", None), t2, t2),
         ("e2", "webhook", "INVOICING.INVOICE.PAID", ("PP-1", "PAID", "INV-1", None), t1, t2),
         ("e3", "webhook", "INVOICING.INVOICE.PAID", ("PP-2", "PAID", "INV-2", None), t1, t1),
         ("e4", "webhook", "PAYMENT.CAPTURE.COMPLETED", ("PP-1", None, None, None), t1, t1),
         ("e5", "webhook", "INVOICING.INVOICE.PAID", ("PP-404", "PAID", None, None), t1, t1),
         ("e6", "webhook", "INVOICING.INVOICE.PAID", None, t1, t1)], SCHEMAS["payment_events"])
    rows = payments.payment_webhook_apply(invoices, events).collect()
    assert [(r.invoice_id, r.previous_status, r.paid_date) for r in rows] == [(1, "sent", t1)]
    after = payments.apply_paid(invoices, payments.webhook_changes(invoices, events), RUN_TS)
    assert payments.payment_webhook_apply(after, events).count() == 0


def test_alert_suppression_and_payment_grace(spark):
    invoices = _df(spark, "invoices", [(1, 1, Decimal("50.5"), "sent", AS_OF - dt.timedelta(days=7)),
                                       (2, 1, Decimal("60"), "pending", AS_OF - dt.timedelta(days=8)),
                                       (3, 2, Decimal("70"), "pending", AS_OF - dt.timedelta(days=9))],
                   "id long, partner_id long, amount decimal(10,2), status string, due_date date")
    aging = {r.id: r.days_overdue for r in listings.invoice_aging(invoices, AS_OF).collect()}
    assert aging == {1: 7, 2: 8, 3: 9}
    # Invoice 3 was alerted yesterday at 11:00 (suppressed); none of the others recently.
    notes = _df(spark, "notifications",
                [(1, "payment_overdue", "Payment Overdue", "m", 3, dt.datetime(2026, 3, 9, 11)),
                 (2, "payment_overdue", "Payment Overdue", "m", 2, dt.datetime(2026, 3, 8, 23))],
                "id long, type string, title string, message string, related_invoice_id long, created_at timestamp_ntz")
    raised = {r.invoice_id: r.message for r in alerts.overdue_payment_alerts(
        invoices, _partners(spark), notes, RUN_TS).collect()}
    assert raised == {2: "Alpha has an overdue payment of $60.00 (Invoice #2)"}


def test_overview_does_not_fan_out(spark):
    bookings = _df(spark, "retreat_bookings",
                   [(1, 1, "G1", dt.date(2026, 1, 1), Decimal("100"), "completed", Decimal("100")),
                    (2, 1, "G2", dt.date(2026, 1, 2), Decimal("100"), "completed", Decimal("100"))],
                   "id long, partner_id long, guest_name string, retreat_date date, "
                   "expected_net_revenue decimal(10,2), status string, final_net_revenue decimal(10,2)")
    invoices = _df(spark, "invoices", [(i, 1, Decimal("10"), "paid", dt.date(2026, 2, 1)) for i in (1, 2, 3)],
                   "id long, partner_id long, amount decimal(10,2), status string, due_date date")
    forms = spark.createDataFrame([], SCHEMAS["verification_forms"])
    row = [r for r in analytics.partner_status_overview(_partners(spark), forms, bookings, invoices, AS_OF).collect()
           if r.partner_id == 1][0]
    assert row.total_revenue == Decimal("200.00") and row.commission_paid == Decimal("30.00")
    assert row.total_owed == Decimal("30.0000") and row.form_overdue is False
    idle = [r for r in analytics.partner_metrics(_partners(spark), bookings, invoices, AS_OF).collect()
            if r.partner_id == 2][0]
    assert idle.completed_count == 0 and idle.total_revenue is None


def test_traffic_upload_last_row_wins_and_existing_rows_keep_ids(spark):
    from partner_ledger.operators import traffic
    partners = _partners(spark)
    existing = _df(spark, "traffic_reports", [(500, 1, dt.date(2026, 1, 1), 5, 1, dt.datetime(2026, 1, 3))],
                   "id long, partner_id long, report_month date, traffic_delivered int, warm_leads_sent int, "
                   "created_at timestamp_ntz")
    # Made-up uploads: a repeated email, an unknown and an other-case email, '12abc' and a blank count.
    first = "partner_email,traffic_delivered,warm_leads_sent\na@example.com,100,12abc\nb@example.com, ,3\n" \
            "nobody@example.com,1,1\nA@EXAMPLE.COM,9,9\na@example.com,150,4\n"
    second = "warm_leads_sent,partner_email,traffic_delivered\r\n7,a@example.com,170\r\n"
    uploads = spark.createDataFrame(
        [(1, "jan.csv", dt.date(2026, 1, 1), "admin", dt.datetime(2026, 2, 1), first),
         (2, "jan-fix.csv", dt.date(2026, 1, 1), "admin", dt.datetime(2026, 2, 2), second)], SCHEMAS["csv_uploads"])
    result = traffic.traffic_import(uploads, partners, existing)
    summary = {r.upload_id: (r.status, r.records_total, r.records_success, r.records_failed)
               for r in result["summary"].collect()}
    assert summary == {1: ("ok", 5, 3, 2), 2: ("ok", 1, 1, 0)}
    rows = {(r.partner_id, r.report_month): r for r in result["traffic_reports"].collect()}
    a = rows[(1, dt.date(2026, 1, 1))]
    assert (a.traffic_delivered, a.warm_leads_sent, a.id, a.created_at) == (170, 7, 500, dt.datetime(2026, 1, 3))
    b = rows[(2, dt.date(2026, 1, 1))]
    assert (b.traffic_delivered, b.warm_leads_sent) == (0, 3) and b.id > 500
    reasons = sorted(r.reason for r in result["rejected_rows"].collect())
    assert reasons == ["Partner not found", "Partner not found"]


def test_audit_lists_each_rule(spark):
    from partner_ledger.operators.audit import constraint_audit
    partners = _df(spark, "partners", [(1, "A" * 256, "x@example.com", "percentage"),
                                       (2, "B", "x@example.com", "weekly"), (3, None, "c@example.com", None)],
                   "id long, name string, email string, commission_type string")
    bookings = _df(spark, "retreat_bookings",
                   [(10, 1, "G", dt.date(2026, 1, 1), Decimal("1"), "completed"),
                    (11, 9, "H", dt.date(2026, 1, 1), Decimal("1"), "Completed")],
                   "id long, partner_id long, guest_name string, retreat_date date, "
                   "expected_net_revenue decimal(10,2), status string")
    found = {tuple(r) for r in constraint_audit({"partners": partners, "retreat_bookings": bookings}).collect()}
    assert found == {("partners", 1, "length", "name"), ("partners", 1, "unique", "email"),
                     ("partners", 2, "unique", "email"), ("partners", 2, "enum", "commission_type"),
                     ("partners", 3, "not_null", "name"), ("retreat_bookings", 11, "enum", "status"),
                     ("retreat_bookings", 11, "fk", "partner_id")}
