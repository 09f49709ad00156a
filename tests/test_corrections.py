"""Hand-worked cases of wrong charges, payments, retries, follow-ups and triggered messages. All rows are made up."""

import datetime as dt
from decimal import Decimal

from partner_ledger.operators import corrections, outlook, traffic, triggers
from partner_ledger.plans import jobs, monthly
from partner_ledger.sources.tables import SCHEMAS, Ledger, conform

DAY, AS_OF = dt.date(2026, 1, 10), dt.date(2026, 3, 10)


def table(spark, name, *rows):
    """A table of these rows (dicts); all other columns are null."""
    fields = SCHEMAS[name]
    return conform(spark.createDataFrame([tuple(row.get(f.name) for f in fields) for row in rows], fields), name)


def booking(number, status="completed", final=1000, guest="Ann Lee", partner=1, **more):
    return {"id": number, "partner_id": partner, "guest_name": guest, "retreat_date": DAY, "status": status, "invoiced": True,
            "expected_net_revenue": Decimal(1000), "final_net_revenue": final and Decimal(final)} | more


def line(number, invoice, of, amount=150, revenue=1000, **more):
    return {"id": number, "invoice_id": invoice, "booking_id": of, "line_item_amount": Decimal(amount),
            "revenue": Decimal(revenue), "commission_type": "percentage", "commission_rate": Decimal(15)} | more


def invoice(number, status="sent", amount=150, partner=1, **more):
    return {"id": number, "partner_id": partner, "amount": Decimal(amount), "status": status, "due_date": DAY} | more


def test_each_reason_for_a_correction(spark):
    bookings = table(
        spark, "retreat_bookings", booking(1), booking(2, "canceled", guest="B"), booking(3, guest="  ann   LEE "),
        booking(4, guest="D"), booking(5, final=800, guest="E"), booking(6, final=800, guest="F"), booking(7, guest="G"),
        booking(8, final=None, guest="H"), booking(9, guest="ann lee", partner=2), booking(10, guest="J"))
    invoices = table(spark, "invoices", invoice(1), invoice(2, "failed"), invoice(3, amount=99, booking_id=4),
                     invoice(4, amount=120, booking_id=6), invoice(5, "failed", booking_id=7))
    lines = table(spark, "invoice_line_items", line(1, 1, 1), line(2, 1, 2), line(3, 1, 3), line(4, 1, 4), line(5, 1, 5),
                  line(7, 1, 7), line(8, 1, 8), line(9, 1, 9), line(10, 2, 10), line(11, 77, 10))
    found = {r.booking_id: (r.reason, r.billed, r.due, r.correction) for r in corrections.billing_corrections(
        bookings, invoices, lines).collect()}
    assert found == {2: ("not_completed", 150, 0, -150), 3: ("duplicate", 150, 0, -150),
                     4: ("charged_twice", 249, 150, -99), 5: ("revenue_changed", 150, 120, -30)}


def event(number, provider, kind="INVOICING.INVOICE.PAID", source="webhook", status=None, invoice_number=None):
    moment = dt.datetime(2026, 2, 1, number)
    return {"event_id": f"e{number}", "source": source, "event_type": kind, "event_ts": moment, "received_at": moment,
            "resource": (provider, status, invoice_number, None)}


def test_each_disagreement_with_the_provider(spark):
    invoices = table(spark, "invoices", *(invoice(i, status, provider_invoice_id=p) for i, status, p in [
        (1, "sent", "A"), (2, "paid", "B"), (3, "paid", "C"), (4, "sent", "D"), (5, "pending", None), (6, "sent", "A")]))
    events = table(spark, "payment_events", event(3, "A"), event(2, "A"), event(2, "A"), event(4, "B", None, "status", "PAID"),
                   event(5, "C", None, "status", "paid"), event(6, "X"), event(7, "Y", "INVOICING.INVOICE.SENT"))
    found = {(r.provider_invoice_id, r.invoice_id): (r.issue, r.reported_paid_at and r.reported_paid_at.hour)
             for r in corrections.payment_ledger_audit(invoices, events).collect()}
    assert found == {("A", 1): ("payment_not_recorded", 2), ("A", 6): ("payment_not_recorded", 2),
                     ("C", 3): ("payment_not_confirmed", None), ("D", 4): ("never_reported", None),
                     ("X", None): ("unknown_invoice", 6), ("Y", None): ("unknown_invoice", None)}


def test_follow_up_bookings(spark):
    moved = {"status": "rescheduled", "rescheduled_date": dt.date(2026, 5, 1)}
    there = {"retreat_date": dt.date(2026, 5, 1)}
    bookings = table(
        spark, "retreat_bookings", booking(1, **moved), booking(2, guest=" ANN  lee", **moved), booking(3, guest="B", **moved),
        booking(4, "canceled", guest="b", **there), booking(5, guest="C", **moved | there), booking(6, guest="D", **moved),
        booking(7, guest="D", partner=2, **there), booking(8, "rescheduled", guest="E"))
    assert sorted(r.source_id for r in corrections.rebook_rescheduled(bookings).collect()) == [1, 5, 6]


def test_committed_follow_ups_and_backfill_add_nothing_twice(spark, sf_dir, tmp_path):
    for run, name, job in ((monthly.run_rebooking, "retreat_bookings", jobs.rebook_rescheduled),
                           (monthly.run_traffic_backfill, "traffic_reports", jobs.traffic_backfill)):
        old = Ledger(spark, sf_dir).table(name)
        first = run(spark, sf_dir, str(tmp_path / f"{name}-1"))
        once = Ledger(spark, first, fallback=sf_dir)
        again = run(spark, once, str(tmp_path / f"{name}-2"))
        rows = once.table(name)
        assert rows.count() - old.count() == job(spark, sf_dir).count() > 0
        assert rows.select("id").distinct().count() == rows.count() == Ledger(spark, again).table(name).count()
        assert old.exceptAll(rows).count() == 0


def test_first_upload_fills_a_gap(spark):
    text = "partner_email,traffic_delivered,warm_leads_sent\na@x.org,{},1\na@x.org,99,1\nb@x.org,5,5\nnobody@x.org,1,1"
    month = dt.date(2026, 1, 1)
    uploads = table(spark, "csv_uploads", *({"id": i, "report_month": month, "uploaded_at": at, "file_data": text.format(i)}
                                            for i, at in ((1, None), (2, dt.datetime(2026, 2, 2)), (3, dt.datetime(2026, 2, 1)))))
    partners = table(spark, "partners", {"id": 1, "email": "a@x.org"}, {"id": 2, "email": "b@x.org"})
    stored = table(spark, "traffic_reports", {"id": 1, "partner_id": 2, "report_month": month})
    assert [tuple(r) for r in traffic.traffic_backfill(uploads, partners, stored).collect()] == [(1, month, 3, 1, 3)]


def test_retries_of_failed_invoices(spark, sf_dir, tmp_path):
    first = monthly.run_retries(spark, sf_dir, str(tmp_path / "one"))
    once = Ledger(spark, first, fallback=sf_dir)
    outcomes = {r.outcome: r["count"] for r in jobs.retry_failed_invoices(spark, sf_dir).groupBy("outcome").count().collect()}
    back = outcomes.get("resend", 0) + outcomes.get("create", 0)
    failed = Ledger(spark, sf_dir).invoices.where("status = 'failed'").select("id")
    assert once.invoices.join(failed, "id").where("status = 'pending'").count() == back > 0
    assert spark.read.parquet(f"{first}/outbox.parquet").count() == outcomes.get("resend", 0)
    second = Ledger(spark, monthly.run_retries(spark, once, str(tmp_path / "two")), fallback=sf_dir)
    for name in ("invoices", "notifications", "email_log"):
        assert once.table(name).exceptAll(second.table(name)).count() == 0
        assert once.table(name).count() == second.table(name).count(), name


def test_retry_outcomes(spark):
    rows = [(1, "A", 1, None), (2, "B", 1, None), (3, None, 1, 30), (4, None, 1, 30), (5, None, 9, None), (6, "F", 1, None),
            (7, None, 1, None), (8, None, 1, None)]
    invoices = table(spark, "invoices", *(invoice(i, "failed", partner=p, provider_invoice_id=key, booking_id=of)
                                          for i, key, p, of in rows), invoice(20))
    lines = table(spark, "invoice_line_items", line(1, 8, 40), line(2, 20, 40))
    events = table(spark, "payment_events", event(1, "A", None, "status", "PAID"), event(2, "B", "INVOICING.INVOICE.CANCELLED"),
                   event(3, "G", None, "create", None, "INV-7"), event(4, "H", None, "create", None, "INV-7"))
    found = {r.invoice_id: (r.outcome, r.provider_invoice_id) for r in corrections.retry_failed_invoices(
        invoices, lines, events, table(spark, "partners", {"id": 1}), AS_OF).collect()}
    assert found == {1: ("paid", "A"), 2: ("canceled", "B"), 3: ("create", None), 4: ("already_billed", None),
                     5: ("no_partner", None), 6: ("resend", "F"), 7: ("resend", "G"), 8: ("already_billed", None)}


def test_triggered_messages_are_sent_once(spark, sf_dir, tmp_path):
    first = monthly.run_triggered_messages(spark, sf_dir, str(tmp_path / "one"))
    outbox = spark.read.parquet(f"{first}/outbox.parquet")
    unfilled = spark.read.parquet(f"{first}/unfilled_messages.parquet")
    assert outbox.count() + unfilled.count() == jobs.triggered_messages(spark, sf_dir).count() > 0
    assert outbox.where("subject like '%<\\%%' or body like '%<\\%%' or body is null").count() == 0
    log = Ledger(spark, first).email_log
    assert log.select("id").distinct().count() == log.count()
    second = monthly.run_triggered_messages(spark, Ledger(spark, first, fallback=sf_dir), str(tmp_path / "two"))
    assert spark.read.parquet(f"{second}/outbox.parquet").count() == 0


def test_delays_and_earlier_messages(spark):
    templates = table(spark, "email_templates",
                      {"id": 1, "template_key": "late", "is_active": True, "send_trigger": "payment_overdue", "send_delay_days": 7},
                      {"id": 2, "template_key": "nudge", "is_active": True, "send_trigger": "form_unreturned"},
                      {"id": 3, "template_key": "off", "is_active": False, "send_trigger": "payment_overdue"})
    invoices = table(spark, "invoices", *(invoice(i, due_date=dt.date(2026, 3, day), status=status) for i, day, status in (
        (1, 3, "sent"), (2, 4, "sent"), (3, 3, "paid"), (4, 2, "pending"), (5, 1, "sent"))))
    forms = table(spark, "verification_forms", *(
        {"id": i, "partner_id": i, "status": "sent", "sent_date": dt.datetime(2026, 3, 5, 8)} for i in (1, 2)))
    log = table(spark, "email_log", *(
        {"id": i, "template_key": key, "status": status, "partner_id": partner, "related_invoice_id": of, "sent_at": at}
        for i, key, status, partner, of, at in (
            (1, "late", "sent", 1, 4, None), (2, "late", "failed", 1, 1, None), (3, "nudge", "sent", 1, None, dt.datetime(2026, 3, 5, 9)),
            (4, "nudge", "sent", 2, None, dt.datetime(2026, 3, 5, 7)))))
    partners = table(spark, "partners", {"id": 1, "email": "a"}, {"id": 2, "email": "b"})
    found = triggers.triggered_messages(templates, log, invoices, forms, partners, dt.date(2026, 3, 1), AS_OF).collect()
    assert {(r.template_id, r.ref_id): r.due_on.day for r in found} == {(1, 1): 10, (1, 5): 8, (2, 2): 5}


def test_forecast_skips_billed_cycles(spark):
    bookings = table(spark, "retreat_bookings", *(booking(i, status, final, invoiced=False, retreat_date=day) for i, status, final, day in (
        (1, "completed", 1000, dt.date(2026, 1, 1)), (2, "scheduled", None, dt.date(2026, 4, 10)),
        (3, "scheduled", None, dt.date(2026, 4, 11)), (4, "canceled", None, dt.date(2026, 1, 1)))))
    invoices = table(spark, "invoices", *(invoice(i, billing_cycle=dt.date(2026, month, 1)) for i, month in ((1, 4), (2, 5), (3, 7))))
    found = outlook.billing_forecast(bookings, table(spark, "partners", {"id": 1}), invoices, AS_OF).collect()
    # Cycles April, May and July are billed: what was due on 10 March waits until 10 May.
    assert {r.run_date: (r.bookings, r.confirmed, r.unconfirmed, r.likely) for r in found} == {
        dt.date(2026, 5, 10): (2, 150, 150, 225.0), dt.date(2026, 7, 10): (1, 0, 150, 75.0)}
