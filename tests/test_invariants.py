"""Invariants for the nested, message and composed results that have no SQL statement."""

import re

from pyspark.sql import functions as F

from partner_ledger.plans import jobs


def test_partner_profiles_match_flat_lists(spark, sf_dir):
    profiles = {r.partner_id: r for r in jobs.partner_profiles(spark, sf_dir).collect()}
    flat = {}
    for r in jobs.booking_list(spark, sf_dir).collect():
        flat.setdefault(r.partner_id, []).append(r.id)
    for pid, p in profiles.items():
        assert [b.id for b in p.bookings] == flat.get(pid, [])
        assert p.booking_count == len(p.bookings)
        dates = [b.retreat_date for b in p.bookings]
        assert dates == sorted(dates, reverse=True)
    invoices = jobs.invoice_aging(spark, sf_dir).groupBy("partner_id").count().collect()
    for r in invoices:
        if r.partner_id in profiles:
            assert profiles[r.partner_id].invoice_count == r["count"]


def test_monthly_reports_agree_with_report_run(spark, sf_dir):
    reports = {r.partner_id: r for r in jobs.monthly_reports(spark, sf_dir).collect()}
    run = {r.partner_id: r for r in jobs.report_run(spark, sf_dir).collect()}
    assert reports.keys() == run.keys()
    for pid, r in run.items():
        m = reports[pid]
        assert len(m.upcoming) == r.upcoming_count and len(m.to_verify) == r.to_verify_count
        assert (m.traffic_delivered, m.warm_leads_sent) == (r.traffic_delivered, r.warm_leads_sent)
        keys = [(b.retreat_date, b.id) for b in m.to_verify]
        assert keys == sorted(keys)
        assert (r.form_token is None) == (r.to_verify_count == 0)


def test_report_run_issues_exactly_the_missing_forms(spark, sf_dir):
    run = jobs.report_run(spark, sf_dir).filter("new_form").select("partner_id", "form_token")
    issued = jobs.issue_forms(spark, sf_dir).select("partner_id", F.col("unique_token").alias("form_token"))
    assert sorted(run.collect()) == sorted(issued.collect())
    existing = {r.unique_token for r in spark.read.parquet(f"{sf_dir}/verification_forms.parquet").collect()}
    tokens = [r.form_token for r in run.collect()]
    assert len(set(tokens)) == len(tokens) and not set(tokens) & existing


def test_email_outbox_is_complete_deterministic_and_escaped(spark, sf_dir):
    first = jobs.email_outbox(spark, sf_dir)
    rows = first.collect()
    assert sorted(rows) == sorted(jobs.email_outbox(spark, sf_dir).collect())
    kinds = {}
    for r in rows:
        kinds.setdefault(r.kind, []).append(r)
    assert len(kinds["monthly_report"]) == spark.read.parquet(f"{sf_dir}/partners.parquet").count()
    assert len(kinds.get("verification_reminder", [])) == jobs.verification_reminders(spark, sf_dir).count()
    assert len(kinds.get("invoice", [])) == jobs.mark_invoices_sent(spark, sf_dir).count()
    run = {r.partner_id: r for r in jobs.report_run(spark, sf_dir).collect()}
    for r in kinds["monthly_report"]:
        assert r.has_link == (run[r.partner_id].to_verify_count > 0)
        assert ("href=" in r.body) == r.has_link
        assert ("Upcoming retreats" in r.body) == (run[r.partner_id].upcoming_count > 0)
    # Tags in a body come only from the template text; inserted values are escaped.
    allowed = {"p", "/p", "h3", "/h3", "ul", "/ul", "li", "/li", "a", "/a"}
    for r in rows:
        for tag in re.findall(r"<(/?[a-zA-Z0-9]+)", r.body):
            assert tag in allowed


def test_render_templates_fills_and_rejects(spark, sf_dir):
    rows = jobs.render_templates(spark, sf_dir).collect()
    assert rows
    for r in rows:
        if r.template_key == "payment_late":
            assert not r.rendered and r.reject_reason == "template inactive"
        if r.rendered:
            assert "<%=" not in r.body and "<%=" not in r.subject
        else:
            assert r.body is None and r.reject_reason


def test_render_templates_on_made_up_requests(spark):
    # Made-up template rows and request values for the test.
    templates = spark.createDataFrame(
        [("greet", "Hi <%= name %>", "<p><%= name %> owes $<%= amount %></p>", True),
         ("off", "x", "y", False)], "template_key string, subject string, html_body string, is_active boolean")
    requests = spark.createDataFrame(
        [("1", "greet", {"name": "A & <B>", "amount": "5.00"}), ("2", "greet", {"name": "C"}),
         ("3", "off", {}), ("4", "missing", {})],
        "message_id string, template_key string, data map<string,string>")
    from partner_ledger.operators.reporting import render_templates
    out = {r.message_id: r for r in render_templates(templates, requests).collect()}
    assert out["1"].body == "<p>A &amp; &lt;B&gt; owes $5.00</p>" and out["1"].subject == "Hi A &amp; &lt;B&gt;"
    assert out["2"].reject_reason == "missing variables: amount"
    assert out["3"].reject_reason == "template inactive"
    assert out["4"].reject_reason == "template not found"


def test_invoice_documents_items_and_note(spark, sf_dir):
    docs = jobs.invoice_documents(spark, sf_dir).collect()
    lines = {r.invoice_id: r["count"] for r in
             spark.read.parquet(f"{sf_dir}/invoice_line_items.parquet").groupBy("invoice_id").count().collect()}
    for d in docs:
        n = lines.get(d.invoice_id, 0)
        assert len(d["items"]) == n == len(d.descriptions)
        assert d.note.endswith(f"{n} completed retreat" + ("s" if n > 1 else ""))
        assert d.invoice_number == f"INV-{d.invoice_id}"


def test_event_notifications_count_each_event(spark, sf_dir):
    ev = jobs.event_notifications(spark, sf_dir)
    by_title = {r.title: r["count"] for r in ev.groupBy("title").count().collect()}
    assert by_title.get("Invoice Created", 0) == jobs.cycle_invoices(spark, sf_dir).count()
    # Payments that the provider reports by webhook raise no notification.
    assert by_title.get("Invoice Paid", 0) == jobs.payment_poll_reconcile(spark, sf_dir).filter("paid").count()
    portal = jobs.booking_intake(spark, sf_dir).filter("accepted AND channel = 'portal'").count()
    assert by_title.get("New Booking Reported", 0) == portal
    assert ev.filter("is_read").count() == 0


def test_month_end_close_reports_every_step(spark, small_dir):
    steps = [r.step for r in jobs.month_end_close(spark, small_dir).collect()]
    for step in ("payments", "alerts", "traffic", "reports", "verification", "invoicing", "dispatch"):
        assert step in steps
