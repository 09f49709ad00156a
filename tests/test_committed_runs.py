"""Committed runs: reruns add nothing, and deletions leave no dangling references."""

import pytest
from pyspark.sql import functions as F

from partner_ledger.operators import audit, payments, reporting
from partner_ledger.plans import monthly
from partner_ledger.rules import DEFAULT_AS_OF, DEFAULT_RUN_TS, previous_month
from partner_ledger.sources.tables import Ledger


def test_alert_rerun_raises_nothing(spark, sf_dir, tmp_path):
    before = Ledger(spark, sf_dir).notifications.count()
    first = monthly.run_alerts(spark, sf_dir, str(tmp_path / "a1"))
    after = Ledger(spark, first, fallback=sf_dir).notifications
    assert after.count() > before
    assert after.count() == after.select("id").distinct().count()
    second = monthly.run_alerts(spark, Ledger(spark, first, fallback=sf_dir), str(tmp_path / "a2"))
    assert Ledger(spark, second, fallback=sf_dir).notifications.count() == after.count()


def test_payment_rerun_changes_nothing(spark, sf_dir, tmp_path):
    first = monthly.run_payments(spark, sf_dir, str(tmp_path / "p1"))
    t = Ledger(spark, first, fallback=sf_dir)
    assert payments.payment_webhook_apply(t.invoices, t.payment_events).count() == 0
    assert payments.mark_invoices_sent(t.invoices, t.payment_events).count() == 0
    assert t.invoices.filter("status = 'paid' AND paid_date IS NULL").count() <= \
        Ledger(spark, sf_dir).invoices.filter("status = 'paid' AND paid_date IS NULL").count()


def test_report_rerun_issues_no_second_form(spark, sf_dir, tmp_path):
    first = monthly.run_reports(spark, sf_dir, str(tmp_path / "r1"), "made up for this test")
    summary = spark.read.parquet(first + "/run_summary.parquet").first()
    assert summary.forms_issued == reporting.issue_forms(
        *(getattr(Ledger(spark, sf_dir), n) for n in ("partners", "retreat_bookings", "verification_forms")),
        previous_month(DEFAULT_AS_OF), DEFAULT_AS_OF, DEFAULT_RUN_TS, "made up for this test").count()
    assert summary.successful + summary.failed == summary.partners
    t = Ledger(spark, first, fallback=sf_dir)
    again = reporting.issue_forms(t.partners, t.retreat_bookings, t.verification_forms, previous_month(DEFAULT_AS_OF),
                                  DEFAULT_AS_OF, DEFAULT_RUN_TS, "made up for this test")
    assert again.count() == 0
    forms = t.verification_forms
    assert forms.count() == forms.select("unique_token").distinct().count()
    assert forms.count() == forms.select("partner_id", "report_month").distinct().count() + \
        Ledger(spark, sf_dir).verification_forms.groupBy("partner_id", "report_month").count() \
        .filter("count > 1").agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0))).first()[0]


def test_intake_rerun_adds_nothing(spark, sf_dir, tmp_path):
    first = monthly.run_intake(spark, sf_dir, str(tmp_path / "i1"))
    t1 = Ledger(spark, first, fallback=sf_dir)
    second = monthly.run_intake(spark, t1, str(tmp_path / "i2"))
    t2 = Ledger(spark, second, fallback=sf_dir)
    assert t2.retreat_bookings.count() == t1.retreat_bookings.count()
    assert t2.retreat_bookings.select("id").distinct().count() == t2.retreat_bookings.count()
    assert t2.notifications.count() == t1.notifications.count()


def _fk(tables):
    return {tuple(r) for r in audit.constraint_audit(tables).filter("rule = 'fk'").collect()}


def test_deletions_leave_no_new_dangling_references(spark, sf_dir, tmp_path):
    out = monthly.run_request_changes(spark, sf_dir, str(tmp_path / "c1"))
    before = Ledger(spark, sf_dir)
    after = Ledger(spark, out, fallback=sf_dir)
    names = audit.CONSTRAINT_AUDIT_TABLES
    new = _fk({n: after.table(n) for n in names}) - _fk({n: before.table(n) for n in names})
    # Only legacy invoices may point at a deleted booking; invoices.booking_id is not audited.
    assert new == set()
    assert after.partners.count() and before.partners.join(after.partners, "id", "left_anti").count() > 0


def test_verification_then_billing_commits(spark, sf_dir, tmp_path):
    verified, billed = monthly.run_verification(spark, sf_dir, str(tmp_path / "v"))
    v = Ledger(spark, verified, fallback=sf_dir)
    outcomes = spark.read.parquet(verified + "/submission_outcomes.parquet")
    accepted = outcomes.filter("outcome = 'accepted'").count()
    assert v.verification_forms.filter("status = 'submitted'").count() == \
        Ledger(spark, sf_dir).verification_forms.filter("status = 'submitted'").count() + accepted
    b = Ledger(spark, billed, fallback=sf_dir)
    lines = b.invoice_line_items
    assert lines.count() == lines.select("invoice_id", "booking_id").distinct().count()


def test_invoice_export_round_trip(spark, sf_dir, tmp_path):
    import glob
    from partner_ledger.plans import jobs
    out = str(tmp_path / "export")
    back = jobs.invoice_export_csv(spark, sf_dir, out_dir=out)
    files = glob.glob(out + "/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,partner_id,amount,status,due_date,billing_cycle,days_overdue"
    want = jobs.invoice_aging(spark, sf_dir).select("id", "days_overdue")
    assert sorted(back.select("id", "days_overdue").collect()) == sorted(want.collect())
    src = Ledger(spark, sf_dir).invoices.select("id", "partner_id", "amount", "status", "due_date", "billing_cycle")
    assert sorted(back.drop("days_overdue").collect()) == sorted(src.collect())


def test_invoicing_commit_raises_invoice_created(spark, small_dir, tmp_path):
    out = monthly.run_invoicing(spark, small_dir, str(tmp_path / "inv"))
    t = Ledger(spark, out, fallback=small_dir)
    created = t.notifications.filter("title = 'Invoice Created'").count() - \
        Ledger(spark, small_dir).notifications.filter("title = 'Invoice Created'").count()
    assert created == spark.read.parquet(out + "/invoicing_outcomes.parquet").filter("outcome = 'invoiced'").count()
    assert t.notifications.count() == t.notifications.select("id").distinct().count()


def test_second_close_adds_nothing(spark, small_dir, tmp_path):
    first = monthly.close_month(spark, small_dir, str(tmp_path / "m1"), "made up for this test")
    before, after_one = Ledger(spark, small_dir), Ledger(spark, first, fallback=small_dir)
    second = monthly.close_month(spark, after_one, str(tmp_path / "m2"), "made up for this test")
    after_two = Ledger(spark, second, fallback=small_dir)
    for name in ("invoices", "invoice_line_items", "retreat_bookings", "verification_forms", "traffic_reports",
                 "notifications", "email_log"):
        one, two = after_one.table(name), after_two.table(name)
        assert one.select("id").distinct().count() == one.count(), name
        assert two.count() == one.count() >= before.table(name).count(), name
    assert after_one.invoices.count() > before.invoices.count()
    assert spark.read.parquet(second + "/outbox.parquet").count() == 0
    positions = spark.read.parquet(first + "/partner_positions.parquet")
    assert positions.count() == before.partners.count()
    newly_paid = after_one.invoices.filter("status = 'paid'").count() - before.invoices.filter("status = 'paid'").count()
    assert positions.agg(F.sum("paid_count")).first()[0] == newly_paid


def test_only_finished_runs_are_committed(spark, small_dir, tmp_path):
    from partner_ledger.sources import sinks
    done = monthly.run_alerts(spark, small_dir, str(tmp_path / "done"))
    assert sinks.is_committed(spark, done)
    assert not sinks.is_committed(spark, str(tmp_path / "never-written"))
    with pytest.raises(ValueError, match="not committed"):
        Ledger(spark, str(tmp_path / "never-written"), fallback=small_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partner_overview_export_round_trip(spark, folder, tmp_path):
    import glob
    import os
    from partner_ledger.plans import jobs
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = str(tmp_path / "overview")
    back = jobs.partner_overview_export_csv(spark, base, out_dir=out)
    assert len(glob.glob(out + "/*.csv")) == 1
    assert sorted(back.collect()) == sorted(jobs.partner_status_overview(spark, base).collect())


def test_invoicing_rewrites_only_the_months_it_bills(spark, small_dir, tmp_path):
    before = Ledger(spark, small_dir)
    run = monthly.run_invoicing(spark, small_dir, str(tmp_path / "inv"))
    after = Ledger(spark, run, fallback=small_dir)
    lines = after.invoice_line_items.join(before.invoice_line_items, "id", "left_anti")
    billed = {r.month for r in lines.select(F.date_format("retreat_date", "yyyy-MM").alias("month")).collect()}
    written = {path.name.removeprefix("month=") for path in (tmp_path / "inv" / "retreat_bookings.months").glob("month=*")}
    months = before.retreat_bookings.select(F.date_format("retreat_date", "yyyy-MM")).distinct().count()
    assert written == billed and 0 < len(written) < months
    changed = after.retreat_bookings.join(lines.select(F.col("booking_id").alias("id")), "id", "left_semi")
    assert changed.where("invoiced").count() == lines.count() == before.retreat_bookings.join(changed, "id", "left_semi").where(
        "not invoiced").count()
    unchanged = after.retreat_bookings.join(changed, "id", "left_anti")
    assert unchanged.exceptAll(before.retreat_bookings).count() == 0
    assert after.retreat_bookings.count() == before.retreat_bookings.count()
    # A run on top of this one sees its months, too.
    alerts = Ledger(spark, monthly.run_alerts(spark, after, str(tmp_path / "alerts")), fallback=after)
    assert alerts.retreat_bookings.exceptAll(after.retreat_bookings).count() == 0
