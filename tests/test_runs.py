"""Payments, alerts, reports, audit and traffic import against SQL or brute force."""

import csv
import io
import os

import duckdb
import pytest

from partner_ledger.operators import alerts, audit, payments, reporting
from partner_ledger.plans import jobs
from tests.oracle import assert_same

CASES = {
    "mark_invoices_sent": (jobs.mark_invoices_sent, payments.MARK_INVOICES_SENT_SQL),
    "payment_poll_reconcile": (jobs.payment_poll_reconcile, payments.PAYMENT_POLL_RECONCILE_SQL),
    "payment_webhook_apply": (jobs.payment_webhook_apply, payments.PAYMENT_WEBHOOK_APPLY_SQL),
    "legacy_invoice_documents": (jobs.legacy_invoice_documents, payments.LEGACY_INVOICE_DOCUMENTS_SQL),
    "overdue_verification_alerts": (jobs.overdue_verification_alerts, alerts.OVERDUE_VERIFICATION_ALERTS_SQL),
    "overdue_payment_alerts": (jobs.overdue_payment_alerts, alerts.OVERDUE_PAYMENT_ALERTS_SQL),
    "daily_alert_run": (jobs.daily_alert_run, alerts.DAILY_ALERT_RUN_SQL),
    "verification_reminders": (jobs.verification_reminders, reporting.VERIFICATION_REMINDERS_SQL),
    "constraint_audit": (jobs.constraint_audit, audit.CONSTRAINT_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_run_agrees_with_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name", ["constraint_audit", "payment_webhook_apply", "daily_alert_run"])
def test_run_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)


def test_issue_forms_agrees_with_sql(spark, sf_dir):
    df = jobs.issue_forms(spark, sf_dir).drop("unique_token")
    assert_same(df, sf_dir, reporting.ISSUE_FORMS_SQL)
    tokens = [r.unique_token for r in jobs.issue_forms(spark, sf_dir).collect()]
    assert len(tokens) == len(set(tokens))


def _leading_int(text):
    import re
    m = re.match(r"^([+-]?[0-9]+)", text.strip())
    if not m:
        return 0, True
    v = int(m.group(1))
    if -2 ** 31 <= v < 2 ** 31:
        return v, True
    return None, False


def _brute_force_rows(base):
    con = duckdb.connect()
    uploads = con.execute(f"SELECT id, file_data FROM '{base}/csv_uploads.parquet'").fetchall()
    out = []
    for upload_id, data in uploads:
        parsed = [row for row in csv.reader(io.StringIO(data or "", newline="")) if "".join(row).strip() or len(row) > 1]
        if not parsed:
            continue
        header = [h.strip() for h in parsed[0]]
        if not all(c in header for c in ("partner_email", "traffic_delivered", "warm_leads_sent")):
            continue
        ie, it, il = (header.index(c) for c in ("partner_email", "traffic_delivered", "warm_leads_sent"))
        for n, row in enumerate(parsed[1:], start=1):
            def cell(i, row=row):
                return row[i].strip() if i < len(row) else None
            t, t_ok = _leading_int(cell(it) or "")
            w, w_ok = _leading_int(cell(il) or "")
            out.append((upload_id, n, cell(ie), t, w, t_ok and w_ok))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_traffic_csv_rows_match_python_csv(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted((tuple(r) for r in jobs.traffic_csv_rows(spark, base).collect()), key=repr)
    assert got == _brute_force_rows(base)


def test_traffic_import_counts_add_up(spark, sf_dir):
    summary = {r.upload_id: r for r in jobs.traffic_import(spark, sf_dir).collect()}
    res = jobs.traffic_resolution(spark, sf_dir).collect()
    for uid, s in summary.items():
        rows = [r for r in res if r.upload_id == uid]
        if s.status == "ok":
            assert s.records_total == len(rows)
            assert s.records_success == sum(1 for r in rows if r.reason is None)
            assert s.records_success + s.records_failed == s.records_total
        else:
            assert (s.records_total, s.records_success, s.records_failed) == (0, 0, 0)
    upserted = jobs.traffic_upsert(spark, sf_dir)
    assert upserted.count() == upserted.select("partner_id", "report_month").distinct().count()


def test_quoted_line_breaks_stay_in_one_row(spark):
    from partner_ledger.operators.traffic import traffic_csv_rows
    # Made-up upload: a quoted line break and quotes, a quote inside a plain field, blank lines.
    text = ('partner_email,notes,traffic_delivered,warm_leads_sent\r\n'
            'a@example.com,"two\r\nlines, ""quoted""",5,1\r\n\r\n'
            'b@example.com,5" wide,6,2\r\n'
            'c@example.com,plain,7,3')
    uploads = spark.createDataFrame([(1, None, None, text)],
                                    "id long, report_month date, uploaded_at timestamp_ntz, file_data string")
    rows = [tuple(r)[1:5] for r in traffic_csv_rows(uploads).orderBy("line_no").collect()]
    assert rows == [(1, "a@example.com", 5, 1), (2, "b@example.com", 6, 2), (3, "c@example.com", 7, 3)]


def test_files_are_read_by_their_own_headers(spark, tmp_path):
    from partner_ledger.operators.traffic import read_traffic_csv
    (tmp_path / "a.csv").write_text("partner_email,traffic_delivered,warm_leads_sent\na@example.com,1,2\n")
    (tmp_path / "b.csv").write_text("warm_leads_sent,partner_email,traffic_delivered\n4,b@example.com,3\n")
    (tmp_path / "c.csv").write_text("other\n9\n")
    rows = sorted(tuple(r)[:3] for r in read_traffic_csv(spark, str(tmp_path)).collect())
    assert rows == [("a@example.com", 1, 2), ("b@example.com", 3, 4)]


def test_read_traffic_csv_by_header_name(spark, tmp_path):
    from partner_ledger.operators.traffic import read_traffic_csv
    # Made-up traffic file: reordered header, padded names, quoted comma, a quoted line break, a blank line.
    text = ('warm_leads_sent, traffic_delivered ,partner_email,notes\r\n'
            '12abc,"1,250",a@example.com,x\r\n'
            '\r\n'
            '3.9,-5, b@example.com ,"two\nlines"\r\n'
            ',99999999999,c@example.com,\r\n')
    (tmp_path / "upload.csv").write_text(text, encoding="utf-8")
    rows = sorted((r.partner_email, r.traffic_delivered, r.warm_leads_sent, r.in_range)
                  for r in read_traffic_csv(spark, str(tmp_path / "upload.csv")).collect())
    assert rows == [("a@example.com", 1, 12, True), ("b@example.com", -5, 3, True), ("c@example.com", None, 0, False)]
