import datetime as dt

from partner_ledger.operators.changes import insert_if_absent, log_email_activity
from partner_ledger.sources.tables import SCHEMAS, conform


def test_insert_if_absent_keeps_existing_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    rows = spark.createDataFrame([(2, "changed"), (3, "c"), (3, "c2"), (4, None)], "id long, v string")
    once = insert_if_absent(target, rows, "id")
    assert sorted(once.collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, None)]
    twice = insert_if_absent(once, rows, "id")
    assert sorted(twice.collect()) == sorted(once.collect())


def test_log_email_activity_defaults_status_and_ids(spark, small_dir):
    log = conform(spark.read.parquet(f"{small_dir}/email_log.parquet"), "email_log")
    deliveries = spark.createDataFrame(
        [(1, "invoice_issued", "a@example.com", "Invoice INV-1", dt.datetime(2026, 3, 10), None),
         (2, "verification_nudge", "b@example.com", "Reminder", dt.datetime(2026, 3, 10), "bounced")],
        "partner_id long, template_key string, recipient_email string, subject string, sent_at timestamp_ntz, "
        "status string")
    out = log_email_activity(log, deliveries)
    assert out.count() == log.count() + 2
    assert out.select("id").distinct().count() == out.count()
    new = {r.recipient_email: r.status for r in out.filter("sent_at = timestamp_ntz'2026-03-10 00:00:00'").collect()}
    assert new == {"a@example.com": "sent", "b@example.com": "bounced"}
    assert out.schema == SCHEMAS["email_log"] or out.columns == log.columns
