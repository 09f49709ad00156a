"""Set-based request-log jobs against a plain sequential replay of the log."""

import datetime as dt
import os
import re

import pytest

from partner_ledger.operators import changes
from partner_ledger.plans import jobs, monthly
from partner_ledger.sources.tables import SCHEMAS, Ledger
from tests.sequential import Database


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_partners_equals_sequential_replay(spark, folder, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    plain = Database(base)
    asked = {r[0]: r[2] for r in plain.requests if re.fullmatch("(POST /api/admin/partners|PUT /api/admin/partners/[^/]+)",
                                                                f"{r[2]} {r[3]}")}
    plain.requests = [r for r in plain.requests if r[0] in asked]
    applied = plain.replay()
    found = jobs.upsert_partners(spark, base).collect()
    assert {r.request_id: (r.op, r.accepted) for r in found} == {
        i: ("insert" if method == "POST" else "update", applied[i]) for i, method in asked.items()}
    taken = set(Database(base).tables["partners"]) | set(asked)
    assert not taken & {r.partner_id for r in found if r.op == "insert"}


def test_a_request_cannot_name_a_partner_that_another_one_creates(spark):
    # Made-up requests. Partner 7 exists; the first insert's number is 7 as well, the second one's is 9.
    rows = [(7, "POST", "/api/admin/partners", '{"name": "A", "email": "seven@example.com"}'),
            (9, "POST", "/api/admin/partners", '{"name": "B", "email": "nine@example.com"}'),
            (10, "PUT", "/api/admin/partners/9", '{"name": "C", "email": "ten@example.com"}'),
            (11, "PUT", "/api/admin/partners/9223372036854775807", '{"name": "D", "email": "eleven@example.com"}'),
            (12, "PUT", "/api/admin/partners/30", '{"name": "E", "email": "twelve@example.com"}')]
    requests = spark.createDataFrame([(i, dt.datetime(2026, 1, i), method, path, body, "test") for i, method, path, body in rows],
                                     SCHEMAS["api_requests"])
    partners = spark.createDataFrame([(7, "seven@example.com")], "id long, email string")
    found = {r.request_id: r for r in changes.upsert_partners(requests, partners).collect()}
    assert {i: r.accepted for i, r in found.items()} == {7: False, 9: True, 10: False, 11: False, 12: False}
    assert found[9].partner_id not in (7, 9, 30)


def test_committed_invoicing_rerun_adds_nothing(spark, small_dir, tmp_path):
    first = monthly.run_invoicing(spark, small_dir, str(tmp_path / "run1"))
    t = Ledger(spark, first)
    created = t.invoices.count() - Ledger(spark, small_dir).invoices.count()
    outcomes = {r.outcome for r in spark.read.parquet(first + "/invoicing_outcomes.parquet").collect()}
    assert created == spark.read.parquet(first + "/invoice_documents.parquet").count()
    assert created == sum(1 for r in spark.read.parquet(first + "/invoicing_outcomes.parquet").collect()
                          if r.outcome == "invoiced")
    assert "invoiced" in outcomes
    second = monthly.run_invoicing(spark, Ledger(spark, first, fallback=small_dir), str(tmp_path / "run2"))
    again = spark.read.parquet(second + "/invoicing_outcomes.parquet")
    assert again.filter("outcome = 'invoiced'").count() == 0
    assert Ledger(spark, second).invoices.count() == t.invoices.count()
    # No booking is billed twice.
    lines = Ledger(spark, second).invoice_line_items
    assert lines.count() == lines.select("booking_id").distinct().count()
