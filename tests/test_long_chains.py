"""Made-up requests that depend on each other, large amounts, and tables stored as folders."""

import datetime as dt
import json

from partner_ledger.operators import changes
from partner_ledger.sources.tables import SCHEMAS


def test_email_handed_down_a_chain(spark):
    start, rows = dt.datetime(2026, 1, 1), []

    def ask(number, method, path, email):
        rows.append((number, start + dt.timedelta(minutes=number), method, path,
                     json.dumps({"name": "made up", "email": email}), "test"))

    for i in range(6):  # each update takes the email that the one before has just given up
        ask(i + 1, "PUT", f"/api/admin/partners/{i + 1}", f"free{i}@example.com" if i == 0 else f"p{i}@example.com")
    for i in range(300):
        ask(100 + i, "POST", "/api/admin/partners", "wanted@example.com")
    requests = spark.createDataFrame(rows, SCHEMAS["api_requests"])
    partners = spark.createDataFrame([(i, f"p{i}@example.com") for i in range(1, 7)], "id long, email string")
    accepted = {r.request_id: r.accepted for r in changes.upsert_partners(requests, partners).collect()}
    assert [accepted[i] for i in range(1, 7)] == [True] * 6
    assert [i for i in range(100, 400) if accepted[i]] == [100]
