"""The set-based replay of the request log against a plain sequential one: outcomes, tables and versions."""

import collections
import datetime as dt
import json
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from partner_ledger.operators import replay
from partner_ledger.plans import jobs, monthly
from partner_ledger.sources.tables import SCHEMAS, Ledger
from tests.sequential import TABLES, Database

COMPARED = {
    "partners": ("name", "email", "contact_info", "commission_rate", "commission_type", "flat_rate_amount", "created_at",
                 "updated_at"),
    "retreat_bookings": tuple(f.name for f in SCHEMAS["retreat_bookings"] if f.name != "id"),
    "invoices": ("amount", "status", "booking_id"), "invoice_line_items": ("invoice_id", "booking_id"),
    "verification_forms": ("status", "submitted_date", "updated_at"), "traffic_reports": ("partner_id",),
    "notifications": ("is_read", "related_partner_id", "related_invoice_id", "created_at"),
    "email_templates": ("subject", "html_body", "is_active", "updated_at"),
    "email_log": ("related_booking_id", "related_invoice_id"), "notes": ("partner_id", "note"),
}


def assert_same(spark, folder, out):
    """Outcomes and all tables equal those of the sequential replay; created rows are known by their request."""
    plain = Database(folder)
    outcomes = spark.read.parquet(f"{out}/request_outcomes.parquet").collect()
    assert {r.request_id: r.applied for r in outcomes} == plain.replay() and len(outcomes) == len(plain.requests)
    assert all((r.reason is None) == r.applied for r in outcomes)
    paths = {request_id: path for request_id, _, _, path, _ in plain.requests}
    new_partners, new_bookings = ({r.new_id: ("new", r.request_id) for r in outcomes if r.new_id is not None
                                   and (paths[r.request_id] == "/api/admin/partners") == partner} for partner in (True, False))
    for name, columns in COMPARED.items():
        made = new_partners if name == "partners" else new_bookings
        rows = spark.read.parquet(f"{out}/{name}.parquet").collect()
        new = name in ("partners", "retreat_bookings")
        got = sorted(repr((made.get(r.id, r.id) if new else r.id, *(r[c] for c in columns))) for r in rows
                     if new or name != "notifications" or r.related_booking_id not in made)
        wanted = sorted(repr((key, *(row[c] for c in columns))) for key, row in plain.tables[name].items()
                        if new or not isinstance(key, tuple))
        assert got == wanted, name
        if name == "notifications":
            assert sorted((made[r.related_booking_id], r.is_read) for r in rows if r.related_booking_id in made) == sorted(
                (key, row["is_read"]) for key, row in plain.tables[name].items() if isinstance(key, tuple))
        assert len({r.id for r in rows}) == len(rows), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_one_request_after_the_other(spark, folder, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = monthly.run_request_changes(spark, base, str(tmp_path / "run"))
    assert_same(spark, base, out)


def made_up_log(base, count, seed):
    """Requests that keep meeting on a few partners, bookings, emails, forms and notes."""
    draw, plain = random.Random(seed), Database(base)
    ids = {name: draw.sample(sorted(rows), min(6, len(rows))) for name, rows in plain.tables.items()}
    bookings = [k for k, b in plain.tables["retreat_bookings"].items() if b["partner_id"] in ids["partners"]]
    forms = [f for f in plain.tables["verification_forms"].values() if f["status"] != "submitted"]
    emails = [plain.tables["partners"][k]["email"] for k in ids["partners"]] + ["one@example.com", "two@example.com"]
    notices = [k for k, n in plain.tables["notifications"].items() if n["related_booking_id"] or draw.random() < 0.1]

    def booking(**more):
        return {"guest_name": "A Guest", "retreat_date": "2026-05-01", "expected_net_revenue": "900.00",
                "status": draw.choice(["completed", "scheduled", "lost"]), **more}

    def request(number):
        partner, own = draw.choice(ids["partners"] + [99_999]), draw.choice(bookings[:40])
        form, notice = draw.choice(forms), draw.choice(notices)
        theirs = [k for k, b in plain.tables["retreat_bookings"].items() if b["partner_id"] == form["partner_id"]]
        details = {"name": "Made Up", "email": draw.choice(emails), "commission_rate": draw.choice([None, 0, "12.5", "x"])}
        decisions = {f"status_{k}": draw.choice(["completed", "canceled", "rescheduled"]) for k in theirs[:5]} | {
            f"final_revenue_{k}": "77.10" for k in theirs[:2]} | {f"rescheduled_date_{k}": "2026-09-09" for k in theirs}
        return draw.choices([
            ("POST", "/api/bookings", booking(partner_id=partner)),
            ("POST", f"/verification/submit-booking/{form['unique_token']}", booking()),
            ("POST", "/api/admin/bookings", booking(partner_id=str(partner), final_net_revenue=0)),
            ("PUT", f"/api/admin/bookings/{own}", booking(guest_name=f"Guest {number}")),
            ("DELETE", f"/api/admin/bookings/{own}", None), ("POST", "/api/admin/partners", details),
            ("PUT", f"/api/admin/partners/{partner}", details), ("DELETE", f"/api/admin/partners/{partner}", None),
            ("POST", f"/verification/{form['unique_token']}", decisions),
            ("POST", f"/api/notifications/{notice}/read", None), ("DELETE", f"/api/notifications/{notice}", None),
            ("POST", "/api/notifications/read-all", None), ("POST", f"/api/partners/{partner}/notes", {"note": "n"}),
            ("DELETE", f"/api/notes/{draw.randrange(number + 1)}", None), ("PATCH", "/api/bookings", {})],
            [6, 4, 4, 8, 3, 8, 10, 1, 6, 3, 2, 0.3, 5, 8, 1])[0]

    start = dt.datetime(2026, 1, 5)
    for number in range(count):
        method, path, body = request(number)
        yield number, start + dt.timedelta(hours=number // 3), method, path, body and json.dumps(body), "made up"


def test_requests_that_depend_on_each_other(spark, small_dir, tmp_path):
    base = tmp_path / "base"
    base.mkdir()
    for name in TABLES:
        shutil.copy(f"{small_dir}/{name}.parquet", base)
    log = spark.createDataFrame(list(made_up_log(small_dir, 700, 4)), SCHEMAS["api_requests"])
    log.coalesce(1).write.parquet(str(tmp_path / "log"))
    shutil.copy(next((tmp_path / "log").glob("*.parquet")), base / "api_requests.parquet")
    out = monthly.run_request_changes(spark, str(base), str(tmp_path / "run"))
    assert_same(spark, str(base), out)

    # A second run finds every request applied already.
    again = monthly.run_request_changes(spark, Ledger(spark, out, fallback=str(base)), str(tmp_path / "again"))
    for name in (*TABLES, "notes", "request_outcomes"):
        one, two = (spark.read.parquet(f"{folder}/{name}.parquet") for folder in (out, again))
        assert one.exceptAll(two.select(*one.columns)).count() == 0 == two.count() - one.count(), name
    created = spark.read.parquet(f"{out}/request_outcomes.parquet").where("new_id is not null").select("new_id")
    named = log.select(F.explode(F.regexp_extract_all("path", F.lit("([0-9]+)"))).alias("new_id"))
    assert created.join(named.select(F.col("new_id").try_cast("bigint").alias("new_id")), "new_id").count() == 0

    # The history ends in the bookings that the replay leaves, and each version lasts until the next one.
    history = jobs.booking_history(spark, str(base))
    versions = collections.defaultdict(list)
    for row in sorted(history.collect(), key=lambda row: row.version):
        versions[row.booking_ref].append(row)
    assert len(versions) > len(Database(small_dir).tables["retreat_bookings"])
    for rows in versions.values():
        assert [row.version for row in rows] == list(range(1, len(rows) + 1))
        assert all(one.valid_to == two.valid_from for one, two in zip(rows, rows[1:], strict=False))
    assert max(map(len, versions.values())) > 3
    kept = spark.read.parquet(f"{out}/retreat_bookings.parquet")
    same = ("partner_id", "retreat_date", "status", "rescheduled_date", "expected_net_revenue", "final_net_revenue")
    latest = history.where("valid_to is null").select(*same)
    assert latest.exceptAll(kept.select(*same)).count() == 0 == latest.count() - kept.count()
    assert replay.bookings_as_of(history, dt.datetime(2026, 1, 1)).count() == len(
        Database(small_dir).tables["retreat_bookings"])
