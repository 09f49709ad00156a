"""Booking intake on small made-up requests covering each validation rule."""

import datetime as dt
from decimal import Decimal

from partner_ledger.operators.intake import booking_intake, intake_changes
from partner_ledger.sources.tables import SCHEMAS, conform

T0 = dt.datetime(2026, 3, 1, 9, 0)


def _requests(spark, rows):
    # Made-up request log rows for the test.
    data = [(rid, T0 + dt.timedelta(minutes=rid), method, path, body, "test") for rid, method, path, body in rows]
    return spark.createDataFrame(data, SCHEMAS["api_requests"])


def test_each_rule_gives_its_outcome(spark):
    partners = conform(spark.createDataFrame([(7, "P", "p@example.com")], "id long, name string, email string"),
                       "partners")
    forms = conform(spark.createDataFrame([(1, 7, dt.date(2026, 2, 1), "tok-ok", "submitted")],
                                          "id long, partner_id long, report_month date, unique_token string, "
                                          "status string"), "verification_forms")
    ok = '{"partner_id": 7, "guest_name": "G", "retreat_date": "2026-05-01", "expected_net_revenue": "1800.00"}'
    reqs = _requests(spark, [
        (1, "POST", "/api/bookings", ok),
        (2, "POST", "/api/bookings", ok.replace('7,', '"7",')),                                  # digit string id
        (3, "POST", "/api/bookings", ok.replace('"1800.00"', '"3,500.00"')),                      # grouped number
        (4, "POST", "/api/bookings", ok.replace('"1800.00"', '0')),                               # zero revenue
        (5, "POST", "/api/bookings", ok.replace("2026-05-01", "2026-02-31")),                    # impossible date
        (6, "POST", "/api/bookings", ok[:30]),                                                    # truncated JSON
        (7, "POST", "/api/bookings", ok.replace('7,', '8,')),                                     # unknown partner
        (8, "POST", "/verification/submit-booking/tok-ok",
         '{"guest_name": "H", "retreat_date": "2026-06-01", "expected_net_revenue": 950.5, "notes": "n"}'),
        (9, "POST", "/verification/submit-booking/nope",
         '{"guest_name": "H", "retreat_date": "2026-06-01", "expected_net_revenue": 950.5}'),       # unknown token
        (10, "POST", "/api/admin/bookings", ok.replace('}', ', "status": "Completed"}')),          # status case
        (11, "POST", "/api/admin/bookings",
         ok.replace('}', ', "status": "completed", "final_net_revenue": "1700.00"}')),
        (12, "POST", "/api/bookings", ok.replace('"G"', '""')),                                    # empty guest
        (13, "POST", "/api/bookings", ok.replace('"1800.00"', '"1800.005"')),                     # three decimals
        (14, "POST", "/api/bookings", ok.replace('"G"', '12')),                                    # guest not a string
    ])
    reqs = reqs.unionByName(reqs.filter("request_id = 1"))                                         # stored twice
    out = {r.request_id: r for r in booking_intake(reqs, partners, forms).collect()}
    assert len(out) == 14
    accepted = {rid for rid, r in out.items() if r.accepted}
    assert accepted == {1, 2, 8, 11}
    assert out[8].channel == "portal" and out[8].partner_id == 7 and out[8].status == "scheduled"
    assert out[11].status == "completed" and out[10].status is None and out[10].reject_reason
    assert out[9].partner_id is None and out[7].partner_id is None
    assert all(r.reject_reason for rid, r in out.items() if rid not in accepted)
    ch = intake_changes(reqs, partners, forms, conform(spark.createDataFrame([], "id long"), "retreat_bookings"),
                        conform(spark.createDataFrame([], "id long"), "notifications"))
    request_of = {r.booking_id: r.request_id for r in ch["intake_log"].collect() if r.accepted}
    new = {request_of[r.id]: r for r in ch["new_bookings"].collect()}
    assert set(new) == {1, 2, 8, 11}
    assert new[8].expected_net_revenue == Decimal("950.50") and new[11].final_net_revenue == Decimal("1700.00")
    assert [request_of[r.related_booking_id] for r in ch["new_notifications"].collect()] == [8]
    again = intake_changes(reqs, partners, forms, ch["retreat_bookings"], ch["new_notifications"], ch["intake_log"])
    assert again["new_bookings"].count() == 0
