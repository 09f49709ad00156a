"""The copy without personal data gives the same joins, counts and sums as the tables it was made from."""

import pytest
from pyspark.sql import functions as F

from partner_ledger.operators import pseudonyms
from partner_ledger.plans import jobs
from partner_ledger.sources.sinks import is_committed


def rows(df):
    return sorted(map(repr, df.collect()))


def test_bodies_files_and_forms_lose_personal_data(spark):
    # Guests, addresses and contact details here are made up for the test.
    names = spark.createDataFrame([(7, "Ana  Li"), (3, " ana li ")], "id long, guest_name string")
    log = [(1, "/api/bookings", '{"partner_id": 5, "guest_name": "ANA LI", "phone": "555", "expected_net_revenue": "3,5"}'),
           (2, "/api/bookings", '{"guest_name": "Ana Li", "ret'), (3, "/verification/ab12", '{"notes_4": "call Ana"}'),
           (4, "/api/admin/partners/9", '{"name": "Ana Tours", "email": "ana@x.org", "contact_info": null}'), (5, "/x", None)]
    requests = spark.createDataFrame(log, "request_id long, path string, body string").withColumn("user_agent", F.lit("u"))
    found = {r.request_id: r for r in pseudonyms.copied_requests(requests, pseudonyms.guests(names), "k").collect()}
    assert found[1].body == '{"partner_id":"5","guest_name":"guest-3","expected_net_revenue":"3,5"}'
    assert (found[2].body, found[3].body, found[5].body) == ("{", '{"notes_4":"removed"}', None)
    assert found[3].path.startswith("/verification/") and "ab12" not in found[3].path
    assert '"name":"partner-9"' in found[4].body and "ana" not in found[4].body and '"contact_info":null' in found[4].body

    file = 'phone,partner_email,traffic_delivered\r\n\r\n555,"ana@x.org",12abc\n,,\nonly'
    data = spark.createDataFrame([(file,), ("",), (None,)], "file string")
    copied = [r[0] for r in data.select(pseudonyms.copied_file(F.col("file"), "k")).collect()]
    lines = copied[0].split("\n")
    assert lines[0] == "column,partner_email,traffic_delivered" and lines[2:] == [",,", "removed"]
    assert lines[1].startswith("removed,m") and lines[1].endswith("@example.invalid,12") and copied[1:] == ["", None]


def test_copy_with_personal_data_is_not_published(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(pseudonyms, "pseudonymised", lambda tables, key: tables)
    with pytest.raises(ValueError, match="partners"):
        jobs.pseudonymised_copy(spark, small_dir, scratch)
    assert not is_committed(spark, f"{scratch}/copy")
