"""Hand-worked cases of the funnel, the return rates and the reports of one partner."""

import datetime as dt
from decimal import Decimal

from partner_ledger.operators import analytics
from partner_ledger.plans import jobs


def test_funnel_sums_each_side_apart(spark):
    jan = dt.date(2026, 1, 1)
    traffic = spark.createDataFrame([(1, jan, 100, 4), (1, jan, None, None), (2, jan, 5, 0)],
                                    "partner_id long, report_month date, traffic_delivered int, warm_leads_sent int")
    at = dt.datetime(2026, 1, 31, 23, 59)
    bookings = spark.createDataFrame(
        [(1, at, "completed", Decimal("30.50")), (1, at, "scheduled", Decimal("9.00")), (1, None, "completed", None),
         (3, at, "completed", None)],
        "partner_id long, reported_date timestamp_ntz, status string, final_net_revenue decimal(10,2)")
    rows = [tuple(r) for r in analytics.partner_funnel(traffic, bookings).orderBy("partner_id").collect()]
    assert rows == [(1, jan, 100, 4, 2, 1, Decimal("30.50"), 0.5, 7.625),
                    (2, jan, 5, 0, 0, 0, Decimal("0.00"), None, None),
                    (3, jan, 0, 0, 1, 1, Decimal("0.00"), None, None)]


def test_forms_are_on_time_until_the_end_of_the_deadline_day(spark):
    month = dt.date(2026, 1, 1)
    forms = spark.createDataFrame(
        [(month, "submitted", dt.datetime(2026, 2, 15, 23, 59)), (month, "submitted", dt.datetime(2026, 2, 16)),
         (month, "submitted", None), (month, None, None)],
        "report_month date, status string, submitted_date timestamp_ntz")
    assert tuple(analytics.verification_submission_rates(forms).first()) == (month, 4, 3, 1, 1, 0.75, 0.25)


def test_one_partner_gets_the_same_rows_as_in_the_whole_report(spark, small_dir):
    for job in (jobs.partner_profiles, jobs.monthly_reports, jobs.partner_email_activity):
        whole = job(spark, small_dir).filter("partner_id = 2").collect()
        assert sorted(map(str, job(spark, small_dir, partner_id=2).collect())) == sorted(map(str, whole))
        assert whole


def test_messages_are_logged_once(spark, small_dir):
    new = jobs.log_email_activity(spark, small_dir)
    assert new.count() == jobs.email_outbox(spark, small_dir).count() == new.select("id").distinct().count()


def test_partners_with_nothing_to_verify_get_their_monthly_message(spark, sf_dir):
    without = {f"monthly_report:{r.partner_id}" for r in jobs.report_run(spark, sf_dir).collect() if not r.to_verify_count}
    found = {r.message_id: r for r in jobs.render_templates(spark, sf_dir).collect()}
    assert without and all(found[message].rendered for message in without)
    assert all('href="https://partners.example.com/"' in found[message].body for message in without)
