"""Money over time: what coming runs will bill, what partners owed at past month ends, and revenue that shrank."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partner_ledger.functions.dates import lit_date
from partner_ledger.functions.money import round_cents
from partner_ledger.functions.text import same_name
from partner_ledger.operators.billing import priced_lines
from partner_ledger.rules import DEFAULT_RULES, Rules

RUN_DAY = 10
TOTAL = "decimal(20,2)"


def run_on_or_after(day: Column) -> Column:
    """The first monthly run from ``day`` on."""
    run = F.date_add(F.trunc(day, "MM"), RUN_DAY - 1)
    return F.when(run >= day, run).otherwise(F.date_add(F.add_months(F.trunc(day, "MM"), 1), RUN_DAY - 1))


def billing_forecast(bookings: DataFrame, partners: DataFrame, invoices: DataFrame, as_of: dt.date,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per partner and coming run: bookings to bill, what is confirmed, what is not yet, and what is likely in all.

    A run whose cycle is invoiced already bills nothing. So each run leads to the first one after it that is free. The
    invoiced cycles of a partner are few, and only stretches of them matter: a cycle's successor is the end of its stretch.
    """
    today = lit_date(as_of)
    open_ = bookings.where("invoiced = false and status in ('completed', 'scheduled')").withColumns({
        "final_net_revenue": F.when(F.col("status") == "completed", F.coalesce("final_net_revenue", "expected_net_revenue"))
        .otherwise(F.col("expected_net_revenue")),
        "run": run_on_or_after(F.greatest(today, F.date_add("retreat_date", rules.billable_age_days)))})
    lines = priced_lines(open_, partners, rules).join(
        open_.select(F.col("id").alias("booking_id"), "run", "status"), "booking_id")
    # Months are numbered so that those of an unbroken stretch differ from their place in it by the same number.
    month = F.year("billing_cycle") * 12 + F.month("billing_cycle")
    billed = invoices.where("billing_cycle is not null and billing_cycle = trunc(billing_cycle, 'MM')").select(
        "partner_id", month.alias("month")).distinct()
    place = F.row_number().over(Window.partitionBy("partner_id").orderBy("month"))
    stretches = billed.withColumn("stretch", F.col("month") - place)
    free = stretches.withColumn("free", F.max("month").over(Window.partitionBy("partner_id", "stretch")) + 1).select(
        "partner_id", "month", "free")
    cycle = F.year("run") * 12 + F.month("run") + 1
    lines = lines.withColumn("month", cycle).join(free, ["partner_id", "month"], "left")
    run_date = F.add_months("run", F.coalesce(F.col("free") - F.col("month"), F.lit(0)))
    completed = F.col("status") == "completed"
    zero = F.lit(0).cast(TOTAL)

    def total(which: Column) -> Column:
        return F.coalesce(round_cents(F.sum(F.when(which, F.col("line_value"))), 20), zero)

    sums = lines.groupBy("partner_id", run_date.alias("run_date")).agg(
        F.count("*").alias("bookings"), total(completed).alias("confirmed"), total(~completed).alias("unconfirmed"))
    past = bookings.where((F.col("retreat_date") < today) & F.col("status").isin("completed", "canceled", "rescheduled"))
    counts = past.groupBy("partner_id").agg(F.count_if(completed).alias("done"), F.count("*").alias("decided"))
    overall = counts.agg(F.try_divide(F.sum("done"), F.sum("decided")).alias("overall"))
    share = F.coalesce(F.try_divide("done", "decided"), "overall", F.lit(0.0))
    return sums.join(counts, "partner_id", "left").crossJoin(F.broadcast(overall)).select(
        "partner_id", "run_date", "bookings", "confirmed", "unconfirmed",
        (F.col("confirmed").cast("double") + F.col("unconfirmed").cast("double") * share).alias("likely"))


BILLING_FORECAST_SQL = """
WITH RECURSIVE b AS (
  SELECT b.*, greatest(DATE '2026-03-10', retreat_date + 30) AS ready,
         CASE WHEN status = 'completed' AND final_net_revenue IS NOT NULL THEN final_net_revenue
              ELSE expected_net_revenue END AS revenue
  FROM retreat_bookings b WHERE invoiced = false AND status IN ('completed', 'scheduled')
), d AS (
  SELECT id, partner_id, status, revenue,
         CAST(date_trunc('month', CASE WHEN day(ready) <= 10 THEN ready ELSE ready + INTERVAL 1 MONTH END) AS DATE) AS m FROM b
), w AS (
  SELECT * FROM d
  UNION ALL
  SELECT id, partner_id, status, revenue, CAST(m + INTERVAL 1 MONTH AS DATE) FROM w
  WHERE EXISTS (SELECT 1 FROM invoices i WHERE i.partner_id = w.partner_id AND i.billing_cycle = w.m + INTERVAL 1 MONTH)
), r AS (SELECT id, partner_id, status, revenue, max(m) + 9 AS run_date FROM w GROUP BY ALL),
l AS (
  SELECT r.*, CASE WHEN p.commission_type = 'flat_rate' AND p.flat_rate_amount IS NOT NULL THEN p.flat_rate_amount
                   ELSE revenue * COALESCE(p.commission_rate, 15.00) * 0.01 END AS v
  FROM r JOIN partners p ON p.id = r.partner_id
), g AS (
  SELECT partner_id, run_date, count(*) AS bookings,
         CAST(COALESCE(round(sum(v) FILTER (WHERE status = 'completed'), 2), 0) AS DECIMAL(20,2)) AS confirmed,
         CAST(COALESCE(round(sum(v) FILTER (WHERE status = 'scheduled'), 2), 0) AS DECIMAL(20,2)) AS unconfirmed
  FROM l GROUP BY ALL
), h AS (
  SELECT partner_id, status = 'completed' AS done FROM retreat_bookings
  WHERE retreat_date < DATE '2026-03-10' AND status IN ('completed', 'canceled', 'rescheduled')
)
SELECT partner_id, run_date, bookings, confirmed, unconfirmed, CAST(confirmed AS DOUBLE) + CAST(unconfirmed AS DOUBLE)
       * COALESCE((SELECT avg(CAST(done AS INT)) FROM h WHERE h.partner_id = g.partner_id),
                  (SELECT avg(CAST(done AS INT)) FROM h), 0) AS likely
FROM g
"""

#: Columns of debts by days overdue, with the greatest number of days in each.
AGES = {"not_due": 0, "overdue_30": 30, "overdue_60": 60, "overdue_90": 90, "overdue_older": None}


def receivables_history(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """What each partner owed on every past month end and at ``as_of``, by days overdue."""
    today = lit_date(as_of)
    created, paid = F.to_date("created_at"), F.to_date("paid_date")
    until = F.when(F.col("status").isin("pending", "sent"), today).when(
        (F.col("status") == "paid") & paid.isNotNull(), F.least(today, F.date_sub(paid, 1)))
    open_ = invoices.select("partner_id", "amount", "due_date", created.alias("begin"), until.alias("until")).where(
        "begin <= until")
    # Every month end that the invoice was open on, and today's date if it still is.
    months = F.sequence(F.trunc("begin", "MM"), F.trunc("until", "MM"), F.expr("interval 1 month"))
    days = F.array_distinct(F.concat(F.transform(months, F.last_day), F.array(today)))
    daily = open_.withColumn("day", F.explode(F.filter(days, lambda day: day <= F.col("until"))))
    late = F.date_diff("day", "due_date")
    columns, above = [], None
    for name, most in AGES.items():
        within = F.lit(True) if above is None else late > above
        within = within if most is None else within & (late <= most)
        columns.append(F.coalesce(F.sum(F.when(within, F.col("amount"))), F.lit(0)).cast(TOTAL).alias(name))
        above = most
    return daily.groupBy("day", "partner_id").agg(
        F.count("*").alias("open_invoices"), *columns, F.sum("amount").cast(TOTAL).alias("total"))


RECEIVABLES_HISTORY_SQL = """
WITH d AS (
  SELECT CAST(x AS DATE) - 1 AS day FROM range(DATE '2000-01-01', DATE '2026-03-11', INTERVAL 1 MONTH) t(x)
  UNION SELECT DATE '2026-03-10'
), o AS (
  SELECT d.day, i.partner_id, i.amount, d.day - i.due_date AS late FROM d JOIN invoices i
  ON CAST(i.created_at AS DATE) <= d.day
  AND (i.status IN ('pending', 'sent') OR i.status = 'paid' AND CAST(i.paid_date AS DATE) > d.day)
)
SELECT day, partner_id, count(*) AS open_invoices,
       CAST(COALESCE(sum(amount) FILTER (WHERE late <= 0), 0) AS DECIMAL(20,2)) AS not_due,
       CAST(COALESCE(sum(amount) FILTER (WHERE late BETWEEN 1 AND 30), 0) AS DECIMAL(20,2)) AS overdue_30,
       CAST(COALESCE(sum(amount) FILTER (WHERE late BETWEEN 31 AND 60), 0) AS DECIMAL(20,2)) AS overdue_60,
       CAST(COALESCE(sum(amount) FILTER (WHERE late BETWEEN 61 AND 90), 0) AS DECIMAL(20,2)) AS overdue_90,
       CAST(COALESCE(sum(amount) FILTER (WHERE late > 90), 0) AS DECIMAL(20,2)) AS overdue_older,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total
FROM o GROUP BY ALL
"""


def revenue_leakage(bookings: DataFrame) -> DataFrame:
    """Per partner: reported revenue that was canceled or reduced later, against the share that all others lost.

    A canceled booking that the partner also has under another id, not canceled, was only reported twice.
    """
    key = ["partner_id", "retreat_date", "guest"]
    rows = bookings.withColumn("guest", same_name(F.col("guest_name")))
    canceled = F.col("status") == "canceled"
    standing = rows.where(~F.coalesce(canceled, F.lit(False))).select(*key, F.lit(True).alias("standing")).distinct()
    counted = rows.where((F.col("expected_net_revenue") > 0) & (
        canceled | ((F.col("status") == "completed") & F.col("final_net_revenue").isNotNull())))
    counted = counted.join(standing, key, "left").where(~canceled | F.col("standing").isNull())
    loss = F.col("expected_net_revenue") - F.when(canceled, F.lit(0)).otherwise(F.col("final_net_revenue"))
    sums = counted.groupBy("partner_id").agg(
        F.count("*").alias("bookings"), F.count_if(canceled).alias("canceled"),
        F.sum("expected_net_revenue").cast(TOTAL).alias("expected"), F.sum(loss).cast(TOTAL).alias("lost"))
    whole = sums.agg(F.sum("expected").alias("all_expected"), F.sum("lost").alias("all_lost"))
    rate = F.try_divide((F.col("all_lost") - F.col("lost")).cast("double"),
                        (F.col("all_expected") - F.col("expected")).cast("double"))
    return sums.crossJoin(F.broadcast(whole)).select(
        "partner_id", "bookings", "canceled", "expected", "lost",
        (F.col("lost").cast("double") / F.col("expected").cast("double")).alias("loss_rate"),
        rate.alias("others_loss_rate"),
        (F.col("lost").cast("double") - F.col("expected").cast("double") * rate).alias("excess_loss"))


REVENUE_LEAKAGE_SQL = r"""
WITH b AS (SELECT *, lower(trim(regexp_replace(guest_name, '\s+', ' ', 'g'))) AS guest FROM retreat_bookings),
c AS (
  SELECT *, CASE WHEN status = 'canceled' THEN expected_net_revenue ELSE expected_net_revenue - final_net_revenue END AS loss
  FROM b WHERE expected_net_revenue > 0 AND (
    status = 'completed' AND final_net_revenue IS NOT NULL OR status = 'canceled' AND NOT EXISTS (
      SELECT 1 FROM b o WHERE o.partner_id = b.partner_id AND o.retreat_date = b.retreat_date AND o.guest = b.guest
        AND o.status IS DISTINCT FROM 'canceled'))
), g AS (
  SELECT partner_id, count(*) AS bookings, count(*) FILTER (WHERE status = 'canceled') AS canceled,
         sum(expected_net_revenue) AS expected, sum(loss) AS lost FROM c GROUP BY partner_id
), o AS (
  SELECT *, (SELECT CAST(sum(loss) AS DOUBLE) / CAST(sum(expected_net_revenue) AS DOUBLE) FROM c
             WHERE c.partner_id <> g.partner_id) AS others FROM g
)
SELECT partner_id, bookings, canceled, CAST(expected AS DECIMAL(20,2)) AS expected, CAST(lost AS DECIMAL(20,2)) AS lost,
       CAST(lost AS DOUBLE) / CAST(expected AS DOUBLE) AS loss_rate, others AS others_loss_rate,
       CAST(lost AS DOUBLE) - CAST(expected AS DOUBLE) * others AS excess_loss
FROM o
"""
