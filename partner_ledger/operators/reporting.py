"""Monthly partner reports, verification forms, reminders and outgoing messages.

The monthly run is one grouping by partner: traffic for the reporting month,
the partner's future scheduled bookings and the bookings awaiting
verification. A partner with something to verify gets a form (an existing form
for the month keeps its token). Messages are rendered with built-in string
functions, every inserted value HTML-escaped, and written to an outbox table
for delivery outside the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partner_ledger.functions.dates import iso_date, lit_date, lit_ts, long_date, month_year
from partner_ledger.functions.money import two_decimals
from partner_ledger.functions.text import html_escape
from partner_ledger.operators.listings import traffic_with_defaults

BOOKING_ITEM = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("guest_name", T.StringType()),
    T.StructField("retreat_date", T.DateType()), T.StructField("expected_net_revenue", T.DecimalType(10, 2)),
])
FORM_LINK_BASE = "https://partners.example.com/verification/"
# Where partners without a form to fill in can look at their bookings.
PORTAL_LINK = "https://partners.example.com/"


def _open_bookings(bookings: DataFrame, as_of: dt.date) -> DataFrame:
    """Per partner: upcoming and to-verify booking arrays, ordered by date then id."""
    from partner_ledger.operators.nesting import ordered_arrays
    a = lit_date(as_of)
    item = F.struct("id", "guest_name", "retreat_date", "expected_net_revenue")
    sched = bookings.filter(F.col("status") == "scheduled")
    up = ordered_arrays(sched, "partner_id", "retreat_date", "id", item, "upcoming", keep=F.col("retreat_date") > a)
    tv = ordered_arrays(sched, "partner_id", "retreat_date", "id", item, "to_verify", keep=F.col("retreat_date") <= a)
    return up.join(tv, "partner_id", "full")


def monthly_reports(partners: DataFrame, traffic: DataFrame, bookings: DataFrame, month: dt.date,
                    as_of: dt.date) -> DataFrame:
    """One nested report per partner; ``month`` filters only the traffic."""
    empty = F.array().cast(T.ArrayType(BOOKING_ITEM))
    return (traffic_with_defaults(partners, traffic, month)
            .join(_open_bookings(bookings, as_of), "partner_id", "left")
            .select("partner_id", lit_date(month).alias("month"), "traffic_delivered", "warm_leads_sent",
                    F.coalesce("upcoming", empty).alias("upcoming"), F.coalesce("to_verify", empty).alias("to_verify")))


def form_token(secret: str, partner_id: Column, month: Column) -> Column:
    """A credential for a partner's form: SHA-256 over a caller secret, the partner and the month.

    Stable across reruns with the same secret, unguessable without it.
    """
    return F.sha2(F.concat_ws("|", F.lit(secret), partner_id.cast("string"), F.date_format(month, "yyyy-MM")), 256)


def _to_verify_ids(bookings: DataFrame, as_of: dt.date) -> DataFrame:
    from partner_ledger.operators.nesting import ordered_arrays
    due = bookings.filter((F.col("status") == "scheduled") & (F.col("retreat_date") <= lit_date(as_of)))
    return ordered_arrays(due, "partner_id", "id", "id", F.col("id"), "booking_ids")


def issue_forms(partners: DataFrame, bookings: DataFrame, forms: DataFrame, month: dt.date, as_of: dt.date,
                run_ts: dt.datetime, secret: str) -> DataFrame:
    """New 'sent' forms for partners with bookings to verify and no form for ``month``."""
    have = forms.filter(F.col("report_month") == lit_date(month)).select("partner_id")
    known = partners.select(F.col("id").alias("partner_id"))
    return (_to_verify_ids(bookings, as_of).join(known, "partner_id", "inner").join(have, "partner_id", "left_anti")
            .select("partner_id", lit_date(month).alias("report_month"), F.lit("sent").alias("status"),
                    lit_ts(run_ts).alias("sent_date"), "booking_ids",
                    form_token(secret, F.col("partner_id"), lit_date(month)).alias("unique_token")))


ISSUE_FORMS_SQL = """
SELECT b.partner_id, DATE '2026-02-01' AS report_month, 'sent' AS status, TIMESTAMP '2026-03-10 12:00:00' AS sent_date,
       list_sort(list(b.id)) AS booking_ids
FROM retreat_bookings b JOIN partners p ON p.id = b.partner_id
WHERE b.status = 'scheduled' AND b.retreat_date <= DATE '2026-03-10'
  AND b.partner_id NOT IN (SELECT partner_id FROM verification_forms WHERE report_month = DATE '2026-02-01')
GROUP BY b.partner_id
"""


def new_form_rows(issued: DataFrame, forms: DataFrame) -> DataFrame:
    """Issued forms as rows of the forms table, with ids above every existing id."""
    from partner_ledger.operators.billing import assign_new_ids
    rows = issued.select("partner_id", "report_month", "sent_date",
                         F.lit(None).cast("timestamp_ntz").alias("submitted_date"), "status",
                         F.to_json(F.struct(F.col("booking_ids").alias("retreats"))).alias("form_data"),
                         "unique_token", F.col("sent_date").alias("created_at"), F.col("sent_date").alias("updated_at"))
    return assign_new_ids(rows, forms, "partner_id").select(*forms.columns)


def report_run(partners: DataFrame, traffic: DataFrame, bookings: DataFrame, forms: DataFrame, month: dt.date,
               as_of: dt.date, run_ts: dt.datetime, secret: str) -> DataFrame:
    """Per partner: traffic, open booking counts, and the form token where something needs verifying."""
    a = lit_date(as_of)
    counts = bookings.filter(F.col("status") == "scheduled").groupBy("partner_id").agg(
        F.count_if(F.col("retreat_date") > a).alias("upcoming_count"),
        F.count_if(F.col("retreat_date") <= a).alias("to_verify_count"))
    existing = forms.filter(F.col("report_month") == lit_date(month)).groupBy("partner_id").agg(
        F.min("unique_token").alias("_existing_token"))
    zero = F.lit(0).cast("bigint")
    needs = F.col("to_verify_count") > 0
    new_token = form_token(secret, F.col("partner_id"), lit_date(month))
    return (traffic_with_defaults(partners, traffic, month)
            .join(counts, "partner_id", "left").join(existing, "partner_id", "left")
            .withColumn("upcoming_count", F.coalesce("upcoming_count", zero))
            .withColumn("to_verify_count", F.coalesce("to_verify_count", zero))
            .select("partner_id", "traffic_delivered", "warm_leads_sent", "upcoming_count", "to_verify_count",
                    (needs & F.col("_existing_token").isNull()).alias("new_form"),
                    F.when(needs, F.coalesce("_existing_token", new_token)).alias("form_token")))


def verification_reminders(forms: DataFrame, partners: DataFrame, month: dt.date, as_of: dt.date) -> DataFrame:
    """Forms of ``month`` still 'sent': one reminder each; they become overdue."""
    return (forms.filter((F.col("report_month") == lit_date(month)) & (F.col("status") == "sent"))
            .join(partners.select(F.col("id").alias("partner_id"), F.col("email").alias("partner_email")),
                  "partner_id", "inner")
            .select(F.col("id").alias("form_id"), "partner_id", "partner_email", "unique_token",
                    lit_date(as_of).alias("deadline")))


VERIFICATION_REMINDERS_SQL = """
SELECT f.id AS form_id, f.partner_id, p.email AS partner_email, f.unique_token, DATE '2026-03-10' AS deadline
FROM verification_forms f JOIN partners p ON p.id = f.partner_id
WHERE f.report_month = DATE '2026-02-01' AND f.status = 'sent'
"""


def mark_forms_overdue(forms: DataFrame, reminders: DataFrame, run_ts: dt.datetime) -> DataFrame:
    hit_ids = reminders.select(F.col("form_id").alias("id"), F.lit(True).alias("_hit"))
    j = forms.join(hit_ids, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(*[
        F.when(hit, F.lit("overdue")).otherwise(F.col(c)).alias(c) if c == "status" else
        F.when(hit, lit_ts(run_ts)).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c)
        for c in forms.columns])


def event_notifications(created: DataFrame, paid: DataFrame, portal_bookings: DataFrame,
                        partners: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Unread notifications for invoices created, invoices paid and bookings reported in the portal.

    ``created`` has (id, partner_id, amount), ``paid`` (invoice_id, partner_id, amount) and
    ``portal_bookings`` (id, partner_id, retreat_date, created_at).
    """
    names = partners.select(F.col("id").alias("partner_id"), F.col("name").alias("_name"))
    who = F.coalesce(F.col("_name"), F.lit("A partner"))
    c = created.join(names, "partner_id", "left").select(
        F.lit("invoice_paid").alias("type"), F.lit("Invoice Created").alias("title"), "partner_id",
        F.lit(None).cast("bigint").alias("related_booking_id"), F.col("id").alias("related_invoice_id"),
        F.concat(F.lit("Invoice #"), F.col("id").cast("string"), F.lit(" for "), who, F.lit(" ($"),
                 two_decimals(F.col("amount")), F.lit(") was created.")).alias("message"),
        lit_ts(run_ts).alias("created_at"))
    p = paid.join(names, "partner_id", "left").select(
        F.lit("invoice_paid").alias("type"), F.lit("Invoice Paid").alias("title"), "partner_id",
        F.lit(None).cast("bigint").alias("related_booking_id"), F.col("invoice_id").alias("related_invoice_id"),
        F.concat(who, F.lit(" paid invoice #"), F.col("invoice_id").cast("string"), F.lit(" ($"),
                 two_decimals(F.col("amount")), F.lit(").")).alias("message"),
        lit_ts(run_ts).alias("created_at"))
    b = portal_bookings.join(names, "partner_id", "left").select(
        F.lit("new_booking").alias("type"), F.lit("New Booking Reported").alias("title"), "partner_id",
        F.col("id").alias("related_booking_id"), F.lit(None).cast("bigint").alias("related_invoice_id"),
        F.concat(who, F.lit(" reported a booking for "), iso_date(F.col("retreat_date")), F.lit(".")).alias("message"),
        F.col("created_at"))
    return c.unionByName(p).unionByName(b).select(
        "type", "title", F.col("partner_id").alias("related_partner_id"), "related_booking_id", "related_invoice_id",
        F.lit(False).alias("is_read"), "message", "created_at")


def _booking_lines(items: str) -> Column:
    return F.array_join(F.transform(F.col(items), lambda e: F.concat(
        F.lit("<li>"), html_escape(e["guest_name"]), F.lit(" - "), html_escape(long_date(e["retreat_date"])),
        F.lit(" - $"), html_escape(two_decimals(e["expected_net_revenue"])), F.lit("</li>"))), "")


def report_messages(reports: DataFrame, run: DataFrame, partners: DataFrame, month: dt.date) -> DataFrame:
    """One report email per partner; empty sections are left out; a link only when something needs verifying."""
    who = partners.select(F.col("id").alias("partner_id"), F.col("name").alias("_name"),
                          F.col("email").alias("recipient_email"))
    r = reports.join(run.select("partner_id", "to_verify_count", "form_token"), "partner_id").join(who, "partner_id")
    m = month_year(lit_date(month))
    up = F.when(F.size("upcoming") > 0, F.concat(F.lit("<h3>Upcoming retreats</h3><ul>"), _booking_lines("upcoming"),
                                                 F.lit("</ul>"))).otherwise(F.lit(""))
    tv = F.when(F.size("to_verify") > 0, F.concat(F.lit("<h3>Retreats to verify</h3><ul>"),
                                                  _booking_lines("to_verify"), F.lit("</ul>"))).otherwise(F.lit(""))
    link = F.when(F.col("to_verify_count") > 0, F.concat(
        F.lit('<p><a href="'), html_escape(F.concat(F.lit(FORM_LINK_BASE), F.col("form_token"))),
        F.lit('">Verify your bookings</a></p>'))).otherwise(F.lit(""))
    body = F.concat(F.lit("<p>Hello "), html_escape(F.col("_name")), F.lit(",</p><p>Your report for "),
                    html_escape(m), F.lit(": traffic delivered "), F.col("traffic_delivered").cast("string"),
                    F.lit(", warm leads sent "), F.col("warm_leads_sent").cast("string"), F.lit(".</p>"), up, tv, link)
    return r.select(F.lit("monthly_report").alias("kind"), F.col("partner_id").alias("ref_id"), "partner_id",
                    "recipient_email", (F.col("to_verify_count") > 0).alias("has_link"),
                    F.concat(F.lit("Your monthly report for "), m).alias("subject"), body.alias("body"))


def reminder_messages(reminders: DataFrame, partners: DataFrame, month: dt.date) -> DataFrame:
    who = partners.select(F.col("id").alias("partner_id"), F.col("name").alias("_name"),
                          F.col("email").alias("recipient_email"))
    m = month_year(lit_date(month))
    body = F.concat(F.lit("<p>Hello "), html_escape(F.col("_name")), F.lit(",</p><p>Your verification form for "),
                    html_escape(m), F.lit(" is still open. Please return it by "),
                    html_escape(long_date(F.col("deadline"))), F.lit(".</p><p><a href=\""),
                    html_escape(F.concat(F.lit(FORM_LINK_BASE), F.col("unique_token"))),
                    F.lit("\">Open form</a></p>"))
    return reminders.join(who, "partner_id").select(
        F.lit("verification_reminder").alias("kind"), F.col("form_id").alias("ref_id"), "partner_id",
        "recipient_email", F.lit(True).alias("has_link"),
        F.concat(F.lit("Reminder: verify your "), m, F.lit(" bookings")).alias("subject"), body.alias("body"))


def invoice_messages(sent: DataFrame, partners: DataFrame) -> DataFrame:
    """``sent`` rows of mark_invoices_sent_changes (invoice_id, partner_id, amount, due_date, payment_link)."""
    who = partners.select(F.col("id").alias("partner_id"), F.col("name").alias("_name"),
                          F.col("email").alias("recipient_email"))
    number = F.concat(F.lit("INV-"), F.col("invoice_id").cast("string"))
    body = F.concat(F.lit("<p>Hello "), html_escape(F.col("_name")), F.lit(",</p><p>Invoice "), html_escape(number),
                    F.lit(" for $"), html_escape(two_decimals(F.col("amount"))), F.lit(" is due on "),
                    html_escape(long_date(F.col("due_date"))), F.lit(".</p><p><a href=\""),
                    html_escape(F.col("payment_link")), F.lit("\">Pay invoice</a></p>"))
    return sent.join(who, "partner_id").select(
        F.lit("invoice").alias("kind"), F.col("invoice_id").alias("ref_id"), "partner_id", "recipient_email",
        F.lit(True).alias("has_link"), F.concat(F.lit("Invoice "), number).alias("subject"), body.alias("body"))


# -- stored templates ------------------------------------------------------------------------------------------------

PLACEHOLDER = r"<%=\s*([A-Za-z_][A-Za-z0-9_]*)\s*%>"


def render_templates(templates: DataFrame, requests: DataFrame) -> DataFrame:
    """Fill ``<%= name %>`` placeholders of subject and body from each request's ``data`` map.

    ``requests`` has (message_id, template_key, data map<string,string>). A
    missing or inactive template, or a placeholder without a value, rejects the
    request with a reason. Values are HTML-escaped. The template table is a few
    rows by nature, so it is broadcast.
    """
    t = templates.select("template_key", "subject", "html_body", "is_active")
    j = requests.join(F.broadcast(t), "template_key", "left")

    def fill(text: Column) -> Column:
        names = F.regexp_extract_all(text, F.lit(PLACEHOLDER), 1)
        parts = F.split(text, PLACEHOLDER)
        values = F.transform(names, lambda n: F.coalesce(html_escape(F.element_at(F.col("data"), n)), F.lit("")))
        return F.concat(F.element_at(parts, 1), F.array_join(
            F.zip_with(values, F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1))),
                       lambda v, p: F.concat(v, F.coalesce(p, F.lit("")))), ""))

    def missing(text: Column) -> Column:
        names = F.regexp_extract_all(text, F.lit(PLACEHOLDER), 1)
        return F.filter(names, lambda n: F.element_at(F.col("data"), n).isNull())

    gaps = F.array_distinct(F.concat(missing(F.col("subject")), missing(F.col("html_body"))))
    reason = (F.when(F.col("html_body").isNull(), F.lit("template not found"))
              .when(~F.coalesce(F.col("is_active"), F.lit(False)), F.lit("template inactive"))
              .when(F.size(gaps) > 0, F.concat(F.lit("missing variables: "), F.array_join(gaps, ", "))))
    ok = reason.isNull()
    return j.select("message_id", "template_key", ok.alias("rendered"),
                    F.when(ok, fill(F.col("subject"))).alias("subject"),
                    F.when(ok, fill(F.col("html_body"))).alias("body"), reason.alias("reject_reason"))
