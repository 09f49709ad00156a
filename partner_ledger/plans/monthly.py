"""The monthly cycle as committed runs.

Each run reads the snapshot folder, computes its changes with the operators and
commits every table it changes, together, under a new output folder (see
``sources.sinks.commit_snapshot``). ``close_month`` chains the steps in the
order an operator runs them at month end, each step reading the previous
step's snapshots; intermediate snapshots are checkpointed to keep plans short.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partner_ledger.functions.dates import lit_ts
from partner_ledger.operators import alerts, billing, corrections, intake, payments, reporting, traffic, triggers, \
    verification
from partner_ledger.operators.replay import Replay, booking_history
from partner_ledger.rules import DEFAULT_AS_OF, DEFAULT_RULES, DEFAULT_RUN_TS, Rules, previous_month
from partner_ledger.session import materialize
from partner_ledger.sources import sinks
from partner_ledger.sources.tables import Ledger, month_of, path_exists, table_path


def run_invoicing(spark: SparkSession, source: str | Ledger, out_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                  run_ts: dt.datetime = DEFAULT_RUN_TS, rules: Rules = DEFAULT_RULES) -> str:
    """Invoice every partner for the next cycle and commit bookings, invoices, line items, documents and
    Invoice Created notifications together."""
    t = _ledger(spark, source)
    ch = billing.invoicing_changes(t.retreat_bookings, t.partners, t.invoices, t.invoice_line_items, as_of, run_ts,
                                   rules)
    tables = billed_tables(spark, ch, t.partners, t.notifications, run_ts, rules)
    # The payment documents also go out as JSON, one object per invoice, for the provider client.
    sinks.write_json_documents(tables["invoice_documents"], f"{out_dir}/invoice_documents.json")
    return commit_billed(tables, ch["new_line_items"], out_dir, run_ts)


def commit_billed(tables: dict[str, DataFrame], new_lines: DataFrame, out_dir: str, run_ts: dt.datetime) -> str:
    """Commit an invoicing run. Of the bookings, only the months with newly billed ones are written."""
    month = month_of("retreat_bookings").alias("month")
    bookings = tables.pop("retreat_bookings").withColumn("month", month).join(
        new_lines.select(month).distinct(), "month", "left_semi")
    return sinks.commit_snapshot(tables, out_dir, run_ts, {"retreat_bookings": bookings})


def billed_tables(spark: SparkSession, changes: dict[str, DataFrame], partners: DataFrame, notifications: DataFrame,
                  run_ts: dt.datetime, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """All tables that an invoicing run commits together: those of ``billing.invoicing_changes``, the payment documents
    of its new invoices, and the notifications with one for each of them."""
    invoices, lines = materialize(changes["invoices"]), materialize(changes["invoice_line_items"])
    new = invoices.join(changes["new_invoices"].select("id"), "id", "left_semi")
    created = _notes_of(spark, partners, run_ts, created=changes["new_invoices"])
    return {"retreat_bookings": changes["retreat_bookings"], "invoices": invoices, "invoice_line_items": lines,
            "invoicing_outcomes": changes["outcomes"],
            "invoice_documents": materialize(payments.invoice_documents(new, lines, partners, rules)),
            "notifications": append_with_ids(notifications, created, "_key")}


def close_month(spark: SparkSession, source: str | Ledger, out_dir: str, secret: str,
                as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS,
                rules: Rules = DEFAULT_RULES) -> str:
    """Run the month-end steps in order, each on the results of those before, and commit all changed tables together.

    Besides the ledger tables the run folder holds what was rejected and why, the outbox, ``close_report`` (rows changed
    by each step) and ``partner_positions`` (what the close did for each partner). A close of the committed folder adds
    nothing: paid invoices, closed forms, billed cycles and logged messages are recognised.
    """
    t = _ledger(spark, source)
    month = previous_month(as_of)
    counts: list[DataFrame] = []

    def count(step: str, item: str, df: DataFrame) -> None:
        counts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(len(counts)).alias("order"), F.lit(step).alias("step"), F.lit(item).alias("item"), "rows"))

    # 1. Payments: receipts of newly created provider invoices, then webhooks, then polls.
    sent = payments.mark_invoices_sent_changes(t.invoices, t.payment_events)
    invoices = payments.apply_sent(t.invoices, sent, run_ts)
    hooks = payments.webhook_changes(invoices, t.payment_events)
    invoices = payments.apply_paid(invoices, hooks, run_ts)
    polled = payments.poll_reconcile(invoices, t.payment_events).filter("paid").withColumn("paid_date", lit_ts(run_ts))
    invoices = materialize(payments.apply_paid(invoices, polled, run_ts))
    count("payments", "marked sent", sent)
    count("payments", "paid by webhook", hooks)
    count("payments", "paid by poll", polled)
    # 2. Alerts on the updated invoices.
    raised = materialize(alerts.daily_alerts(t.verification_forms, invoices, t.partners, t.notifications, run_ts, rules))
    count("alerts", "notifications raised", raised)
    # 3. Traffic import.
    imported = traffic.traffic_import(t.csv_uploads, t.partners, t.traffic_reports)
    traffic_now = materialize(imported["traffic_reports"])
    count("traffic", "uploads", imported["summary"])
    count("traffic", "rejected rows", imported["rejected_rows"])
    # 4. Reports, on the forms as they were before this run issued new ones.
    issued = reporting.issue_forms(t.partners, t.retreat_bookings, t.verification_forms, month, as_of, run_ts, secret)
    forms = materialize(t.verification_forms.unionByName(reporting.new_form_rows(issued, t.verification_forms)))
    run = reporting.report_run(t.partners, traffic_now, t.retreat_bookings, t.verification_forms, month, as_of, run_ts,
                               secret)
    reports = reporting.monthly_reports(t.partners, traffic_now, t.retreat_bookings, month, as_of)
    count("reports", "partners reported", run)
    count("reports", "forms issued", run.filter("new_form"))
    # 5. Verification submissions.
    verified = verification.apply_to_snapshots(t.api_requests, forms, t.retreat_bookings)
    bookings = materialize(verified["retreat_bookings"])
    changed = verification.apply_verifications(t.api_requests, forms, t.retreat_bookings).select("booking_id").distinct()
    count("verification", "submissions accepted",
          verified["submission_outcomes"].filter(F.col("outcome") == verification.OUTCOME_ACCEPTED))
    # 6. Invoicing on the verified bookings.
    billed = billing.invoicing_changes(bookings, t.partners, invoices, t.invoice_line_items, as_of, run_ts, rules)
    count("invoicing", "invoices created", billed["new_invoices"])
    count("invoicing", "lines billed", billed["new_line_items"])
    # 7. Dispatch: the messages of the run that haven't gone out before.
    outbox = materialize(unlogged_messages(
        reporting.report_messages(reports, run, t.partners, month).unionByName(
            reporting.invoice_messages(sent, t.partners)), t.email_log, run_ts))
    count("dispatch", "messages queued", outbox)

    notifications = append_with_ids(append_with_ids(t.notifications, _alert_rows(raised), "_key"),
                                    _notes_of(spark, t.partners, run_ts, paid=polled), "_key")
    tables = billed_tables(spark, billed, t.partners, notifications, run_ts, rules)
    return sinks.commit_snapshot(tables | {
        "verification_forms": verified["verification_forms"], "traffic_reports": traffic_now,
        "email_log": t.email_log.unionByName(logged_messages(outbox, t.email_log, run_ts)), "outbox": outbox,
        "upload_summary": imported["summary"], "traffic_rejects": imported["rejected_rows"],
        "submission_outcomes": verified["submission_outcomes"],
        "partner_positions": partner_positions(
            t.partners, hooks.select("partner_id").unionByName(polled.select("partner_id")),
            t.retreat_bookings.join(changed, F.col("id") == F.col("booking_id"), "left_semi"), billed["outcomes"],
            tables["invoices"]),
        "close_report": reduce(DataFrame.unionByName, counts),
    }, out_dir, run_ts)


def partner_positions(partners: DataFrame, paid: DataFrame, verified: DataFrame, outcomes: DataFrame,
                      invoices: DataFrame) -> DataFrame:
    """Per partner: invoices paid and bookings verified in a close, its invoicing outcome, and what it still owes.

    ``paid`` and ``verified`` have one row per invoice or booking, with its ``partner_id``.
    """
    owed = invoices.filter(F.col("status").isin("pending", "sent")).groupBy("partner_id").agg(
        F.sum("amount").cast("decimal(20,2)").alias("owed"))
    none = F.lit(0).cast("bigint")
    return (partners.select(F.col("id").alias("partner_id"))
            .join(paid.groupBy("partner_id").agg(F.count("*").alias("paid")), "partner_id", "left")
            .join(verified.groupBy("partner_id").agg(F.count("*").alias("verified")), "partner_id", "left")
            .join(outcomes.select("partner_id", "outcome", "invoice_amount"), "partner_id", "left")
            .join(owed, "partner_id", "left")
            .select("partner_id", F.coalesce("paid", none).alias("paid_count"),
                    F.coalesce("verified", none).alias("verified_count"), "outcome", "invoice_amount",
                    F.coalesce("owed", F.lit(0).cast("decimal(20,2)")).alias("outstanding")))


# -- committed runs of the other monthly and daily jobs --------------------------------------------------------------

def _ledger(spark: SparkSession, source: str | Ledger) -> Ledger:
    return source if isinstance(source, Ledger) else Ledger(spark, source)


def earlier_output(t: Ledger, name: str) -> DataFrame | None:
    """A table that an earlier run left beside the snapshots, such as its log; None if there is none."""
    path = table_path(t.base, name)
    return t.spark.read.parquet(path) if path_exists(t.spark, path) else None


def append_with_ids(existing: DataFrame, new_rows: DataFrame, key: str) -> DataFrame:
    """``existing`` plus ``new_rows`` given ids above every existing id (``key`` unique among new rows)."""
    fresh = billing.assign_new_ids(new_rows, existing, key)
    return existing.unionByName(fresh.select(*existing.columns))


def run_payments(spark: SparkSession, source: str | Ledger, out_dir: str,
                 run_ts: dt.datetime = DEFAULT_RUN_TS) -> str:
    """Apply webhooks, polls and receipts; commit invoices, Invoice Paid notifications for polls, and the outbox."""
    t = _ledger(spark, source)
    hooks = payments.webhook_changes(t.invoices, t.payment_events)
    invoices = payments.apply_paid(t.invoices, hooks, run_ts)
    polled = payments.poll_reconcile(invoices, t.payment_events).filter("paid")
    invoices = payments.apply_paid(invoices, polled.select(
        "invoice_id", F.lit(run_ts).cast("timestamp_ntz").alias("paid_date")), run_ts)
    sent = payments.mark_invoices_sent_changes(invoices, t.payment_events)
    invoices = materialize(payments.apply_sent(invoices, sent, run_ts))
    notifications = append_with_ids(t.notifications, _notes_of(spark, t.partners, run_ts, paid=polled), "_key")
    outbox = reporting.invoice_messages(sent, t.partners)
    worklist = payments.poll_reconcile(payments.apply_paid(t.invoices, hooks, run_ts), t.payment_events)
    summary = worklist.agg(F.count(F.lit(1)).alias("checked"), F.count_if("paid").alias("paid"),
                           F.count_if(~F.col("paid")).alias("still_pending")).crossJoin(
        hooks.agg(F.count(F.lit(1)).alias("paid_by_webhook"))).crossJoin(
        sent.agg(F.count(F.lit(1)).alias("marked_sent")))
    return sinks.commit_snapshot({"invoices": invoices, "notifications": notifications, "outbox": outbox,
                                  "email_log": _log_messages(t.email_log, outbox, run_ts),
                                  "payment_summary": summary}, out_dir, run_ts)


def _notes_of(spark: SparkSession, partners: DataFrame, run_ts: dt.datetime, created: DataFrame | None = None,
              paid: DataFrame | None = None) -> DataFrame:
    """Notifications for invoices created (``id``) or paid (``invoice_id``), each with its partner and amount."""
    if created is None:
        created = spark.createDataFrame([], "id bigint, partner_id bigint, amount decimal(10,2)")
    if paid is None:
        paid = spark.createDataFrame([], "invoice_id bigint, partner_id bigint, amount decimal(10,2)")
    rows = reporting.event_notifications(
        created.select("id", "partner_id", "amount"), paid.select("invoice_id", "partner_id", "amount"),
        spark.createDataFrame([], "id bigint, partner_id bigint, retreat_date date, created_at timestamp_ntz"),
        partners, run_ts)
    return rows.select("type", "title", "message", "related_partner_id", "related_booking_id", "related_invoice_id",
                       "is_read", "created_at", F.lit(None).cast("timestamp_ntz").alias("read_at"),
                       F.col("related_invoice_id").alias("_key"))


def _alert_rows(raised: DataFrame) -> DataFrame:
    return raised.withColumn("_key", F.when(F.col("related_invoice_id").isNull(), F.col("related_partner_id") * 2)
                             .otherwise(F.col("related_invoice_id") * 2 + 1))


def run_alerts(spark: SparkSession, source: str | Ledger, out_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
               rules: Rules = DEFAULT_RULES) -> str:
    """Raise the day's alerts and append them to notifications (a rerun the same day raises nothing)."""
    t = _ledger(spark, source)
    raised = alerts.daily_alerts(t.verification_forms, t.invoices, t.partners, t.notifications, run_ts, rules)
    return sinks.commit_snapshot({"notifications": append_with_ids(t.notifications, _alert_rows(raised), "_key")},
                                 out_dir, run_ts)


def run_intake(spark: SparkSession, source: str | Ledger, out_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> str:
    """Ingest booking requests; commit bookings, portal notifications and the intake log."""
    t = _ledger(spark, source)
    previous = earlier_output(t, "intake_log")
    ch = intake.intake_changes(t.api_requests, t.partners, t.verification_forms, t.retreat_bookings,
                               t.notifications, previous)
    notes = ch["new_notifications"].withColumn("_key", F.col("related_booking_id"))
    log = ch["intake_log"] if previous is None else previous.unionByName(ch["intake_log"], allowMissingColumns=True)
    return sinks.commit_snapshot({
        "retreat_bookings": ch["retreat_bookings"],
        "notifications": append_with_ids(t.notifications, notes, "_key"),
        "intake_log": log,
    }, out_dir, run_ts)


def run_verification(spark: SparkSession, source: str | Ledger, out_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                     run_ts: dt.datetime = DEFAULT_RUN_TS, rules: Rules = DEFAULT_RULES) -> tuple[str, str]:
    """Apply submissions (first commit), then invoice the submitting partners (second commit).

    The billing commit reads the verification commit, so a billing failure leaves the verification in place.
    """
    t = _ledger(spark, source)
    ch = verification.apply_to_snapshots(t.api_requests, t.verification_forms, t.retreat_bookings)
    verified_dir = sinks.commit_snapshot({
        "retreat_bookings": ch["retreat_bookings"], "verification_forms": ch["verification_forms"],
        "submission_outcomes": ch["submission_outcomes"], "submitting_partners": ch["submitting_partners"],
    }, f"{out_dir}/verification", run_ts)
    v = Ledger(spark, verified_dir, fallback=t)
    submitting = spark.read.parquet(f"{verified_dir}/submitting_partners.parquet").select(F.col("partner_id").alias("id"))
    billed = billing.invoicing_changes(v.retreat_bookings, v.partners.join(submitting, "id", "left_semi"),
                                       v.invoices, v.invoice_line_items, as_of, run_ts, rules)
    billing_dir = commit_billed(billed_tables(spark, billed, v.partners, v.notifications, run_ts, rules),
                                billed["new_line_items"], f"{out_dir}/billing", run_ts)
    return verified_dir, billing_dir


def run_reports(spark: SparkSession, source: str | Ledger, out_dir: str, secret: str,
                as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS) -> str:
    """Issue missing forms, queue one report per partner, log the messages (a rerun issues no second form).

    ``secret`` is what form tokens are derived from. A report fails if its partner has no email address.
    """
    t = _ledger(spark, source)
    month = previous_month(as_of)
    issued = reporting.issue_forms(t.partners, t.retreat_bookings, t.verification_forms, month, as_of, run_ts, secret)
    forms = materialize(t.verification_forms.unionByName(reporting.new_form_rows(issued, t.verification_forms)))
    run = reporting.report_run(t.partners, t.traffic_reports, t.retreat_bookings, t.verification_forms, month, as_of,
                               run_ts, secret)
    reports = reporting.monthly_reports(t.partners, t.traffic_reports, t.retreat_bookings, month, as_of)
    outbox = reporting.report_messages(reports, run, t.partners, month)
    reachable = F.coalesce(F.trim("recipient_email") != "", F.lit(False))
    summary = outbox.agg(F.count(F.lit(1)).alias("partners"), F.count_if(reachable).alias("successful"),
                         F.count_if(~reachable).alias("failed")).crossJoin(
        run.agg(F.count_if("new_form").alias("forms_issued")))
    outbox = outbox.filter(reachable)
    return sinks.commit_snapshot({"verification_forms": forms, "report_run": run, "outbox": outbox,
                                  "run_summary": summary,
                                  "email_log": _log_messages(t.email_log, outbox, run_ts)},
                                 out_dir, run_ts)


def run_reminders(spark: SparkSession, source: str | Ledger, out_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                  run_ts: dt.datetime = DEFAULT_RUN_TS) -> str:
    """Remind partners with unreturned forms for the month and mark those forms overdue."""
    t = _ledger(spark, source)
    month = previous_month(as_of)
    reminders = reporting.verification_reminders(t.verification_forms, t.partners, month, as_of)
    outbox = reporting.reminder_messages(reminders, t.partners, month)
    return sinks.commit_snapshot({
        "verification_forms": reporting.mark_forms_overdue(t.verification_forms, reminders, run_ts),
        "outbox": outbox, "email_log": _log_messages(t.email_log, outbox, run_ts),
    }, out_dir, run_ts)


#: The stored template behind each kind of message.
TEMPLATES = {"monthly_report": "partner_monthly_summary", "verification_reminder": "verification_nudge",
             "invoice": "invoice_issued"}


def _template_key() -> Column:
    return F.element_at(F.create_map(*(F.lit(x) for pair in TEMPLATES.items() for x in pair)), F.col("kind"))


def unlogged_messages(outbox: DataFrame, email_log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The messages of ``outbox`` that no earlier run with the same ``run_ts`` has logged.

    Several messages of one partner can look the same in the log, so the logged ones are counted.
    """
    alike = ["partner_id", "template_key", "subject", "invoice"]
    done = email_log.filter(F.col("sent_at") == lit_ts(run_ts)).groupBy(
        "partner_id", "template_key", "subject", F.coalesce("related_invoice_id", F.lit(-1)).alias("invoice")).agg(
        F.count("*").alias("logged"))
    rows = outbox.withColumns({"template_key": _template_key(),
                               "invoice": F.when(F.col("kind") == "invoice", F.col("ref_id")).otherwise(-1)})
    place = F.row_number().over(Window.partitionBy(*alike).orderBy("ref_id"))
    return rows.withColumn("place", place).join(done, alike, "left").filter(
        F.col("place") > F.coalesce("logged", F.lit(0))).select(*outbox.columns)


def logged_messages(outbox: DataFrame, email_log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One new row of the email log for each message, with ids above every logged one."""
    kinds = F.array(*(F.lit(kind) for kind in TEMPLATES))
    rows = outbox.select(
        "partner_id", _template_key().alias("template_key"), "recipient_email", "subject",
        lit_ts(run_ts).alias("sent_at"), F.lit("sent").alias("status"),
        F.lit(None).cast("string").alias("error_message"), F.lit(None).cast("bigint").alias("related_booking_id"),
        F.when(F.col("kind") == "invoice", F.col("ref_id")).cast("bigint").alias("related_invoice_id"),
        (F.col("ref_id") * len(TEMPLATES) + F.array_position(kinds, F.col("kind"))).alias("_key"))
    return billing.assign_new_ids(rows, email_log, "_key").select(*email_log.columns)


def _log_messages(email_log: DataFrame, outbox: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return email_log.unionByName(logged_messages(unlogged_messages(outbox, email_log, run_ts), email_log, run_ts))


def run_traffic_import(spark: SparkSession, source: str | Ledger, out_dir: str,
                       run_ts: dt.datetime = DEFAULT_RUN_TS) -> str:
    """Import every upload; commit traffic, rejected rows and the upload history."""
    t = _ledger(spark, source)
    ch = traffic.traffic_import(t.csv_uploads, t.partners, t.traffic_reports)
    return sinks.commit_snapshot({"traffic_reports": ch["traffic_reports"], "traffic_rejects": ch["rejected_rows"],
                                  "upload_history": ch["upload_history"], "upload_summary": ch["summary"]},
                                 out_dir, run_ts)


def run_traffic_backfill(spark: SparkSession, source: str | Ledger, out_dir: str,
                         run_ts: dt.datetime = DEFAULT_RUN_TS) -> str:
    """Add uploaded traffic where a partner has none for the month; stored rows stay as they are."""
    t = _ledger(spark, source)
    rows = traffic.backfill_rows(t.csv_uploads, t.partners, t.traffic_reports).withColumns({
        "created_at": F.coalesce("uploaded_at", lit_ts(run_ts)),
        "_key": F.col("partner_id") * 100_000 + F.year("report_month") * 12 + F.month("report_month")})
    return sinks.commit_snapshot({"traffic_reports": append_with_ids(t.traffic_reports, rows, "_key")}, out_dir, run_ts)


def run_rebooking(spark: SparkSession, source: str | Ledger, out_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> str:
    """Append the follow-up bookings of rescheduled retreats. They count as booked, so a rerun adds nothing."""
    t = _ledger(spark, source)
    now = lit_ts(run_ts)
    rows = corrections.rebook_rescheduled(t.retreat_bookings).withColumns(
        {"invoiced": F.lit(False), "reported_date": now, "created_at": now, "updated_at": now})
    rows = billing.assign_new_ids(rows, t.retreat_bookings, "source_id").drop("source_id")
    bookings = t.retreat_bookings.unionByName(rows, allowMissingColumns=True)
    return sinks.commit_snapshot({"retreat_bookings": bookings}, out_dir, run_ts)


def run_triggered_messages(spark: SparkSession, source: str | Ledger, out_dir: str, since: dt.date | None = None,
                           as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS) -> str:
    """Queue the messages that fell due in the last four weeks, or from ``since`` on, and log them as sent.

    Messages with a variable that has no value are set aside in ``unfilled_messages`` and not logged.
    """
    t = _ledger(spark, source)
    since = since or as_of - dt.timedelta(days=27)
    due = triggers.due_messages(t.email_templates, t.email_log, t.invoices, t.verification_forms, t.partners, since, as_of)
    texts = materialize(triggers.filled_messages(due, t.email_templates, t.invoices, t.verification_forms, t.partners))
    queued = texts.where("rendered")
    of_form = F.col("send_trigger") == triggers.FORM_TRIGGER
    log = queued.select(
        "partner_id", "template_key", "recipient_email", "subject", F.lit("sent").alias("status"),
        # A form sent later on the same day would else count as not answered by this message.
        F.when(of_form, F.greatest(lit_ts(run_ts), "since")).otherwise(lit_ts(run_ts)).alias("sent_at"),
        F.when(~of_form, F.col("ref_id")).alias("related_invoice_id"), "template_id", "ref_id",
        F.lit(None).cast("string").alias("error_message"), F.lit(None).cast("bigint").alias("related_booking_id"))
    width = t.email_templates.agg((F.max("id") + 1).alias("width"))
    log = log.crossJoin(F.broadcast(width)).withColumn("_key", F.col("ref_id") * F.col("width") + F.col("template_id"))
    columns = ["template_id", "template_key", "ref_id", "partner_id", "recipient_email", "due_on"]
    return sinks.commit_snapshot({
        "outbox": queued.select(*columns, "subject", "body"),
        "unfilled_messages": texts.where("not rendered").select(*columns, "reject_reason"),
        "email_log": append_with_ids(t.email_log, log, "_key")}, out_dir, run_ts)


def run_retries(spark: SparkSession, source: str | Ledger, out_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                run_ts: dt.datetime = DEFAULT_RUN_TS) -> str:
    """Bring failed invoices back into collection and commit invoices, documents, messages and notifications together.

    Invoices that a person has to look at stay failed; each raises one notification, however often this runs.
    """
    t = _ledger(spark, source)
    retried = materialize(corrections.retried_invoices(t.invoices, t.invoice_line_items, t.payment_events, t.partners, as_of))
    change = retried.where("outcome in ('paid', 'resend', 'create')").select(
        F.col("invoice_id").alias("id"), F.col("outcome").alias("_outcome"), F.col("due_date").alias("_due"),
        F.col("provider_invoice_id").alias("_provider"), F.col("reported_paid_at").alias("_paid_at"))
    hit, paid = F.col("_outcome").isNotNull(), F.col("_outcome") == "paid"
    invoices = t.invoices.join(change, "id", "left").withColumns({
        "status": F.when(paid, "paid").when(hit, "pending").otherwise(F.col("status")),
        "paid_date": F.when(paid, F.col("_paid_at")).otherwise(F.col("paid_date")),
        "due_date": F.coalesce("_due", "due_date"), "provider_invoice_id": F.coalesce("_provider", "provider_invoice_id"),
        "updated_at": F.when(hit, lit_ts(run_ts)).otherwise(F.col("updated_at"))}).select(*t.invoices.columns)
    invoices = materialize(invoices)
    again = invoices.join(retried.where("outcome = 'create'").select(F.col("invoice_id").alias("id")), "id", "left_semi")
    resent = retried.where("outcome = 'resend'").withColumn(
        "payment_link", F.concat(F.lit(payments.PAYMENT_LINK_BASE), F.col("provider_invoice_id")))
    outbox = materialize(unlogged_messages(reporting.invoice_messages(resent, t.partners), t.email_log, run_ts))
    title = "Failed Invoice Needs Attention"
    raised = t.notifications.where(F.col("title") == title).select(F.col("related_invoice_id").alias("invoice_id"))
    why = {"canceled": "it was canceled at the payment provider", "already_billed": "its bookings are billed elsewhere",
           "no_partner": "its partner doesn't exist"}
    reason = F.element_at(F.create_map(*(F.lit(part) for pair in why.items() for part in pair)), F.col("outcome"))
    people = retried.where(F.col("outcome").isin(*why)).join(raised, "invoice_id", "left_anti").select(
        F.lit("system_alert").alias("type"), F.lit(title).alias("title"),
        F.concat(F.lit("Invoice "), F.col("invoice_id").cast("string"), F.lit(" can't be retried: "), reason, F.lit("."))
        .alias("message"), F.when(F.col("outcome") != "no_partner", F.col("partner_id")).alias("related_partner_id"),
        F.lit(None).cast("bigint").alias("related_booking_id"), F.col("invoice_id").alias("related_invoice_id"),
        F.lit(False).alias("is_read"), lit_ts(run_ts).alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("read_at"), F.col("invoice_id").alias("_key"))
    return sinks.commit_snapshot({
        "invoices": invoices, "retried_invoices": retried, "outbox": outbox,
        "invoice_documents": payments.invoice_documents(again, t.invoice_line_items, t.partners),
        "legacy_invoice_documents": payments.legacy_invoice_documents(again, t.retreat_bookings, t.partners),
        "email_log": t.email_log.unionByName(logged_messages(outbox, t.email_log, run_ts)),
        "notifications": append_with_ids(t.notifications, people, "_key")}, out_dir, run_ts)


def run_request_changes(spark: SparkSession, source: str | Ledger, out_dir: str,
                        run_ts: dt.datetime = DEFAULT_RUN_TS) -> str:
    """Apply the request log in order of arrival and commit every changed table together.

    ``request_outcomes`` keeps each request's outcome and the id of the row that it created. A later run over the
    committed folder applies only requests that are not in it.
    """
    t = _ledger(spark, source)
    requests, notes = t.api_requests.dropDuplicates(["request_id"]), None
    earlier = earlier_output(t, "request_outcomes")
    if earlier is not None:
        requests = requests.join(earlier.select("request_id"), "request_id", "left_anti")
        notes = earlier_output(t, "notes")
    replay = Replay(t, materialize(requests), notes)
    outcomes = replay.outcomes()
    return sinks.commit_snapshot(replay.tables() | {
        "request_outcomes": outcomes if earlier is None else earlier.unionByName(outcomes)}, out_dir, run_ts)


def run_booking_history(spark: SparkSession, source: str | Ledger, out_dir: str,
                        run_ts: dt.datetime = DEFAULT_RUN_TS) -> str:
    """Write every version of every booking, to be read as of any moment with ``replay.bookings_as_of``."""
    t = _ledger(spark, source)
    versions = Replay(t, materialize(t.api_requests.dropDuplicates(["request_id"]))).booking_versions()
    return sinks.commit_snapshot({"booking_history": booking_history(versions)}, out_dir, run_ts)
