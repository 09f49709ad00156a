"""Booking intake from the partner API, the partner portal and the admin screen.

Each request is validated on its own row (no shuffle besides the lookups of
partner ids and portal tokens), and gets either a new booking or a reject
reason. The accepted bookings, the portal notifications and an intake log are
the job's outputs; the log makes a rerun over the same requests add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partner_ledger.functions.parse import PLAIN_MONEY_PATTERN, iso_date
from partner_ledger.operators.identity import with_new_ids
from partner_ledger.rules import BOOKING_STATUSES
from partner_ledger.session import materialize
from partner_ledger.sources.requests import BOOKING_CHANNELS, field, is_object, is_string, request_log


def _channel() -> Column:
    expr = None
    for route, channel in BOOKING_CHANNELS.items():
        cond = F.col("route") == route
        expr = F.when(cond, F.lit(channel)) if expr is None else expr.when(cond, F.lit(channel))
    return expr


def validated_intake(api_requests: DataFrame, partners: DataFrame, forms: DataFrame) -> DataFrame:
    """Every booking-creation request with its channel, resolved partner, status and reject reason.

    Also carries the parsed booking fields for the accepted ones.
    """
    req = request_log(api_requests, tuple(BOOKING_CHANNELS)).withColumn("channel", _channel())
    raw_pid = F.trim(field("partner_id"))
    body_pid = F.when(raw_pid.rlike(r"^[0-9]+$"), raw_pid.try_cast("bigint"))
    known = partners.select(F.col("id").alias("_known_id"))
    tokens = forms.select(F.col("unique_token").alias("param"), F.col("partner_id").alias("_token_pid"))
    # Only portal requests carry a token; the others would all meet under one null key.
    portal = req.filter(F.col("channel") == "portal").join(tokens, "param", "left").withColumnRenamed("_token_pid", "_cand")
    df = (req.filter(F.col("channel") != "portal").withColumn("_cand", body_pid).unionByName(portal)
          .join(known, F.col("_cand") == F.col("_known_id"), "left"))
    guest = field("guest_name")
    date = iso_date(field("retreat_date"))
    revenue_text = F.trim(field("expected_net_revenue"))
    revenue = F.when(revenue_text.rlike(PLAIN_MONEY_PATTERN), revenue_text.try_cast("decimal(10,2)"))
    final_text = F.trim(field("final_net_revenue"))
    final = F.when(final_text.rlike(PLAIN_MONEY_PATTERN), final_text.try_cast("decimal(10,2)"))
    status = F.when(F.col("channel") == "admin", field("status")).otherwise(F.lit("scheduled"))
    reason = (F.when(~is_object(), F.lit("body is not a JSON object"))
              .when(F.col("_known_id").isNull(),
                    F.when(F.col("channel") == "portal", F.lit("unknown form token"))
                    .otherwise(F.lit("unknown or missing partner_id")))
              .when(~is_string("guest_name") | (guest == ""), F.lit("guest_name must be a non-empty string"))
              .when(date.isNull(), F.lit("retreat_date must be a valid yyyy-MM-dd date"))
              .when(revenue.isNull(), F.lit("expected_net_revenue must be a number with at most two decimals"))
              .when(revenue == 0, F.lit("expected_net_revenue must not be zero"))
              .when(~F.coalesce(status.isin(*BOOKING_STATUSES), F.lit(False)), F.lit("status is not valid")))
    accepted = reason.isNull()
    return df.select(
        "request_id", "received_at", "channel", "param", accepted.alias("accepted"),
        F.col("_known_id").alias("partner_id"), F.when(accepted, status).alias("status"),
        reason.alias("reject_reason"), guest.alias("guest_name"), date.alias("retreat_date"),
        revenue.alias("expected_net_revenue"),
        F.when(accepted & (F.col("channel") == "admin"), F.nullif(final, F.lit(0).cast("decimal(10,2)")))
        .alias("final_net_revenue"),
        F.when(F.col("channel") == "portal", field("notes")).alias("notes"))


def booking_intake(api_requests: DataFrame, partners: DataFrame, forms: DataFrame) -> DataFrame:
    return validated_intake(api_requests, partners, forms).select(
        "request_id", "channel", "accepted", "partner_id", "status", "reject_reason")


def intake_changes(api_requests: DataFrame, partners: DataFrame, forms: DataFrame, bookings: DataFrame,
                   notifications: DataFrame, intake_log: DataFrame | None = None) -> dict[str, DataFrame]:
    """New bookings, portal notifications and log rows, skipping requests already ingested.

    ``intake_log`` is the log written by earlier runs; requests found there are not ingested again. It also keeps the
    booking's id for each accepted request.
    """
    rows = with_new_ids(validated_intake(api_requests, partners, forms), api_requests, bookings, "booking_id")
    if intake_log is not None:
        rows = rows.join(intake_log.select("request_id"), "request_id", "left_anti")
    # Ids depend on the bookings present, so they are fixed before anything is written.
    rows = materialize(rows.withColumn("booking_id", F.when(F.col("accepted"), F.col("booking_id"))))
    ok = rows.filter("accepted")
    new_bookings = created_bookings(ok)
    log = rows.select("request_id", "channel", "accepted", "partner_id", "status", "reject_reason", "booking_id")
    return {"new_bookings": new_bookings, "retreat_bookings": bookings.unionByName(new_bookings),
            "new_notifications": portal_notifications(ok, partners), "intake_log": log}


def created_bookings(accepted: DataFrame) -> DataFrame:
    """The bookings that accepted requests (with their ``booking_id``) create."""
    return accepted.select(
        F.col("booking_id").alias("id"), "partner_id", "guest_name", "retreat_date", "expected_net_revenue",
        F.col("received_at").alias("reported_date"), "status", "final_net_revenue",
        F.lit(None).cast("timestamp_ntz").alias("verification_date"), F.lit(None).cast("date").alias("rescheduled_date"),
        "notes", F.lit(False).alias("invoiced"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))


def portal_notifications(accepted: DataFrame, partners: DataFrame) -> DataFrame:
    """One unread notification for each accepted request from the partner portal."""
    pinfo = partners.select(F.col("id").alias("partner_id"), F.col("name").alias("_pname"))
    return (accepted.filter(F.col("channel") == "portal").join(pinfo, "partner_id", "left")
            .select(F.lit("new_booking").alias("type"), F.lit("New Booking Reported").alias("title"),
                    F.concat(F.coalesce("_pname", F.lit("A partner")), F.lit(" reported a booking for "),
                             F.date_format("retreat_date", "yyyy-MM-dd"), F.lit(".")).alias("message"),
                    F.col("partner_id").alias("related_partner_id"), F.col("booking_id").alias("related_booking_id"),
                    F.lit(None).cast("bigint").alias("related_invoice_id"), F.lit(False).alias("is_read"),
                    F.col("received_at").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("read_at")))
