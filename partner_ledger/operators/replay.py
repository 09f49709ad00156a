"""The whole request log applied in order of arrival, each request seeing what all earlier ones of any kind left.

Requests are not replayed one by one. New rows get ids that no request names, so a request can only reach a row that is
stored already, and each stored row has one moment at which it disappears: the first deletion of it or of what it depends
on. Once these moments are known, whether a request finds its target is a comparison of two places in the log. Only the
rule that emails are unique depends on earlier outcomes; ``changes.partner_upsert_outcomes`` settles it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partner_ledger.functions.dates import lit_ts
from partner_ledger.operators import changes, intake, verification
from partner_ledger.operators.identity import with_new_ids
from partner_ledger.session import materialize
from partner_ledger.sources.requests import is_object, request_log
from partner_ledger.sources.tables import Ledger

NOTES = ("id bigint, partner_id bigint, note string, created_by string, created_at timestamp_ntz, "
         "updated_at timestamp_ntz")
#: What a booking edit replaces.
EDITED = ("guest_name", "retreat_date", "status", "expected_net_revenue", "final_net_revenue")


def before(gone: str = "gone") -> Column:
    """Whether the request comes before the row disappears, if it ever does."""
    return F.col(gone).isNull() | (F.col("seq") < F.col(gone))


def first_gone(parts: list[DataFrame]) -> DataFrame:
    """The earliest end of each row: ``id``, ``gone``."""
    return materialize(reduce(DataFrame.unionByName, parts).groupBy("id").agg(F.min("gone").alias("gone")))


def with_end(rows: DataFrame, ends: DataFrame, key: str, name: str = "gone") -> DataFrame:
    """``rows`` with the moment at which what ``key`` names disappears."""
    return rows.join(ends.select(F.col("id").alias(key), F.col("gone").alias(name)), key, "left")


def removed_with(rows: DataFrame, ends: DataFrame, key: str) -> DataFrame:
    """The rows that disappear because what ``key`` names does."""
    return rows.join(ends.select(F.col("id").alias(key), "gone"), key).select("id", "gone")


class Replay:
    """One replay of ``requests`` (distinct rows of ``api_requests``) over the tables of ``ledger`` and earlier ``notes``.

    ``partners_gone``, ``bookings_gone``, ``invoices_gone`` and ``notifications_gone`` hold the stored rows that
    disappear, with the place in the log. ``outcomes`` and ``tables`` give the result.
    """

    def __init__(self, ledger: Ledger, requests: DataFrame, notes: DataFrame | None = None):
        self.ledger, self.requests = ledger, requests
        self.stored_notes = ledger.spark.createDataFrame([], NOTES) if notes is None else notes
        deletions = request_log(requests, ("partner_delete", "booking_delete")).select(
            "route", F.col("param_id").alias("id"), F.col("seq").alias("gone"))
        self.partners_gone = first_gone([
            deletions.where("route = 'partner_delete'").join(ledger.partners.select("id"), "id").drop("route")])
        self.bookings_gone = first_gone([
            deletions.where("route = 'booking_delete'").join(ledger.retreat_bookings.select("id"), "id").drop("route"),
            removed_with(ledger.retreat_bookings, self.partners_gone, "partner_id")])
        self.invoices_gone = materialize(removed_with(ledger.invoices, self.partners_gone, "partner_id"))
        self.upserts = materialize(changes.partner_upsert_outcomes(
            requests, ledger.partners, self.partners_gone.withColumnRenamed("id", "partner_id")))
        self.created = self._created_bookings()
        self.edits = self._booking_edits()
        self.submissions = self._submissions()
        self.decisions = self._decisions()
        self.notes = self._notes()
        self.notification_requests, self.notifications_gone = self._notification_requests()

    def _created_bookings(self) -> DataFrame:
        rows = intake.validated_intake(self.requests, self.ledger.partners, self.ledger.verification_forms)
        rows = with_end(rows.withColumn("seq", F.struct("received_at", "request_id")), self.partners_gone, "partner_id")
        rows = with_new_ids(rows, self.requests, self.ledger.retreat_bookings, "booking_id")
        reason = F.coalesce("reject_reason", F.when(~before(), F.lit("the partner was deleted")))
        return materialize(rows.withColumns({"accepted": F.col("accepted") & before(), "reject_reason": reason}))

    def _booking_edits(self) -> DataFrame:
        rows = changes.booking_edit_outcomes(self.requests, self.ledger.retreat_bookings)
        return materialize(with_end(rows, self.bookings_gone, "booking_id").withColumn(
            "accepted", F.coalesce(F.col("accepted") & before(), F.lit(False))))

    def _submissions(self) -> DataFrame:
        """Submissions with their outcome. Those that come after their form's partner was deleted find no form."""
        forms = self.ledger.verification_forms
        ends = with_end(forms, self.partners_gone, "partner_id").select(F.col("unique_token").alias("token"), "gone")
        rows = verification.submissions(self.requests).join(ends, "token", "left").withColumn(
            "token", F.when(before(), F.col("token"))).drop("gone")
        return materialize(verification.close(rows, forms))

    def _decisions(self) -> DataFrame:
        rows = verification.applicable_decisions(self.submissions, self.ledger.retreat_bookings)
        return with_end(rows, self.bookings_gone, "booking_id").where(before())

    def _notes(self) -> DataFrame:
        """Note requests. A deletion finds a note that is stored or was added before, unless its partner is gone."""
        rows = changes.note_outcomes(self.requests, self.ledger.partners)
        adds = with_end(rows.where("op = 'add'"), self.partners_gone, "partner_id").withColumn(
            "ok", F.col("ok") & before())
        stored = with_end(self.stored_notes, self.partners_gone, "partner_id").select(
            F.col("id").alias("note_id"), "gone", F.lit(None).cast(adds.schema["seq"].dataType).alias("added"))
        notes = stored.unionByName(adds.where("ok").select("note_id", "gone", F.col("seq").alias("added")))
        deletes = rows.where("op = 'delete'").drop("ok")
        found = deletes.join(notes, "note_id").where((F.col("added").isNull() | (F.col("seq") > F.col("added"))) & before())
        first = found.groupBy("note_id").agg(F.min("seq").alias("first"))
        deletes = deletes.join(first, "note_id", "left").withColumn("ok", F.coalesce(
            F.col("seq") == F.col("first"), F.lit(False)))
        return materialize(adds.unionByName(deletes.drop("first"), allowMissingColumns=True))

    def _notification_requests(self) -> tuple[DataFrame, DataFrame]:
        stored = self.ledger.notifications
        lost = first_gone([removed_with(stored, self.partners_gone, "related_partner_id"),
                           removed_with(stored, self.bookings_gone, "related_booking_id"),
                           removed_with(stored, self.invoices_gone, "related_invoice_id")])
        asked = request_log(self.requests, ("notification_read", "notification_delete")).select(
            "request_id", "received_at", "seq", "route", F.col("param_id").alias("id"))
        # A notification can be reached from its creation on.
        met = with_end(asked.join(stored.select("id", "created_at"), "id").where("received_at >= created_at"), lost, "id")
        met = met.where(before()).drop("gone")
        gone = first_gone([lost, met.where("route = 'notification_delete'").select("id", F.col("seq").alias("gone"))])
        hit = F.when(F.col("route") == "notification_delete", F.col("seq") == F.col("gone")).otherwise(before())
        return materialize(with_end(met, gone, "id").where(hit).select("request_id", "id", "route")), gone

    def outcomes(self) -> DataFrame:
        """``request_id``, ``applied``, ``reason`` (of refusal) and ``new_id``, one row for each request."""
        def part(rows: DataFrame, applied: Column | str, reason: Column | str, new_id: Column | None = None) -> DataFrame:
            return rows.select("request_id", (F.expr(applied) if isinstance(applied, str) else applied).alias("applied"),
                               (F.lit(reason) if isinstance(reason, str) else reason).alias("reason"),
                               (F.lit(None) if new_id is None else new_id).cast("bigint").alias("new_id"))

        deleted = request_log(self.requests, ("partner_delete", "booking_delete"))
        partners, bookings = (with_end(deleted.where(F.col("route") == route).withColumnRenamed("param_id", "id"), ends, "id")
                              for route, ends in (("partner_delete", self.partners_gone),
                                                  ("booking_delete", self.bookings_gone)))
        templates = request_log(self.requests, ("template_patch",)).join(self.ledger.email_templates.select(
            F.col("template_key").alias("param"), F.lit(True).alias("known")), "param", "left")
        parts = [
            part(self.upserts, "accepted", F.col("reject_reason"), F.when(F.col("op") == "insert", F.col("partner_id"))),
            part(self.created, "accepted", F.col("reject_reason"), F.col("booking_id")),
            part(self.edits, "accepted", "unknown booking or invalid values"),
            part(self.submissions, F.col("outcome") == verification.OUTCOME_ACCEPTED, F.col("outcome")),
            part(self.notes, "ok", "unknown partner or note, or no text"),
            part(partners, "gone = seq", "unknown partner"), part(bookings, "gone = seq", "unknown booking"),
            part(self.notification_requests, "true", ""),
            part(request_log(self.requests, ("notification_read_all",)), "true", ""),
            part(templates, is_object() & F.col("known").isNotNull(), "unknown template or no JSON object"),
        ]
        known = reduce(DataFrame.unionByName, parts)
        applied = F.coalesce("applied", F.lit(False))
        return self.requests.select("request_id").join(known, "request_id", "left").select(
            "request_id", applied.alias("applied"),
            F.when(~applied, F.coalesce("reason", F.lit("no such target or kind of request"))).alias("reason"),
            F.when(applied, F.col("new_id")).alias("new_id"))

    def booking_versions(self) -> DataFrame:
        """Every state of every booking: its columns, ``version``, ``request_id``, ``valid_from`` and ``valid_to``.

        Only bookings that a request changes are sorted; all others have one version.
        """
        stored = self.ledger.retreat_bookings
        at = F.col("seq.received_at")

        def changed_to(value: Column | str, column: str, when: Column = F.lit(True)) -> Column:
            """A replaced value, in a struct, so that a new null differs from no change."""
            value = (F.col(value) if isinstance(value, str) else value).cast(stored.schema[column].dataType)
            return F.when(when, F.struct(value.alias("v"))).alias(column)

        edits = self.edits.where("accepted").select(
            F.col("booking_id").alias("id"), "seq", changed_to(at, "updated_at"), *(changed_to(c, c) for c in EDITED))
        decisions = self.decisions.select(
            F.col("booking_id").alias("id"), "seq", changed_to(at, "updated_at"), changed_to("status", "status"),
            changed_to("final_revenue", "final_net_revenue", F.col("status") == "completed"),
            changed_to("rescheduled_date", "rescheduled_date", F.col("status") == "rescheduled"),
            changed_to("notes", "notes"), changed_to(at, "verification_date"))
        changed = materialize(edits.unionByName(decisions, allowMissingColumns=True))
        touched = changed.select("id").distinct()
        begun = stored.join(touched, "id", "left_semi").select(
            "id", F.lit(None).cast(changed.schema["seq"].dataType).alias("seq"),
            *(F.struct(F.col(c).alias("v")).alias(c) for c in stored.columns if c != "id"))
        order = Window.partitionBy("id").orderBy(F.col("seq").asc_nulls_first())
        so_far = order.rowsBetween(Window.unboundedPreceding, 0)
        states = begun.unionByName(changed, allowMissingColumns=True).select(
            "id", "seq", F.row_number().over(order).alias("version"), F.lead("seq").over(order).alias("next"),
            *(F.last(c, ignorenulls=True).over(so_far)["v"].alias(c) for c in stored.columns if c != "id"))
        created = intake.created_bookings(self.created.where("accepted")).join(self.created.where("accepted").select(
            F.col("booking_id").alias("id"), "seq"), "id")
        single = stored.join(touched, "id", "left_anti").unionByName(created, allowMissingColumns=True).withColumns(
            {"version": F.lit(1), "next": F.lit(None).cast(changed.schema["seq"].dataType)})
        new_gone = self.created.where("accepted and gone is not null").select(F.col("booking_id").alias("id"), "gone")
        ends = self.bookings_gone.unionByName(new_gone)
        return with_end(states.unionByName(single), ends, "id").select(
            *stored.columns, "version", F.col("seq.request_id").alias("request_id"), at.alias("valid_from"),
            F.coalesce("next.received_at", "gone.received_at").alias("valid_to"))

    def tables(self) -> dict[str, DataFrame]:
        """Every table that requests change, as the last one leaves it, and the notes."""
        t = self.ledger

        def left(rows: DataFrame, *owners: tuple[DataFrame, str]) -> DataFrame:
            for ends, key in owners:
                rows = rows.join(ends.select(F.col("id").alias(key)), key, "left_anti")
            return rows

        def unlinked(rows: DataFrame, ends: DataFrame, key: str) -> DataFrame:
            linked = with_end(rows, ends, key)
            return linked.withColumn(key, F.when(F.col("gone").isNull(), F.col(key))).drop("gone")

        by_partner = (self.partners_gone, "partner_id")
        added = self.notes.where("ok and op = 'add'").select(
            F.col("note_id").alias("id"), "partner_id", "note", F.lit("admin").alias("created_by"),
            F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
        deleted = self.notes.where("ok and op = 'delete'").select("note_id")
        log = unlinked(unlinked(left(t.email_log, by_partner), self.bookings_gone, "related_booking_id"),
                       self.invoices_gone, "related_invoice_id")
        tables = {
            "partners": left(changes.upserted_partners(self.upserts, t.partners), (self.partners_gone, "id")),
            "retreat_bookings": self.booking_versions().where("valid_to is null"),
            "invoices": left(t.invoices, by_partner),
            "invoice_line_items": left(t.invoice_line_items, (self.invoices_gone, "invoice_id"),
                                       (self.bookings_gone, "booking_id")),
            "verification_forms": left(verification.closed_forms(self.submissions, t.verification_forms), by_partner),
            "traffic_reports": left(t.traffic_reports, by_partner),
            "notifications": self._final_notifications(), "email_log": log,
            "email_templates": changes.patch_templates_full(self.requests, t.email_templates),
        }
        notes = left(self.stored_notes.unionByName(added), by_partner).join(
            deleted.withColumnRenamed("note_id", "id"), "id", "left_anti")
        return {name: rows.select(*t.table(name).columns) for name, rows in tables.items()} | {
            "notes": notes.select(*self.stored_notes.columns)}

    def _final_notifications(self) -> DataFrame:
        """Stored notifications and those of new portal bookings, without removed ones, with their read state."""
        stored = self.ledger.notifications
        read = self.notification_requests.where("route = 'notification_read'").select(
            "id", F.lit(True).alias("was_read")).distinct()
        last = request_log(self.requests, ("notification_read_all",)).agg(F.max("seq").alias("last_all"))
        now_read = F.col("was_read").isNotNull() | (F.col("last_all.received_at") >= F.col("created_at"))
        old = stored.join(self.notifications_gone, "id", "left_anti").join(read, "id", "left").crossJoin(
            F.broadcast(last)).withColumn("is_read", F.when(now_read, F.lit(True)).otherwise(F.col("is_read")))
        kept = self.created.where("accepted and gone is null")
        new = intake.portal_notifications(kept, self.ledger.partners).join(
            kept.select(F.col("booking_id").alias("related_booking_id"), "request_id", "seq"), "related_booking_id")
        new = with_new_ids(new, self.requests, stored).crossJoin(F.broadcast(last)).withColumn(
            "is_read", F.coalesce(F.col("last_all") > F.col("seq"), F.lit(False)))
        return old.select(*stored.columns).unionByName(new.select(*stored.columns))


def booking_history(versions: DataFrame) -> DataFrame:
    """Every version of every booking. Bookings that a request created are named after that request."""
    created = (F.col("version") == 1) & F.col("request_id").isNotNull()
    ref = F.when(created, F.concat(F.lit("new-"), F.col("request_id").cast("string"))).otherwise(F.col("id").cast("string"))
    return versions.select(ref.alias("booking_ref"), "version", "request_id", "valid_from", "valid_to", "partner_id",
                           "retreat_date", "status", "rescheduled_date", "expected_net_revenue", "final_net_revenue")


def bookings_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions that were in force at a moment."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= lit_ts(moment))
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > lit_ts(moment))))
