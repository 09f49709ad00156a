"""A plain replay of the request log, one request after the other, on Python dictionaries."""

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import duckdb

TABLES = ("partners", "retreat_bookings", "invoices", "invoice_line_items", "verification_forms", "traffic_reports",
          "notifications", "email_templates", "email_log")
STATUSES = ("scheduled", "completed", "canceled", "rescheduled")


def text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value) if isinstance(value, (bool, dict, list)) else str(value)


def number(value, pattern=r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", limit=10 ** 8):
    """The amount, None if there is none, False if it isn't one."""
    value = text(value)
    if value is None:
        return None
    if not re.fullmatch(pattern, value.strip(" ")):
        return False
    try:
        amount = Decimal(value.strip(" ")).quantize(Decimal("0.01"), "ROUND_HALF_UP")
    except InvalidOperation:
        return False
    return amount if abs(amount) < limit else False


def date(value):
    if not isinstance(value, str) or not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return None
    try:
        return dt.date.fromisoformat(value)
    except ValueError:
        return None


def row_id(value):
    return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


class Database:
    """The tables as dictionaries of rows by id. Created rows have the id ('new', request id)."""

    def __init__(self, base):
        con = duckdb.connect()
        self.tables = {"notes": {}}
        for name in TABLES:
            rows = con.execute(f"SELECT * FROM '{base}/{name}.parquet'")
            names = [column[0] for column in rows.description]
            self.tables[name] = {row[0]: dict(zip(names, row, strict=True)) for row in rows.fetchall()}
        self.requests = con.execute(f"""SELECT DISTINCT ON (request_id) request_id, received_at, method, path, body
            FROM '{base}/api_requests.parquet' ORDER BY request_id""").fetchall()

    def replay(self):
        """Apply all requests; the result is whether each one was applied."""
        return {request_id: bool(self.apply(request_id, at, method, path, body))
                for request_id, at, method, path, body in sorted(self.requests, key=lambda r: (r[1], r[0]))}

    def remove(self, name, found):
        rows = self.tables[name]
        for key in [key for key, row in rows.items() if found(row)]:
            del rows[key]

    def apply(self, request_id, at, method, path, body):
        try:
            body = json.loads(body) if body is not None else None
        except ValueError:
            body = None
        body = body if isinstance(body, dict) else None
        for wanted, pattern, action in (
                ("POST", "/api/bookings", self.book_api), ("POST", "/verification/submit-booking/([^/]+)", self.book_portal),
                ("POST", "/api/admin/bookings", self.book_admin), ("PUT", "/api/admin/bookings/([^/]+)", self.edit_booking),
                ("DELETE", "/api/admin/bookings/([^/]+)", self.delete_booking),
                ("POST", "/api/admin/partners", self.add_partner), ("PUT", "/api/admin/partners/([^/]+)", self.edit_partner),
                ("DELETE", "/api/admin/partners/([^/]+)", self.delete_partner), ("POST", "/verification/([^/]+)", self.submit),
                ("POST", "/api/notifications/read-all", self.read_all),
                ("POST", "/api/notifications/([^/]+)/read", self.read_one),
                ("DELETE", "/api/notifications/([^/]+)", self.delete_notification),
                ("PUT", "/api/email-templates/([^/]+)", self.edit_template),
                ("POST", "/api/partners/([^/]+)/notes", self.add_note), ("DELETE", "/api/notes/([^/]+)", self.delete_note)):
            match = re.fullmatch(pattern, path)
            if method == wanted and match:
                return action(request_id, at, body, *match.groups())
        return False

    def book(self, request_id, at, body, partner_id, status, notes=None, final=None, portal=False):
        partner = self.tables["partners"].get(partner_id)
        revenue = number(body.get("expected_net_revenue"), r"[+-]?[0-9]+(\.[0-9]{1,2})?") if body is not None else None
        if (body is None or partner is None or not isinstance(body.get("guest_name"), str) or not body["guest_name"]
                or date(body.get("retreat_date")) is None or not revenue or status not in STATUSES):
            return False
        key = ("new", request_id)
        self.tables["retreat_bookings"][key] = {
            "id": key, "partner_id": partner_id, "guest_name": body["guest_name"], "retreat_date": date(body["retreat_date"]),
            "expected_net_revenue": revenue, "reported_date": at, "status": status, "final_net_revenue": final or None,
            "verification_date": None, "rescheduled_date": None, "notes": notes, "invoiced": False, "created_at": at,
            "updated_at": at}
        if portal:
            self.tables["notifications"][key] = {
                "id": key, "related_partner_id": partner_id, "related_booking_id": key, "related_invoice_id": None,
                "is_read": False, "created_at": at}
        return True

    def book_api(self, request_id, at, body, final=None, status="scheduled"):
        partner_id = row_id((text((body or {}).get("partner_id")) or "").strip(" "))
        return self.book(request_id, at, body, partner_id, status, final=final)

    def book_admin(self, request_id, at, body):
        final = number((body or {}).get("final_net_revenue"), r"[+-]?[0-9]+(\.[0-9]{1,2})?")
        return self.book_api(request_id, at, body, final, text((body or {}).get("status")))

    def form(self, token):
        return next((f for f in self.tables["verification_forms"].values() if f["unique_token"] == token), None)

    def book_portal(self, request_id, at, body, token):
        form = self.form(token)
        return form is not None and self.book(request_id, at, body, form["partner_id"], "scheduled",
                                              text((body or {}).get("notes")), portal=True)

    def edit_booking(self, _, at, body, key):
        booking = self.tables["retreat_bookings"].get(row_id(key))
        if booking is None or body is None:
            return False
        expected, final = number(body.get("expected_net_revenue")), number(body.get("final_net_revenue"))
        new = {"guest_name": text(body.get("guest_name")), "retreat_date": date(body.get("retreat_date")),
               "status": text(body.get("status")), "expected_net_revenue": expected or None}
        if None in new.values() or new["status"] not in STATUSES:
            return False
        booking.update(new, final_net_revenue=final or None, updated_at=at)
        return True

    def unlink(self, name, key):
        for row in self.tables["email_log"].values():
            if row[name] == key:
                row[name] = None

    def delete_booking(self, request_id, at, body, key):
        key = row_id(key) if isinstance(key, str) else key
        if self.tables["retreat_bookings"].pop(key, None) is None:
            return False
        self.remove("invoice_line_items", lambda row: row["booking_id"] == key)
        self.remove("notifications", lambda row: row["related_booking_id"] == key)
        self.unlink("related_booking_id", key)
        return True

    def set_partner(self, key, at, body, insert):
        old = self.tables["partners"].get(key)
        if body is None or (old is None and not insert):
            return False
        new = {name: text(body.get(name)) for name in ("name", "email", "contact_info", "commission_type")}
        new["commission_rate"] = number(body.get("commission_rate"), limit=1000)
        new["flat_rate_amount"] = number(body.get("flat_rate_amount"))
        missing = (None, "") if insert else (None,)
        if (new["name"] in missing or new["email"] in missing
                or any(new[name] is False for name in ("commission_rate", "flat_rate_amount"))
                or new["commission_type"] not in (None, "percentage", "flat_rate")
                or any(p["email"] == new["email"] and k != key for k, p in self.tables["partners"].items())):
            return False
        if insert:
            new["commission_rate"] = Decimal("15.00") if new["commission_rate"] is None else new["commission_rate"]
            new["commission_type"] = new["commission_type"] or "percentage"
        self.tables["partners"][key] = {"id": key, "created_at": at} | (old or {}) | new | {"updated_at": at}
        return True

    def add_partner(self, request_id, at, body):
        return self.set_partner(("new", request_id), at, body, True)

    def edit_partner(self, _, at, body, key):
        return self.set_partner(row_id(key), at, body, False)

    def delete_partner(self, request_id, at, body, key):
        key = row_id(key)
        if self.tables["partners"].pop(key, None) is None:
            return False
        for name in ("retreat_bookings", "invoices"):
            for own in [k for k, row in self.tables[name].items() if row["partner_id"] == key]:
                if name == "retreat_bookings":
                    self.delete_booking(request_id, at, None, own)
                else:
                    del self.tables[name][own]
                    self.remove("invoice_line_items", lambda row, own=own: row["invoice_id"] == own)
                    self.remove("notifications", lambda row, own=own: row["related_invoice_id"] == own)
                    self.unlink("related_invoice_id", own)
        for name in ("verification_forms", "traffic_reports", "email_log", "notes"):
            self.remove(name, lambda row: row["partner_id"] == key)
        self.remove("notifications", lambda row: row["related_partner_id"] == key)
        return True

    def submit(self, request_id, at, body, token):
        form = self.form(token)
        if form is None or body is None or form["status"] == "submitted":
            return False
        form.update(status="submitted", submitted_date=at, updated_at=at)
        for key, status in body.items():
            match = re.fullmatch("status_([0-9]+)", key)
            booking = match and self.tables["retreat_bookings"].get(int(match[1]))
            if not booking or booking["partner_id"] != form["partner_id"] or status not in STATUSES[1:]:
                continue
            if status == "completed":
                booking["final_net_revenue"] = number(body.get(f"final_revenue_{match[1]}"), limit=10 ** 8)
                if booking["final_net_revenue"] is False:
                    booking["final_net_revenue"] = None
            if status == "rescheduled":
                booking["rescheduled_date"] = date(body.get(f"rescheduled_date_{match[1]}"))
            booking.update(status=status, notes=text(body.get(f"notes_{match[1]}")) or None, verification_date=at,
                           updated_at=at)
        return True

    def present(self, key, at):
        row = self.tables["notifications"].get(row_id(key))
        return row if row and row["created_at"] and row["created_at"] <= at else None

    def read_all(self, _, at, body):
        for row in self.tables["notifications"].values():
            if row["created_at"] and row["created_at"] <= at:
                row["is_read"] = True
        return True

    def read_one(self, _, at, body, key):
        row = self.present(key, at)
        if row:
            row["is_read"] = True
        return row

    def delete_notification(self, _, at, body, key):
        return self.present(key, at) and self.tables["notifications"].pop(row_id(key))

    def edit_template(self, _, at, body, key):
        row = next((t for t in self.tables["email_templates"].values() if t["template_key"] == key), None)
        if row is None or body is None:
            return False
        row.update({n: body[n] for n in ("subject", "html_body", "is_active") if body.get(n) is not None}, updated_at=at)
        return True

    def add_note(self, request_id, at, body, key):
        if row_id(key) not in self.tables["partners"] or not isinstance((body or {}).get("note"), str):
            return False
        self.tables["notes"][request_id] = {"id": request_id, "partner_id": row_id(key), "note": body["note"]}
        return True

    def delete_note(self, _, at, body, key):
        return self.tables["notes"].pop(row_id(key), None)
