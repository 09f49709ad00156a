"""A copy of all tables without names, contact details or form tokens, in which joins, counts and sums still hold.

Equal guests, addresses and tokens stay equal across tables, also inside request bodies, form data and uploaded files.
Addresses and tokens become keyed hashes, so nobody without the key can test a guess, and no table of them is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partner_ledger.functions.text import same_name
from partner_ledger.operators.traffic import RECORD, split_fields

REMOVED = "removed"
TITLES = ("Verification Form Overdue", "Payment Overdue", "Invoice Created", "Invoice Paid", "New Booking Reported")
#: Words that a request may hold in its status and commission type.
WORDS = ("scheduled", "completed", "canceled", "rescheduled", "percentage", "flat_rate")
#: Request fields with numbers and dates, and all fields that a copied request may have.
FIGURES = (r"^(partner_id|retreat_date|expected_net_revenue|final_net_revenue|commission_rate|flat_rate_amount"
           r"|final_revenue_[0-9]+|rescheduled_date_[0-9]+)$")
FIELDS = FIGURES[:-2] + r"|guest_name|name|email|contact_info|commission_type|notes?|status|(status|notes)_[0-9]+)$"
TOKEN_PATH = "^(/verification/(?:submit-booking/)?)([^/]+)$"
TEMPLATE_PATH = "/api/email-templates/%"
DECISIONS = "array<struct<id: string, status: string, final_revenue: string, rescheduled_date: string, notes: string>>"
BROKEN = "{"


def _hash(value: Column, key: str) -> Column:
    return F.sha2(F.concat(F.lit(key), value), 256)


def _filled(value: Column, stand_in: Column) -> Column:
    """The stand-in where there is a value; nulls and blanks stay."""
    return F.when(F.trim(value) != "", stand_in).otherwise(value)


def _address(value: Column, key: str) -> Column:
    return _filled(value, F.concat(F.lit("m"), F.left(_hash(value, key), F.lit(32)), F.lit("@example.invalid")))


def guests(bookings: DataFrame) -> DataFrame:
    """``guest_key`` and ``guest``: each guest's pseudonym, by the least id of the bookings under that name."""
    return bookings.groupBy(same_name(F.col("guest_name")).alias("guest_key")).agg(
        F.concat(F.lit("guest-"), F.min("id")).alias("guest"))


def with_guests(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Replace ``guest_name``. Names without a booking get a pseudonym of another form."""
    rows = rows.withColumn("guest_key", same_name(F.col("guest_name"))).join(known, "guest_key", "left")
    other = _filled(F.col("guest_name"), F.concat(F.lit("guest-x"), F.left(_hash(F.col("guest_key"), key), F.lit(32))))
    return rows.withColumn("guest_name", F.coalesce("guest", other)).drop("guest_key", "guest")


def copied_file(data: Column, key: str) -> Column:
    """An uploaded file with the same rows and counts. Only the three known columns keep their names and meaning."""
    lines = F.filter(F.transform(F.regexp_extract_all(data, F.lit(RECORD), F.lit(0)), lambda s: F.rtrim(s, F.lit("\r"))),
                     lambda s: F.trim(s) != "")
    header = split_fields(F.get(lines, F.lit(0)))

    def cell(value: Column, at: Column) -> Column:
        name = F.get(header, at)
        count = F.regexp_extract(value, "^[+-]?[0-9]+", 0)
        return F.when(name == "partner_email", _address(value, key)).when(
            name.isin("traffic_delivered", "warm_leads_sent") & (count != ""), count).otherwise(_filled(value, F.lit(REMOVED)))

    names = F.transform(header, lambda name: F.when(
        name.isin("partner_email", "traffic_delivered", "warm_leads_sent"), name).otherwise(_filled(name, F.lit("column"))))
    rows = F.transform(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))),
                       lambda line: F.array_join(F.transform(split_fields(line), cell), ","))
    return F.when(F.size(lines) > 0, F.array_join(F.concat(F.array(F.array_join(names, ",")), rows), "\n")).when(
        data.isNotNull(), "")


def copied_form(data: Column) -> Column:
    """Form data without notes: a list of decisions, or the ids that an open form asks about."""
    decisions = F.transform(F.from_json(data, DECISIONS), lambda d: d.withField("notes", _filled(d["notes"], F.lit(REMOVED))))
    asked = F.from_json(data, "retreats array<long>")
    known = F.when(F.ltrim(data).startswith("["), F.to_json(decisions, {"ignoreNullFields": "false"})).when(
        asked["retreats"].isNotNull(), F.to_json(asked))
    return F.when(data.isNotNull(), F.coalesce(known, F.lit(BROKEN)))


def copied_requests(requests: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The request log. A body that can't be read becomes another that can't; edits of templates stay as they are."""
    fields = F.from_json("body", "map<string,string>")
    rows = with_guests(requests.withColumns({"fields": fields, "guest_name": fields["guest_name"]}), known, key)
    partner = F.regexp_extract("path", "^/api/admin/partners/([0-9]+)$", 1)
    partner = F.concat(F.lit("partner-"), F.when(partner != "", partner).otherwise(F.concat(F.lit("x"), "request_id")))

    def value(name: Column, old: Column) -> Column:
        plain = (name.rlike(FIGURES) & old.rlike("^[-+0-9.,/]*$")) | F.lower(F.trim(old)).isin(*WORDS)
        return F.when(name == "guest_name", F.col("guest_name")).when(name == "email", _address(old, key)).when(
            name == "name", _filled(old, partner)).when(plain, old).otherwise(_filled(old, F.lit(REMOVED)))

    body = F.to_json(F.transform_values(F.map_filter("fields", lambda name, _: name.rlike(FIELDS)), value))
    token = F.regexp_extract("path", TOKEN_PATH, 2)
    return rows.withColumns({
        "body": F.when(F.col("path").like(TEMPLATE_PATH) | (F.trim("body") == ""), F.col("body")).when(
            F.col("body").isNotNull(), F.coalesce(body, F.lit(BROKEN))),
        "path": F.when(token != "", F.concat(F.regexp_extract("path", TOKEN_PATH, 1), _hash(token, key))).otherwise(
            F.col("path")),
        "user_agent": F.lit(None).cast("string")}).select(requests.columns)


def pseudonymised(tables: dict[str, DataFrame], key: str) -> dict[str, DataFrame]:
    """All tables, by name, with the same rows and columns but without personal data. ``key`` is a secret of this copy."""
    known, nothing = guests(tables["retreat_bookings"]), F.lit(None).cast("string")
    changed = {
        "partners": tables["partners"].withColumns({
            "name": F.concat(F.lit("partner-"), "id"), "email": _address(F.col("email"), key), "contact_info": nothing}),
        "retreat_bookings": with_guests(tables["retreat_bookings"], known, key).withColumn("notes", nothing),
        "invoice_line_items": with_guests(tables["invoice_line_items"], known, key),
        "verification_forms": tables["verification_forms"].withColumns({
            "unique_token": _hash(F.col("unique_token"), key), "form_data": copied_form(F.col("form_data"))}),
        "notifications": tables["notifications"].withColumns({
            "title": F.when(F.col("title").isin(*TITLES), F.col("title")).otherwise(REMOVED), "message": F.lit(REMOVED)}),
        "email_log": tables["email_log"].withColumns({
            "recipient_email": _address(F.col("recipient_email"), key), "subject": F.lit(REMOVED), "error_message": nothing}),
        "csv_uploads": tables["csv_uploads"].withColumns({
            "filename": F.concat(F.lit("upload-"), "id", F.lit(".csv")), "uploaded_by": nothing,
            "file_data": copied_file(F.col("file_data"), key)}),
        "api_requests": copied_requests(tables["api_requests"], known, key),
    }
    return {name: changed.get(name, rows).select(rows.columns) for name, rows in tables.items()}


def left_over(copy: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """``table`` and ``value``: stored addresses, contact details and tokens that still stand somewhere in the copy.

    Case doesn't matter. Values are looked for as whole texts, between quotes and as single words.
    """
    stored = [("partners", "email"), ("partners", "contact_info"), ("email_log", "recipient_email"),
              ("verification_forms", "unique_token")]
    secret, found = None, None
    for name, column in stored:
        values = tables[name].select(F.lower(F.trim(column)).alias("value")).where("value <> ''")
        secret = values if secret is None else secret.union(values)
    for name, rows in copy.items():
        texts = [F.col(f.name) if isinstance(f.dataType, T.StringType) else F.to_json(f.name) for f in rows.schema
                 if isinstance(f.dataType, T.StringType | T.StructType | T.ArrayType)]
        if texts:
            words = rows.select(F.explode(F.array(*texts)).alias("text")).select(F.explode(F.array_distinct(F.concat(
                F.array("text"), F.split("text", r'[\s",;:/<>()]+'), F.regexp_extract_all("text", F.lit('"([^"]*)"'))
            ))).alias("value")).select(F.lit(name).alias("table"), F.lower(F.trim("value")).alias("value"))
            found = words if found is None else found.union(words)
    return found.join(secret.distinct(), "value", "left_semi").select("table", "value").distinct()


def copied_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.select(
        F.col("id").alias("booking_id"), "partner_id", F.concat(F.lit("partner-"), "partner_id").alias("partner_name"),
        "guest_name", "retreat_date", "status", "expected_net_revenue", "final_net_revenue")


PSEUDONYMISED_BOOKINGS_SQL = r"""
SELECT id AS booking_id, partner_id, 'partner-' || partner_id AS partner_name,
       'guest-' || min(id) OVER (PARTITION BY lower(trim(regexp_replace(guest_name, '\s+', ' ', 'g')))) AS guest_name,
       retreat_date, status, expected_net_revenue, final_net_revenue
FROM retreat_bookings
"""
