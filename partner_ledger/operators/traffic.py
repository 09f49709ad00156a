"""Traffic CSV import: parse uploads, match partners, upsert monthly traffic.

Each upload row holds one whole CSV file. The file is split into lines and
fields inside its own row with higher-order functions, so parsing needs no
shuffle and scales with the number of uploads; the only shuffles are the
partner lookup and the last-row-wins merge per (partner, month).

Quoted fields may hold commas, line breaks and doubled quotes; columns are found
by trimmed header name in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partner_ledger.functions.parse import leading_int, leading_int_in_range
from partner_ledger.operators.changes import absent_rows

REQUIRED_COLUMNS = ("partner_email", "traffic_delivered", "warm_leads_sent")
# One row of a file: fields between commas. A quoted field may span lines; a quote elsewhere stands for itself.
FIELD = r'(?:[ \t]*+"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^,\n]*+)'
RECORD = f"{FIELD}(?:,{FIELD})*+"


def split_fields(line: Column) -> Column:
    """The trimmed, unquoted fields of one CSV row."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD})"), F.lit(1)), _clean)


def _clean(field: Column) -> Column:
    t = F.trim(field)
    n = F.length(t)
    quoted = t.startswith('"') & t.endswith('"') & (n >= 2)
    inner = F.replace(t.substr(F.lit(2), n - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.trim(F.when(quoted, inner).otherwise(t))


def parsed_uploads(uploads: DataFrame) -> DataFrame:
    """Per upload: header positions, data lines and whether the file is importable."""
    records = F.regexp_extract_all(F.coalesce(F.col("file_data"), F.lit("")), F.lit(RECORD), F.lit(0))
    lines = F.filter(F.transform(records, lambda s: F.rtrim(s, F.lit("\r"))), lambda s: F.trim(s) != "")
    df = uploads.select(F.col("id").alias("upload_id"), "report_month", "uploaded_at", lines.alias("_lines"))
    header = split_fields(F.element_at(F.col("_lines"), 1))
    df = df.withColumn("_header", F.when(F.size("_lines") > 0, header).otherwise(F.array().cast("array<string>")))
    for name in REQUIRED_COLUMNS:
        df = df.withColumn("_pos_" + name, F.array_position(F.col("_header"), name).cast("int"))
    has_columns = F.lit(True)
    for name in REQUIRED_COLUMNS:
        has_columns = has_columns & (F.col("_pos_" + name) > 0)
    data = F.when(F.size("_lines") > 1, F.slice(F.col("_lines"), 2, F.size("_lines") - 1)).otherwise(
        F.array().cast("array<string>"))
    return df.select("upload_id", "report_month", "uploaded_at", has_columns.alias("has_columns"),
                     data.alias("data"), *["_pos_" + n for n in REQUIRED_COLUMNS])


def csv_rows(uploads: DataFrame) -> DataFrame:
    """One typed row per data line of every importable upload (all three columns present)."""
    p = parsed_uploads(uploads).filter("has_columns")
    rows = p.select("upload_id", "report_month", "uploaded_at", *["_pos_" + n for n in REQUIRED_COLUMNS],
                    F.posexplode("data").alias("_i", "_line"))
    fields = split_fields(F.col("_line"))

    def at(name: str) -> Column:
        return F.try_element_at(fields, F.col("_pos_" + name))

    traffic_raw, leads_raw = at("traffic_delivered"), at("warm_leads_sent")
    in_range = leading_int_in_range(traffic_raw) & leading_int_in_range(leads_raw)
    return rows.select(
        "upload_id", (F.col("_i") + 1).cast("int").alias("line_no"), "report_month", "uploaded_at",
        at("partner_email").alias("partner_email"),
        leading_int(traffic_raw).alias("traffic_delivered"), leading_int(leads_raw).alias("warm_leads_sent"),
        in_range.alias("in_range"))


def traffic_csv_rows(uploads: DataFrame) -> DataFrame:
    return csv_rows(uploads).select("upload_id", "line_no", "partner_email", "traffic_delivered", "warm_leads_sent",
                                    "in_range")


REASON_NOT_FOUND = "Partner not found"
REASON_RANGE = "out of range"


def resolve(rows: DataFrame, partners: DataFrame) -> DataFrame:
    """Match rows to partners by exact email; give a reject reason to the rest."""
    emails = partners.select(F.col("email").alias("partner_email"), F.col("id").alias("partner_id"))
    reason = (F.when(F.col("partner_id").isNull(), F.lit(REASON_NOT_FOUND))
              .when(~F.col("in_range"), F.lit(REASON_RANGE)))
    return rows.join(emails, "partner_email", "left").withColumn("reason", reason)


def traffic_resolution(uploads: DataFrame, partners: DataFrame) -> DataFrame:
    return resolve(csv_rows(uploads), partners).select("upload_id", "line_no", "partner_id", "reason")


def upsert(resolved: DataFrame, traffic: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """New traffic snapshot: the last accepted row per (partner, month) wins; existing rows keep id and created_at.

    New rows get ids above every id in ``numbered`` (by default ``traffic``), derived from the key itself
    (partner id and month), so no global numbering is needed.
    """
    ok = resolved.filter(F.col("reason").isNull())
    last = ok.groupBy("partner_id", "report_month").agg(F.max_by(
        F.struct("traffic_delivered", "warm_leads_sent", "uploaded_at"),
        F.struct("uploaded_at", "upload_id", "line_no")).alias("n"))
    top = (traffic if numbered is None else numbered).agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("_max_id"))
    month_index = (F.year("report_month") * 12 + F.month("report_month") - 1).cast("bigint")
    merged = (traffic.join(last, ["partner_id", "report_month"], "full").crossJoin(F.broadcast(top)))
    hit = F.col("n").isNotNull()
    return merged.select(
        F.coalesce(F.col("id"), F.col("_max_id") + F.col("partner_id") * 100000 + month_index).alias("id"),
        "partner_id", "report_month",
        F.when(hit, F.col("n.traffic_delivered")).otherwise(F.col("traffic_delivered")).cast("int")
        .alias("traffic_delivered"),
        F.when(hit, F.col("n.warm_leads_sent")).otherwise(F.col("warm_leads_sent")).cast("int").alias("warm_leads_sent"),
        F.coalesce(F.col("created_at"), F.col("n.uploaded_at")).alias("created_at"))


def traffic_upsert(uploads: DataFrame, partners: DataFrame, traffic: DataFrame) -> DataFrame:
    return upsert(resolve(csv_rows(uploads), partners), traffic).select(
        "partner_id", "report_month", "traffic_delivered", "warm_leads_sent", "id")


def import_summary(uploads: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per upload: status and the total, accepted and rejected row counts."""
    counts = resolved.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("_total"), F.count_if(F.col("reason").isNull()).alias("_ok"))
    p = parsed_uploads(uploads).select("upload_id", "has_columns", F.size("data").alias("_lines"))
    ok = F.col("has_columns") & (F.col("_lines") > 0)
    zero = F.lit(0)
    return p.join(counts, "upload_id", "left").select(
        "upload_id", F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(ok, F.coalesce("_total", zero)).otherwise(zero).cast("int").alias("records_total"),
        F.when(ok, F.coalesce("_ok", zero)).otherwise(zero).cast("int").alias("records_success"),
        F.when(ok, F.coalesce(F.col("_total") - F.col("_ok"), zero)).otherwise(zero).cast("int")
        .alias("records_failed"))


def upload_history(uploads: DataFrame, summary: DataFrame) -> DataFrame:
    """Every upload with its file and the number of rows that were taken or rejected."""
    return uploads.join(summary.withColumnRenamed("upload_id", "id"), "id").select(
        "id", "filename", "report_month", "records_total", "records_success", "records_failed", "uploaded_by",
        "uploaded_at", "file_data")


def traffic_import(uploads: DataFrame, partners: DataFrame, traffic: DataFrame) -> dict[str, DataFrame]:
    """The whole import: summary per upload, new traffic snapshot, rejected rows and upload history."""
    resolved = resolve(csv_rows(uploads), partners)
    summary = import_summary(uploads, resolved)
    return {
        "summary": summary,
        "traffic_reports": upsert(resolved, traffic),
        "rejected_rows": resolved.filter(F.col("reason").isNotNull()).select(
            "upload_id", "line_no", "partner_email", "reason"),
        "upload_history": upload_history(uploads, summary),
    }


def backfill_rows(uploads: DataFrame, partners: DataFrame, traffic: DataFrame) -> DataFrame:
    """Accepted rows of the uploads for partners and months without traffic so far; the earliest upload wins."""
    accepted = resolve(csv_rows(uploads), partners).where("reason is null").select(
        "partner_id", "report_month", "traffic_delivered", "warm_leads_sent", "upload_id", "line_no", "uploaded_at")
    return absent_rows(traffic, accepted, ["partner_id", "report_month"], [
        F.col("uploaded_at").isNull().alias("undated"), "uploaded_at", "upload_id", "line_no"])


def traffic_backfill(uploads: DataFrame, partners: DataFrame, traffic: DataFrame) -> DataFrame:
    return backfill_rows(uploads, partners, traffic).select(
        "partner_id", "report_month", "traffic_delivered", "warm_leads_sent", "upload_id")


def read_traffic_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read traffic CSV files from ``path`` by the rules of the upload import, each file by its own header.

    Files lacking one of the three columns give no rows. The source file and the
    row's position are kept for last-row-wins ordering.
    """
    files = spark.read.format("binaryFile").load(path).select(
        F.col("path").alias("id"), F.lit(None).cast("date").alias("report_month"),
        F.col("modificationTime").alias("uploaded_at"), F.col("content").cast("string").alias("file_data"))
    return csv_rows(files).select("partner_email", "traffic_delivered", "warm_leads_sent", "in_range",
                                  F.col("upload_id").alias("source_file"),
                                  F.col("line_no").cast("bigint").alias("row_order"))
