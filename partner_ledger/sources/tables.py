"""Declared schemas of the ledger tables and the typed scan that loads them.

Each snapshot is read from ``<base>/<table>.parquet``. Columns are bound by name
and cast to the declared type; a column missing from an older snapshot takes its
schema default (for example ``invoiced = false`` or ``commission_type =
'percentage'``), so every operator sees one stable shape.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partner_ledger.sources.sinks import is_committed

MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)
TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
BOOL = T.BooleanType()

RESOURCE = T.StructType([
    T.StructField("id", STR), T.StructField("status", STR),
    T.StructField("invoice_number", STR), T.StructField("href", STR),
])


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "partners": _schema(
        ("id", LONG), ("name", STR), ("email", STR), ("contact_info", STR), ("commission_rate", RATE),
        ("commission_type", STR), ("flat_rate_amount", MONEY), ("created_at", TS), ("updated_at", TS)),
    "retreat_bookings": _schema(
        ("id", LONG), ("partner_id", LONG), ("guest_name", STR), ("retreat_date", DATE),
        ("expected_net_revenue", MONEY), ("reported_date", TS), ("status", STR), ("final_net_revenue", MONEY),
        ("verification_date", TS), ("rescheduled_date", DATE), ("notes", STR), ("invoiced", BOOL),
        ("created_at", TS), ("updated_at", TS)),
    "invoices": _schema(
        ("id", LONG), ("booking_id", LONG), ("partner_id", LONG), ("amount", MONEY), ("provider_invoice_id", STR),
        ("status", STR), ("due_date", DATE), ("sent_date", TS), ("paid_date", TS), ("billing_cycle", DATE),
        ("created_at", TS), ("updated_at", TS)),
    "invoice_line_items": _schema(
        ("id", LONG), ("invoice_id", LONG), ("booking_id", LONG), ("guest_name", STR), ("retreat_date", DATE),
        ("revenue", MONEY), ("commission_type", STR), ("commission_rate", RATE), ("flat_rate_amount", MONEY),
        ("line_item_amount", MONEY), ("created_at", TS)),
    "verification_forms": _schema(
        ("id", LONG), ("partner_id", LONG), ("report_month", DATE), ("sent_date", TS), ("submitted_date", TS),
        ("status", STR), ("form_data", STR), ("unique_token", STR), ("created_at", TS), ("updated_at", TS)),
    "traffic_reports": _schema(
        ("id", LONG), ("partner_id", LONG), ("report_month", DATE), ("traffic_delivered", INT),
        ("warm_leads_sent", INT), ("created_at", TS)),
    "notifications": _schema(
        ("id", LONG), ("type", STR), ("title", STR), ("message", STR), ("related_partner_id", LONG),
        ("related_booking_id", LONG), ("related_invoice_id", LONG), ("is_read", BOOL), ("created_at", TS),
        ("read_at", TS)),
    "email_templates": _schema(
        ("id", LONG), ("template_key", STR), ("name", STR), ("description", STR), ("subject", STR),
        ("html_body", STR), ("variables", T.ArrayType(STR)), ("is_active", BOOL), ("send_trigger", STR),
        ("send_delay_days", INT), ("created_at", TS), ("updated_at", TS)),
    "email_log": _schema(
        ("id", LONG), ("partner_id", LONG), ("template_key", STR), ("recipient_email", STR), ("subject", STR),
        ("sent_at", TS), ("status", STR), ("error_message", STR), ("related_booking_id", LONG),
        ("related_invoice_id", LONG)),
    "csv_uploads": _schema(
        ("id", LONG), ("filename", STR), ("report_month", DATE), ("uploaded_by", STR), ("uploaded_at", TS),
        ("file_data", STR)),
    "payment_events": _schema(
        ("event_id", STR), ("source", STR), ("event_type", STR), ("resource", RESOURCE), ("event_ts", TS),
        ("received_at", TS)),
    "api_requests": _schema(
        ("request_id", LONG), ("received_at", TS), ("method", STR), ("path", STR), ("body", STR),
        ("user_agent", STR)),
}

# Defaults from the schema for columns an older snapshot may lack.
DEFAULTS: dict[tuple[str, str], object] = {
    ("partners", "commission_rate"): "15.00",
    ("partners", "commission_type"): "percentage",
    ("retreat_bookings", "status"): "scheduled",
    ("retreat_bookings", "invoiced"): False,
    ("invoices", "status"): "pending",
    ("verification_forms", "status"): "sent",
    ("traffic_reports", "traffic_delivered"): 0,
    ("traffic_reports", "warm_leads_sent"): 0,
    ("notifications", "is_read"): False,
    ("email_templates", "is_active"): True,
    ("email_templates", "send_delay_days"): 0,
    ("email_log", "status"): "sent",
}

TABLE_NAMES = tuple(SCHEMAS)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bind ``df``'s columns by name to the declared schema of ``name``."""
    present = set(df.columns)
    cols: list[Column] = []
    for field in SCHEMAS[name].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            default = DEFAULTS.get((name, field.name))
            value = F.lit(None) if default is None else F.lit(default)
            cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


#: Large tables that a run can rewrite by month, with the date that gives a row's month.
MONTHLY = {"retreat_bookings": "retreat_date"}


def months_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.months")


def month_of(name: str) -> Column:
    """A row's month as text; rows without a date have one of their own."""
    return F.coalesce(F.date_format(MONTHLY[name], "yyyy-MM"), F.lit("none"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Typed scan of one snapshot table under ``base``."""
    return conform(spark.read.parquet(table_path(base, name)), name)


@dataclass
class Ledger:
    """Lazy accessor for the snapshot tables of one folder.

    ``Ledger(spark, base).retreat_bookings`` is a typed DataFrame; each table is
    scanned at most once per accessor, and only the columns a plan uses are read.
    """

    spark: SparkSession
    base: str
    # What the run started from: a folder, or the ledger of an earlier run. A
    # committed run folder holds only the tables it changed, or only the changed
    # months of a large one, so it is read over its input. A run folder whose
    # job didn't finish is refused.
    fallback: str | Ledger | None = None

    def __post_init__(self):
        if self.fallback is not None and not is_committed(self.spark, self.base):
            raise ValueError(f"the run in {self.base} was not committed")
        if isinstance(self.fallback, str):
            self.fallback = Ledger(self.spark, self.fallback)
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.fallback is None or path_exists(self.spark, table_path(self.base, name)):
                self._cache[name] = load_table(self.spark, self.base, name)
            else:
                self._cache[name] = self._over_input(name)
        return self._cache[name]

    def _over_input(self, name: str) -> DataFrame:
        """The input's table, with those months replaced that the run rewrote."""
        rows, path = self.fallback.table(name), months_path(self.base, name)
        if not path_exists(self.spark, path):
            return rows
        changed = self.spark.read.parquet(path)
        months = changed.select(F.col("month").cast("string").alias("month")).distinct()
        kept = rows.withColumn("month", month_of(name)).join(months, "month", "left_anti").drop("month")
        return kept.unionByName(conform(changed, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
