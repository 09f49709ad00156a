"""Schema-rule audit of the snapshot tables.

Parquet snapshots carry no constraints, so the rules a database would enforce
(not null, closed value sets, length limits, uniqueness and references) are
checked here as one job that lists every violation as (table, row, rule,
column). Row checks are a single scan per table with ``explode`` of the failed
rules; uniqueness is a count per key; references are anti-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partner_ledger.rules import BOOKING_STATUSES, COMMISSION_TYPES, EMAIL_STATUSES, FORM_STATUSES, \
    INVOICE_STATUSES, NOTIFICATION_TYPES

# Columns each table requires to be filled.
NOT_NULL = {
    "partners": ("id", "name", "email"),
    "retreat_bookings": ("id", "partner_id", "guest_name", "retreat_date", "expected_net_revenue"),
    "invoices": ("id", "partner_id", "amount", "due_date"),
    "invoice_line_items": ("id", "invoice_id", "booking_id", "guest_name", "retreat_date", "revenue",
                           "commission_type", "line_item_amount"),
    "verification_forms": ("id", "partner_id", "report_month", "unique_token"),
    "traffic_reports": ("id", "partner_id", "report_month"),
    "notifications": ("id", "type", "title", "message"),
    "email_templates": ("id", "template_key", "name", "subject", "html_body"),
    "email_log": ("id", "recipient_email", "subject"),
}

# Closed value sets, compared exactly.
ENUMS = {
    ("retreat_bookings", "status"): BOOKING_STATUSES,
    ("invoices", "status"): INVOICE_STATUSES,
    ("verification_forms", "status"): FORM_STATUSES,
    ("partners", "commission_type"): COMMISSION_TYPES,
    ("invoice_line_items", "commission_type"): COMMISSION_TYPES,
    ("notifications", "type"): NOTIFICATION_TYPES,
    ("email_log", "status"): EMAIL_STATUSES,
}

# Maximum lengths in characters.
LENGTHS = {
    ("partners", "name"): 255, ("partners", "email"): 255,
    ("retreat_bookings", "guest_name"): 255, ("invoice_line_items", "guest_name"): 255,
    ("invoices", "provider_invoice_id"): 255, ("verification_forms", "unique_token"): 255,
    ("notifications", "title"): 255, ("email_templates", "name"): 255, ("email_log", "recipient_email"): 255,
    ("email_templates", "template_key"): 100, ("email_log", "template_key"): 100,
    ("email_templates", "send_trigger"): 100,
    ("email_templates", "subject"): 500, ("email_log", "subject"): 500,
}

# Unique keys; rows with a null key column are not compared.
UNIQUE = {
    "partners": [("email",)],
    "verification_forms": [("unique_token",), ("partner_id", "report_month")],
    "email_templates": [("template_key",)],
    "traffic_reports": [("partner_id", "report_month")],
    "invoices": [("partner_id", "billing_cycle")],
    "invoice_line_items": [("invoice_id", "booking_id")],
}

# References: (table, column) -> referenced table (by id).
FOREIGN_KEYS = {
    ("retreat_bookings", "partner_id"): "partners",
    ("invoices", "partner_id"): "partners",
    ("invoice_line_items", "invoice_id"): "invoices",
    ("invoice_line_items", "booking_id"): "retreat_bookings",
    ("verification_forms", "partner_id"): "partners",
    ("traffic_reports", "partner_id"): "partners",
    ("notifications", "related_partner_id"): "partners",
    ("notifications", "related_booking_id"): "retreat_bookings",
    ("notifications", "related_invoice_id"): "invoices",
    ("email_log", "partner_id"): "partners",
    ("email_log", "related_booking_id"): "retreat_bookings",
    ("email_log", "related_invoice_id"): "invoices",
}

OUTPUT = "table_name string, row_id bigint, rule string, column_name string"


def _row_rules(name: str, df: DataFrame) -> DataFrame:
    checks = []
    for col in NOT_NULL.get(name, ()):
        checks.append(F.when(F.col(col).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(col).alias("c"))))
    for (table, col), values in ENUMS.items():
        if table == name:
            checks.append(F.when(F.col(col).isNotNull() & ~F.col(col).isin(*values),
                                 F.struct(F.lit("enum").alias("rule"), F.lit(col).alias("c"))))
    for (table, col), limit in LENGTHS.items():
        if table == name:
            checks.append(F.when(F.char_length(F.col(col)) > limit,
                                 F.struct(F.lit("length").alias("rule"), F.lit(col).alias("c"))))
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.col("id").alias("row_id"), F.explode(failed).alias("f"))
            .select(F.lit(name).alias("table_name"), "row_id", F.col("f.rule").alias("rule"),
                    F.col("f.c").alias("column_name")))


def _unique_rules(name: str, df: DataFrame) -> list[DataFrame]:
    out = []
    for cols in UNIQUE.get(name, ()):
        keyed = df.filter(F.lit(True) if not cols else
                          F.expr(" AND ".join(f"{c} IS NOT NULL" for c in cols)))
        dup = keyed.groupBy(*cols).count().filter(F.col("count") > 1).drop("count")
        out.append(keyed.join(dup, list(cols), "left_semi").select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.lit("unique").alias("rule"),
            F.lit(",".join(cols)).alias("column_name")))
    return out


def _fk_rules(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Dangling references, one anti-join per referenced table.

    All references to the same table (for example every booking id held by line
    items, notifications and the email log) are gathered first, so the
    referenced table's ids are shuffled once rather than once per column.
    """
    by_target: dict[str, list[tuple[str, str]]] = {}
    for (table, col), target in FOREIGN_KEYS.items():
        by_target.setdefault(target, []).append((table, col))
    out = []
    for target, refs in by_target.items():
        if target not in tables:
            continue
        candidates = None
        for table, col in refs:
            if table not in tables:
                continue
            part = tables[table].filter(F.col(col).isNotNull()).select(
                F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(col).alias("column_name"),
                F.col(col).alias("_ref"))
            candidates = part if candidates is None else candidates.unionByName(part)
        if candidates is None:
            continue
        ids = tables[target].select(F.col("id").alias("_ref"))
        out.append(candidates.join(ids, "_ref", "left_anti").select(
            "table_name", "row_id", F.lit("fk").alias("rule"), "column_name"))
    return out


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule violation in the given snapshots as (table_name, row_id, rule, column_name)."""
    parts = []
    for name in NOT_NULL:
        if name not in tables:
            continue
        df = tables[name]
        parts.append(_row_rules(name, df))
        parts.extend(_unique_rules(name, df))
    parts.extend(_fk_rules(tables))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


CONSTRAINT_AUDIT_TABLES = tuple(NOT_NULL)


def _audit_sql() -> str:
    parts = []
    for name, cols in NOT_NULL.items():
        for c in cols:
            parts.append(f"SELECT '{name}', id, 'not_null', '{c}' FROM {name} WHERE {c} IS NULL")
    for (name, c), values in ENUMS.items():
        vals = ", ".join(f"'{v}'" for v in values)
        parts.append(f"SELECT '{name}', id, 'enum', '{c}' FROM {name} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})")
    for (name, c), limit in LENGTHS.items():
        parts.append(f"SELECT '{name}', id, 'length', '{c}' FROM {name} WHERE length({c}) > {limit}")
    for name, keys in UNIQUE.items():
        for cols in keys:
            on = " AND ".join(f"x.{c} = t.{c}" for c in cols)
            nn = " AND ".join(f"t.{c} IS NOT NULL" for c in cols)
            parts.append(f"SELECT '{name}', id, 'unique', '{','.join(cols)}' FROM {name} t WHERE {nn} AND "
                         f"(SELECT count(*) FROM {name} x WHERE {on}) > 1")
    for (name, c), target in FOREIGN_KEYS.items():
        parts.append(f"SELECT '{name}', id, 'fk', '{c}' FROM {name} t WHERE {c} IS NOT NULL AND "
                     f"NOT EXISTS (SELECT 1 FROM {target} r WHERE r.id = t.{c})")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT col0 AS table_name, col1 AS row_id, col2 AS rule, col3 AS column_name FROM (\n{body}\n) AS v(col0, col1, col2, col3)"


CONSTRAINT_AUDIT_SQL = _audit_sql()
