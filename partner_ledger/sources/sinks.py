"""Writing results: snapshot commits, CSV exports and JSON documents.

A job never overwrites its input. It writes every table it changes under a new
run folder and publishes the run by writing a manifest last; readers trust only
run folders that have one, so a failed job leaves nothing half-visible.
Writes go through Spark's committer, so a lost executor's task is retried
without duplicate output.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from partner_ledger.session import checkpoint_dir

MANIFEST = "_manifest"
# Timestamps in exported files keep their microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def work_dir(spark: SparkSession, purpose: str, base: str | None = None) -> str:
    """A fresh folder for a job's output.

    Uses ``base`` when given, else the shared checkpoint folder the session
    names; only when neither exists (a local run) does it fall back to a new
    local temporary folder.
    """
    root = base or checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("no output folder: pass one, or name a shared spark.checkpoint.dir for the cluster")
        import tempfile
        return tempfile.mkdtemp(prefix=f"ledger-{purpose}-")
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")


def commit_snapshot(tables: dict[str, DataFrame], out_dir: str, run_ts: dt.datetime | None = None,
                    months: dict[str, DataFrame] | None = None,
                    accept: Callable[[str], None] | None = None) -> str:
    """Write ``tables`` as ``<out_dir>/<name>.parquet`` folders, then the manifest.

    ``months`` holds tables of which only some months changed: all rows of those months, with their ``month``. They go
    to ``<out_dir>/<name>.months``, one folder for each. Returns ``out_dir``. The manifest lists the tables written whole
    and their row counts. ``accept`` may look at the written folder first and raise an error, which leaves it unpublished.
    """
    spark = next(iter(tables.values())).sparkSession
    for name, df in (months or {}).items():
        df.repartition("month").write.mode("errorifexists").partitionBy("month").parquet(
            os.path.join(out_dir, f"{name}.months"))
    counts = []
    for name, df in tables.items():
        path = os.path.join(out_dir, f"{name}.parquet")
        df.write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    if accept:
        accept(out_dir)
    schema = T.StructType([T.StructField("table", T.StringType()), T.StructField("rows", T.LongType()),
                           T.StructField("committed_at", T.TimestampNTZType())])
    stamp = run_ts or dt.datetime(1970, 1, 1)
    spark.createDataFrame([(n, c, stamp) for n, c in counts], schema).coalesce(1).write.json(
        os.path.join(out_dir, MANIFEST))
    return out_dir


def is_committed(spark: SparkSession, out_dir: str) -> bool:
    try:
        return spark.read.json(os.path.join(out_dir, MANIFEST)).count() > 0
    except Exception:
        return False


def export_csv(df: DataFrame, out_dir: str) -> str:
    """Write ``df`` as exactly one CSV file with a header into ``out_dir``; return the file's path.

    Fields holding a comma, quote or line break are quoted with doubled inner
    quotes; nulls are empty fields; leading and trailing blanks are kept. One file means one writing task: the
    partitions are streamed to it in order, without a sort or a driver collect.
    """
    (df.coalesce(1).write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .csv(out_dir))
    jvm = df.sparkSession._jvm
    conf = df.sparkSession._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(conf)
    files = [s.getPath().toString() for s in fs.listStatus(path) if s.getPath().getName().endswith(".csv")]
    if len(files) != 1:
        raise RuntimeError(f"expected one CSV file in {out_dir}, found {len(files)}")
    return files[0]


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True).option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", TIMESTAMP_FORMAT).csv(path))


def write_json_documents(df: DataFrame, out_dir: str) -> str:
    """Write one JSON object per row (JSON lines), keeping null fields out."""
    df.write.mode("errorifexists").json(out_dir)
    return out_dir
