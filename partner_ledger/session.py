"""Spark session settings suited to the ledger jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every ledger session needs for correct results: timestamps carry no
# zone, so the session zone is pinned to UTC; ANSI mode makes bad casts fail
# loudly unless a job asks for try_cast.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Sizing for large clusters, applied only where the cluster's own configuration
# leaves a setting unset: adaptive execution picks the shuffle width from the
# data (starting wide, coalescing to ~128 MB partitions) and splits skewed ones.
CLUSTER_DEFAULTS = {
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(master: str | None = None, app_name: str = "partner-ledger",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the ledger's required settings.

    On a cluster pass ``master=None`` and let the launcher decide; locally pass
    ``local[N]``. The Spark UI is kept off: the jobs are batch and need no server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    if not master or not master.startswith("local"):
        for key, value in CLUSTER_DEFAULTS.items():
            if key not in conf and spark.sparkContext.getConf().get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage for the steps that reuse it.

    With a shared checkpoint folder named by the session (``spark.checkpoint.dir``)
    the rows are checkpointed there, so a lost executor does not force the
    whole lineage to be recomputed. Without one (a local run) the rows are
    persisted, which stays correct because Spark recomputes lost blocks.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    kept = df.persist()
    kept.count()
    return kept
