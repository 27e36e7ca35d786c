"""Spark session settings and the shared working folder.

A run's intermediate tables and streaming checkpoints live under the folder
the cluster names in ``spark.checkpoint.dir``: a shared file system every
executor can reach, so a lost executor never takes state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the report's plans are designed for: AQE re-plans joins from real
# shuffle sizes, splits skewed join partitions (one lease may hold a tenth of
# all instalments) and coalesces small shuffle partitions.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "leasebook",
                  **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED` settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED, "spark.ui.enabled": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Where none is set, a new folder on the default file system serves. Only a local master may
    use a local one: executors elsewhere would each write to their own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        home = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration()).getHomeDirectory().toString()
        if home.startswith("file:"):
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            home = sc.getConf().get("spark.local.dir", "/tmp")
        configured = f"{home}/leasebook-{uuid.uuid4().hex[:12]}"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`shared_dir` for one run's outputs."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df, name: str, *partition_by: str):
    """Write ``df`` once as Parquet under :func:`shared_dir` and read it back.

    This cuts the lineage: later actions read the stored rows instead of
    re-running the plan, and a lost executor costs a re-read, not a recompute.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    return stored.select(df.columns) if partition_by else stored
