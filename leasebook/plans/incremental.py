"""Loading new payment rows batch by batch, by the time they were recorded.

Each run loads the rows recorded after the high-water mark of the previous
runs and up to its own horizon. The rows go to a partition of the target
named by the mark the run started from, written with dynamic overwrite, and
the new mark is recorded in ``<target>/_progress`` only after the rows are
committed. A run stopped part way is simply repeated: it starts from the same
mark and replaces the same partition, so nothing is lost or stored twice.
Copies of a payment are identical rows, so they share a recording time and
always fall in one run, where they are kept once. The window compares
``recorded_at`` with constant instants, so it is pushed into the Parquet
scan and a run reads only the row groups recorded in its window.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.config import utc_micros
from leasebook.model import STORED
from leasebook.sources.files import COMMIT_OPTIONS
from leasebook.streaming.sources import versions_exist

PROGRESS = "_progress"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def high_water_mark(spark: SparkSession, target: str) -> int | None:
    """Latest recording time loaded so far, in microseconds since the epoch.

    Each committed run leaves a marker file ``<target>/_progress/mark=<n>``;
    the mark is the largest ``n``. Listing them needs no Spark job.
    """
    fs, jvm = _fs(spark, target)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/{PROGRESS}/mark=*"))
    marks = [int(st.getPath().getName().split("=", 1)[1]) for st in (found or [])]
    return max(marks) if marks else None


def record_mark(spark: SparkSession, target: str, mark: int) -> None:
    """Persist a new mark after its rows are committed: write a hidden file, then rename it."""
    fs, jvm = _fs(spark, target)
    folder = f"{target.rstrip('/')}/{PROGRESS}"
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.mark={mark}.tmp")
    out = fs.create(tmp, True)
    out.close()
    fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{folder}/mark={mark}"))


def load_increment(spark: SparkSession, source: DataFrame, target: str, horizon: datetime,
                   mark: int | None = None, known_mark: bool = False) -> int | None:
    """Load the rows recorded after the mark and up to ``horizon``; return the new mark.

    ``known_mark`` says ``mark`` is already the persisted one (a caller running
    several loads in a row); otherwise it is read from the target. A window
    with no rows writes nothing.
    """
    if not known_mark:
        mark = high_water_mark(spark, target)
    recorded = F.col("recorded_at")
    window = recorded <= F.timestamp_micros(F.lit(utc_micros(horizon)))
    if mark is not None:
        window = window & (recorded > F.timestamp_micros(F.lit(mark)))
    rows = source.where(window)
    newest, count = rows.agg(F.unix_micros(F.max(recorded)), F.count(F.lit(1))).first()
    if not count:
        return mark
    start = -1 if mark is None else mark
    (rows.dropDuplicates(["payment_id"]).withColumn("loaded_from", F.lit(start).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**COMMIT_OPTIONS).partitionBy("loaded_from").parquet(target))
    record_mark(spark, target, newest)
    return newest


def load_increments(spark: SparkSession, source: DataFrame, target: str,
                    horizons: list[datetime]) -> int | None:
    """Run :func:`load_increment` for each horizon in turn, reading the mark once."""
    mark = high_water_mark(spark, target)
    for horizon in horizons:
        mark = load_increment(spark, source, target, horizon, mark, known_mark=True)
    return mark


def loaded_payments(spark: SparkSession, target: str) -> DataFrame:
    """The clean payments table: every loaded row, all payment columns."""
    if not versions_exist(spark, target):
        return spark.createDataFrame([], STORED["payments"])
    return spark.read.schema(STORED["payments"]).parquet(target) \
        .select(*STORED["payments"].fieldNames())
