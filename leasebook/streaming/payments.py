"""Streaming jobs over the payment feed.

Every job keeps its progress and state in a checkpoint folder and is run with
an ``availableNow`` trigger, so a scheduler can start it as often as it likes:
each start resumes where the last one stopped, and a job killed part way and
started again neither loses nor repeats a row. File sinks commit through the
sink's own log (exactly once); ``foreachBatch`` sinks write idempotently per
batch id.

Replayed payment rows (same ``payment_id``) are dropped with streaming
deduplication, whose state holds every id seen: replays can arrive any time
later. Use the RocksDB state store provider for a large feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasebook.config import Params
from leasebook.model import STORED, TOTAL
from leasebook.sources import versions
from leasebook.streaming.sources import append_batch, current_rows, run_to_end, table_stream

PAYMENT_COLUMNS = STORED["payments"].fieldNames()
LATE_AFTER_DAYS = 31


def _zero() -> Column:
    return F.lit(0)


def late_threshold(days: int = LATE_AFTER_DAYS) -> Column:
    """``payment_date`` plus ``days`` days, at 00:00 UTC, as an instant."""
    return F.timestamp_micros((F.unix_date(F.col("payment_date")) + F.lit(days)).cast("long")
                              * F.lit(86_400_000_000))


def is_late(days: int = LATE_AFTER_DAYS) -> Column:
    """Recorded ``days`` days or more after its payment date (UTC)."""
    return F.col("payment_date").isNotNull() & (F.col("recorded_at") >= late_threshold(days))


def lag_days() -> Column:
    """Days from payment date to the UTC date it was recorded."""
    recorded = F.date_from_unix_date(
        F.floor(F.unix_micros(F.col("recorded_at")) / F.lit(86_400_000_000)).cast("int"))
    return F.datediff(recorded, F.col("payment_date")).cast("int")


def ingest_payments(spark: SparkSession, book_dir: str, target: str, checkpoint: str) -> DataFrame:
    """Ingest the payment feed into a clean table, each ``payment_id`` once."""
    stream = table_stream(spark, book_dir, "payments").dropDuplicates(["payment_id"])
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))
    run_to_end(query)
    return spark.read.schema(STORED["payments"]).parquet(target)


def late_payment_alerts(spark: SparkSession, book_dir: str, target: str,
                        checkpoint: str) -> DataFrame:
    """One alert per payment recorded 31 days or more after its payment date."""
    stream = table_stream(spark, book_dir, "payments").where(is_late()) \
        .dropDuplicates(["payment_id"]) \
        .select("payment_id", "invoice_id", "payment_date", "recorded_at",
                lag_days().alias("lag_days"))
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))
    run_to_end(query)
    schema = "payment_id long, invoice_id long, payment_date date, recorded_at timestamp, lag_days int"
    return spark.read.schema(schema).parquet(target)


def _valid(stream: DataFrame, params: Params) -> DataFrame:
    return stream.where(F.col("status_id").isin(list(params.payment_statuses)))


def daily_totals(spark: SparkSession, book_dir: str, root: str, checkpoint: str,
                 params: Params = Params()) -> DataFrame:
    """Running cash totals per payment date; late rows go to a side table.

    The totals are small (one row per calendar day), so each micro-batch
    publishes them whole as a new version of the totals table; late rows are
    appended to ``<root>/late`` through an exactly-once file sink. Each
    snapshot marks a day ``closed`` once a row recorded 31 days or more after
    it has arrived: rows come roughly in recording order, so any later row for
    that day is late and cannot change its total.
    """
    valid = _valid(table_stream(spark, book_dir, "payments"), params) \
        .where(F.col("payment_date").isNotNull()).dropDuplicates(["payment_id"])
    late = valid.where(is_late())
    late_query = (late.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint}/late")
                  .trigger(availableNow=True).start(f"{root}/late"))
    totals = valid.where(~is_late()).groupBy("payment_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum("amount"), _zero()).cast(TOTAL).alias("amount"),
        F.coalesce(F.sum("amount_vat"), _zero()).cast(TOTAL).alias("amount_vat"),
        F.max("recorded_at").alias("last_recorded"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max("last_recorded")).first()[0]
        closed = F.lit(False) if newest is None else late_threshold() <= F.lit(newest)
        versions.write_version(batch.withColumn("closed", closed), f"{root}/totals")

    totals_query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
                    .option("checkpointLocation", f"{checkpoint}/totals")
                    .trigger(availableNow=True).start())
    run_to_end(late_query)
    run_to_end(totals_query)
    schema = "payment_date date, payments bigint, amount decimal(38,4), amount_vat decimal(38,4)"
    latest = versions.read_latest(spark, f"{root}/totals")
    if latest is None:
        return spark.createDataFrame([], schema)
    return latest.select("payment_date", "payments", "amount", "amount_vat")


def closed_days(spark: SparkSession, root: str) -> DataFrame:
    """The days of the latest daily-totals snapshot that can no longer change."""
    latest = versions.read_latest(spark, f"{root}/totals")
    if latest is None:
        return spark.createDataFrame(
            [], "payment_date date, payments bigint, amount decimal(38,4), amount_vat decimal(38,4)")
    return latest.where(F.col("closed")).select("payment_date", "payments", "amount", "amount_vat")


LEASE_CASH = T.StructType([
    T.StructField("lease_id", T.LongType()), T.StructField("payments", T.LongType()),
    T.StructField("amount", TOTAL), T.StructField("last_payment_date", T.DateType()),
])


def lease_cash_totals(spark: SparkSession, book_dir: str, invoices: DataFrame, root: str,
                      checkpoint: str, params: Params = Params(),
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each lease's valid cash received, kept current as payments stream in.

    Per-lease totals live in the query's state; each batch appends the
    leases it changed to a changelog, whose latest row per lease is the table.
    """
    stream = _valid(table_stream(spark, book_dir, "payments", max_files_per_trigger), params) \
        .dropDuplicates(["payment_id"]) \
        .join(invoices.select("invoice_id", "lease_id"), "invoice_id")
    totals = stream.groupBy("lease_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum("amount"), _zero()).cast(TOTAL).alias("amount"),
        F.max("payment_date").alias("last_payment_date"))
    query = (totals.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: append_batch(df, bid, root))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return current_rows(spark, root, ["lease_id"], LEASE_CASH)
