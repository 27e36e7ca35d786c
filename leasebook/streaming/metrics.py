"""Live deal metrics per lease, maintained from the stream of metric versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasebook.model import RATIO
from leasebook.plans.metrics import latest_version
from leasebook.streaming.sources import append_batch, current_rows, run_to_end, table_stream

LIVE_METRICS = T.StructType([
    T.StructField("lease_id", T.LongType()), T.StructField("ltv", RATIO),
    T.StructField("irr", RATIO), T.StructField("live_rows", T.LongType()),
])


def current_metrics_stream(spark: SparkSession, book_dir: str, root: str,
                           checkpoint: str) -> DataFrame:
    """Upsert each lease's latest live metrics as versions arrive, in any order.

    The winning version per lease is an order-independent aggregate
    (``max_by`` on update time, then metric id), so late or shuffled versions
    give the same result.
    """
    live = F.col("deleted_at").isNull()
    per_lease = table_stream(spark, book_dir, "lease_metrics").groupBy("lease_id").agg(
        F.max_by(F.struct("ltv", "irr"), F.when(live, latest_version())).alias("pick"),
        F.count(F.when(live, 1)).cast("bigint").alias("live_rows"))
    rows = per_lease.select("lease_id", F.col("pick.ltv").alias("ltv"),
                            F.col("pick.irr").alias("irr"), "live_rows")
    query = (rows.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: append_batch(df, bid, root))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return current_rows(spark, root, ["lease_id"], LIVE_METRICS).where(F.col("live_rows") > 0)
