"""Deal metrics (LTV, IRR) per lease, from soft-deleted versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasebook.operators import filters as flt


def latest_version() -> Column:
    """Order of versions: latest ``updated_at`` first, ties to the highest metric id."""
    return F.struct(F.col("updated_at"), F.col("metric_id"))


def metrics_current(metrics: DataFrame, lease: DataFrame) -> DataFrame:
    """Per lease of the book: live and deleted version counts, and the latest live values.

    ``max_by`` keeps only the winning version per lease, so the aggregate is
    partial on the map side however many versions a lease has.
    """
    live = F.col("deleted_at").isNull()
    per_lease = metrics.groupBy("lease_id").agg(
        F.count(F.when(live, 1)).alias("live_rows"),
        F.count(F.when(~live, 1)).alias("deleted_rows"),
        F.max_by(F.struct("ltv", "irr"), F.when(live, latest_version())).alias("pick"),
    )
    return lease.select("lease_id").join(per_lease, "lease_id", "left").select(
        "lease_id",
        F.coalesce("live_rows", F.lit(0)).cast("bigint").alias("live_rows"),
        F.coalesce("deleted_rows", F.lit(0)).cast("bigint").alias("deleted_rows"),
        F.col("pick.ltv").alias("ltv"), F.col("pick.irr").alias("irr"))


def metrics_as_of(metrics: DataFrame, moment: datetime) -> DataFrame:
    """Metrics versions in force at an instant, for a true historical snapshot."""
    return flt.metrics_in_force(metrics, moment).select(
        "metric_id", "lease_id", "ltv", "irr", "updated_at")
