"""The month-end job's outputs: one CSV file, a partitioned data set, subset reruns."""

import dataclasses
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from leasebook.operators import filters
from leasebook.plans import report
from leasebook.sources import files
from leasebook.sources.tables import load_book


@pytest.fixture(scope="module")
def book(spark, sf001):
    return load_book(spark, sf001, manifest_only=True)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partition_filter_reaches_the_folders(spark, book):
    root = tempfile.mkdtemp(prefix="parts-")
    rep = report.collateral_report(book)
    files.sink_partitioned_parquet(rep, root)
    one = rep.select("lease_id").first()[0]
    back = files.read_partitioned_parquet(spark, root, rep.schema).where(F.col("lease_id") == one)
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "lease_id" in plan.split("PartitionFilters")[1][:200]
    assert back.count() == rep.where(F.col("lease_id") == one).count()


def _stored(root):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{root}/parquet/*/*/part-*")}


def test_an_empty_id_table_keeps_all_rows(spark):
    rows = spark.range(3).withColumnRenamed("id", "lease_id")
    assert filters.select_leases(rows, rows.where("lease_id > 5")).count() == 3
    assert filters.select_leases(rows, rows.where("lease_id = 1")).count() == 1


def test_folders_are_listed_by_a_few_tasks(spark):
    root = tempfile.mkdtemp(prefix="listed-")
    few = 4 * spark.sparkContext.defaultParallelism
    rows = spark.range(few + 8).selectExpr("id as lease_id", "id as value")
    files.sink_partitioned_parquet(rows, root, partition_by=("lease_id",))
    group = f"list {root}"
    spark.sparkContext.setJobGroup(group, "list folders")
    stored = files.read_partitioned_parquet(spark, root, rows.schema)
    status = spark.sparkContext.statusTracker()
    tasks = [status.getStageInfo(stage).numTasks for job in status.getJobIdsForGroup(group)
             for stage in status.getJobInfo(job).stageIds]
    spark.sparkContext.setJobGroup("other", "after the listing")
    assert tasks and max(tasks) <= few
    assert _same(stored, rows)


def test_folders_on_a_local_disk_start_no_process_each(spark):
    """Names that need escaping, nulls and files of another writer included."""
    root = tempfile.mkdtemp(prefix="folders-")
    keys = F.expr("case when id % 50 = 0 then null when id % 50 = 1 then '' when id % 50 = 2 then 'a/b=c%é' else string(id) end")
    rows = spark.range(400).select(keys.alias("name"), F.col("id").cast("decimal(10,2)").alias("value"))
    stored = rows.withColumn("name", F.when(F.col("name") != "", F.col("name")))
    read = lambda: files.read_partitioned_parquet(spark, root, rows.schema)
    files.sink_partitioned_parquet(rows, root, partition_by=("name",))
    assert _same(read(), stored)
    assert not glob.glob(f"{root}/*/.*.crc") and not glob.glob(f"{root}/_staged*")
    # Spark's own writer replaces a partition; then each of both kinds is replaced.
    one = lambda name, value: rows.where(F.col("name") == name).withColumn("value", F.lit(value).cast("decimal(10,2)"))
    one("7", 1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("name").parquet(root)
    files.sink_partitioned_parquet(one("7", 2).union(one("8", 3)), root, partition_by=("name",), dynamic=True)
    others = stored.where("name is null or name not in ('7', '8')")
    assert _same(read(), others.union(one("7", 2)).union(one("8", 3)))
