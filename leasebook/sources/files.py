"""CSV extracts in, CSV and partitioned Parquet reports out.

The CSV dialect is standard: a header line, fields holding commas, quotes or
line breaks quoted, quotes doubled, NULL as an empty field and dates as
``yyyy-MM-dd``. Leading and trailing blanks are kept, both ways.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leasebook.sources.folders import local_path, write_folders

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Task commits stay invisible until the job commits, so a stopped write
# leaves nothing in the output folder that a restart would have to clean up.
COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headed CSV extract. Without a schema every column is text; empty is NULL."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "false").csv(path)


def month_folder(root: str, as_of: date) -> str:
    return f"{root.rstrip('/')}/{as_of:%Y-%m}"


def sink_monthly_csv(report: DataFrame, root: str, as_of: date, single_file: bool = True) -> str:
    """Overwrite ``<root>/<yyyy-MM>`` of the cut-off with the report as headed CSV.

    ``single_file`` writes exactly one data file; the last stage then runs as one
    task, which is what a spreadsheet reader of a one-file report needs. Other
    month folders are untouched.
    """
    path = month_folder(root, as_of)
    out = report.repartition(1) if single_file else report
    out.write.mode("overwrite").options(**CSV_OPTIONS, **COMMIT_OPTIONS).csv(path)
    return path


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return scan_csv(spark, path, schema)


def sink_partitioned_parquet(report: DataFrame, root: str,
                             partition_by: tuple[str, ...] = ("lease_id", "closing_date"),
                             dynamic: bool = False) -> str:
    """Overwrite a Parquet data set partitioned by ``partition_by``.

    Rows are first clustered on the partition columns so each folder gets one
    file instead of one per task. The number of write tasks is fixed to the
    cluster's parallelism: left to AQE, a small report would be coalesced
    into one task that creates every folder in turn. ``dynamic`` replaces only
    the partitions the rows fall in and keeps every other folder. A data set on a local disk is
    written by :func:`~leasebook.sources.folders.write_folders`, any other one by Spark's writer.
    """
    spark = report.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    local = local_path(spark, root)
    if local and not dynamic:
        spark.createDataFrame([], report.schema).write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
            .partitionBy(*partition_by).parquet(root)
    if local:
        write_folders(report, local, partition_by, tasks)
        return root
    (report.repartition(tasks, *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static").options(**COMMIT_OPTIONS)
     .partitionBy(*partition_by).parquet(root))
    return root


def empty_partition(report: DataFrame, root: str, **partition: object) -> str:
    """Overwrite one partition of a partitioned data set with no rows; others stay as they are.

    ``partition`` gives the value of each partition column, outermost first.
    """
    path = "/".join([root.rstrip("/"), *(f"{name}={value}" for name, value in partition.items())])
    none = report.sparkSession.createDataFrame([], report.drop(*partition).schema)
    none.write.mode("overwrite").options(**COMMIT_OPTIONS).parquet(path)
    return path


def read_partitioned_parquet(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned data set back with its declared types, columns in schema order.

    Its folders are listed by a few tasks for each core: Spark's default of a task for each of up
    to 10,000 folders takes longer to start the tasks than to list.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        stored = spark.read.schema(schema).parquet(root)
    finally:
        spark.conf.set(setting, before)
    return stored.select(*schema.fieldNames())


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a side table (quarantine, alerts) as Parquet."""
    df.write.mode(mode).options(**COMMIT_OPTIONS).parquet(path)
    return path
