"""Column expressions of the report: allocation, ageing, money and labels.

Each is built from Spark's own functions, so it stays inside whole-stage
code generation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upper_labels(df: DataFrame, columns: tuple[str, ...] = ("lease_name", "currency")) -> DataFrame:
    """Upper-case display labels; used for the report only, never for matching."""
    return df.select(*[F.upper(F.col(c)).alias(c) if c in columns else F.col(c)
                       for c in df.columns])
