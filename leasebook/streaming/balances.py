"""Outstanding balances kept current while payments stream in.

The stream keeps, per invoice, the running payment counts and sums the
ledger needs. Each micro-batch records the invoices it changed, then
recomputes the balances of just the leases those invoices belong to with the
same batch operators as the month-end report, and appends them to a balance
changelog. Leases without payments get their balance from an initial run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasebook.config import Params
from leasebook.model import TOTAL, Book, RATE
from leasebook.operators import aggregates as agg
from leasebook.operators import filters as flt
from leasebook.plans.balances import outstanding_balance
from leasebook.streaming.sources import (append_batch, current_rows, run_to_end, snapshot_rows,
                                         table_stream)

INVOICE_CASH = T.StructType([
    T.StructField("invoice_id", T.LongType()), T.StructField("pay_rows", T.LongType()),
    T.StructField("amount_rows", T.LongType()), T.StructField("amount_sum", TOTAL),
    T.StructField("vat_rows", T.LongType()), T.StructField("vat_sum", TOTAL),
])
BALANCES = T.StructType([
    T.StructField("lease_id", T.LongType()), T.StructField("currency", T.StringType()),
    T.StructField("closing_fx", RATE), T.StructField("principal_due", TOTAL),
    T.StructField("vat_due", TOTAL), T.StructField("residual_due", TOTAL),
    T.StructField("outstanding", TOTAL),
])
BALANCE_KEYS = ["lease_id", "currency", "closing_fx"]
INITIAL_BATCH = -1


def _cast_cash(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in INVOICE_CASH.fields])


def outstanding_stream(spark: SparkSession, book_dir: str, book: Book, root: str,
                       checkpoint: str, params: Params = Params(),
                       max_files_per_trigger: int | None = None,
                       snapshot_every: int = 8) -> DataFrame:
    """Every lease's outstanding balance at the cut-off, refreshed per micro-batch.

    Repeated payment rows count each time, as in the month-end report.
    ``book`` supplies the static tables; its payments are ignored. Every
    ``snapshot_every`` batches the current invoice cash is snapshotted, so a
    batch reads the latest snapshot and the few changelog batches after it
    rather than the whole history.
    """
    cash_log, balance_log = f"{root}/invoice_cash", f"{root}/balances"
    cash_snapshots = f"{root}/invoice_cash_snapshots"
    empty_cash = spark.createDataFrame([], INVOICE_CASH)
    append_batch(outstanding_balance(book, params, cash=empty_cash), INITIAL_BATCH, balance_log)

    payments = flt.payments_as_of(table_stream(spark, book_dir, "payments", max_files_per_trigger),
                                  params.as_of,
                                  params.payment_statuses)
    running = _cast_cash(agg.payment_totals(payments))

    def refresh(changed: DataFrame, batch_id: int) -> None:
        append_batch(changed, batch_id, cash_log)
        cash = current_rows(spark, cash_log, ["invoice_id"], INVOICE_CASH, cash_snapshots)
        batch_invoices = spark.read.schema(INVOICE_CASH).parquet(f"{cash_log}/batch_id={batch_id}")
        touched = book.invoice.join(batch_invoices.select("invoice_id"), "invoice_id", "left_semi") \
            .select("lease_id").distinct()
        scoped = book.replace(cashflow=book.cashflow.join(touched, "lease_id", "left_semi"),
                              lease=book.lease.join(touched, "lease_id", "left_semi"))
        append_batch(outstanding_balance(scoped, params, cash=cash), batch_id, balance_log)
        if snapshot_every and batch_id % snapshot_every == snapshot_every - 1:
            snapshot_rows(spark, cash_log, ["invoice_id"], INVOICE_CASH, cash_snapshots, batch_id)

    query = (running.writeStream.outputMode("update").foreachBatch(refresh)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return current_rows(spark, balance_log, BALANCE_KEYS, BALANCES)
