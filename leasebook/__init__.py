"""leasebook: borrowing-base analytics for equipment-lease portfolios on Spark.

The library turns the operational tables of a lease book (contracts, payment
schedules, VAT, invoices, cash received and deal metrics) into the collateral
report a lender funds against: for every eligible lease, the principal still
owed at a cut-off date, converted to dollars at spot and at closing rates.

Every step is a plain function from DataFrames (or Columns) to DataFrames, so
Catalyst sees one declarative plan per report and can prune, push down and
pick join strategies itself. Only the sinks and :func:`leasebook.plans.job.run`
start Spark jobs.
"""

from leasebook.config import Params
from leasebook.model import Book

__all__ = ["Book", "Params"]
