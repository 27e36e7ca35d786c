"""Text fixtures hold every row of the book, and masked names give nothing away."""

import hashlib
import hmac
import tempfile

import pytest
from pyspark.sql import functions as F

from leasebook.model import MANIFEST, conform_table
from leasebook.sources import fixtures
from leasebook.sources.tables import load_book


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_files_read_back_with_every_row(spark, request, scale):
    book = load_book(spark, request.getfixturevalue(scale))
    root = tempfile.mkdtemp(prefix="fixtures-")
    masked = fixtures.export_fixtures(book, root, "one secret")
    stored = fixtures.read_fixtures(spark, root).tables()
    for name, table in book.tables().items():
        want = conform_table(table, name)
        if name == "leases":
            want = want.drop("lease_name").join(masked.withColumnRenamed("masked_name", "lease_name"), "lease_id") \
                .select(*MANIFEST[name])
        # A text file cannot tell an empty text from a missing one, and dates have no century.
        blank = [F.when(F.col(c) != "", F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in want.dtypes]
        want = want.select(*blank)
        assert stored[name].exceptAll(want).count() == 0 and stored[name].count() == table.count(), name
    header = spark.read.text(f"{root}/leases").first()[0]
    assert header.startswith("l.idLeaseParameters,l.status_detail,l.LeaseName,")


def test_equal_names_get_equal_masks(spark):
    # Names made up for the test.
    names = ["Acme, S.A.", " acme,\t s.a. ", "Acme S.A.", "Straße", "STRASSE", "Ñandú", "Nandu", None, ""]
    docs = spark.createDataFrame([(name,) for name in names], "name string")
    masks = lambda secret: [row[0] for row in docs.select(fixtures.mask_name(F.col("name"), secret)).collect()]
    first = masks("one")
    assert first[0] == first[1] and first[3] == first[4] and first[7] is None
    assert len(set(first)) == len(names) - 2
    assert first == masks("one") and not set(first) - {None} & set(masks("other"))
    assert first[0] == hmac.new(b"one", b"ACME, S.A.", hashlib.sha256).hexdigest()
    long = "k" * 100
    assert masks(long)[0] == hmac.new(long.encode(), b"ACME, S.A.", hashlib.sha256).hexdigest()
