"""Jobs over large books do each costly step once."""

from collections import Counter

from leasebook.operators import quality


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_are_shuffled_once(spark):
    many = 2 * quality.COPIES_AT_ONCE + 1
    rows = spark.range(many).selectExpr("1L as id", "'a' as name").unionByName(
        spark.createDataFrame([(2, "b"), (2, "c"), (3, None), (3, None), (None, "d"), (None, "d")], "id long, name string"))
    copies, repeated = quality.extra_copies(rows, "id"), quality.keys_of_repeated_rows(rows, "id")
    assert _plan(copies).count("Exchange hashpartitioning") == _plan(repeated).count("Exchange hashpartitioning") == 1
    assert Counter(row.id for row in copies.collect()) == {1: many - 1, 3: 1, None: 1}
    assert Counter(row.id for row in repeated.collect()) == {1: many, 2: 2, 3: 2}
