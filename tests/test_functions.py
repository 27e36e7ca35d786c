"""Hand-worked cases of the allocation, ageing and conversion rules."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leasebook.functions import ageing, allocation as al, money

D = Decimal
ORD = dict(i=D(100), p=D(900), t=D(160), r=D(0), res=0)
RES = dict(i=D(0), p=D(0), t=D(0), r=D(1000), res=1)
# (name, paid gross, paid VAT, row, compat dues, corrected dues); dues are
# interest, principal, VAT and residual.
CASES = [
    ("unpaid", 0, 0, ORD, (100, 900, 160, 0), (100, 900, 160, 0)),
    ("paid in full", 1160, 160, ORD, (0, 0, 0, 0), (0, 0, 0, 0)),
    ("part of the interest", 58, 8, ORD, (34, 900, 152, 0), (50, 900, 152, 0)),
    ("part of the principal", 580, 80, ORD, (0, 500, 80, 0), (0, 500, 80, 0)),
    ("overpaid", 1660, 160, ORD, (0, -500, 0, 0), (0, 0, 0, 0)),
    ("residual half paid", 580, 80, RES, (0, 0, 0, 340), (0, 0, 0, 500)),
    ("residual nearly paid", 1102, 152, RES, (0, 0, 0, -254), (0, 0, 0, 50)),
    ("terminal value on an ordinary row", 580, 80, {**ORD, "r": D(500)},
     (0, 500, 80, 0), (0, 500, 80, 500)),
    ("no VAT row, unpaid", 0, 0, {**ORD, "t": None}, (100, 900, None, 0), (100, 900, 0, 0)),
]
SCHEMA = ("name string, g decimal(38,4), v decimal(38,4), i decimal(18,4), p decimal(18,4), "
          "t decimal(18,4), r decimal(19,4), res int")


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(n, D(g), D(v), row["i"], row["p"], row["t"], row["r"], row["res"])
            for n, g, v, row, _, _ in CASES]
    return spark.createDataFrame(rows, SCHEMA)


def _num(x):
    return None if x is None else float(x)


def test_compat_dues(cases):
    g, v, i, p, t, r = (F.col(c) for c in "gvipt r".replace(" ", ""))
    out = cases.select("name", al.interest_due(g, v, i), al.principal_due(g, v, i, p, F.col("res")),
                       al.vat_due(v, t), al.residual_due(g, v, r)).collect()
    got = {row[0]: tuple(_num(x) for x in row[1:]) for row in out}
    for name, *_, want, _ in CASES:
        assert got[name] == tuple(_num(x) for x in want), name


def test_corrected_dues(cases):
    cols = {c: F.col(c) for c in ("g", "v", "i", "p", "t", "r", "res")}
    dues = al.corrected_dues(cols["g"], cols["v"], cols["i"], cols["p"], cols["t"], cols["r"],
                             cols["res"])
    out = cases.select("name", dues["interest"], dues["principal"], dues["vat"],
                       dues["residual"]).collect()
    got = {row[0]: tuple(_num(x) for x in row[1:]) for row in out}
    for name, *_, want in CASES:
        assert got[name] == tuple(_num(x) for x in want), name


AGEING = [  # first payment, seasoning, remaining life at 2023-11-30 for a 60-month term
    (date(2018, 10, 25), 61.0, 0.0),
    (date(2023, 1, 31), 10.0, 50.0),
    (date(2023, 11, 14), 1.0, 59.0),
    (date(2023, 11, 15), 0.0, 60.0),
    (date(2024, 1, 5), 0.0, 61.0),
    (None, None, None),
]


def test_ageing(spark):
    df = spark.createDataFrame([(d, 60) for d, _, _ in AGEING], "fpd date, term int")
    out = df.select(ageing.seasoning(F.col("fpd"), date(2023, 11, 30)),
                    ageing.remaining_life(F.col("fpd"), F.col("term"), date(2023, 11, 30))).collect()
    assert [tuple(r) for r in out] == [(s, l) for _, s, l in AGEING]


GOLDEN = [  # currency, draw, closing rate, contractual, outstanding -> the five dollar values
    ("MXN", "3642302.88", "19.57", "2704160.351", "631651",
     (186116.65, 156914.83, 36652.93, 138178.86, 32276.49)),
    ("MXN", "4410110.64", "20.66", "4410110.6423", "-204276",
     (213461.31, 255906.33, -11853.56, 213461.31, -9887.51)),
    ("USD", "368731.785", "19.15", "441186.6753", "84995",
     (368731.79, 441186.68, 84995.0, 441186.68, 84995.0)),
]


def test_golden_conversions(spark):
    rows = [(c, D(d), D(fx), D(k), D(o)) for c, d, fx, k, o, _ in GOLDEN]
    df = spark.createDataFrame(
        rows, "cur string, draw decimal(18,4), fx decimal(10,4), k decimal(38,4), o decimal(38,4)")
    spot = D("17.2333")
    cur, fx = F.col("cur"), F.col("fx")
    out = df.select(money.draw_usd(F.col("draw"), cur, fx),
                    money.value_at_spot(F.col("k"), cur, spot),
                    money.value_at_spot(F.col("o"), cur, spot),
                    money.value_at_closing(F.col("k"), cur, fx),
                    money.value_at_closing(F.col("o"), cur, fx)).collect()
    assert [tuple(r) for r in out] == [g[-1] for g in GOLDEN]


def test_zero_rate_gives_null(spark):
    df = spark.createDataFrame([("MXN", D("100"), D("0"))], "cur string, a decimal(18,4), fx decimal(10,4)")
    assert df.select(money.draw_usd(F.col("a"), F.col("cur"), F.col("fx"))).first()[0] is None


def test_unknown_currency_under_correction(spark):
    df = spark.createDataFrame([(" mxn ", D("172.333")), ("EUR", D("5")), ("USD", D("2.005"))],
                               "cur string, a decimal(18,4)")
    code = money.normalised_currency(F.col("cur"))
    got = [r[0] for r in df.select(money.convert_known(F.col("a"), code, D("17.2333"))).collect()]
    assert got == [10.0, None, 2.01]
