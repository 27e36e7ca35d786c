"""Exact copies against a plain grouping, on rows made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leasebook.llm.exact_copies import exact_copies

SCHEMA = "doc_id long, text string, keep_id string, key string, n int, copy string"


def _rows():
    pick = random.Random(3)
    texts = ["One text", "ONE TEXT", "one text ", "É", "é", "", None, " ", "a\nb", "A\nB", "word " * 50_000]
    rows = [(k, pick.choice(texts)) for k in range(60)] + [(100 + k, "common") for k in range(40)]
    return rows + [(7, "twice"), (7, "twice"), (7, "other"), (None, "twice"), (None, "no id"), (None, "no id")]


def _plain(rows, keep):
    lower = lambda text: "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower(text)].append(doc_id)
    found = []
    for text, ids in groups.items():
        kept = keep((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, kept, len(ids), k == ids.index(kept), digest) for k, i in enumerate(ids)]
    return sorted(found, key=str)


@pytest.mark.parametrize("keep, plain", [(F.min, min), (F.max, max)])
def test_one_of_each_text_is_kept(spark, keep, plain):
    docs = spark.createDataFrame([(*row, "x", "y", 1, "z") for row in _rows()], SCHEMA).repartition(4)
    assert sorted(map(tuple, exact_copies(docs, keep).collect()), key=str) == _plain(_rows(), plain)


def test_texts_with_one_hash_stay_apart(spark):
    docs = spark.createDataFrame([(*row, "x", "y", 1, "z") for row in _rows()], SCHEMA)
    same = exact_copies(docs, key=lambda text: F.lit("same"))
    assert sorted(map(tuple, same.collect()), key=str) == _plain(_rows(), min)


def test_no_rows(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_plan_has_no_python(spark):
    plan = exact_copies(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
