"""The corpus pipeline on rows made up for the test: odd ids, leaks, copies and a clashing column."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaking string, document int, row int"
LINE = "A line of boilerplate that many documents share."


@pytest.fixture(scope="module")
def made(tmp_path_factory, spark):
    pick = random.Random(2)
    vocabulary = ["".join(pick.choices("aeinorst", k=6)) for _ in range(3000)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    item, original = prose(40), prose(200)
    near = lambda *words: " ".join([*original.split()[:50], *words, *original.split()[52:]])
    texts = {
        "kept": [(5, prose(90)), (5, prose(90)), (None, prose(90)), (None, prose(90)), (8, None), (9, "")],
        "leaks": [(5, f"{prose(40)} {item} {prose(30)}"), (None, f"{prose(20)} {item}")],
        "copies": [(20, original), (21, near("changed")), (21, near("also", "changed")), (None, near())],
        "lines": [(k, f"{prose(60)}\n{LINE}\n{prose(60)}") for k in range(30, 35)],
        "twice": [(40, "one and the same row, " + prose(50))] * 2,
    }
    rows = [(doc_id, text, "en", "web", len(text or ""), kind, 1, 2) for kind, own in texts.items() for doc_id, text in own]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_stages_drop_what_they_should_and_nothing_else(spark, made):
    folder, texts = made
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        left.append({kind: sorted(((r.doc_id, r.text) for r in docs.filter(F.col("leaking") == kind).collect()), key=str)
                     for kind in texts})
    fit, lines, groups, clean = left
    assert fit == {kind: sorted(own, key=str) for kind, own in texts.items()}  # without labels all stay
    assert sum(LINE in text for _, text in lines["lines"]) == 1 and len(lines["lines"]) == 5
    kept = sorted(((doc_id, text or "") for doc_id, text in texts["kept"]), key=str)
    assert groups["kept"] == clean["kept"] == kept
    assert groups["copies"] == clean["copies"] == [texts["copies"][0]] and len(groups["twice"]) == 1
    assert len(groups["leaks"]) == 2 and clean["leaks"] == []


def test_packed_rows_hold_all_that_is_left(spark, made):
    folder, _ = made
    packed = corpus_pipeline.run(spark, folder)
    assert packed.filter("piece = 0").count() == 6 + 1 + 5 + 1


def test_no_documents(spark, made):
    folder, _ = made
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
