"""Periodic runs against a search of all periods, on texts made up for the test."""

import random

import pytest

from leasebook.llm.repetitions import periodic_runs

SCHEMA = "doc_id long, text string, runs string, start long"


def _plain(words, min_words):
    """All runs by trying every period, smallest first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_words, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end) for (start, end), period in found.items())


def _texts():
    pick = random.Random(11)
    texts = [None, "", " \n\t ", "one", "la " * 5_000, "é è ê " * 9, "la " * 11, "la " * 12, "La la " * 6]
    for _ in range(150):
        words = [f"w{pick.randrange(pick.choice([2, 3, 60]))}" for _ in range(pick.randint(0, 70))]
        for _ in range(pick.randint(0, 3)):
            at = pick.randint(0, len(words))
            words[at:at] = (words[at:at + pick.randint(1, 9)] * 8)[:pick.randint(1, 50)]
        texts.append(pick.choice([" ", "\n", " \t"]).join(words))
    # No word or phrase comes three times in a row here, but many come twice.
    texts.append(" ".join("ab"[bin(k).count("1") % 2] for k in range(1_500)))
    return texts + texts[20:30]


@pytest.mark.parametrize("min_words", [8, 12])
def test_all_runs_are_found_and_collapsed(spark, min_words):
    texts = _texts()
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], SCHEMA).repartition(3)
    rows = {row.doc_id: row for row in periodic_runs(docs, min_words).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = _plain(words, min_words) if len(set(words)) > 1 else \
            [(0, 1, len(words))] if len(words) >= min_words else []
        assert [(run.start, run.period, run.start + run.length) for run in rows[doc_id].runs] == runs
        gone = {k for start, period, end in runs for k in range(start + period, end)}
        assert rows[doc_id].text == b" ".join(word for k, word in enumerate(words) if k not in gone).decode()


def test_no_rows_and_rows_without_an_id(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = periodic_runs(spark.createDataFrame([(None, "a b " * 6, None, None)] * 2, SCHEMA)).collect()
    assert [(row.doc_id, row.text, len(row.runs)) for row in rows] == [(None, "a b", 1)] * 2


def test_too_short_runs_are_refused(spark):
    with pytest.raises(ValueError):
        periodic_runs(spark.createDataFrame([], SCHEMA), min_words=7)
