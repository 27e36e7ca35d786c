"""Quality classifier by co-training: text and page metadata teach each other from few labels."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from leasebook.llm.texts import map_rows, word_hashes
from leasebook.session import stage

ROUNDS = 3
CONFIDENT = 0.97
MIN_ROWS = 3
PART = 2_000  # rows worked on at a time
THRESHOLD = 0.4
NOTHING = np.zeros(0, np.int64), np.zeros(1)  # of a view without columns
PRIOR = 5  # rows of the average kind that a column starts with


def text_view(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of what is written: which words occur, and the share of each byte."""
    data = text.encode()
    words = np.unique(word_hashes(data)).view(np.int64)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(len(data), 1)
    used = np.flatnonzero(shares)
    return (np.concatenate([words, used]),
            np.concatenate([np.full(len(words), 0.3), 10 * shares[used]]))


def page_view(text: str, lang: str | None, source: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of the page around the words: language, source and layout."""
    lines = text.split("\n")
    marks = [f"lang {lang}", f"source {source}", f"{lang} from {source}",
             f"size {len(text).bit_length()}", f"lines {len(lines).bit_length()}",
             f"line size {(len(text) // len(lines)).bit_length()}",
             f"repeated lines {round(4 * (1 - len(set(lines)) / len(lines)))}"]
    columns = {xxhash.xxh32_intdigest(mark) for mark in marks}
    return np.array(sorted(columns), np.int64), np.ones(len(columns))


class Rows:
    """Sparse feature rows, over the sorted ``names`` of columns that at least ``MIN_ROWS`` of them have.

    They are held in ``parts``: the numbers of some rows, how many values each has, the values'
    column numbers, and the values. So what is worked out for each value stays small.
    """

    def __init__(self, n: int, names: np.ndarray, parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]):
        self.n, self.names = n, names
        # Rows without values would break the sums over neighbours.
        self.parts = [(row[size > 0], size[size > 0], columns, values) for row, size, columns, values in parts if len(values)]

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray]]) -> Rows:
        """From each row's columns and values."""
        names, times = np.unique(np.concatenate([columns for columns, _ in rows]), return_counts=True)
        names = names[times >= MIN_ROWS]
        found = [_numbered(names, *row) for row in rows]
        some = [(first, found[first:first + PART]) for first in range(0, len(rows), PART)]
        return cls(len(rows), names, (
            (first + np.arange(len(part)), np.array([len(columns) for columns, _ in part]),
             np.concatenate([columns for columns, _ in part]), np.concatenate([values for _, values in part]))
            for first, part in some))

    def times(self, weights: np.ndarray) -> np.ndarray:
        out = np.zeros(self.n)
        for row, size, columns, values in self.parts:
            out[row] = np.add.reduceat(values * weights[columns], np.cumsum(size) - size)
        return out

    def sums(self, of_rows: np.ndarray, plain: bool = False) -> np.ndarray:
        """Each column's values times ``of_rows``, summed; ``plain`` counts every value as 1."""
        out = np.zeros(len(self.names))
        for row, size, columns, values in self.parts:
            each = np.repeat(of_rows[row], size)
            out += np.bincount(columns, each if plain else values * each, len(out))
        return out

    def fit(self, labels: np.ndarray, importance: np.ndarray, steps: int = 150, ridge: float = 1e-4) -> np.ndarray:
        """Weights of a logistic regression, the last one constant (Adam over all rows).

        The ridge term binds a column the less, the further its rows' labels are from the average.
        """
        size, total = len(self.names), max(importance.sum(), 1e-9)
        share = np.clip(importance @ labels / total, 1e-3, 1 - 1e-3)
        good, bad = (self.sums(importance * of, plain=True) for of in (labels, 1 - labels))
        odds = (good + PRIOR * share) / (bad + PRIOR * (1 - share)) * (1 - share) / share
        lean = np.append(np.log(odds)**2, 1.0)
        weights, first, second = (np.zeros(size + 1) for _ in range(3))
        for step in range(1, steps + 1):
            logit = self.times(lean * weights) + weights[-1]
            error = (_probability(logit) - labels) * importance / total
            slope = np.append(self.sums(error), error.sum()) * lean
            slope += ridge * weights
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return weights * lean


def _numbered(names: np.ndarray, columns: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns that have a name, by its place among the sorted ``names``, and their values."""
    if not len(names):
        return np.zeros(0, np.int64), values[:0]
    at = np.minimum(np.searchsorted(names, columns), len(names) - 1)
    known = names[at] == columns
    return at[known], values[known]


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class Classifier:
    """Each view's columns and their weights, and how much each calibrated view counts."""

    text: tuple[np.ndarray, np.ndarray]
    page: tuple[np.ndarray, np.ndarray]
    blend: np.ndarray

    def score(self, text: str, lang: str | None, source: str | None) -> tuple[float, float, float]:
        """Probabilities that a document is fit for training: by text, by page, and by both."""
        logits = [_logit(*text_view(text), *self.text), _logit(*page_view(text, lang, source), *self.page)]
        both = _blended(np.array([logits])) @ self.blend
        return tuple(float(p) for p in _probability(np.array([*logits, both[0]])))


def _blended(logits: np.ndarray) -> np.ndarray:
    """What the blend weighs: each view, the lower of them (one is enough to reject), and a constant."""
    logits = np.clip(logits, -30, 30)
    return np.column_stack([logits, logits.min(1), np.ones(len(logits))])


def _logit(columns: np.ndarray, values: np.ndarray, names: np.ndarray, weights: np.ndarray) -> float:
    """A row's sum of weights; columns without a name have none."""
    if not len(names):
        return float(weights[-1])
    at = np.minimum(np.searchsorted(names, columns), len(names) - 1)
    return float(values @ np.where(names[at] == columns, weights[at], 0) + weights[-1])


def co_train(text: Rows, page: Rows, labels: np.ndarray) -> Classifier:
    """Fit on both views of some rows; a label is 0, 1 or not a number for rows of the shared pool.

    In each round either view labels the pool rows it is sure of, for the other view to learn
    from. A fifth of the labelled rows is kept from both views and calibrates their blend.
    """
    known = ~np.isnan(labels)
    labels = np.where(known, labels, 0.0)
    held = known & (np.arange(len(labels)) % 5 == 0)
    train = known & ~held
    if not held.any():
        return Classifier(NOTHING, NOTHING, np.zeros(4))
    views = text, page
    lessons = [(labels, train.astype(float)) for _ in views]
    for _ in range(ROUNDS):
        weights = [view.fit(*lesson) for view, lesson in zip(views, lessons)]
        logits = [view.times(w) + w[-1] for view, w in zip(views, weights)]
        taught = []
        for logit in logits:
            sure = _probability(logit)
            pick = ~known & ((sure > CONFIDENT) | (sure < 1 - CONFIDENT))
            taught.append((np.where(known, labels, sure > 0.5), train + 0.3 * pick))
        lessons = taught[::-1]
    table = _blended(np.column_stack(logits))[held]
    scale = np.abs(table).mean(0) + 1e-9
    blend = np.zeros(4)
    for _ in range(25):  # Newton steps
        guess = _probability(table / scale @ blend)
        bend = (table / scale).T * (guess * (1 - guess)) @ (table / scale) + 0.01 * np.eye(4)
        blend -= np.linalg.solve(bend, (table / scale).T @ (guess - labels[held]) + 0.01 * blend)
    return Classifier(*((view.names, w) for view, w in zip(views, weights)), blend / scale)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 8_000, max_pool: int = 4_000) -> Classifier:
    """Fit the classifier on at most ``max_labelled`` labelled documents and ``max_pool`` others.

    They are those with the smallest hashes of their ids. Their features are worked out where the
    texts are; only numbers of features that ``MIN_ROWS`` of them share come to the driver.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min(F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0)).alias("label"))
    order = F.xxhash64("doc_id")
    # Choose by id alone, then fetch only the chosen texts.
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(known, "doc_id", "left")
    chosen = marked.filter("label is not null").orderBy(order, "doc_id").limit(max_labelled).unionByName(
        marked.filter("label is null").orderBy(order, "doc_id").limit(max_pool)).dropDuplicates(["doc_id"])
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_seen(docs))
    rows = stage(own.join(F.broadcast(chosen), "doc_id").withColumn("row", F.xxhash64("doc_id", "text"))
                 .dropDuplicates(["row"]).select("row", "label", "text", "lang", "source"), "labelled")
    labelled = rows.select("row", F.col("label").cast("double")).toArrow().sort_by("row")
    if labelled["label"].null_count == len(labelled):
        return Classifier(NOTHING, NOTHING, np.zeros(4))

    def features():
        return lambda row, *page: [(row, view, *found) for view, found in enumerate((text_view(page[0]), page_view(*page)))]

    found = stage(map_rows(rows.select("row", "text", "lang", "source"), features,
                           "row long, view int, columns array<long>, values array<float>", PART), "features")
    # A fixed count, not a share: what marks a class in a small language is rare among all rows.
    shared = found.select("view", F.explode("columns").alias("column")).groupBy("view", "column") \
        .agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_ROWS).select("view", "column").toArrow()
    of_view, column = shared["view"].to_numpy(), shared["column"].to_numpy()
    names = docs.sparkSession.sparkContext.broadcast([np.sort(column[of_view == view]) for view in range(2)])

    def numbers():
        return lambda row, view, columns, values: [
            (row, *_numbered(names.value[view], np.array(columns, np.int64), np.array(values, np.float32)))]

    ids, views = labelled["row"].to_numpy(), []
    for view in range(2):
        table = map_rows(found.filter(F.col("view") == view), numbers,
                         "row long, columns array<long>, values array<float>", PART).toArrow()
        some = [table.slice(first, PART) for first in range(0, len(table), PART)]
        views.append(Rows(len(ids), names.value[view], (
            (np.searchsorted(ids, part["row"].to_numpy()), pc.list_value_length(part["columns"]).to_numpy(),
             pc.list_flatten(part["columns"]).to_numpy(), pc.list_flatten(part["values"]).to_numpy()) for part in some)))
    return co_train(*views, labelled["label"].to_numpy())


def _seen(docs: DataFrame) -> list[Column]:
    """What the classifier looks at; a missing column is one of nulls."""
    return [F.coalesce("text", F.lit("")).alias("text"),
            *(F.col(c).cast("string").alias(c) if c in docs.columns else F.lit(None).cast("string").alias(c)
              for c in ("lang", "source"))]


def scores(model: Classifier, docs: DataFrame) -> Column:
    """``text_score, page_score, score`` of each row of ``docs``, as one struct."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("text_score double, page_score double, score double")
    def score(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.DataFrame:
        rows = [shared.value.score(*row) for row in zip(text, lang, source)]
        return pd.DataFrame(rows, columns=["text_score", "page_score", "score"])

    return score(*_seen(docs))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document: ``doc_id, text_score, page_score, score, keep``.

    A document is fit for training if its label says good quality and not toxic. The model is
    fitted on a bounded number of documents (see :func:`train`); every document is scored on its
    whole text. Missing ``lang`` or ``source`` count as values of their own, null texts as empty,
    null labels as no label. Without any label all scores are 0.5 and every document is kept.
    Repeated rows are scored alike; columns other than ``doc_id, text, lang, source`` are ignored,
    and an empty table gives no rows.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), scores(train(docs, labels), docs).alias("found"))
    return found.select("doc_id", "found.*", (F.col("found.score") >= threshold).alias("keep"))


def keep_fit(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` keeps, whatever their ids."""
    scored = docs.select(F.struct(*docs.columns).alias("document"), scores(train(docs, labels), docs).alias("found"))
    return scored.filter(F.col("found.score") >= threshold).select("document.*")
