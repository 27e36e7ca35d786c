"""Find benchmark passages in documents by latent semantic search, paraphrases included.

Documents are cut into overlapping passages, held as TF-IDF rows over the benchmark's words.
A randomised singular value decomposition of all passages gives a small latent space in which
directions count alike, so rare shared words outweigh common ones. Passages whose cosine with a
benchmark item is high enough are then compared with it word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, functions as F

from leasebook.llm.texts import SPACES, mix, word_hashes

PASSAGE, STEP = 64, 32
CHUNK = 4_000
BLOCK = 64
_BLANK = np.isin(np.arange(256), list(SPACES)).tobytes()
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Vocabulary:
    """Numbers for the words of some texts, compared with A-Z in lower case.

    The words of all ``texts`` come first; those of ``others`` that are not among them follow.
    """

    def __init__(self, texts: list[str], others: list[str]):
        own, more = ({word for text in some for word in text.encode().lower().split()} for some in (texts, others))
        words = [*own]
        # By hash, so that numbers do not depend on the order of the texts.
        words = [words[at] for at in np.argsort(word_hashes(b" ".join(words)))] + [*(more - own)]
        self.size = len(own)
        lengths = np.array([len(word) for word in words])
        self.longest = lengths.max()
        keys = self._keys(b" ".join(words), np.cumsum(lengths + 1) - lengths - 1, lengths)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.seen = np.zeros(1 << 18, bool)  # most words of other texts are told apart by this alone
        self.seen[keys >> np.uint64(46)] = True

    @staticmethod
    def _keys(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        eights = np.frombuffer(data + bytes(16 - len(data) % 8), "<u8")

        def piece(at: np.ndarray, length: np.ndarray) -> np.ndarray:
            place, shift = at >> 3, ((at & 7) << 3).astype(np.uint64)
            found = eights[place] >> shift | eights[place + 1] << np.uint64(1) << (np.uint64(63) - shift)
            return found & _FIRST_BYTES[np.minimum(length, 8)]

        keys = mix(piece(starts, lengths) ^ lengths.astype(np.uint64) << np.uint64(56))
        longer, done = np.flatnonzero(lengths > 8), 8
        while len(longer):
            keys[longer] = mix(keys[longer] + piece(starts[longer] + done, lengths[longer] - done))
            done += 8
            longer = longer[lengths[longer] > done]
        return keys

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of all texts, -1 for other words, and where each text's begin and end."""
        parts = [text.encode() for text in texts]
        data = b" ".join(parts).lower()
        word = np.zeros(len(data) + 2, bool)
        word[1:-1] = np.frombuffer(data.translate(_BLANK), bool)
        np.logical_not(word[1:-1], out=word[1:-1])
        edges = np.flatnonzero(word[1:] != word[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        numbers = np.full(len(starts), -1, np.int32)
        short = np.flatnonzero(lengths <= self.longest)
        keys = self._keys(data, starts[short], lengths[short])
        likely = np.flatnonzero(self.seen[keys >> np.uint64(46)])
        keys = keys[likely]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        numbers[short[likely]] = np.where(self.keys[at] == keys, self.order[at], -1)
        begins = np.cumsum([0, *(len(part) + 1 for part in parts)])
        return numbers, np.searchsorted(starts, begins)


@dataclass
class Passages:
    """Some documents' passages: sparse counts of benchmark words, and where they come from."""

    place: int  # of the first document among all
    words: np.ndarray  # of all documents, by number
    ends: np.ndarray  # of each document's words, after a 0
    first: np.ndarray  # of each document's passages
    row: np.ndarray
    column: np.ndarray
    count: np.ndarray

    def blocks(self, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The passages' unit TF-IDF rows, ``BLOCK`` at a time: the words they hold, and their values in full.

        Neighbours share most of their words, so few values are zeros and products with them are fast.
        """
        value = np.log1p(self.count) * weights[self.column]
        norm = np.sqrt(np.bincount(self.row, value**2, self.first[-1]))
        value = (value / np.maximum(norm, 1e-9)[self.row]).astype(np.float32)
        place = np.zeros(len(weights), np.int64)
        firsts = np.arange(0, self.first[-1], BLOCK)
        ends = np.append(np.searchsorted(self.row, firsts), len(self.row)).tolist()
        for first, begin, end in zip(firsts.tolist(), ends, ends[1:]):
            column = self.column[begin:end]
            held = np.flatnonzero(np.bincount(column, minlength=len(weights)))
            place[held] = np.arange(len(held))
            full = np.zeros((min(BLOCK, self.first[-1] - first), len(held)), np.float32)
            full[self.row[begin:end] - first, place[column]] = value[begin:end]
            yield held, full

    def times(self, weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """The passages' unit TF-IDF rows times a matrix."""
        return np.concatenate([full @ matrix[held] for held, full in self.blocks(weights)])


def _passages(texts: Iterable[str], terms: Vocabulary) -> Iterator[Passages]:
    """All texts' passages, a few thousand at a time."""
    some, size, first = [], 0, 0
    for text in texts:
        some.append(text)
        size += len(text) + 1
        if size >= CHUNK * STEP * 6 or len(some) == CHUNK:
            yield _cut(first, some, terms)
            some, size, first = [], 0, first + len(some)
    if some:
        yield _cut(first, some, terms)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (text for batch in batches for text in batch.column(0).to_pylist())


def _cut(place_of_first: int, texts: list[str], terms: Vocabulary) -> Passages:
    words, ends = terms.find(texts)
    lengths = np.diff(ends)
    numbers = np.maximum(1, -((PASSAGE - lengths) // STEP) + 1)
    first = np.concatenate([[0], np.cumsum(numbers)])
    known = np.flatnonzero((words >= 0) & (words < terms.size))
    doc = np.repeat(np.arange(len(texts)), lengths)[known]
    place = (known - ends[doc]) // STEP
    # Small numbers sort faster.
    column = words[known].astype(np.int32 if first[-1] * terms.size < 2**31 else np.int64)
    keys = []
    for back in range(PASSAGE // STEP):  # each word lies in this many passages
        inside = np.flatnonzero((place >= back) & (place - back < numbers[doc]))
        keys.append((first[doc[inside]] + place[inside] - back).astype(column.dtype) * terms.size + column[inside])
    keys, count = np.unique(np.concatenate(keys), return_counts=True)
    row = keys // terms.size
    return Passages(place_of_first, words, ends, first, row, keys - row * terms.size, count)


def common_in_order(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence (one machine word per 64 item words)."""
    places: dict[int, int] = {}
    for at, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << at
    full = (1 << len(item)) - 1
    row = full
    for word in words:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, **settings: float) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, cosine, overlap``.

    One row per leaked item and distinct document id; a null ``doc_id`` is one document. Other
    columns are ignored. See :func:`leaks` for what a leak is and for the settings.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(leaks(docs, benchmark, **settings)))
    return found.groupBy("doc_id", "col.item_id").agg(
        F.max("col.cosine").alias("cosine"), F.max("col.overlap").alias("overlap"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **settings: float) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, whatever their ids."""
    found = docs.select(F.struct(*docs.columns).alias("document"), leaks(docs, benchmark, **settings).alias("leaks"))
    return found.filter("leaks is null").select("document.*")


def leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 96, cosine: float = 0.35, plain_cosine: float = 0.8,
          overlap: float = 0.7) -> Column:
    """The benchmark items that each row of ``docs`` holds: an array of ``item_id, cosine, overlap``, or null.

    A leak has ``overlap`` of the item's words in the item's order around one place. Places are
    those where a passage's latent cosine with any passage of the item reaches ``cosine``, or
    ``plain_cosine`` where directions keep their strength. If ``benchmark`` has a column
    ``answer``, the answer's words must be there too. Null or blank texts, on either side, leak
    nothing, and texts may be of any length.

    Words are weighted by their passages in all documents, and the latent directions come from
    all documents and items. The benchmark is the stated query set and goes to every task; every
    document is searched.
    """
    spark, texts = docs.sparkSession, docs.select(F.coalesce("text", F.lit("")).alias("text"))
    fields = ["item_id", "text"] + ["answer"] * ("answer" in benchmark.columns)
    items = [(row[0], row[1], row[2] or "" if len(row) > 2 else "")
             for row in benchmark.select(*fields).dropna(subset=["text"]).collect() if row[1].encode().split()]
    result = "array<struct<item_id long, cosine double, overlap double>>"
    if not items:
        return F.lit(None).cast(result)
    terms = Vocabulary([text for _, text, _ in items], [answer for *_, answer in items])
    size = min(rank + 8, terms.size)

    def count(batches):
        held, total = np.zeros(terms.size, np.int64), 0
        for some in _passages(_texts(batches), terms):
            held += np.bincount(some.column, minlength=terms.size)
            total += int(some.first[-1])
        yield pa.RecordBatch.from_pydict({"term": np.arange(-1, terms.size), "n": np.append(total, held)})

    counts = dict(texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    if not counts:
        return F.lit(None).cast(result)
    held = np.array([counts[i] for i in range(terms.size)])
    weights = np.where(held > 0, np.log((counts[-1] + 1) / (held + 1)) + 1e-3, 0)  # no document has the others

    guess = np.random.default_rng(7).normal(size=(terms.size, size)).astype(np.float32)

    def project(batches):
        total = np.zeros((terms.size, size))
        for some in _passages(_texts(batches), terms):
            for held, full in some.blocks(weights):
                total[held] += full.T @ (full @ guess[held])
        used = np.flatnonzero(total.any(axis=1))
        for part in np.array_split(used, len(used) // 1000 + 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int64()), pa.array(list(total[part]), pa.list_(pa.float64()))], ["term", "sums"])

    fitted = texts.unionByName(benchmark.select("text").dropna())
    summed = fitted.mapInArrow(project, "term long, sums array<double>").groupBy("term").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    image = np.zeros((terms.size, size))
    for row in summed.toLocalIterator():
        image[row.term] = row.sums
    basis, triangle = np.linalg.qr(image)
    # How far passages spread along each direction: image = C guess for their product C.
    spread = triangle @ np.linalg.pinv(basis.T @ guess)
    strength, turn = np.linalg.eigh((spread + spread.T) / 2)
    # A floor keeps the faintest directions, mostly a single rare word's, from deciding alone.
    scale = np.sqrt(np.maximum(strength, 0) + np.median(np.abs(strength)) / 4 + 1e-12).astype(np.float32)
    latent = (basis @ turn / scale).astype(np.float32)
    queries = _cut(0, [text for _, text, _ in items], terms)
    owner = np.repeat(np.arange(len(items)), np.diff(queries.first))
    offset = (np.arange(len(owner)) - queries.first[owner]) * STEP
    targets = queries.times(weights, latent)
    targets = _unit(targets).T, _unit(targets * scale).T
    lists = [(item_id, terms.find([text])[0].tolist(), set(terms.find([answer])[0].tolist())) for item_id, text, answer in items]
    shared = spark.sparkContext.broadcast((terms, weights, latent, scale, targets, owner, offset, lists))

    def search(some: Passages) -> dict[int, list[tuple[int, float, float]]]:
        """By a document's place among all: the items found in it."""
        terms, weights, latent, scale, targets, owner, offset, lists = shared.value
        place = some.times(weights, latent)
        near = _unit(place) @ targets[0]
        # A text copied very often makes a strong direction, which only the plain space does not play down.
        passage, target = np.nonzero((near >= cosine) | (_unit(place * scale) @ targets[1] >= plain_cosine))
        # Where the item would start if it stood in the text as a whole; many hits agree on it.
        doc = np.searchsorted(some.first, passage, side="right") - 1
        start = (passage - some.first[doc]) * STEP - offset[target]
        places: dict[tuple[int, int, int], float] = {}
        for *at, cosine_there in zip(doc.tolist(), owner[target].tolist(), start.tolist(), near[passage, target].tolist()):
            places[tuple(at)] = max(places.get(tuple(at), -1.0), cosine_there)
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for (doc, which, begin), cosine_there in places.items():
            item_id, words, answer = lists[which]
            margin = STEP // 2 if len(words) <= PASSAGE else len(words)
            end = begin + max(PASSAGE, len(words)) + margin
            words_there = some.words[some.ends[doc]:some.ends[doc + 1]]
            around = words_there[max(0, begin - margin):max(0, end)].tolist()
            share = common_in_order(words, around) / len(words)
            if share >= overlap and answer <= set(around):
                best[doc, which] = max(best.get((doc, which), (0.0, 0.0)), (share, cosine_there))
        found: dict[int, list[tuple[int, float, float]]] = {}
        for (doc, which), (share, cosine_there) in best.items():
            found.setdefault(some.place + doc, []).append((lists[which][0], cosine_there, share))
        return found

    @F.pandas_udf(result)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = {}
            for some in _passages(batch, shared.value[0]):
                found |= search(some)
            yield pd.Series([[{"item_id": item, "cosine": near, "overlap": share} for item, near, share in found[k]]
                             if k in found else None for k in range(len(batch))], dtype=object)

    return find(F.coalesce("text", F.lit("")))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
