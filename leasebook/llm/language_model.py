"""Score documents with prediction by partial matching (PPM), learned from the corpus itself.

A trie of byte contexts predicts every byte of a text from the ones before it, across words, and
then the text's end. A context that never had the next byte escapes to a shorter one, leaving out
the bytes that the longer one would have predicted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from leasebook.llm.texts import id_and_text, word_hashes
from leasebook.session import stage

ORDER = 3  # contexts up to this length have a place for every next byte
LONGER = 4, 5  # of these, the trie holds what the corpus has
CLASS_BITS = 5  # contexts see this much of a byte
SLOT_BITS = 22  # a longer context's bytes are kept if they make up this fraction of the corpus, 2**-22
FREQUENT = 1_000_000  # words with at least this fraction of all tokens go to every task: no more than this many
KEYS_AT_ONCE = 300_000
BYTES_AT_ONCE = 1 << 20
CELLS_AT_ONCE = 1 << 22
END, BLANK = b"\xff", b"\xfe"  # stand in no UTF-8 text
_BEFORE = BLANK * LONGER[-1]
_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


def byte_cells(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The trie cell (context, byte) of all bytes, some at a time: first place, cells, and which are no padding.

    Texts follow each other with padding between, so contexts do not reach before their own text.
    """
    data = np.frombuffer(_BEFORE + b"".join(text + END + _BEFORE for text in texts), np.uint8)
    for first in range(len(_BEFORE), len(data), BYTES_AT_ONCE):
        some = _LOWER[data[first - len(_BEFORE):first + BYTES_AT_ONCE]]
        classes, own = some & ((1 << CLASS_BITS) - 1), some[len(_BEFORE):]
        cells = own.copy()
        for back in range(1, len(_BEFORE) + 1):
            cells |= classes[len(_BEFORE) - back:-back] << (8 + CLASS_BITS * (back - 1))
        yield first, cells, own != BLANK[0]


def _shorter(cells: np.ndarray, order: int) -> np.ndarray:
    return cells & ((1 << 8 + CLASS_BITS * order) - 1)


class Table:
    """Numbers by cell or context, in a fixed number of slots; ``keys`` of one slot must not differ."""

    BITS = 8 + CLASS_BITS * LONGER[-1]

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        slots, tags = self.place(keys)
        self.tags = np.full(1 << SLOT_BITS, 0xFFFF, np.uint16)
        self.values = np.full(1 << SLOT_BITS, np.nan, np.float32)
        self.tags[slots], self.values[slots] = tags, values

    @classmethod
    def place(cls, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A key's slot, and what tells it from the slot's other keys."""
        mixed = keys * 0x13C6EF373 & ((1 << cls.BITS) - 1)
        return mixed >> (cls.BITS - SLOT_BITS), (mixed & ((1 << cls.BITS - SLOT_BITS) - 1)).astype(np.uint16)

    @classmethod
    def fitting(cls, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Which keys to keep: of those that share a slot, the heaviest."""
        slots, _ = cls.place(keys)
        order = np.lexsort((keys, -weights, slots))
        kept = np.zeros(len(keys), bool)
        kept[order[np.diff(slots[order], prepend=-1) != 0]] = True
        return kept

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers, or not a number."""
        slots, tags = self.place(keys)
        return np.where(self.tags[slots] == tags, self.values[slots], np.nan)


class ByteModel:
    """Log10 probabilities of bytes after their contexts."""

    def __init__(self, counts: np.ndarray, longer: list[tuple[np.ndarray, np.ndarray]]):
        """From how often each short cell occurs, and cells and counts of each order of ``LONGER``."""
        self.short, self.longer = spelling_model(counts), []
        for order, (cells, n) in zip(LONGER, longer):
            kept = Table.fitting(cells, n)
            cells, n = cells[kept], n[kept].astype(float)
            contexts, at = np.unique(cells >> 8, return_inverse=True)
            # The heaviest contexts keep their slot; the bytes of others are left to shorter ones.
            kept = Table.fitting(contexts, np.bincount(at, n, len(contexts)))
            cells, n, at = cells[kept[at]], n[kept[at]], at[kept[at]]
            kinds, total, known = (np.bincount(at, w, len(contexts)) for w in (None, n, 10.0**self.log_chances(cells)))
            escape = np.log10(kinds[kept] / (kinds + total)[kept] / np.maximum(1 - known[kept], 1e-4))
            self.longer.append((order, Table(cells, np.log10(n / (kinds + total)[at])), Table(contexts[kept], escape)))

    def log_chances(self, cells: np.ndarray) -> np.ndarray:
        found, left = np.zeros(len(cells)), np.arange(len(cells))
        for order, seen, escapes in reversed(self.longer):
            some = _shorter(cells[left], order)
            chance = seen.get(some)
            new = np.isnan(chance)
            found[left[~new]] += chance[~new]
            left = left[new]
            found[left] += np.nan_to_num(escapes.get(some[new] >> 8))
        found[left] += self.short[_shorter(cells[left], ORDER)]
        return found

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The log10 probability of each text and its end."""
        lengths = np.array([len(text) + 1 for text in texts], np.int64)
        starts = np.cumsum(lengths + len(_BEFORE)) - lengths
        ends = starts + lengths
        total = np.zeros(len(texts))
        for first, cells, _ in byte_cells(texts):
            sums = np.append(0, np.cumsum(self.log_chances(cells)))
            total += sums[np.clip(ends - first, 0, len(cells))] - sums[np.clip(starts - first, 0, len(cells))]
        return total


def spelling_model(counts: np.ndarray) -> np.ndarray:
    """Log10 probability of each (context, byte) cell, from how often it occurs.

    Escape probability is the number of different next bytes over that plus all bytes seen.
    """
    chance = np.full((1, 256), 1 / 256, np.float32)
    for order in range(ORDER + 1):
        own = counts.reshape(-1, 1 << CLASS_BITS * order, 256).sum(0) if order < ORDER else counts.reshape(-1, 256)
        longer = np.empty(own.shape, np.float32)
        for at in range(0, len(own), 1024):  # a few contexts at a time, to hold little at once
            some = own[at:at + 1024]
            rest = np.where(some > 0, 0, chance[np.arange(at, at + len(some)) % len(chance)]).astype(float)
            kinds, total, left = (some > 0).sum(1, keepdims=True), some.sum(1, keepdims=True), rest.sum(1, keepdims=True)
            escape = np.where(left > 0, np.where(total > 0, kinds / np.maximum(kinds + total, 1), 1.0), 0)
            longer[at:at + 1024] = some / np.maximum(total, 1) * (1 - escape) + escape * rest / np.maximum(left, 1e-300)
        chance = longer
    np.maximum(chance, 1e-30, out=chance)
    return np.log10(chance, out=chance).ravel()


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different cells and their summed counts."""
    cells, n = (np.concatenate(columns) for columns in zip(*parts))
    order = np.argsort(cells)
    cells, starts = cells[order], np.flatnonzero(np.diff(cells[order], prepend=-1))
    return cells[starts], np.add.reduceat(n[order], starts)


def train(texts: DataFrame) -> ByteModel:
    """Count every byte of a column of texts after its context, and fit the model."""
    def count(batches):
        parts = []
        for batch in batches:
            for _, cells, own in byte_cells([text.encode() for text in batch.column(0).to_pylist()]):
                cells = np.sort(cells[own])
                starts = np.flatnonzero(np.diff(cells, prepend=-1))
                parts.append((cells[starts], np.diff(starts, append=len(cells))))
                if sum(len(part[0]) for part in parts) > CELLS_AT_ONCE:
                    parts = [_summed(parts)]
                    if len(parts[0][0]) > CELLS_AT_ONCE // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(column) for column in parts.pop()], ["cell", "n"])
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in _summed(parts)], ["cell", "n"])

    cells = stage(texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")), "contexts")
    total = cells.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def counted(order: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        cell = F.col("cell").bitwiseAND(F.lit((1 << 8 + CLASS_BITS * order) - 1))
        table = cells.groupBy(cell.alias("cell")).agg(F.sum("n").alias("n")).filter(F.col("n") >= least).toArrow()
        return table["cell"].to_numpy(), table["n"].to_numpy()

    counts = np.zeros(1 << 8 + CLASS_BITS * ORDER)
    at, n = counted(ORDER, 1)
    counts[at] = n
    return ByteModel(counts, [counted(order, total >> SLOT_BITS) for order in LONGER])


def score_texts(docs: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are words (A-Z in lower case) and one end per text. The model learns from all rows
    but the ``held_out`` ones; by default a fifth of them, chosen by a checksum of ``doc_id``.
    ``score`` is the model's log10 probability of the text's bytes (A-Z in lower case) and its
    end, ``base_score`` that of a unigram model with half a count added, ``n_known`` how many
    tokens training has seen.

    One row per input row, also where ids repeat or are missing. A null or blank text is its end
    alone, texts may be of any length, and an empty table gives no rows. Other columns are ignored.

    Words that make up at least a millionth of the corpus are counted where a text is read; the
    others, once per text, are joined with the vocabulary.
    """
    if held_out is None:
        held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    docs, spark = id_and_text(docs).withColumn("held_out", held_out), docs.sparkSession

    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(text.encode().lower().split())
                found[b""] += 1
                if len(found) > KEYS_AT_ONCE:
                    yield _counted(found)
                    found = Counter()
        if found:
            yield _counted(found)

    words = stage(docs.filter(~F.col("held_out")).select("text").mapInArrow(count, "key long, word binary, n long")
                  .groupBy("key", "word").agg(F.sum("n").alias("n")), "vocabulary")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    model = train(docs.filter(~F.col("held_out")).select("text"))
    frequent = words.filter((F.col("n") * FREQUENT >= tokens) & (F.col("word") != b"")).select("key", "n").toPandas()
    frequent = frequent.sort_values("key")
    ends = words.filter(F.col("word") == b"").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shared = spark.sparkContext.broadcast((model, frequent.key.to_numpy(np.int64), frequent.n.to_numpy(np.int64)))
    below = tokens + 0.5 * (kinds + 1)
    end = np.log10((ends + 0.5) / below)

    def score(batches):
        model, keys, counts = shared.value
        base = np.log10((counts + 0.5) / below)
        for batch in batches:
            names, ids, texts = (column.to_pylist() for column in batch.columns)
            texts, parts = [text.encode() for text in texts], []
            for row, text, likely in zip(names, texts, model.score(texts)):
                hashes = np.sort(word_hashes(text).view(np.int64))
                fresh = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1])) if len(hashes) else np.zeros(0, np.int64)
                times = np.diff(fresh, append=len(hashes))
                own = hashes[fresh]
                at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
                hit = keys[at] == own if len(keys) else np.zeros(len(own), bool)
                parts.append((np.append(own[~hit], row), np.append(times[~hit], times[hit].sum() + 1),
                              np.append(np.full((~hit).sum(), np.nan), times[hit] @ base[at[hit]] + end),
                              np.append(np.full((~hit).sum(), np.nan), likely)))
            if parts:
                lengths = [len(part[0]) for part in parts]
                once = np.full(sum(lengths), None)
                once[np.cumsum(lengths) - 1] = ids  # once for each text is enough
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(names, lengths)), pa.array(once, pa.int64()),
                     *(pa.array(np.concatenate(columns)) for columns in zip(*parts))],
                    ["row", "doc_id", "key", "times", "base", "score"])

    # A text's frequent words come summed up in one row, known by its score.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text").mapInArrow(
        score, "row long, doc_id long, key long, times long, base double, score double")
    joined = rows.join(words.groupBy("key").agg(F.sum("n").alias("n")), "key", "left")
    n, summed = F.coalesce("n", F.lit(0)), ~F.isnan("score")
    base = F.when(summed, F.col("base")).otherwise(F.col("times") * F.log10((n + 0.5) / F.lit(float(below))))
    known = F.when(summed & F.lit(ends == 0), F.col("times") - 1).when(summed | (n > 0), F.col("times")).otherwise(0)
    # Rows that repeat id and text are summed together, so each gets its share.
    copies = F.count_if(summed)
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), copies.alias("copies"),
        (F.sum("times") / copies).cast("long").alias("n_tokens"), (F.sum(known) / copies).cast("long").alias("n_known"),
        (F.sum(base) / copies).alias("base_score"), F.max(F.when(summed, F.col("score"))).alias("score")) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))) \
        .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                "base_score", "score")


def _counted(found: Counter) -> pa.RecordBatch:
    """Counts by hash and word; the end of a text is the empty word, with the hash 0."""
    ends = found.pop(b"", 0)
    words = list(found)
    keys = np.append(word_hashes(b" ".join(words)).view(np.int64), 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), pa.array([*words, b""], pa.binary()), pa.array([*found.values(), ends], pa.int64())],
        ["key", "word", "n"])
