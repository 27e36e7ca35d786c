"""Best-fit packing: place documents into as few fixed-length training sequences as possible.

The plan is made on the histogram of piece lengths, which has at most ``capacity`` entries
however large the corpus is. Large lengths follow the linear grouping scheme: they are rounded
up to the largest of their group, groups holding equally many pieces; a linear program finds
the best mix of configurations (which groups share a sequence); actual pieces then take the
rounded places. Small pieces fill the gaps by best fit. Spark tokenizes, ranks and places.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from leasebook.llm.texts import id_and_text, map_rows
from leasebook.session import stage


class WordIds(dict):
    """Token ids of blank-separated words as little-endian bytes, each word encoded once.

    Only for tokenizers whose pieces never cross blanks. Words of letters alone go straight to
    the BPE model, which skips the tokenizer's costly alignment of offsets.
    """

    LIMIT = 400_000

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.letters = tokenizer, _Letters(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(b".,")
        if len(core) < len(word) and core[-1:].isalnum():
            ids = self[core] + self[word[len(core):]]
        else:
            text = word.decode()
            if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
                found = [token.id for token in self.tokenizer.model.tokenize(text.translate(self.letters))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = array("I", found).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > self.LIMIT:
            self.clear()
        if "<|" in text:  # a special token's name counts only as it is written
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.encode().lower().split()))


class _Letters(dict):
    """The byte-level spelling of each character, asked of the tokenizer once."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(piece for piece, _ in self.split(chr(code)))
        return self[code]


_ENCODERS: dict[int, WordIds] = {}


def _encoder(definition: str) -> WordIds:
    """One encoder for all tasks of a Python worker."""
    key = zlib.crc32(definition.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordIds(Tokenizer.from_str(definition))
    return _ENCODERS[key]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                 keep_ids: bool = False) -> DataFrame:
    """Each document's token ids plus ``end_id``, cut into pieces of at most ``capacity``.

    ``part`` and ``place`` number the pieces of one length within the task that made them.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = array("I", [end_id]).tobytes()

    def make():
        encoder, part, seen = _encoder(definition), TaskContext.get().partitionId(), Counter()

        def each(doc_id, text):
            ids = encoder.encode(text) + end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[start:start + 4 * capacity]
                length = len(own) // 4
                yield (doc_id, piece, start // 4, length, zlib.crc32(own), part, seen[length]) \
                    + ((np.frombuffer(own, np.int32),) if keep_ids else ())
                seen[length] += 1
        return each

    return map_rows(id_and_text(docs), make,
                    "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
                    + ", ids array<int>" * keep_ids, rows_per_batch=1_000 if keep_ids else 20_000)


def pack(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096, end_id: int = 1,
         keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``
    and, with ``keep_ids``, the token ``ids``. Only documents longer than ``capacity`` are cut.
    A null or empty text is its end token alone. Repeated rows are packed as often as they
    occur; a null ``doc_id`` stays null; other columns are ignored; no rows give no sequences.
    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stage(token_pieces(docs, path, capacity, end_id, keep_ids), "pieces")
    counts = pieces.groupBy("length", "part").count()
    totals = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    lengths, ranks, sequences, offsets = _columns(plan(totals, capacity))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["length", "part"]).withColumn("rank", F.col("first") + F.col("place"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = _find(lengths, ranks, length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    return ranked.withColumn("to", place("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "to.sequence_id", "to.offset", *["ids"] * keep_ids)


def _columns(placements: list[tuple[int, int, int, int, int]]) -> tuple[np.ndarray, ...]:
    table = np.array(sorted(placements), np.int64).reshape(-1, 5)
    return table[:, 0], table[:, 1], table[:, 3], table[:, 4]


def _find(lengths, ranks, length, rank):
    """The placement that covers each (length, rank): the last one that starts at or before it."""
    width = np.int64(1) << 48
    return np.searchsorted(lengths * width + ranks, length * width + rank, side="right") - 1


def plan(counts: dict[int, int], capacity: int, groups: int = 32) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first rank, pieces, first sequence, offset)``.

    Each placement puts consecutive ranks of one length into consecutive sequences at one
    offset. The number of placements depends on the lengths that occur, not on the pieces.
    """
    placements: list[tuple[int, int, int, int, int]] = []
    open_at: dict[int, list[tuple[int, int]]] = {}  # free space: ranges of sequences
    used = 0
    large = sorted(((n, c) for n, c in counts.items() if n > capacity // 4), reverse=True)
    taken = {n: 0 for n in counts}

    if large:
        queues, sizes = _equal_groups(large, groups)
        left = [sum(c for _, c in queue) for queue in queues]
        for mix, times in _configurations(sizes, left, capacity):
            ranges = [(used, times, 0)]
            used += times
            for group in mix:
                filled = []
                for first, count, level in ranges:
                    while count:
                        length, rest = queues[group][-1]
                        now = min(rest, count)
                        placements.append((length, taken[length], now, first, level))
                        taken[length] += now
                        filled.append((first, now, level + length))
                        first, count = first + now, count - now
                        if now == rest:
                            queues[group].pop()
                        else:
                            queues[group][-1] = (length, rest - now)
                ranges = filled
            for first, count, level in ranges:
                open_at.setdefault(capacity - level, []).append((first, count))

    free = sorted(open_at)
    for length in sorted(counts, reverse=True):
        rest = counts[length] - taken[length]
        while rest:
            at = bisect_left(free, length)
            if at == len(free):
                space, first, count = capacity, used, -(-rest // (capacity // length))
                used += count
            else:
                space = free[at]
                first, count = open_at[space].pop()
                if not open_at[space]:
                    del open_at[space], free[at]
            each = min(space // length, rest)
            full = min(count, rest // each)
            for k in range(each):
                placements.append((length, taken[length], full, first, capacity - space + k * length))
                taken[length] += full
            rest -= each * full
            for room, begin, many in ((space - each * length, first, full), (space, first + full, count - full)):
                if many and room:
                    if room not in open_at:
                        insort(free, room)
                    open_at.setdefault(room, []).append((begin, many))
    return placements


def _equal_groups(large: list[tuple[int, int]], groups: int) -> tuple[list[list[tuple[int, int]]], list[int]]:
    """Lengths, largest first, in groups of equally many pieces; each group's largest length."""
    share = -(-sum(c for _, c in large) // groups)
    queues, sizes, room = [], [], 0
    for length, count in large:
        while count:
            if not room:
                queues.append([])
                sizes.append(length)
                room = share
            now = min(count, room)
            queues[-1].append((length, now))
            count, room = count - now, room - now
    return [queue[::-1] for queue in queues], sizes


def _configurations(sizes: list[int], left: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Whole numbers of sequences per configuration of up to three groups, from a linear program.

    Minimises the number of sequences that hold all rounded pieces (revised simplex), rounds
    down, and leaves the few pieces of the rounded-off parts to best fit.
    """
    mixes = [mix for k in (1, 2, 3) for mix in combinations_with_replacement(range(len(sizes)), k)
             if sum(sizes[g] for g in mix) <= capacity]
    table = np.zeros((len(sizes), len(mixes)))
    for column, mix in enumerate(mixes):
        for group in mix:
            table[group, column] += 1
    basis = list(range(len(sizes)))  # one group alone in each
    amounts = np.array(left, float)
    for _ in range(50 * len(sizes)):
        square = table[:, basis]
        prices = np.linalg.solve(square.T, np.ones(len(basis)))
        gains = prices @ table
        enter = int(gains.argmax())
        if gains[enter] <= 1 + 1e-9:
            break
        change = np.linalg.solve(square, table[:, enter])
        steps = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        leave = int(steps.argmin())
        amounts = np.maximum(amounts - steps[leave] * change, 0)
        amounts[leave] = steps[leave]
        basis[leave] = enter
    chosen = []
    left = list(left)
    for column, amount in sorted(zip(basis, amounts), key=lambda x: -len(mixes[x[0]])):
        mix = mixes[column]
        times = min(int(amount + 1e-6), *(left[g] // mix.count(g) for g in mix))
        if times:
            chosen.append((mix, times))
            for group in mix:
                left[group] -= times
    return chosen
