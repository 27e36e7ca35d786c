"""Find stretches of a text that repeat themselves, such as a phrase said over and over.

A run is a stretch of words with a period: words that far apart are the same. Many documents are
compressed together into one grammar by Re-Pair, which gives each pair of neighbours that recurs
a name. A run lies across the middle of the smallest named piece that holds it, so each name is
searched once, around its middle, and what is found there holds wherever the name stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leasebook.llm.texts import id_and_text, mix

BATCH_WORDS = 1 << 19  # documents compressed together; one longer document is compressed alone
_PRIME = np.uint64(2**61 - 1)
_BASE = 0x1D0F3B5A97C2E461


def periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """All runs of each document, and its text without the repeats.

    A run has a smallest period, at least two periods and ``min_words`` words (8 or more), and ends
    where the next word breaks the period. Words are whatever stands between ASCII blanks, compared exactly.
    Returns ``doc_id, runs, text``, one row per input row: ``runs`` has ``start, length, period``
    in words, ordered by start and period; ``text`` has the words that are in the first period of
    every run that holds them, joined by single spaces.

    A null, empty or blank text has no runs and an empty text. Whole texts are searched, in memory
    proportional to the longest document; ids may be null or repeated, other columns are ignored,
    and an empty table gives no rows.
    """
    if min_words < 8:
        raise ValueError("runs of under 8 words cannot be told from three words that recur")
    schema = "doc_id long, runs array<struct<start long, length long, period long>>, text string"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words, n = [], [], 0
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids.append(doc_id)
                words.append(text.encode().split())
                n += len(words[-1])
                if n >= BATCH_WORDS:
                    yield _answer(ids, words, min_words)
                    ids, words, n = [], [], 0
            if ids:
                yield _answer(ids, words, min_words)

    return id_and_text(docs).mapInArrow(find, schema)


def _answer(ids: list[int | None], docs: list[list[bytes]], min_words: int) -> pa.RecordBatch:
    starts, ends, periods = find_runs(docs, min_words)
    firsts = np.array([0, *accumulate(len(words) + 1 for words in docs)])
    drops = np.zeros(firsts[-1] + 1, np.int64)
    np.add.at(drops, starts + periods, 1)
    np.add.at(drops, ends, -1)
    dropped = np.cumsum(drops) > 0
    texts = []
    for words, first in zip(docs, firsts):
        gone = dropped[first:first + len(words)]
        texts.append(b" ".join([word for word, out in zip(words, gone.tolist()) if not out] if gone.any() else words))
    owner = np.searchsorted(firsts, starts, "right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in (starts - firsts[owner], ends - starts, periods)],
        ["start", "length", "period"])
    offsets = pa.array(np.searchsorted(owner, np.arange(len(docs) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(offsets, runs),
         pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])


def find_runs(docs: list[list[bytes]], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, ordered by start and period.

    Places count through all documents, with one place between two of them.
    """
    names: dict[bytes, int] = {}
    ids = []
    for words in docs:
        ids += [names.setdefault(word, len(names)) for word in words]
        ids.append(-1)
    word = np.array(ids, np.int64)
    breaks = np.flatnonzero(word < 0)
    word[breaks] = len(names) + np.arange(len(breaks))  # no two alike, so nothing matches across documents

    grammar = Grammar(word)
    same = _Matches(word)
    long_names = np.flatnonzero(grammar.size >= min_words)
    long_names = long_names[long_names >= grammar.terminals]
    left = grammar.first[long_names]
    found = _across(same, left, left + grammar.size[grammar.left[long_names - grammar.terminals]],
                    left + grammar.size[long_names], min_words)
    named = [grammar.everywhere(long_names[found[0]], found[1] - left[found[0]], found[2] - left[found[0]], found[3])]

    # What has no name: halves of ever longer pieces of a document.
    start = grammar.start
    own = np.searchsorted(breaks, start)
    edge = np.flatnonzero(np.isin(start, breaks, assume_unique=True))
    start, own = np.delete(start, edge), np.delete(own, edge)
    while len(start):
        nth = np.arange(len(start)) - np.searchsorted(own, own)
        second = np.flatnonzero(nth % 2 == 1)
        if not len(second):
            break
        after = np.append(start, 0)[second + 1]
        last = np.append(own, -1)[second + 1] != own[second]
        end = np.where(last, breaks[own[second]], after)
        wide = end - start[second - 1] >= min_words
        named.append(_across(same, start[second - 1][wide], start[second][wide], end[wide], min_words)[1:])
        start, own = start[nth % 2 == 0], own[nth % 2 == 0]

    starts, ends, periods = (np.concatenate(columns) for columns in zip(*named))
    # Inside a name, a run may have been cut off at the name's edge: the whole run was found elsewhere.
    whole = (starts == 0) | (word[starts - 1] != word[starts - 1 + periods])
    whole &= word[ends] != word[ends - periods]
    starts, ends, periods = starts[whole], ends[whole], periods[whole]
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    # A run also has the multiples of its period; the smallest counts.
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 0) | (np.diff(ends) != 0)
    starts, ends, periods = starts[new], ends[new], periods[new]
    order = np.lexsort((periods, starts))
    return starts[order], ends[order], periods[order]


class Grammar:
    """A sequence of numbers, compressed by Re-Pair.

    In each round the pairs that occur most often around their place are replaced by new names,
    until no pair of neighbours occurs twice. ``left`` and ``right`` hold what each new name stands
    for, ``size`` its length and ``first`` a place where it stands; ``names`` and ``start`` are the
    compressed sequence and the places of its names.
    """

    def __init__(self, values: np.ndarray):
        self.terminals = int(values.max()) + 1
        names, start = values, np.arange(len(values))
        sizes, lefts, rights, firsts = [np.ones(self.terminals, np.int64)], [], [], [np.zeros(self.terminals, np.int64)]
        self.rounds = [self.terminals]
        live = np.arange(len(values) - 1)  # places whose pair may occur twice
        while len(live):
            code = names[live] << 32 | names[live + 1]
            order = np.argsort(code)
            ordered = code[order]
            new = np.ones(len(code), bool)
            new[1:] = ordered[1:] != ordered[:-1]
            bounds = np.append(np.flatnonzero(new), len(code))
            count = np.zeros(len(code), np.int64)
            count[order] = np.repeat(np.diff(bounds), np.diff(bounds))
            live, code, count = live[count > 1], code[count > 1], count[count > 1]
            if not len(live):
                break
            # Ties go to a random order of the pairs, else equal passages would shrink by one pair a round.
            weight = np.zeros(len(names) + 1, np.uint64)
            weight[live + 1] = np.minimum(count, 2**16 - 1).astype(np.uint64) << np.uint64(47) \
                | mix(code.astype(np.uint64)) >> np.uint64(17)
            best = (weight[live + 1] >= weight[live]) & (weight[live + 1] >= weight[live + 2])
            chosen, pair = live[best], code[best]
            # Neighbours can only tie in a row of one name: there, take every second.
            head = np.ones(len(chosen), bool)
            head[1:] = np.diff(chosen) != 1
            nth = np.arange(len(chosen)) - np.maximum.accumulate(np.where(head, np.arange(len(chosen)), 0))
            chosen, pair = chosen[nth % 2 == 0], pair[nth % 2 == 0]

            rules, at, name = np.unique(pair, return_index=True, return_inverse=True)
            size = np.concatenate(sizes) if len(sizes) > 1 else sizes[0]
            lefts.append(rules >> 32)
            rights.append(rules & 0xFFFFFFFF)
            sizes = [size, size[lefts[-1]] + size[rights[-1]]]
            firsts.append(start[chosen[at]])
            names = names.copy()
            names[chosen] = self.rounds[-1] + name
            self.rounds.append(self.rounds[-1] + len(rules))
            again = np.zeros(len(names), bool)
            again[live] = True
            again[chosen] = True
            again[chosen[chosen > 0] - 1] = True
            stays = np.ones(len(names), bool)
            stays[chosen + 1] = False
            names, start = names[stays], start[stays]
            live = np.flatnonzero(again[stays][:-1])
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        self.names, self.start = names, start
        self.size, self.first, self.left, self.right = join(sizes), join(firsts), join(lefts), join(rights)

    def everywhere(self, name: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                   values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges inside names, at all places where the names stand, each with its value."""
        order = np.argsort(name, kind="stable")
        name, starts, ends, values = name[order], starts[order], ends[order], values[order]
        holds = np.zeros(len(self.size), bool)
        holds[name] = True
        for low, high in zip(self.rounds, self.rounds[1:]):
            rule = slice(low - self.terminals, high - self.terminals)
            holds[low:high] |= holds[self.left[rule]] | holds[self.right[rule]]
        parts = []
        at, place = self.names[holds[self.names]], self.start[holds[self.names]]
        while len(at):
            low, high = np.searchsorted(name, at), np.searchsorted(name, at, "right")
            which, item = _spread(low, high)
            parts.append((starts[item] + place[which], ends[item] + place[which], values[item]))
            rule = at - self.terminals
            at, place = np.concatenate([self.left[rule], self.right[rule]]), \
                np.concatenate([place, place + self.size[self.left[rule]]])
            inner = holds[at]
            at, place = at[inner], place[inner]
        empty = np.zeros(0, np.int64)
        return tuple(np.concatenate(column) for column in zip(*parts)) if parts else (empty, empty, empty)


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each number of each range ``low`` to ``high``, after the index of its range."""
    n = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(n)), n)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + low[which]


def _across(same: "_Matches", left: np.ndarray, middle: np.ndarray, right: np.ndarray,
            min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs across the middles of pieces: the index of the piece, start, end and period.

    A run of 8 words and two periods across a middle has, one period on or back, the three words
    again that start or the three that end with the last one before the middle. So periods come
    from where those recur.
    """
    piece, x, y = [], [], []
    for start in (middle - 1, middle - 3):
        which, other = same.triples(start, left, right)
        piece.append(which)
        x.append(np.minimum(start[which], other))
        y.append(np.maximum(start[which], other))
    piece, x, y = np.concatenate(piece), np.concatenate(x), np.concatenate(y)
    near = 2 * (y - x) <= right[piece] - left[piece]
    piece, x, y = piece[near], x[near], y[near]
    start = x - same.length(x, y, x - left[piece], back=True)
    end = y + same.length(x, y, right[piece] - y)
    run = end - start >= np.maximum(min_words, 2 * (y - x))
    return piece[run], start[run], end[run], (y - x)[run]


class _Matches:
    """Where parts of a sequence are alike."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        spread = mix(values.astype(np.uint64) + np.uint64(1))
        triple = mix(mix(spread[:-2] + np.uint64(1)) ^ spread[1:-1]) ^ spread[2:] if n > 2 else spread[:0]
        order = np.argsort(triple, kind="stable")
        group = np.zeros(len(order), np.int64)
        np.cumsum(triple[order][1:] != triple[order][:-1], out=group[1:])
        self.n, self.group = n, np.zeros(len(order), np.int64)
        self.group[order] = group
        self.places, self.keys = order, group * n + order
        self.repeats = np.bincount(group, minlength=1) > 1
        self.powers = _powers(n + 1)
        terms = _times(spread % _PRIME, self.powers[:n])
        # Sums of the upper and lower halves stay below 2**64.
        high, low = np.cumsum(terms >> np.uint64(31)), np.cumsum(terms & np.uint64(2**31 - 1))
        self.sums = np.zeros(n + 1, np.uint64)
        self.sums[1:] = (_times(high % _PRIME, np.full(1, 2**31, np.uint64)) + low % _PRIME) % _PRIME

    def triples(self, start: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Other places, between ``left`` and ``right``, of the three values at ``start``."""
        fits = np.flatnonzero((start >= left) & (start + 3 <= right))
        fits = fits[self.repeats[self.group[start[fits]]]]
        group = self.group[start[fits]] * self.n
        which, item = _spread(np.searchsorted(self.keys, group + left[fits]),
                              np.searchsorted(self.keys, group + right[fits] - 2))
        which, other = fits[which], self.places[item]
        differs = other != start[which]
        return which[differs], other[differs]

    def length(self, x: np.ndarray, y: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many values from ``x`` and ``y`` on, or before them, are alike, ``most`` at most."""
        low, high = np.zeros(len(x), np.int64), most.copy()
        shift = self.powers[y - x]
        for _ in range(int(most.max(initial=0)).bit_length()):
            half = (low + high + 1) // 2
            a, b = (x - half, y - half) if back else (x, y)
            first = (self.sums[a + half] + _PRIME - self.sums[a]) % _PRIME
            second = (self.sums[b + half] + _PRIME - self.sums[b]) % _PRIME
            alike = _times(first, shift) == second
            low, high = np.where(alike, half, low), np.where(alike, high, half - 1)
        return low


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo 2**61 - 1, from halves that fit into 64 bits."""
    low, shift = np.uint64(2**31 - 1), np.uint64(31)
    a1, a0, b1, b0 = a >> shift, a & low, b >> shift, b & low
    middle = a1 * b0 + a0 * b1
    total = np.uint64(2) * a1 * b1 + (middle >> np.uint64(30)) \
        + ((middle & np.uint64(2**30 - 1)) << shift) + a0 * b0
    return total % _PRIME


_POWERS = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base, modulo 2**61 - 1."""
    global _POWERS
    while len(_POWERS) < n:
        _POWERS = np.concatenate([_POWERS, _times(_POWERS, np.full(1, pow(_BASE, len(_POWERS), 2**61 - 1), np.uint64))])
    return _POWERS[:n]
