"""Find credentials in text: fixed patterns, and a conditional random field for the rest.

The linear-chain CRF tags every word of a text as the begin, the inside or the outside of a secret,
from its make-up, the words around it and the file it stands in. It learns from the patterns' own
finds, partly with their clues hidden, so it carries over to credentials of other forms.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F

from leasebook.llm.texts import SPACES, id_and_text, map_rows

# The patterns of each kind, and the least length of what they find.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")
HINTS = b"pass", b"pwd", b"secret", b"token", b"key", b"auth", b"bearer", b"credential", b"login"
BODY = re.compile(r"[A-Za-z0-9+/_.=~$-]+")
BEGIN, INSIDE, OUTSIDE = range(3)
STATES = 3
PIECE = 16  # words the field learns from at a time
DIGIT, UPPER, LOWER, SIGN, OTHER, BLANK = range(6)
_KIND = np.full(256, OTHER, np.uint8)
for _kind, _letters in ((DIGIT, b"0123456789"), (UPPER, bytes(range(65, 91))), (LOWER, bytes(range(97, 123))),
                        (SIGN, b"+/_.=~$-"), (BLANK, SPACES)):
    _KIND[list(_letters)] = _kind
SIZES = np.array([1, 13, 16, 7, 9, 2, 2, 2, 2, 4, 32, 4, 4, 64, 64])  # how many codes each feature has
_OFFSETS = np.cumsum(SIZES) - SIZES
# The features that tell of a telling word, an assignment or a quote before the word, and their codes amid plain words.
CLUES = {5: 0, 6: 0, 7: 0, 11: 1}

Span = tuple[str, int, int]
Weights = tuple[np.ndarray, np.ndarray]  # of each code and state; of each state after each other


def pattern_spans(text: str) -> list[Span]:
    """``kind, start, end`` of each pattern's matches, by start."""
    spans = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6] \
        if re.search("[:=]", text) else []
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return _sorted(spans)


def _sorted(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def parts_of(text: str) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a text as UTF-8, cut after ``=`` and ``:``: first bytes, ends, and a row of codes of each feature.

    Features are the word's size and make-up, what stands before and after it, and the kind of file.
    """
    data = text.encode()
    letters = np.frombuffer(b" " + data + b" ", np.uint8)
    kind = _KIND[letters]
    solid, sets = kind != BLANK, (letters == 61) | (letters == 58)
    begins = solid[1:] & ~(solid[:-1] & (~sets[:-1] | sets[1:]))
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | begins[1:])) + 1
    n = len(starts)
    if not n:
        return data, starts, ends, np.zeros((len(SIZES), 0), np.int64)
    kind = kind[1:]

    def count(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = np.append(0, np.cumsum(first + (second.astype(np.int64) << 31)))
        found = sums[ends] - sums[starts]
        return found & (1 << 31) - 1, found >> 31

    def having(places: np.ndarray | list[int], near: int = 1 << 31) -> np.ndarray:
        found, places = np.zeros(n, bool), np.asarray(places, np.int64)
        at = np.searchsorted(starts, places, "right") - 1
        found[at[places - starts[at] < near]] = True
        return found

    digits, upper = count(kind == DIGIT, kind == UPPER)
    lower, signs = count(kind == LOWER, kind == SIGN)
    turns, _ = count(np.append(False, kind[1:] != kind[:-1]), np.zeros(len(kind), bool))
    size, low = digits + upper + lower + signs, data.lower()
    hints = [at for hint in HINTS for at in _places(low, hint)]
    hint, own = having(hints), having(hints, 12)
    hint = own | np.append(False, hint[:-1]) | np.append([False] * 2, hint[:-2])[:n]
    shape = np.where(upper + lower == ends - starts, 1, np.where(digits == ends - starts, 2, 3))
    body = np.maximum(size, 1)
    make_up = (digits > 0) + 2 * (upper > 0) + 4 * (lower > 0) + 8 * (signs > 0)
    first = letters[1:][starts]
    codes = [np.zeros(n, np.int64), np.minimum(size // 4, 12), make_up, np.minimum(turns // 3, 6), 8 * digits // body,
             hint, np.append(False, sets[1:-1][ends[:-1] - 1]), (first == 34) | (first == 39),
             having([*_places(data, b"@"), *_places(data, b"//")]), 2 * (size >= 16) + (turns >= 5),
             make_up + 16 * (size >= 10), np.append(0, shape[:-1]), np.append(shape[1:], 0),
             np.full(n, int((digits > 0).sum()).bit_length()), np.full(n, (data.count(b"=") + data.count(b"{")).bit_length())]
    return data, starts, ends, np.array(codes, np.int64) + _OFFSETS[:, None]


def _places(data: bytes, part: bytes) -> Iterator[int]:
    at = data.find(part)
    while at >= 0:
        yield at
        at = data.find(part, at + 1)


def decode(weights: Weights, codes: np.ndarray) -> list[int]:
    """The most probable tags of a text's words (Viterbi)."""
    of_code, moves = weights
    emissions = np.zeros((codes.shape[1], STATES))
    for row in codes:
        emissions += of_code[row]
    (bb, bi, bo), (ib, ii, io), (ob, _, oo) = moves.tolist()
    begin, inside, outside, steps = -1e9, -1e9, 0.0, []
    for at_begin, at_inside, at_outside in emissions.tolist():
        to_begin, from_begin = outside + ob, OUTSIDE
        if begin + bb > to_begin:
            to_begin, from_begin = begin + bb, BEGIN
        if inside + ib > to_begin:
            to_begin, from_begin = inside + ib, INSIDE
        to_inside, from_inside = (begin + bi, BEGIN) if begin + bi > inside + ii else (inside + ii, INSIDE)
        to_outside, from_outside = outside + oo, OUTSIDE
        if begin + bo > to_outside:
            to_outside, from_outside = begin + bo, BEGIN
        if inside + io > to_outside:
            to_outside, from_outside = inside + io, INSIDE
        begin, inside, outside = to_begin + at_begin, to_inside + at_inside, to_outside + at_outside
        steps.append((from_begin, from_inside, from_outside))
    tags, tag = [], int(np.argmax([begin, inside, outside]))
    for step in reversed(steps):
        tags.append(tag)
        tag = step[tag]
    return tags[::-1]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


# A secret's inside follows its begin or inside only.
_ALLOWED = np.array([[0, 0, 0], [0, 0, 0], [0, -1e9, 0]], float)


def train(codes: np.ndarray, tags: np.ndarray, steps: int = 120, rate: float = 0.1) -> Weights:
    """Fit the field to pieces of ``PIECE`` words by ascent of the tags' likelihood (forward-backward, Adam).

    ``codes`` has a row of features of each word of each piece; words missing at a piece's end have the tag -1.
    """
    real = (tags >= 0)[..., None]
    truth = np.where(real, np.eye(STATES)[tags], 0)
    pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    size = int(SIZES.sum())
    weights, first, second = (np.zeros((size + STATES, STATES)) for _ in range(3))
    for step in range(1, steps + 1):
        moves = _ALLOWED + weights[size:]
        emissions = np.where(real, sum(weights[codes[..., k]] for k in range(codes.shape[-1])), 0)
        ahead, back = [emissions[:, 0] + _ALLOWED[OUTSIDE]], [np.zeros((len(tags), STATES))]
        for at in range(1, PIECE):
            on = _log_sum(ahead[-1][:, :, None] + moves, 1) + emissions[:, at]
            ahead.append(np.where(real[:, at], on, ahead[-1]))
            on = _log_sum(moves + (emissions[:, -at] + back[-1])[:, None], 2)
            back.append(np.where(real[:, -at], on, back[-1]))
        back.reverse()
        total = _log_sum(ahead[-1], 1)
        error = np.where(real, truth - np.exp(np.stack(ahead, 1) + np.stack(back, 1) - total[:, None, None]), 0)
        slope = np.zeros_like(weights)
        for state in range(STATES):
            slope[:size, state] = np.bincount(codes.ravel(), np.repeat(error[..., state].ravel(), codes.shape[-1]), size)
        slope[size:] = pairs
        for at in range(1, PIECE):
            both = ahead[at - 1][:, :, None] + moves + (emissions[:, at] + back[at] - total[:, None])[:, None]
            slope[size:] -= (np.exp(both) * real[:, at, None]).sum(0)
        slope = slope / len(tags) - 1e-4 * weights
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        weights += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights[:size], _ALLOWED + weights[size:]


def _lessons(text: str, plain: bool) -> Iterator[tuple[bool, list[int], list[int]]]:
    """Pieces of a text, tagged by what the patterns find: one without a secret, or all with one.

    Of an assignment only the value is tagged. What led the pattern to it is hidden in a second
    copy of the piece, for the field to learn what credentials look like elsewhere.
    """
    spans = pattern_spans(text)
    if not plain and not spans:
        return
    data, starts, ends, codes = parts_of(text)
    tags = np.full(len(starts), OUTSIDE)
    chars = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1
    for kind, start, end in spans:
        if kind == "assign":
            start = ASSIGNED.match(text, start).start(2)
        first, last = np.searchsorted(chars, [start, end])
        held = slice(np.searchsorted(ends, first, "right"), np.searchsorted(starts, last))
        tags[held] = INSIDE
        tags[held][:1] = BEGIN
    pieces = [slice(at, at + PIECE) for at in range(0, len(tags), PIECE)]
    if plain:
        pieces = [at for at in pieces if (tags[at] == OUTSIDE).all()]
        for at in pieces and [pieces[zlib.crc32(data) % len(pieces)]]:
            yield codes[:, at].T.ravel().tolist(), tags[at].tolist()
        return
    for at in pieces:
        some, own = codes[:, at], tags[at].copy()
        own[:1] = np.where(own[:1] == INSIDE, BEGIN, own[:1])
        if (own != OUTSIDE).any():
            hidden = some.copy()
            for clue, code in CLUES.items():
                hidden[clue] = np.where(own != OUTSIDE, _OFFSETS[clue] + code, hidden[clue])
            yield from ((of.T.ravel().tolist(), own.tolist()) for of in (some, hidden))


def find_secrets(docs: DataFrame, max_examples: int = 1_500) -> DataFrame:
    """All secrets of every whole text: ``doc_id, n_assign, n_access, n_hex, base, spans``.

    ``base`` lists what the patterns find and ``spans`` adds the field's own finds (kind
    ``tagged``), as ``kind:start:end`` in code points. The field is trained on at most
    ``max_examples`` short pieces of text with a secret and as many without, those with the smallest
    hashes; it tags every word of every text. Null texts are empty and hold nothing. One row per input row,
    repeated or not; other columns are ignored. Without examples only the patterns count.
    """
    docs = id_and_text(docs)

    def lessons(some: DataFrame, plain: bool) -> DataFrame:
        found = map_rows(some.select("text"), lambda: lambda text: _lessons(text, plain), "codes array<int>, tags array<int>")
        return found.orderBy(F.xxhash64("codes"), "codes", "tags").limit(max_examples)

    # Plain pieces come from as many texts, chosen by hash before any is read closely.
    place = F.xxhash64("text")
    last = docs.select(place.alias("place")).orderBy("place").limit(max_examples).agg(F.max("place")).first()[0]
    secret = lessons(docs, plain=False).collect()
    chosen = secret + lessons(docs.filter(place <= F.lit(last)), plain=True).collect() if secret else []
    weights = None
    if chosen:
        codes, tags = np.zeros((len(chosen), PIECE, len(SIZES)), np.int64), np.full((len(chosen), PIECE), -1)
        for at, row in enumerate(chosen):
            tags[at, :len(row.tags)] = row.tags
            codes[at, :len(row.tags)] = np.reshape(row.codes, (-1, len(SIZES)))
        weights = train(codes, tags)

    def search():
        def each(doc_id, text):
            base = pattern_spans(text)
            more = [span for span in (tagged_spans(weights, text) if weights else [])
                    if not any(b[1] < span[2] and span[1] < b[2] for b in base)]
            n = [sum(span[0] == kind for span in base) for kind in KINDS[:3]]
            return [(doc_id, *n, as_text(base), as_text(_sorted(base + more)))]
        return each

    return map_rows(docs, search, "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string")


def tagged_spans(weights: Weights, text: str) -> list[Span]:
    """What the field finds in a text, without the signs around it."""
    data, starts, ends, codes = parts_of(text)
    tags = decode(weights, codes)
    held = [at for at, tag in enumerate(tags) if tag != OUTSIDE]
    if not held:
        return []
    chars = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))
    found: list[Span] = []
    for at in held:
        word = data[starts[at]:ends[at]].decode()
        body = max(BODY.finditer(word), key=lambda m: m.end() - m.start(), default=None)
        if not body:
            continue
        start, end = (int(chars[starts[at]]) + place for place in body.span())
        if tags[at] == INSIDE and found and tags[at - 1] != OUTSIDE:
            found[-1] = ("tagged", found[-1][1], end)
        else:
            found.append(("tagged", start, end))
    return found
