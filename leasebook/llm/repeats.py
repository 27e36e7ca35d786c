"""Remove long repeated strings, wherever they start, by prefix-free parsing.

A rolling hash picks an anchor in every string of ``length`` bytes: its smallest short gram.
The strings that share an anchor overlap in one phrase, so texts are parsed into phrases that
depend on content alone, and equal strings lie at equal places around equal anchors. The
dictionary of distinct phrases settles most of it: all strings of a phrase that occurs twice
are repeated. Only phrases that share an anchor with a different phrase, at the edges of
repeated passages, are compared string by string, sorted by hash within their group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from leasebook.llm.texts import byte_values, id_and_text, map_rows, range_hashes
from leasebook.session import stage

GRAM = 32
PLACE_BITS = np.uint64(28)
LARGE_GROUP = 5_000


def phrases(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, phrase hash, and the first and last start of the strings of each phrase."""
    n = len(text) - length + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 4
    hashes = range_hashes(byte_values(np.frombuffer(text, np.uint8)))
    places = np.arange(len(text) - GRAM + 1)
    grams = hashes(places, places + GRAM)
    order = grams >> PLACE_BITS << PLACE_BITS | places.astype(np.uint64)
    # Smallest of each window, from minima of blocks read forwards and backwards.
    width = length - GRAM + 1
    blocks = np.full(-(-len(order) // width) * width, ~np.uint64(0))
    blocks[:len(order)] = order
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    anchor = np.minimum(back[:n], ahead[width - 1:width - 1 + n])
    first = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
    last = np.append(first[1:], n) - 1
    place = (anchor[first] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    return grams[place].view(np.int64), hashes(first, last + length).view(np.int64), first, last


def _repeated(rows: list[tuple], length: int) -> list[tuple[int, int, int, int]]:
    """``doc_id, version, first, last`` of the string starts in open phrases that occur twice among ``rows``."""
    text = np.frombuffer(b"".join(row[-1] for row in rows), np.uint8)
    sizes = np.array([len(row[-1]) for row in rows])
    strings = sizes - length + 1
    owner = np.repeat(np.arange(len(rows)), strings)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    starts = np.repeat(np.cumsum(sizes) - sizes, strings) + inside
    _, which, times = np.unique(range_hashes(byte_values(text))(starts, starts + length),
                                return_inverse=True, return_counts=True)
    is_open = np.array([row[1] for row in rows], bool)
    hit = np.flatnonzero((times[which] > 1) & is_open[owner])
    new = np.flatnonzero((np.diff(hit, prepend=-2) > 1) | (np.diff(owner[hit], prepend=-1) != 0))
    return [(*rows[owner[a]][2:4], rows[owner[a]][4] + int(inside[a]), rows[owner[b]][4] + int(inside[b]))
            for a, b in zip(hit[new], hit[np.append(new[1:], len(hit)) - 1])] if len(hit) else []


def drop_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: sizes in UTF-8 bytes, maximal removed
    runs, and the remaining bytes. Strings are judged on the input; they may overlap, and never
    cross documents. One row per input row. A null or short text loses nothing. Rows that repeat
    a ``doc_id`` with its text are copies of each other; rows that share a ``doc_id``, or have
    none, but differ in text are documents of their own. Other columns are ignored.

    Groups of more than ``LARGE_GROUP`` phrases around one anchor are not compared in one task:
    their strings are counted by hash across the cluster.
    """
    docs = id_and_text(docs).select(F.coalesce("doc_id", F.lit(-2**63)).alias("doc_id"),
                                    F.xxhash64("text").alias("version"), "text")
    row = ["doc_id", "version"]

    def parse():
        def each(doc_id, version, text):
            gram, phrase, first, last = (column.tolist() for column in phrases(text.encode(), length))
            return zip(gram, phrase, [doc_id] * len(gram), [version] * len(gram), first, last)
        return each

    parsed = map_rows(docs, parse, "gram long, phrase long, doc_id long, version long, first int, last int",
                      rows_per_batch=100_000)
    dictionary = stage(parsed.groupBy("gram", "phrase").agg(
        F.count("*").alias("n"), F.min(F.struct(*row, "first", "last")).alias("at")), "dictionary")
    twice = parsed.join(dictionary.filter("n > 1").select("gram", "phrase"), ["gram", "phrase"]) \
        .select(*row, "first", "last")

    shared = dictionary.groupBy("gram").agg(F.count("*").alias("m")).filter("m > 1")
    wanted = dictionary.join(shared, "gram").select(
        "at.doc_id", "at.version", F.struct("gram", F.expr("n = 1").alias("open"), F.expr(f"m > {LARGE_GROUP}").alias("large"),
                              "at.first", "at.last").alias("phrase")) \
        .groupBy(row).agg(F.collect_list("phrase").alias("phrases"))

    def cut():
        def each(doc_id, version, text, wanted):
            text = text.encode()
            for phrase in wanted:
                yield (phrase["gram"], phrase["open"], doc_id, version, phrase["first"], phrase["large"],
                       text[phrase["first"]:phrase["last"] + length])
        return each

    edges = stage(map_rows(docs.dropDuplicates(row).join(wanted, row), cut,
                           "gram long, open boolean, doc_id long, version long, first int, large boolean, text binary"),
                  "edges")
    ranges = "doc_id long, version long, first int, last int"

    def compare(batches):
        held: list[tuple] = []
        for batch in batches:
            held.extend(zip(*(column.to_pylist() for column in batch.columns)))
            end = next((at for at in range(len(held) - 1, 0, -1) if held[at][0] != held[at - 1][0]), 0)
            if end:
                yield from _ranges(_repeated(held[:end], length))
                held = held[end:]
        if held:
            yield from _ranges(_repeated(held, length))

    columns = ["gram", "open", *row, "first", "text"]
    small = edges.filter("not large").select(columns).repartition("gram").sortWithinPartitions("gram") \
        .mapInArrow(compare, ranges)

    def strings():
        def each(is_open, doc_id, version, first, text):
            starts = np.arange(len(text) - length + 1)
            hashes = range_hashes(byte_values(np.frombuffer(text, np.uint8)))(starts, starts + length)
            return [(value, is_open, doc_id, version, first + at) for at, value in enumerate(hashes.view(np.int64).tolist())]
        return each

    exploded = map_rows(edges.filter("large").select("open", *row, "first", "text"), strings,
                        "string long, open boolean, doc_id long, version long, first int", rows_per_batch=100_000)
    often = exploded.groupBy("string").count().filter("count > 1").select("string")
    large = exploded.filter("open").join(often, "string").select(*row, "first", F.col("first").alias("last"))

    removed = twice.unionByName(small).unionByName(large).groupBy(row).agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    def remove():
        def each(doc_id, version, text, firsts, lasts):
            data = np.frombuffer(text.encode(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            if firsts:
                np.add.at(edge, firsts, 1)
                np.add.at(edge, np.array(lasts) + length, -1)
            gone = np.cumsum(edge[:-1]) > 0
            return [(None if doc_id == -2**63 else doc_id, len(data), int(gone.sum()),
                     int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes())]
        return each

    return map_rows(docs.join(removed, row, "left"), remove,
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", rows_per_batch=2_000)


def _ranges(rows: list[tuple[int, int, int, int]]):
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
            ["doc_id", "version", "first", "last"])
