"""Near-duplicate documents: an exact similarity join on word shingles.

Two sets that share at least ``percent`` of their union differ in a bounded number of shingles.
Shingles are hashed into more segments than that bound, so similar documents agree on whole
segments (the pigeonhole principle). Each segment's hash is a key; documents that share a key
are compared exactly.

A few spare segments beyond the bound make similar documents share more keys than one. So each
document can do without its few most common keys, such as those of passages that many documents
quote: the rarest key that two similar documents share is never among them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from leasebook.llm.components import components
from leasebook.llm.texts import id_and_text, map_rows, mix, words_at
from leasebook.session import stage

SMALL = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Of each text, the sorted hashes of its distinct shingles; a shorter text is one shingle."""
    data = [text.encode() for text in texts]
    hashes, starts, _ = words_at(b"\n".join(data))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in data)])).tolist()
    runs = _runs(hashes, words)
    return [_distinct(runs[first:last - words + 1] if last - first >= words else _runs(hashes[first:last], last - first))
            for first, last in zip(bounds, bounds[1:])]


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words."""
    parts = [hashes[i:len(hashes) - size + 1 + i] for i in range(size)] if len(hashes) >= size else []
    return reduce(lambda left, right: mix(left * _STEP + right), parts, np.full(1, size, np.uint64)) if parts else hashes[:0]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _sets(batches, words: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and shingle sets, for texts of about a quarter of a megabyte at a time."""
    for batch in batches:
        ids, texts = (column.to_pylist() for column in batch.columns)
        first, size = 0, 0
        for at, text in enumerate(texts, 1):
            size += len(text)
            if size > 250_000 or at == len(texts):
                yield ids[first:at], shingle_sets(texts[first:at], words)
                first, size = at, 0


def sketch(found: np.ndarray) -> bytes:
    """A set's size, then one bit for each of four to eight classes a shingle: whether it holds an odd number of them."""
    classes = 1 << max(5, (4 * len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(classes - 1)).astype(np.int64), minlength=classes) & 1
    return np.uint32(len(found)).tobytes() + np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(left: bytes, right: bytes, percent: int) -> bool:
    """Whether two sketches allow similar sets: sets differ in at least one shingle for each bit that differs."""
    left, right = sorted((np.frombuffer(one, np.uint32) for one in (left, right)), key=len)
    folded = np.bitwise_xor.reduce(right[1:].reshape(-1, len(left) - 1))
    differing = int(np.bitwise_count(left[1:] ^ folded).sum())
    return differing * (100 + percent) <= (100 - percent) * (int(left[0]) + int(right[0]))


def spare(size: int | Column) -> int | Column:
    """How many keys more than one a document of so many shingles shares with any similar larger one."""
    return 3 + (size - size % 250) / 250


def segment_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the segments a document is looked up by.

    Segments of a small set would often be empty, and equal for that. Up to ``SMALL`` shingles,
    the first ones by hash are keys themselves: enough that similar sets share as many.

    Sizes fall into bands; a document also has keys in the next band if a larger partner may be
    there. It needs one full segment more than it may differ from its largest partner, and the spare:
    the first ones, so of two similar documents one has all its keys where the other looks, too.
    """
    size = len(found)
    if not size * (100 - percent) // percent:
        return np.zeros(0, np.uint64)  # only equal sets are similar
    small = found[:size - -(-size * percent // 100) + 1 + int(spare(size))]
    keys = [mix(small + _STEP)] if size * percent <= SMALL * 100 else []
    if size <= SMALL:
        return keys[0]
    width = -2 * math.log(percent / 100)
    band = int(math.log(size) / width)
    needed = size * (100 - percent) // percent + 1 + int(spare(size))
    for own in range(band, int(math.log(size * 100 / percent) / width + 1e-9) + 1):
        largest = int(math.exp((own + 1) * width) + 2)
        # Empty segments say nothing, so there are more segments than anyone needs, and only full ones count.
        segments = largest * (100 - percent) // percent + 1 + int(spare(largest))
        segments += int(3 * segments * math.exp(-largest / segments)) + 3  # three times those likely to be empty
        place = ((mix(found + np.uint64(own)) >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        sums = np.zeros(segments, np.uint64)
        np.add.at(sums, place.astype(np.int64), found)
        full = np.flatnonzero(np.bincount(place.astype(np.int64), minlength=segments))[:needed]
        keys.append(mix(sums[full] + mix((full.astype(np.uint64) + np.uint64(own << 32)) * _STEP)))
    return np.concatenate(keys)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar shingle sets: ``doc_id, n_shingles, component_id``.

    Documents are linked when their common shingles are at least ``percent`` percent of their
    union; ``component_id`` is the smallest ``doc_id`` reachable by links. Shingles are runs of
    ``words`` words, A-Z in lower case. A null or blank text has none and is linked with
    nothing. One row per input row. Rows are told apart by id and text, so all texts of a repeated
    or missing id are compared; a group without any id has a null ``component_id``. Texts may be of
    any length, other columns are ignored, and an empty table gives no rows.
    """
    rows = _members(docs, words, percent)
    least = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "component").select("doc_id", "n_shingles", "component_id")


def keep_first(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of :func:`near_duplicates`: that with the smallest ``doc_id``.

    A row without an id stays if its whole group has none. Texts without shingles are only
    dropped where id and text repeat.
    """
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    first = _members(docs, words, percent).groupBy("component").agg(F.min(order).alias("first")).select("first.row")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select(_row(F.col("doc_id").cast("long"), text), F.struct(*docs.columns).alias("document"))
    return whole.join(first, "row").dropDuplicates(["row"]).select("document.*")


def _row(doc_id: Column, text: Column) -> Column:
    """What tells a row from all others but its own copies."""
    return F.xxhash64(doc_id, text).alias("row")


def _members(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``row, doc_id, n_shingles, component`` of each input row; a component is the smallest ``row`` in it."""
    docs = id_and_text(docs)
    row = _row(F.col("doc_id"), F.col("text"))
    groups = _groups(docs.select(row.alias("doc_id"), "text"), words, percent) \
        .groupBy(F.col("doc_id").alias("row")).agg(
            F.min("n_shingles").alias("n_shingles"), F.min("component_id").alias("component"))
    return docs.select(row, "doc_id").join(groups, "row")


def _groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``doc_id, text``, whose ids are never null.

    Equal sets are settled by a hash of the set. Documents that share a key are first compared
    with one of them, the hub. Most copies link there; the others are looked up by the changes
    from the hub that they have in common.
    """
    def summary(batches):
        for ids, sets in _sets(batches, words):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(found) for found in sets], pa.int64()),
                 pa.array([int(mix(found).sum().astype(np.int64)) if len(found) else None for found in sets], pa.int64()),
                 pa.array([sketch(found) for found in sets], pa.binary())], ["doc_id", "n_shingles", "set_hash", "sketch"])

    def keys(batches):
        for ids, sets in _sets(batches, words):
            found = [segment_keys(shingles, percent) for shingles in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(ids, np.int64), [len(own) for own in found])),
                 pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "key"])

    sizes = stage(docs.mapInArrow(summary, "doc_id long, n_shingles long, set_hash long, sketch binary"), "sizes")
    sets = sizes.filter("set_hash is not null")
    first = sets.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first"))
    equal = sets.join(first, ["set_hash", "n_shingles"]).filter("doc_id <> first") \
        .select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    firsts = first.select(F.col("first").alias("doc_id"), F.col("n_shingles").alias("size"))
    sketches = sizes.join(firsts, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("sketch").alias("sketch"))

    held = docs.mapInArrow(keys, "doc_id long, key long")
    shared = held.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    own = Window.partitionBy("doc_id")
    # Leave out as many of the most common keys as the smallest similar partner shares to spare.
    rank = F.row_number().over(own.orderBy(F.desc("n"), "key"))
    rows = stage(held.join(shared, "key").join(firsts, "doc_id")
                 .withColumns({"rank": rank, "typical": F.count("*").over(own) / F.col("size")})
                 .filter(F.col("rank") > spare(F.floor(F.col("size") * percent / 100))).drop("rank", "n"), "keys")
    # The document with most keys in common with others is the likeliest original of its copies.
    hubs = rows.groupBy("key").agg(F.min(F.struct(-F.col("typical"), "doc_id")).alias("hub")).select("key", "hub.doc_id") \
        .withColumnRenamed("doc_id", "hub")
    texts = stage(docs.join(rows.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]), "texts")

    def compared(pairs: DataFrame, least: int) -> DataFrame:
        """The pairs ``a, b`` alike in at least ``least`` percent, whether they link, and ``b``'s changes from ``a``.

        Changes are the shingles that only one of the two has; they are left out where only links are sought.
        """
        def close():
            return lambda a, b, left, right: [(a, b)] if may_be_similar(left, right, least) else []

        def compare():
            def each(a, b, left, right):
                x, y = shingle_sets([left, right], words)
                both = len(np.intersect1d(x, y, assume_unique=True))
                every = len(x) + len(y) - both
                if 100 * both < least * every:
                    return []
                changes = np.setxor1d(x, y, assume_unique=True).view(np.int64).tolist() if least < percent else None
                return [(a, b, 100 * both >= percent * every, changes)]
            return each

        for table, column, test, schema in (
                (sketches, "sketch", close, "a long, b long"),
                (texts, "text", compare, "a long, b long, linked boolean, changes array<long>")):
            left = table.select(F.col("doc_id").alias("a"), F.col(column).alias("left"))
            right = table.select(F.col("doc_id").alias("b"), F.col(column).alias("right"))
            pairs = map_rows(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right"), test, schema)
        return pairs

    # Three times the distance of a link; a document beyond twice cannot link to one that links to the hub.
    around = max(0, 3 * percent - 200)
    sized = firsts.select(F.col("doc_id").alias("hub"), F.col("size").alias("hub_size"))
    stars = rows.join(hubs, "key").filter("doc_id <> hub").groupBy("hub", "doc_id", "size").count() \
        .join(sized, "hub").filter(_sizes_allow(around)).select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
    stars = stage(compared(stars, around), "stars")
    links = stars.filter("linked").select("a", "b")
    groups = components(links)

    # What is left: documents that share a key, and so a hub, but are not connected yet.
    rooted = firsts.join(groups, F.col("doc_id") == F.col("node"), "left") \
        .select("doc_id", "size", F.coalesce("root", "doc_id").alias("root"))
    near_hub = stars.select(F.col("a").alias("hub"), F.col("b").alias("doc_id"), "linked", "changes").join(rooted, "doc_id")
    pairs = _pairs_by_changes(near_hub, percent).unionByName(_pairs_by_keys(rows.join(hubs, "key"), near_hub, rooted, percent))
    found = compared(pairs.distinct(), percent).select("a", "b")
    groups = components(links.unionByName(found).unionByName(equal))
    return sizes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def _sizes_allow(percent: int) -> Column:
    """Whether sets of these two sizes can be alike in so many percent."""
    return F.least("size", "hub_size") * 100 >= F.greatest("size", "hub_size") * percent


def _pairs_by_changes(near_hub: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` near one hub that may link, though not both link to the hub.

    Two sets differ in the changes from the hub that they do not share. If they link, and one
    of them does not link to the hub, they share so many changes that one is among the rarest
    of both. So thousands of different rewrites of one text do not all meet each other.
    """
    apart = (100 - percent) / (100 + percent)
    open_hubs = near_hub.groupBy("hub").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("linked").alias("all")) \
        .filter("low < high and not all").select("hub")
    changed = stage(near_hub.join(open_hubs, "hub").select(
        "hub", "doc_id", "size", "root", "linked", F.size("changes").alias("n"), F.explode("changes").alias("change")), "changes")
    often = changed.groupBy("hub", "change").agg(F.count("*").alias("often")).filter("often > 1")
    own = Window.partitionBy("hub", "doc_id")
    # Changes that no other document has come first, without being kept.
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("often", "change"))
    shared = stage(changed.join(often, ["hub", "change"]).withColumn("place", place).drop("often"), "shared-changes")
    rare = shared.filter(F.col("place") <= F.col("n") - F.floor(F.col("n") * ((1 - apart) / 2) - 1e-6))
    other = shared.filter("not linked").select(
        "hub", "change", *(F.col(name).alias(f"other_{name}") for name in ("doc_id", "size", "root", "n", "place")))
    common = F.ceil((F.col("n") + F.col("other_n") - (F.col("size") + F.col("other_size")) * apart) / 2 - 1e-6)
    return rare.join(other, ["hub", "change"]) \
        .filter(F.col("root") != F.col("other_root")) \
        .filter((F.col("place") <= F.col("n") - common + 1) & (F.col("other_place") <= F.col("other_n") - common + 1)) \
        .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b"))


def _pairs_by_keys(rows: DataFrame, near_hub: DataFrame, rooted: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that share a key, where one is far from the key's hub and the other does not link to it."""
    loose = rows.filter("doc_id <> hub").select("key", "hub", "doc_id") \
        .join(near_hub.select("hub", "doc_id", "linked"), ["hub", "doc_id"], "left").filter("linked is null or not linked") \
        .join(rooted, "doc_id").select("key", "doc_id", "size", "root", F.col("linked").isNull().alias("far"))
    mixed = loose.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("far").alias("any")) \
        .filter("low < high and any").select("key")
    loose = stage(loose.join(mixed, "key"), "open")
    other = loose.select("key", F.col("doc_id").alias("hub"), F.col("size").alias("hub_size"),
                         F.col("root").alias("hub_root"), F.col("far").alias("hub_far"))
    return loose.filter("far").join(other, "key").filter("root <> hub_root and (doc_id < hub or not hub_far)") \
        .filter(_sizes_allow(percent)).select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
