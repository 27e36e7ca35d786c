"""Order-sensitive document fingerprints, computed with SQL functions only.

Order MinHash: of a text's word pairs, numbered by occurrence, the smallest hashes are chosen,
and hashed together in the order in which they stand in the text. Texts a few edits apart keep
most of these tuples; the same words in another order do not. In scripts without spaces, such as
Japanese or Thai, each letter counts as a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from leasebook.session import stage

WORD_END = r" |(?<=[^\x{0}-\x{DFF}])"  # a space, or any letter of the blocks from Thai on
PLACE_BITS = 31  # of a packed word pair, the rest is its hash; no string has more places
SLOT_BITS = 6


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """Up to 64 tuple hashes of a text, as an array of long.

    Each word pair becomes its hash followed by its place. Sorted, they fall into 64 slots by
    their first bits, and equal pairs stand in order of occurrence. The two smallest of each
    slot, put back in text order, make its tuple.
    """
    slot = lambda pair: F.shiftrightunsigned(pair, 64 - SLOT_BITS)
    place = lambda pair: pair.bitwiseAND(F.lit((1 << PLACE_BITS) - 1).cast("long"))
    high = lambda pair: F.shiftright(pair, PLACE_BITS)

    def pairs(words):
        return F.transform(words, lambda word, i: F.shiftleft(
            F.xxhash64(word, F.get(words, i + 1)), PLACE_BITS).bitwiseOR(i.cast("long")))

    def tuples(ordered):
        def smallest(pair, i):
            after = F.get(ordered, i + 1)
            alone = after.isNull() | (slot(after) != slot(pair))
            return F.when(
                (i == 0) | (slot(F.get(ordered, i - 1)) != slot(pair)),
                F.when(alone, F.xxhash64(high(pair)))
                .when(place(pair) < place(after), F.xxhash64(high(pair), high(after)))
                .otherwise(F.xxhash64(high(after), high(pair))))
        return F.filter(F.transform(ordered, smallest), lambda found: found.isNotNull())

    return _with(F.split(text, WORD_END), lambda words: _with(F.sort_array(pairs(words)), tuples))


def likeness(left: Column, right: Column) -> Column:
    """The share of slots in which two fingerprints agree, 0 to 1."""
    return F.size(F.array_intersect(left, right)) / F.greatest(F.size(F.array_distinct(left)),
                                                              F.size(F.array_distinct(right)))


def as_text(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda value: F.lpad(F.hex(value), 16, "0")), "")


def with_next(rows: DataFrame) -> DataFrame:
    """Add ``next``, the ``row`` that follows by descending ``doc_id``; the last is followed by the first.

    ``row`` tells rows apart and decides between equal ids; missing ids come last. Rows are dealt
    into ranges, and only the first row of each range is compared with other ranges.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.col("row").asc()]
    ranges = stage(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy("range").orderBy(*order)
    ranges = ranges.withColumns({"next": F.lead("row").over(inside), "place": F.row_number().over(inside)})
    firsts = ranges.filter("place = 1").select("range", F.col("row").alias("first"))
    over = Window.partitionBy(F.lit(0)).orderBy("range")
    whole = over.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(over), F.first("first").over(whole)).alias("first"))
    return ranges.join(firsts, "range").withColumn("next", F.coalesce("next", "first")).drop("range", "place", "first")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each whole text and an edited version of it.

    The edited text ends, instead of in its last third, in as much of the next document's
    start; the next document is the one with the next smaller ``doc_id``, and after the last
    comes the first. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``: the last two say how like the fingerprint is
    to that of the edited text and to that of the next document.

    One row per input row. A null text is empty; a null ``doc_id`` comes after all others;
    different texts of one id follow each other, and rows that repeat both count as one document.
    An empty table gives no rows, texts may be of any length, and other columns are ignored.

    Neighbours are found from ids and lengths. Of each text only the piece that its neighbour
    needs is sent on.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(F.col("doc_id").cast("long"), text).alias("row"))
    rows = docs.groupBy("row", "doc_id").agg(F.max(F.length("text")).alias("n_chars"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    links = stage(with_next(rows).select(F.col("next").alias("row"), F.struct("row", "doc_id", "n_chars", cut.alias("cut")).alias("before")), "neighbours")

    own = docs.select("row", "text", fingerprint(F.col("text")).alias("found"))
    pieces = own.join(links, "row").groupBy(F.col("before.row").alias("row")).agg(
        F.first("before").alias("before"), F.first(F.substring("text", F.lit(1), F.col("before.cut"))).alias("piece"), F.first("found").alias("next_found"))
    edited = own.join(pieces, "row").withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.col("before.n_chars") - F.col("before.cut")), "piece")) \
        .withColumn("edited_found", fingerprint(F.col("edited")))
    return edited.select(
        "before.doc_id", F.col("before.n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("found")).alias("fingerprint"), as_text(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next_found")).alias("near_next"))
