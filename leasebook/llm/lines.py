"""Line deduplication: drop lines that recur across documents, keep one copy of each."""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from leasebook.llm.texts import SPACES, id_and_text, map_rows


def _key(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit hash of a normalised line; None for a line too short to judge."""
    line = line.strip(SPACES)
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def _dropped_keys(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``at, drops``: the hashes of the lines that each document loses."""
    def keys():
        def each(doc_id, text):
            found = {_key(line, min_chars) for line in text.encode().split(b"\n")} - {None}
            return [(doc_id, key) for key in found]
        return each

    held = map_rows(id_and_text(docs), keys, "doc_id long, key binary").select(_place("doc_id"), "key")
    common = held.groupBy("key").agg(F.countDistinct("at").alias("n"), F.max("at").alias("keeper")) \
        .filter(F.col("n") >= min_docs)
    return held.join(common, "key").filter("at <> keeper").groupBy("at").agg(F.collect_set("key").alias("drops"))


def _place(doc_id: str | Column) -> Column:
    """A document's place among the others; a null id comes first."""
    return F.coalesce(doc_id, F.lit(-2**63)).alias("at")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents, but for the largest ``doc_id``.

    Lines are compared without ASCII blanks at either end and with A-Z in lower case; those
    under ``min_chars`` characters always stay. Returns the rows as they came in a struct
    ``document``, with ``text`` (the kept lines in their order), ``n_lines`` and ``n_dropped``
    beside it, so no column name can clash. A null or empty text is one empty line. Repeated
    rows of one ``doc_id`` count as one document; a null ``doc_id`` is one document that comes
    before all others. An empty table gives no rows.

    Counting is a plain aggregate, so a line shared by a third of all documents is summed
    where it is read. Only the hashes to drop travel back to the documents.
    """
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rebuild(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, drops):
            lines = text.encode().split(b"\n")
            keys = set() if keys is None else set(keys)
            kept = [line for line in lines if _key(line, min_chars) not in keys] if keys else lines
            rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    whole = docs.select(_place(F.col("doc_id").cast("long")), F.struct(*docs.columns).alias("document"))
    return whole.join(_dropped_keys(docs, min_chars, min_docs), "at", "left").select(
        "document", rebuild(F.coalesce("document.text", F.lit("")), "drops").alias("kept")).select("document", "kept.*")
