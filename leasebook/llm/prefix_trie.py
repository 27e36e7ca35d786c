"""Merge conversations that start alike into a trie and total what sharing their turns saves.

A node stands for a sequence of first turns. Totals over subtrees are rolled up in bands of
depths: inside a band every node adds to all its ancestors at once, then the bands' top nodes
pass their finished totals up, one band after another. With bands as high as the square root of
the greatest depth, both the steps and the rows stay few however long conversations get.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window, functions as F

from leasebook.session import stage

WORD = r"[^\x20\x09-\x0D]+"


def _digest(*columns: Column) -> Column:
    """128 bits as two numbers, which can be combined by exclusive or."""
    return F.struct(F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low"))


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, depth, words, last, key``: a row for each conversation and number of first turns.

    ``words`` counts those of the last of these turns, ``last`` marks the whole conversation, and
    equal sequences have equal keys: each turn is hashed with its place, so a key takes one pass
    and no conversation is gathered. See :func:`prefix_trie` for how turns are ordered.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")) \
        .filter("conv_id is not null") \
        .select("conv_id", "turn", _digest(F.col("role"), F.col("text")).alias("said"),
                F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    ids = conversations if conversations is not None else turns
    ids = ids.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "said")
    placed = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    placed = placed.select("conv_id", "depth", "words", _digest(F.col("depth"), F.col("said")).alias("said")) \
        .unionByName(ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"),
                                F.struct(F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low"))
                                .alias("said")))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "conv_id", "depth", "words", F.lead("depth").over(so_far).isNull().alias("last"),
        F.struct(F.bit_xor("said.high").over(whole).alias("high"), F.bit_xor("said.low").over(whole).alias("low"))
        .alias("key"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations: its nodes, and where each conversation ends.

    Nodes have ``key, depth, conv_id`` (the smallest conversation that starts so), ``parent_conv_id``,
    ``n_convs`` (conversations that start so), ``n_children``, and over the node's subtree ``n_leaves``
    and ``saved_words``: the words of last turns that need not be stored or read again, once for each
    conversation after the first. Ends have ``key, conv_id``.

    Turns are ordered by ``turn``, null first; equal numbers in an order that depends on role and
    text only. A null role or text is empty. Conversations without turns end at the root if
    ``conversations`` lists their ids. Rows without a ``conv_id`` belong to no conversation and are
    left out. Repeated rows are turns of their own, other columns are ignored, and with no
    conversation there are no nodes.
    """
    paths = stage(turn_paths(turns, conversations), "prefixes")
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    height = isqrt(deepest) + 1
    # Each row knows the keys above it, as far as the top of the band above its own.
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-height, -1)
    nodes = paths.withColumn("above", F.collect_list("key").over(above)) \
        .groupBy("key", "depth", "words", "above") \
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")) \
        .withColumn("parent", F.get("above", F.size("above") - 1))
    nodes = stage(nodes, "prefix-nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stage(nodes.join(children, "key", "left").fillna(0, ["n_children"])
                  .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                  .withColumn("saved_words", (F.col("n_convs") - 1) * F.col("words")), "prefix-nodes")

    sums = [F.sum(name).alias(name) for name in ("n_leaves", "saved_words")]
    values = ["n_leaves", "saved_words"]
    in_band = F.col("depth") % height
    tops = nodes.filter(in_band == 0).select("key", "above", (F.col("depth") / height).cast("long").alias("band"))
    band_top = F.when(in_band == 0, F.col("key")).otherwise(F.get("above", (F.size("above") - in_band).cast("int")))
    own = stage(nodes.groupBy(band_top.alias("key")).agg(*sums).join(tops, "key"), "prefix-bands")
    finished = lower = None
    for band in range(deepest // height, 0, -1):
        here = own.filter(F.col("band") == band).select("key", "above", *values)
        if lower is not None:
            passed = lower.groupBy(F.get("above", F.lit(0)).alias("key")).agg(*sums)
            here = here.unionByName(here.select("key", "above").join(passed, "key")) \
                .groupBy("key", "above").agg(*sums)
        lower = stage(here, "prefix-band")
        finished = lower if finished is None else finished.unionByName(lower)

    upwards = F.when(in_band == 0, F.array("key")) \
        .otherwise(F.concat(F.slice("above", (-in_band).cast("int"), in_band.cast("int")), F.array("key")))
    parts = nodes.select(F.explode(upwards).alias("key"), *values)
    if finished is not None:
        parts = parts.unionByName(finished.select(F.explode("above").alias("key"), *values))
    totals = parts.groupBy("key").agg(*sums)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop(*values).join(totals, "key").join(parents, "parent", "left") \
        .select("key", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", *values)
    return found, paths.filter("last").select("key", "conv_id")
