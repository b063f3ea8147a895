"""Mix sources to target weights.

Capped water-filling sets how much each source contributes: a source may repeat
up to a number of epochs, and what it can't give goes to the others by weight.
Documents are then taken whole, as often as the target allows, and a seeded
sample of them once more for what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.session import reuse

# Sampling order: a document's draw has 62 bits, of which the first 14 are its bucket.
DRAW_BITS, BUCKET_BITS = 62, 14
IN_BUCKET = 1 << DRAW_BITS - BUCKET_BITS

# Each pass fills what the one before left open with documents that still fit.
PASSES = 4


def source_key(source: Column) -> Column:
    """The source as a join key that also matches null with null."""
    return F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source.cast("string")))


def fill_targets(sources: DataFrame, max_epochs: float = 3.0, total: float | None = None) -> DataFrame:
    """Add ``target`` to sources with columns size and weight (not negative).

    Targets share ``total``, by default the sum of all sizes, in proportion to
    the weights, but stop at ``max_epochs`` times the source's size; the excess
    is shared again until no target is above.  If every source is at its limit,
    the rest of the total stays open.
    """
    sources = reuse(sources)
    if total is None:
        total = float(sources.agg(F.sum("size")).first()[0] or 0)
    limit = F.col("size") * float(max_epochs)
    level, clamped = 0.0, -1  # the level is the target for a weight of 1
    while True:
        above = F.lit(clamped >= 0) & (limit < F.col("weight") * level)
        full, rest, count = sources.agg(F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight"))),
                                        F.count(F.when(above, 1))).first()
        if count == clamped:
            break
        clamped = count
        level = (total - (full or 0.0)) / rest if rest else float("inf")
        if not rest:
            return sources.withColumn("target", limit)
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def _chosen(cuts: Column, size: Column, draw: Column) -> Column:
    return F.exists(cuts, lambda cut: (size <= cut["most"]) & (draw <= cut["draw"]))


def _fill(sizes: DataFrame, state: DataFrame) -> DataFrame:
    """One sampling pass: for each source, take documents that fit, in the order
    of their draws, until the next would exceed what is open; note where it
    ended in ``cuts``.  Sums by bucket find the end, so only the documents of
    one bucket of each source are put in order."""
    left = sizes.join(state.select("key", "open", "cuts"), "key").filter(
        (F.col("size") <= F.col("open")) & ~_chosen(F.col("cuts"), F.col("size"), F.col("draw"))).select(
        "key", "size", "draw", "open", F.expr(f"draw div {IN_BUCKET}").alias("bucket"))
    in_order = Window.partitionBy("key").orderBy("bucket")
    buckets = left.groupBy("key", "bucket", "open").agg(F.sum("size").alias("size")).withColumn(
        "upto", F.sum("size").over(in_order))
    ends = buckets.groupBy("key").agg(
        F.min(F.when(F.col("upto") > F.col("open"), F.col("bucket"))).alias("end"),
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("open"), F.col("upto"))), F.lit(0)).alias("taken"))
    by_draw = Window.partitionBy("key").orderBy("draw")
    last = left.join(ends, "key").filter("bucket = end").withColumn(
        "upto", F.col("taken") + F.sum("size").over(by_draw)).filter("upto <= open").groupBy("key").agg(
        F.max("upto").alias("reached"), F.max("draw").alias("draw"))
    cut = F.coalesce("draw", F.col("end") * IN_BUCKET - 1, F.lit(1 << DRAW_BITS))
    return state.join(ends, "key", "left").join(last, "key", "left").select(
        *[c for c in state.columns if c not in ("open", "cuts")],
        (F.col("open") - F.coalesce("reached", "taken", F.lit(0))).alias("open"),
        F.when(F.col("taken").isNull(), F.col("cuts")).otherwise(F.array_append(
            "cuts", F.struct(F.col("open").alias("most"), cut.alias("draw")))).alias("cuts"))


def mix(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
        max_epochs: float = 3.0, total: float | None = None, seed: int = 0) -> DataFrame:
    """Decide how often the mixture takes each document.

    ``weights`` has source and weight; a source without a weight gives nothing.
    Adds source_size, target (both of the document's source, in units of
    ``size``) and copies.  The sizes taken of a source come close below its
    target, and no document is taken more often than ``max_epochs`` rounded up.
    Rows that share key and size are taken alike.  The same input and ``seed``
    give the same mixture.  A null source is a source of its own; a null size
    counts 0.  Columns named like the added ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    amount = F.coalesce(F.col(size), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), F.col(key), amount).bitwiseAND(F.lit((1 << DRAW_BITS) - 1))
    sizes = reuse(docs.select(source_key(F.col(source)).alias("key"), amount.alias("size"), draw.alias("draw")))
    weighted = weights.select(source_key(F.col("source")).alias("key"), F.col("weight").cast("double").alias("weight"))
    sources = fill_targets(sizes.groupBy("key").agg(F.sum("size").alias("size")).join(weighted, "key", "left")
                           .fillna(0.0, ["weight"]), max_epochs, total)
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    state = sources.withColumn("whole", whole).select(
        "key", F.col("size").alias("source_size"), "target", "whole",
        (F.col("target") - F.col("whole") * F.col("size")).alias("open"),
        F.array().cast("array<struct<most:double,draw:bigint>>").alias("cuts"))
    for _ in range(PASSES):
        state = reuse(_fill(sizes.filter("size > 0"), reuse(state)))
    state = state.drop("open").withColumnRenamed("key", "_source")
    joined = docs.select(*kept, source_key(F.col(source)).alias("_source"), amount.alias("_size"), draw.alias("_draw"))
    extra = _chosen(F.col("cuts"), F.col("_size"), F.col("_draw")).cast("int")
    return joined.join(state, "_source").select(*kept, "source_size", "target",
                                                (F.col("whole") + extra).cast("int").alias("copies"))


def repeat(docs: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as often as ``copies`` says, without that column."""
    return docs.filter(F.col(copies) > 0).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(copies)
