"""Exact duplicates by deterministic naming of blocks.

A text is cut into blocks of a fixed size, and each distinct block gets one
integer as its name.  Names of neighbouring blocks are paired and the pairs
named in turn, until every document has a single name.  Blocks are compared
by content, so two documents share a name only if their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.text import lower_ascii, present
from fxlake.session import reuse

BLOCK_BYTES = 16384
FREQUENT_VALUES = 2000
NO_NAME = -(1 << 63)


def name_values(rows: DataFrame, values: list[str], place: str = "place", name: str = "name",
                frequent: int = FREQUENT_VALUES) -> DataFrame:
    """Replace ``values`` by one integer for each distinct combination.

    ``place`` is a non-negative integer that no two rows share; the smallest
    place of a combination is its name.  The most frequent combinations, at
    most ``frequent`` of them, are named beforehand and joined by broadcast,
    so that their rows don't meet in one task.  Values must not be null.
    """
    signature = F.xxhash64(*values)
    common = (rows.groupBy(signature.alias("signature")).count().filter("count > 1")
              .orderBy(F.desc("count"), "signature").limit(frequent).select("signature"))
    named = reuse(rows.withColumn("signature", signature).join(F.broadcast(common), "signature", "left_semi")
                  .select(*values).distinct()
                  .withColumn("_common", -1 - F.monotonically_increasing_id()))
    marked = rows.join(F.broadcast(named), values, "left")
    rare = F.col("_common").isNull()
    # A row that has its name already takes no values along and groups alone.
    group = Window.partitionBy(*[F.when(rare, F.col(v)) for v in values], F.when(~rare, F.col(place)))
    return marked.withColumn(name, F.coalesce("_common", F.min(place).over(group))).drop("_common", *values)


def document_names(docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES,
                   frequent: int = FREQUENT_VALUES) -> DataFrame:
    """One row per row of ``docs``: id, row (a number of its own), text_sha256
    and, as the identity of its normalized text, depth and name."""
    content = lower_ascii(present(F.col(text)))
    texts = docs.select(F.col(key).alias("id"), F.monotonically_increasing_id().alias("row"),
                        F.sha2(content, 256).alias("text_sha256"), content.cast("binary").alias("bytes"))
    count = F.greatest(F.ceil(F.octet_length("bytes") / block_bytes), F.lit(1)).cast("int")
    blocks = texts.select(
        "id", "row", "text_sha256", count.alias("parts"),
        F.posexplode(F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(
            F.col("bytes"), i * block_bytes + 1, F.lit(block_bytes)))).alias("part", "block"))
    blocks = blocks.withColumn("place", F.monotonically_increasing_id())
    level = reuse(name_values(blocks, ["block"], frequent=frequent))

    depth, done = 0, []
    most = level.agg(F.max("parts")).first()[0] or 1
    while True:
        done.append(level.filter("parts = 1").select("id", "row", "text_sha256", F.lit(depth).alias("depth"), "name"))
        if most == 1:
            break
        pairs = level.filter("parts > 1").groupBy("row", F.expr("part div 2").cast("int").alias("half")).agg(
            F.first("id").alias("id"), F.first("text_sha256").alias("text_sha256"),
            F.first(F.ceil(F.col("parts") / 2)).cast("int").alias("parts"), F.min("place").alias("place"),
            F.max(F.when(F.col("part") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("part") % 2 == 1, F.col("name"))), F.lit(NO_NAME)).alias("right"))
        level = reuse(name_values(pairs.withColumnRenamed("half", "part"), ["left", "right"], frequent=frequent))
        most, depth = -(-most // 2), depth + 1
    names = done[0]
    for more in done[1:]:
        names = names.unionByName(more)
    return names


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **naming: int) -> DataFrame:
    """Group documents whose texts are equal when A to Z are lower-cased.

    Returns one row per row of ``docs``, dropped ones too: key, keep_id (the
    greatest key of the group, which stays), group_size, kept and text_sha256
    (of the normalized text).  A null text counts as empty.  Of rows that also
    share the greatest key, one is kept.  A null key is smaller than any other.
    """
    names = document_names(docs, key, text, **naming)
    groups = reuse(names.groupBy("depth", "name").agg(F.max(F.struct("id", "row")).alias("keep"),
                                                      F.count("*").alias("group_size")))
    return names.join(groups, ["depth", "name"]).select(
        F.col("id").alias(key), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **naming: int) -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns."""
    kept = find_copies(docs, key, text, **naming).filter("kept").select(
        F.col(key).alias("_kept_id"), F.col("text_sha256").alias("_kept_sha256"))
    marked = docs.withColumn("_sha256", F.sha2(lower_ascii(present(F.col(text))), 256))
    same = marked[key].eqNullSafe(kept["_kept_id"]) & (marked["_sha256"] == kept["_kept_sha256"])
    return marked.join(kept, same, "left_semi").dropDuplicates([key, "_sha256"]).drop("_sha256")
