"""Near duplicates by SimHash fingerprints and covering hash tables.

Fingerprints of 64 bits link when few of their bits differ.  The bit masks of
the tables are built so that for every set of at most ``radius`` bits some
mask avoids them all: any linked pair agrees on that mask and meets in its
table.  A crowded bucket is covered again over the bits its mask left free,
until no bucket can hold many different fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.components import connected_components
from fxlake.llm.text import present
from fxlake.session import reuse, ship_package

BITS = 64
SEED = 42
CROWDED = 64


def fingerprint(text: str, words_in_shingle: int = 3) -> int:
    """A bit is set if more than half of the shingles' XXH64 hashes have it;
    repeated shingles count each time.  A text without words gives 0."""
    from xxhash import xxh64_intdigest

    # On bytes, lower and split treat A to Z and the six white-space characters only.
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(words_in_shingle)], strict=False) if len(words) >= words_in_shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over ``bits`` such that any ``radius`` of them miss some mask.

    Each bit gets a non-zero vector of radius + 1 binary digits; a mask takes
    the bits whose vectors have an odd product with its own number.  Vectors of
    ``radius`` bits never span the space, so one mask is orthogonal to them all.
    """
    vectors = (1 << radius + 1) - 1
    masks = [sum(1 << bit for i, bit in enumerate(bits) if (1 + i % vectors & mask).bit_count() % 2)
             for mask in range(1, vectors + 1)]
    return sorted(set(masks))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def link_fingerprints(fingerprints: DataFrame, radius: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Pairs (a, b) of different fingerprints with at most ``radius`` differing
    bits, each at least once.  ``fingerprints`` has distinct longs.  Buckets
    with more than ``crowded`` are covered again, as long as over 64 are possible."""
    found = None
    masks = [0]
    rows = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while True:
        children = {mask: [mask | more for more in covering_masks(
            [b for b in range(BITS) if not mask >> b & 1], radius)] for mask in masks}
        finer = F.create_map(*[x for mask, below in children.items() for x in (
            F.lit(_signed(mask)), F.array(*[F.lit(_signed(m)).cast("long") for m in below]))])
        rows = rows.select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask"))
        if len(children) > 1:  # different masks can lead to the same finer one
            rows = rows.distinct()
        rows = rows.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
        masks = sorted({m for below in children.values() for m in below})
        free = max(BITS - m.bit_count() for m in masks)
        last = 1 << free <= max(crowded, CROWDED)  # no bucket can hold more
        if not last:
            full = reuse(rows.groupBy("mask", "shared").count().filter(F.col("count") > crowded).drop("count"))
            last = full.isEmpty()
        here = rows if last else rows.join(full, ["mask", "shared"], "left_anti")
        a, b = here.withColumnRenamed("fingerprint", "a"), here.withColumnRenamed("fingerprint", "b")
        pairs = a.join(b, ["mask", "shared"]).filter(
            (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)).select("a", "b")
        found = pairs if found is None else found.union(pairs)
        if last:
            return found
        rows = reuse(rows.join(full, ["mask", "shared"], "left_semi").select("fingerprint", "mask"))


def _grouped(docs: DataFrame, key: str, text: str, *more: Column, words_in_shingle: int = 3,
             radius: int = 2) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint, the columns ``more``,
    component, which names the group, and component_id, its smallest key."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, words_in_shingle)).astype("int64")

    marked = reuse(docs.select(F.col(key).alias("id"), fingerprints(present(F.col(text))).alias("fingerprint"),
                               *more))
    distinct = reuse(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    linked = connected_components(link_fingerprints(distinct, radius))
    placed = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = reuse(placed.join(smallest, "component").select("fingerprint", "component", "component_id"))
    return marked.join(groups, "fingerprint")


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **matching: int) -> DataFrame:
    """Fingerprint every whole text and group documents that links connect.

    Returns one row per row of ``docs``: key, fingerprint (a long) and
    component_id, the smallest key of the group.  Null and empty texts have
    fingerprint 0, which links like any other.
    """
    return _grouped(docs, key, text, **matching).select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **matching: int) -> DataFrame:
    """One document of each group, the one with the smallest key, with all its
    columns.  Keys may be null, which comes last, or repeat: a document is told
    by its key and text."""
    sha256 = F.sha2(present(F.col(text)), 256).alias("_sha256")
    first = F.min(F.struct(F.col("id").isNull(), "id", "_sha256"))
    kept = _grouped(docs, key, text, sha256, **matching).groupBy("component").agg(first.alias("first")).select(
        F.col("first.id").alias("_kept_id"), F.col("first._sha256").alias("_kept_sha256"))
    marked = docs.select("*", sha256)
    same = marked[key].eqNullSafe(kept["_kept_id"]) & (marked["_sha256"] == kept["_kept_sha256"])
    return marked.join(kept, same, "left_semi").dropDuplicates([key, "_sha256"]).drop("_sha256")
