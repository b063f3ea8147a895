"""A Merkle manifest of a dataset: one digest for all rows, and for every row a
proof that it belongs to them.

Rows are the leaves of one tree for each group, and the groups' roots are the
leaves of a last tree.  In a tree, every eight neighbours become one node until
a single one is left.

Work is shared out in superblocks, runs of leaves whose subtree fits one task.
On the way up each superblock is reduced to its root, whose superblocks are
reduced in turn.  On the way down the leaves of a superblock meet the few nodes
outside of it that its proofs need; local siblings, outer siblings and the
check of each row are then worked out together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.text import stored
from fxlake.session import ship_package

FANOUT = 8
LEVELS = 4  # of a superblock: 8 ** 4 leaves
NODE = "tree string, place long, size long, digest string"
OUTER = "before array<string>, after array<string>, subroot string, root string"


def field(value: Column) -> Column:
    """A value, told apart from others by its length in bytes; null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values, in hexadecimal."""
    return F.sha2(F.concat(*[field(F.col(v) if isinstance(v, str) else v) for v in values]), 256)


def combined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def depth(size: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def subtree(digests: list[str], levels: int) -> list[list[str]]:
    """Nodes of each level, the given ones first."""
    nodes = [digests]
    for _ in range(levels):
        below = nodes[-1]
        nodes.append([combined(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return nodes


def siblings(nodes: list[list[str]], at: int) -> Iterator[tuple[str, str]]:
    """What stands before and after a leaf's node in its run, level by level."""
    for level in nodes[:-1]:
        first, own = at - at % FANOUT, at % FANOUT
        run = level[first:first + FANOUT]
        yield "".join(run[:own]), "".join(run[own + 1:])
        at //= FANOUT


def fold(digest: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and the siblings on its path."""
    for before, after in path:
        digest = combined([before, digest, after])
    return digest


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add place (from 0, in the given order) and size of each ``tree``.  Rows are
    dealt out by ranges, so a large tree is numbered in many tasks."""
    parts = stored(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "leaf-ranges")
    earlier = Window.partitionBy("tree").orderBy("part")  # one row for each range
    counts = parts.groupBy("tree", "part").count().select(
        "tree", "part", (F.sum("count").over(earlier) - F.col("count")).alias("before"),
        F.sum("count").over(Window.partitionBy("tree")).alias("size"))
    in_part = Window.partitionBy("tree", "part").orderBy(*order)
    return parts.withColumn("at", F.row_number().over(in_part) - 1).join(counts, ["tree", "part"]).withColumn(
        "place", F.col("before") + F.col("at")).drop("part", "before", "at")


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / FANOUT ** levels).alias("block")


def reduced(nodes: DataFrame, levels: int) -> DataFrame:
    """The root of each superblock, numbered as a node of its tree."""
    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        digests = block.sort_values("place")["digest"].tolist()
        root = subtree(digests, min(depth(size), levels))[-1][0]
        return pd.DataFrame([(key[0], key[1], -(-size // FANOUT ** levels), root)],
                            columns=["tree", "place", "size", "digest"])

    return nodes.select("tree", "place", "size", "digest").groupBy("tree", _block(levels)).applyInPandas(reduce, NODE)


def climbed(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves, the roots of their superblocks, and so on up to the root of
    each tree."""
    steps = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1 or len(steps) == 1:
        steps.append(stored(reduced(steps[-1], levels), "tree-nodes"))
        most = -(-most // FANOUT ** levels)
    return steps


def descended(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """The path from each node of a step to the last root, given the paths of
    the step above (tree, place and OUTER)."""
    def extend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, [above] = block.sort_values("place"), above.to_dict("records")
        local = subtree(block["digest"].tolist(), min(depth(int(block["size"].iloc[0])), levels))
        paths = [list(siblings(local, at)) for at in range(len(block))]
        return block[["tree", "place"]].assign(
            before=[[b for b, _ in path] + list(above["before"]) for path in paths],
            after=[[a for _, a in path] + list(above["after"]) for path in paths],
            subroot=above["subroot"], root=above["root"])

    return stored(_meeting(nodes, outer, levels).applyInPandas(extend, f"tree string, place long, {OUTER}"), "tree-paths")


def _meeting(nodes: DataFrame, outer: DataFrame, levels: int):
    return nodes.groupBy("tree", _block(levels)).cogroup(outer.groupBy("tree", F.col("place").alias("block")))


def prove_rows(rows: DataFrame, key: str = "key", group: str = "group", digest: str = "digest",
               received: str = "received", levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and check the rows as received against it.

    ``digest`` is the digest of a row as the manifest holds it, ``received`` that
    of the row as it arrived; see :func:`row_digest`.  Returns one row per row:
    key, digest, subroot (of its group), root, proof (the siblings' digests from
    leaf to root, each level from left to right), folded_root (what ``received``
    leads to) and verified (whether that is the root).

    In a group, rows stand by key, null first, and of equal keys by digest.
    Groups stand by name in bytes, null first.  A table without rows gives none.
    """
    ship_package(rows.sparkSession)
    # A name's mark keeps null apart from the empty text, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    given = stored(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                               F.col(received).alias("received")), "leaves")
    steps = climbed(stored(numbered(given, ["key", "digest", "received"]), "numbered-leaves"), levels)
    groups = steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    tops = climbed(stored(numbered(groups, ["group"]), "numbered-groups"), levels)

    nothing = F.array().cast("array<string>")
    paths = tops[-1].select("tree", "place", nothing.alias("before"), nothing.alias("after"),
                            F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for step in reversed(tops[:-1]):
        paths = descended(step, paths, levels)
    paths = tops[0].join(paths.drop("subroot"), ["tree", "place"]).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after",
        F.col("digest").alias("subroot"), "root")
    for step in reversed(steps[1:-1]):
        paths = descended(step, paths, levels)

    def check(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, [above] = block.sort_values("place"), above.to_dict("records")
        local = subtree(block["digest"].tolist(), min(depth(int(block["size"].iloc[0])), levels))
        outer = list(zip(above["before"], above["after"], strict=True))
        beyond = "".join(before + after for before, after in outer)
        proofs, folded = [], []
        for at, arrived in enumerate(block["received"]):
            path = list(siblings(local, at))
            proofs.append("".join(before + after for before, after in path) + beyond)
            folded.append(fold(arrived, path + outer))
        return block[["name", "digest"]].assign(subroot=above["subroot"], root=above["root"], proof=proofs,
                                                folded_root=folded)

    # Keys travel as text, since pandas would round integers next to a null.
    leaves = steps[0].select("tree", "place", "size", F.col("key").cast("string").alias("name"), "digest", "received")
    results = _meeting(leaves, paths, levels).applyInPandas(
        check, "name string, digest string, subroot string, root string, proof string, folded_root string")
    return results.select(F.col("name").cast(given.schema["key"].dataType).alias(key), "digest", "subroot", "root",
                          "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
