"""Mine hard negatives: vectors of another label that score almost as high for an
anchor as those of its own.

Vectors are scanned by columns (BOND).  An anchor reads the dimensions in which
it is largest first.  What the dimensions not yet read can add at least and at
most follows from each column's least and greatest value; candidates that can
no longer reach the wanted scores are struck out, until those left have exact
scores.

All anchors meet all vectors, in blocks: blocks of anchors and of vectors are
dealt out in pairs, each of which fits one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.session import reuse, ship_package

BLOCK_VALUES = 1 << 22  # components in a block of vectors
STEP = 8  # dimensions read before candidates are struck out
EXACT = float(1 << 53)  # integers up to here are exact as doubles

Bounds = Callable[[np.ndarray, np.ndarray], np.ndarray]


def usable(values: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return values.isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


class Columns:
    """Vectors by columns, with ids in ascending order."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray):
        self.ids, self.columns = ids, columns
        self.least, self.greatest = columns.min(axis=1), columns.max(axis=1)

    def scan(self, anchor: np.ndarray, possible: Bounds, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the candidates that stay possible.
        ``possible`` marks them, given the least and greatest score of each."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.least, anchor * self.greatest
        rest = [np.append(bound[order][::-1].cumsum()[::-1], 0) for bound in (np.minimum(*ends), np.maximum(*ends))]
        left, scores = None, np.zeros(len(self.ids), dtype=self.columns.dtype)
        for at in range(0, len(order), step):
            dims = order[at:at + step]
            part = self.columns[dims] if left is None else self.columns[np.ix_(dims, left)]
            scores = scores + anchor[dims] @ part
            low, high = (bound[min(at + step, len(order))] for bound in rest)
            stay = possible(scores + low, scores + high)
            # Few struck out: reading on in whole columns is faster.
            if stay.mean() < 0.5 or at + step >= len(order):
                left = np.flatnonzero(stay) if left is None else left[stay]
                scores = scores[stay]
            if not len(scores):
                break
        left = np.arange(len(self.ids)) if left is None else left
        return self.ids[left], scores


def highest(count: int) -> Bounds:
    """Candidates that can be among the ``count`` highest."""
    def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= (np.partition(low, -count)[-count] if len(low) > count else low.min())

    return possible


def within(floor: float, ceiling: float) -> Bounds:
    return lambda low, high: (high >= floor) & (low <= ceiling)


def best_first(ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By falling score, ties by id; ids come in ascending order."""
    order = np.argsort(-scores, kind="stable")
    return ids[order], scores[order]


def _stacked(vectors: pd.Series, others: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Both blocks as matrices, of doubles where every score is exact in them."""
    a, b = (np.stack(block.tolist()).astype(np.int64) for block in (vectors, others))
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float), b.astype(float)) if largest < EXACT else (a, b)


def _by_label(vectors: pd.DataFrame, matrix: np.ndarray, label: object, same: bool) -> Columns | None:
    chosen = ((vectors["label"] == label) == same).to_numpy()
    return Columns(vectors["id"].to_numpy()[chosen], matrix[chosen].T.copy()) if chosen.any() else None


def nearest_of_label(anchors: pd.DataFrame, vectors: pd.DataFrame, count: int) -> pd.DataFrame:
    """The highest ``count`` other vectors of each anchor's label in a block."""
    found = []
    if len(anchors) and len(vectors):
        vectors = vectors.sort_values("id")
        own, matrix = _stacked(anchors["values"], vectors["values"])
        for label, group in anchors.assign(at=range(len(anchors))).groupby("label"):
            candidates = _by_label(vectors, matrix, label, same=True)
            for anchor, at in zip(group["id"], group["at"], strict=True) if candidates else ():
                # One more, as an anchor may find itself.
                ids, scores = best_first(*candidates.scan(own[at], highest(count + 1)))
                found += [(anchor, i, int(s)) for i, s in zip(ids[:count + 1], scores) if i != anchor][:count]
    return pd.DataFrame(found, columns=["anchor", "id", "score"])


def below_positives(anchors: pd.DataFrame, vectors: pd.DataFrame, count: int, least: int, most: int) -> pd.DataFrame:
    """For each positive of each anchor, the first ``count`` vectors of other
    labels in a block whose scores lie in the positive's window."""
    found = []
    if len(anchors) and len(vectors):
        vectors = vectors.sort_values("id")
        own, matrix = _stacked(anchors["values"], vectors["values"])
        for label, group in anchors.assign(at=range(len(anchors))).groupby("label"):
            candidates = _by_label(vectors, matrix, label, same=False)
            for anchor, at, positives in zip(group["id"], group["at"], group["positives"],
                                             strict=True) if candidates else ():
                windows = [(p["id"], p["score"], -(-least * p["score"] // 100), most * p["score"] // 100)
                           for p in positives]
                ids, scores = best_first(*candidates.scan(own[at], within(min(w[2] for w in windows),
                                                                          max(w[3] for w in windows))))
                for positive, reached, floor, ceiling in windows:
                    first = int(np.searchsorted(-scores, -ceiling))
                    found += [(anchor, positive, reached, i, int(s)) for i, s in
                              zip(ids[first:first + count], scores[first:first + count]) if s >= floor]
    return pd.DataFrame(found, columns=["anchor", "positive", "positive_score", "id", "score"])


def mine(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
         key: str = "vec_id", vector: str = "values", label: str = "label",
         block_values: int = BLOCK_VALUES) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    Scores are inner products of integer vectors and must fit 64 bits.  The
    positives of an anchor are the ``positives`` other rows of its label that
    score highest; the negatives of a positive are the ``negatives`` highest rows
    of other labels that reach ``least`` to ``most`` percent of its score.  Ties
    go to the smaller key.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows take no part whose key, label or vector is null or
    whose vector holds a null or is not of the most common length; exact repeats
    of a row count once.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = reuse(table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("values"),
                              F.col(label).alias("label"), is_anchor.alias("anchor")).filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("values", lambda x: x.isNotNull())).distinct())
    common = rows.groupBy(F.size("values").alias("size")).agg(
        F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).orderBy(F.desc("rows"), "size").first()
    size, total, asked = common or (1, 0, 0)
    rows = rows.filter(F.size("values") == size)
    in_block = max(block_values // max(size, 1), 1)
    # At least one block of vectors for each task that can run at once.
    blocks = max(-(-total // in_block), spark.sparkContext.defaultParallelism)
    asking = max(-(-asked // in_block), 1)

    def dealt(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        # Aliases keep anchors and vectors apart, which come from the same rows.
        return frame.select(*[F.col(c).alias(c) for c in frame.columns], F.pmod(F.xxhash64("id"), F.lit(count).cast("long")).alias(own), F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    pair = ["anchor_block", "vector_block"]
    vectors = dealt(rows.select("id", "label", "values"), "vector_block", blocks, "anchor_block", asking).groupBy(*pair)

    def meet(anchors: DataFrame, compare: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
        return dealt(anchors, "anchor_block", asking, "vector_block", blocks).groupBy(*pair).cogroup(
            vectors).applyInPandas(compare, schema)

    def top(found: DataFrame, count: int, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    anchors = rows.filter("anchor").select("id", "label", "values")
    nearest = top(meet(anchors, lambda a, v: nearest_of_label(a, v, positives), "anchor long, id long, score long"),
                  positives, "anchor")
    with_positives = reuse(anchors.join(nearest.groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives")), "id"))
    hard = top(meet(with_positives, lambda a, v: below_positives(a, v, negatives, least, most),
                    "anchor long, positive long, positive_score long, id long, score long"),
               negatives, "anchor", "positive")
    return hard.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                       F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
