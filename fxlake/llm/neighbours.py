"""Approximate nearest neighbours with a graph built by NN-descent.

Every vector keeps a list of its nearest known vectors.  A round joins each
list with the vectors that name its owner, compares the members with each
other, and lets everyone keep the nearest: neighbours of neighbours are likely
to be neighbours.  Searches then walk the finished graph greedily, always going
on from the best vectors found.  How long both go on depends on the table: rounds
end when they change little, and searches when they have found enough of the true
neighbours of some queries that are answered exactly too.

Cosine is the nearness.  Equal vectors count as one in the graph and are told
apart again in the answers, so masses of copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.session import reuse, ship_package

NEIGHBOURS = 24
STARTS = 16  # sets of random planes that the first lists come from
BLOCK = 512  # vectors that the first lists compare with each other; blocks hold up to twice as many
SETTLED = 0.02  # share of links that a last round may still change
CHECKED = 200  # queries that are also answered exactly, to measure recall
STRIP = 512  # vectors that are compared with many others at once
RECALL = 0.95  # share of their true neighbours that a search must find
ASKING = 1 << 14  # queries that one task compares with the same neighbours at once
ROUNDING = 0.0025  # more than what half precision changes in the difference of two cosines
LINK = np.dtype([("b", "<i8"), ("score", "<f4")])


def usable(vector: Column) -> Column:
    """Vectors with a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cosine(a: Column, b: Column) -> Column:
    """Exact cosine of two arrays of doubles.  Each is scaled by its largest
    component first, so that squares neither overflow nor vanish."""
    def scaled(vector: Column) -> Column:
        # The largest is an element of its own, so that it is sought once.
        most = F.array(F.array_max(F.transform(vector, F.abs)))
        return F.transform(most, lambda m: F.transform(vector, lambda x: x / m))[0]

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    a, b = scaled(a), scaled(b)
    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def _unit(vector: np.ndarray) -> bytes:
    """The direction of a vector in half precision, for building and walking."""
    values = np.asarray(vector, dtype=np.float64)
    values = values / np.abs(values).max()
    return (values / np.linalg.norm(values)).astype(np.float16).tobytes()


def _matrix(units: pd.Series | list) -> np.ndarray:
    return np.frombuffer(b"".join(units), dtype=np.float16).reshape(len(units), -1).astype(np.float32)


def _pairs(lists: DataFrame) -> DataFrame:
    """The links of all lists, one row each: a, b and score."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                links = np.frombuffer(b"".join(batch["links"]), dtype=LINK)
                lengths = batch["links"].map(len).to_numpy() // LINK.itemsize
                yield pd.DataFrame({"a": np.repeat(batch["a"].to_numpy(), lengths), "b": links["b"],
                                    "score": links["score"]})

    return lists.select("a", "links").mapInPandas(unpack, "a long, b long, score float")


def _packed(pairs: DataFrame) -> DataFrame:
    """The opposite of ``_pairs``: one list for each a, as a, links and old (false)."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for others, scores in zip(batch["b"], batch["score"], strict=True):
                links.append(np.empty(len(others), dtype=LINK))
                links[-1]["b"], links[-1]["score"] = others, scores
            yield pd.DataFrame({"a": batch["a"], "links": [x.tobytes() for x in links]})

    lists = pairs.groupBy("a").agg(F.collect_list(F.struct("b", "score")).alias("links"))
    return lists.select("a", "links.b", "links.score").mapInPandas(pack, "a long, links binary").withColumn(
        "old", F.lit(False))


def _nearest(lists: DataFrame, count: int) -> DataFrame:
    """Join all lists of each vector into one of its nearest ``count`` different
    neighbours.  Returns a, links (nearest first), the score of the last one as
    worst, and fresh: the links that were not in a list marked as ``old``."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for a, known, parts in batch.itertuples(index=False):
                links = np.frombuffer(b"".join(parts), dtype=LINK)
                links = links[np.unique(links["b"], return_index=True)[1]]
                links = links[np.argsort(-links["score"], kind="stable")[:count]]
                old = np.frombuffer(known or b"", dtype=LINK)["b"]
                rows.append((a, links.tobytes(), links["score"][-1] if len(links) == count else -2.0,
                             links[~np.isin(links["b"], old)].tobytes()))
            yield pd.DataFrame(rows, columns=["a", "links", "worst", "fresh"])

    return lists.groupBy("a").agg(F.max(F.when(F.col("old"), F.col("links"))).alias("known"),
                                  F.collect_list("links").alias("parts")).mapInPandas(
        merge, "a long, links binary, worst float, fresh binary")


def _listing(graph: DataFrame, count: int) -> DataFrame:
    """For each vector b, the nearest ``count`` vectors that have it in their lists."""
    by_score = Window.partitionBy("b").orderBy(F.desc("score"), "a")
    return graph.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= count).drop("rank")


def _compare(groups: DataFrame, count: int) -> DataFrame:
    """Compare the ``members`` (id, unit, worst) of each row with each other;
    returns, as lists, the nearest ``count`` of every member that are nearer
    than the worst in its list."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near, found = [], []
            for ids, units, worst in batch.itertuples(index=False):
                most = min(count, len(ids) - 1)
                if most < 1:
                    continue
                vectors = _matrix(units)
                for first in range(0, len(ids), STRIP):
                    scores = vectors[first:first + STRIP] @ vectors.T
                    own = np.arange(len(scores))
                    scores[own, first + own] = -2
                    best = np.argpartition(scores, -most, axis=1)[:, -most:]
                    links = np.empty(best.shape, dtype=LINK)
                    links["b"], links["score"] = ids[best], np.take_along_axis(scores, best, 1)
                    nearer = links["score"] > worst[first:first + STRIP, None]
                    some = np.flatnonzero(nearer.any(axis=1))
                    near.append(ids[first + some])
                    found += [links[i, nearer[i]].tobytes() for i in some]
            if found:
                yield pd.DataFrame({"a": np.concatenate(near), "links": found})

    return groups.select("members.id", "members.unit", "members.worst").mapInPandas(compare, "a long, links binary").withColumn("old", F.lit(False))


def first_lists(vectors: DataFrame, dimensions: int, total: int, count: int, seed: int, block: int = BLOCK) -> DataFrame:
    """Lists to start from: vectors on the same side of random planes are
    compared in blocks of bounded size, for several sets of planes.  Each plane
    halves the table, be it ever so lopsided.  One more set has no planes: it
    compares every vector with a random block, so that none is left alone."""
    bits = max(0, (total // block).bit_length())
    planes = np.random.default_rng(seed).standard_normal((STARTS if bits else 0, bits, dimensions)).astype(np.float32)
    some = _matrix([r["unit"] for r in vectors.orderBy(F.xxhash64("id")).limit(1000).collect()]) if bits else None
    middles = [np.median(some @ directions.T, axis=0) for directions in planes]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = _matrix(batch["unit"])
                for start, (directions, middle) in enumerate(zip(planes, middles, strict=True)):
                    cell = (units @ directions.T > middle) @ (1 << np.arange(bits, dtype=np.int64))
                    yield pd.DataFrame({"start": start, "cell": cell, "id": batch["id"], "unit": batch["unit"]})
                yield pd.DataFrame({"start": STARTS, "cell": 0, "id": batch["id"], "unit": batch["unit"]})

    cells = vectors.mapInPandas(place, "start int, cell long, id long, unit binary")
    # Crowded cells are dealt into several blocks, so that none outgrows a task.
    sizes = reuse(cells.groupBy("start", "cell").agg(F.ceil(F.count("*") / (2 * block)).alias("blocks")))
    blocks = cells.join(F.broadcast(sizes), ["start", "cell"]).groupBy(
        "start", "cell", F.pmod(F.xxhash64("id", "start"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("id", "unit", F.lit(-2.0).cast("float").alias("worst"))).alias("members"))
    return _nearest(_compare(blocks, count), count)


def build_graph(vectors: DataFrame, dimensions: int, count: int = NEIGHBOURS, seed: int = 0,
                block: int = BLOCK) -> DataFrame:
    """NN-descent over distinct vectors (id, unit), until a round changes few
    links; returns a, b and score for the nearest ``count`` found of each a."""
    total = vectors.count()
    lists = reuse(first_lists(vectors, dimensions, total, count, seed, block))
    while True:
        # A vector brings together its own list and the nearest that list it.
        graph = _pairs(lists)
        around = graph.select(F.col("a").alias("middle"), F.col("b").alias("id")).union(
            _listing(graph, count).select(F.col("b").alias("middle"), F.col("a").alias("id"))).distinct()
        known = vectors.join(lists.select(F.col("a").alias("id"), "worst"), "id")
        groups = around.join(known, "id").groupBy("middle").agg(
            F.collect_list(F.struct("id", "unit", "worst")).alias("members"))
        lists = reuse(_nearest(lists.select("a", "links", F.lit(True).alias("old")).union(
            _compare(groups, count)), count))
        if lists.agg(F.sum(F.octet_length("fresh"))).first()[0] <= SETTLED * total * count * LINK.itemsize:
            break
    return reuse(_pairs(lists))


def exact_lists(distinct: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The true nearest ``count`` vectors b of each query (id) as a and b, by
    comparing blocks of queries with every vector of ``distinct`` (id, vector)."""

    def directions(vectors: pd.Series | list) -> np.ndarray:
        values = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
        values /= np.abs(values).max(axis=1, keepdims=True)
        return values / np.linalg.norm(values, axis=1, keepdims=True)

    def nearest_to(asked: np.ndarray, own: np.ndarray) -> DataFrame:
        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    batch = batch.sort_values("id")
                    ids = batch["id"].to_numpy()
                    scores = np.round(own @ directions(batch["vector"]).T, 12)
                    scores[asked[:, None] == ids] = -2
                    best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
                    yield pd.DataFrame({"a": np.repeat(asked, best.shape[1]), "b": ids[best].ravel(),
                                        "score": np.take_along_axis(scores, best, 1).ravel()})

        by_score = Window.partitionBy("a").orderBy(F.desc("score"), "b")
        return reuse(distinct.select("id", "vector").mapInPandas(compare, "a long, b long, score double").filter(
            "a != b").withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= count).select("a", "b"))

    rows, found = distinct.join(queries, "id").select("id", "vector").toLocalIterator(), None
    while block := list(islice(rows, STRIP)):
        part = nearest_to(np.array([r["id"] for r in block]), directions([r["vector"] for r in block]))
        found = part if found is None else found.union(part)
    return distinct.sparkSession.createDataFrame([], "a long, b long") if found is None else found


def _look_around(asked: DataFrame, count: int) -> DataFrame:
    """Compare the queries of each row (``a`` and ``own``, their vectors) with its
    ``members`` (id, unit).  Returns lists: of all that a query meets in a batch of
    rows, the nearest ``count``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            met = []
            for queries, own, ids, units in batch.itertuples(index=False):
                links = np.empty((len(queries), len(ids)), dtype=LINK)
                links["b"], links["score"] = ids, _matrix(own) @ _matrix(units).T
                met.append((np.repeat(queries, len(ids)), links.ravel()))
            if not met:
                continue
            a, links = (np.concatenate(part) for part in zip(*met, strict=True))
            a, links = a[a != links["b"]], links[a != links["b"]]
            order = np.lexsort((links["b"], -links["score"], a))
            a, links = a[order], links[order]
            # Equal pairs have equal scores up to rounding; those left are told apart later.
            first = np.r_[True, (a[1:] != a[:-1]) | (links["b"][1:] != links["b"][:-1])][:len(a)]
            a, links = a[first], links[first]
            queries, starts = np.unique(a, return_index=True)
            yield pd.DataFrame({"a": queries, "links": [
                part[:count].tobytes() for part in np.split(links, starts[1:])][:len(queries)]})

    return asked.select("asking.a", "asking.own", "members.id", "members.unit").mapInPandas(
        compare, "a long, links binary").withColumn("old", F.lit(False))


def _closest(lists: DataFrame, count: int) -> DataFrame:
    """The links that can be among the nearest ``count`` by exact cosine: a and b."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = []
            for packed in batch["links"]:
                links = np.frombuffer(packed, dtype=LINK)
                least = links["score"][:count][-1:] - ROUNDING
                near.append(links[links["score"] >= least].tobytes() if len(links) else packed)
            yield batch.assign(links=near)

    return _pairs(lists.select("a", "links").mapInPandas(cut, "a long, links binary")).select("a", "b")


def search(graph: DataFrame, distinct: DataFrame, vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Greedy search for each query (id), a vector of the graph: start from its
    own list and, step by step, look at the lists of the best found so far, of
    twice as many each time.  Where the lists lead to nothing new, random vectors
    are new starts.  Some queries are answered exactly too; the search ends when
    it has found enough of their true neighbours, at the latest when it would
    hold every vector.  Returns a (the query) and b.

    All queries that look at the same list are compared with it together, and what
    they find stays packed in lists, so a pair that is looked at takes no row.
    """
    checked = queries.orderBy(F.xxhash64("id"), "id").limit(CHECKED)
    truth = exact_lists(distinct, checked, count)
    least, total = RECALL * truth.count(), vectors.count()
    own = reuse(queries.join(vectors, "id").select(F.col("id").alias("a"), F.col("unit").alias("own")))
    part = F.pmod(F.xxhash64("a"), F.lit(own.count() // ASKING + 1))
    beam, around = NEIGHBOURS, None
    found = reuse(_nearest(_packed(graph.join(own.select("a"), "a")), beam))
    while _pairs(found).join(F.broadcast(truth), ["a", "b"]).count() < least:
        beam *= 2
        if beam >= total:
            return exact_lists(distinct, queries, count)
        if around is None:
            # Each vector b with its own list, the nearest that list it, and itself.
            links = graph.select(F.col("a").alias("b"), F.col("b").alias("id")).union(
                _listing(graph, NEIGHBOURS).select("b", F.col("a").alias("id"))).union(
                vectors.select(F.col("id").alias("b"), "id")).distinct()
            around = reuse(links.join(vectors, "id").groupBy("b").agg(
                F.collect_list(F.struct("id", "unit")).alias("members")))
        # Only what the last step found leads on to something new.
        reached = _pairs(found.select("a", F.col("fresh").alias("links"))).select("a", "b")
        if found.filter(F.octet_length("fresh") > 0).isEmpty():
            starts = [r["id"] for r in vectors.orderBy(F.xxhash64("id", F.lit(beam))).limit(STRIP).collect()]
            reached = own.select("a", F.explode(F.lit(starts)).alias("b"))
        asked = reached.join(own, "a").groupBy("b", part.alias("part")).agg(
            F.collect_list(F.struct("a", "own")).alias("asking")).join(around, "b")
        found = reuse(_nearest(found.select("a", "links", F.lit(True).alias("old")).union(
            _look_around(asked, beam)), beam))
    return _closest(found, count)


def nearest_neighbours(table: DataFrame, is_query: Column, count: int = 5, key: str = "vec_id",
                       vector: str = "embedding", seed: int = 0) -> DataFrame:
    """The ``count`` nearest other rows found for each query row.

    Returns query_id, rank (from 1), the key and score, the exact cosine of the
    original vectors in double precision; nearest first, ties by smaller key.
    Rows take no part whose key is null or whose vector is null, zero, of a
    length other than the most common one, or holds a null or non-finite
    component.  Keys are distinct integers; exact repeats of a row count once.
    """
    ship_package(table.sparkSession)
    values = F.col(vector).cast("array<double>")
    rows = table.filter(usable(values) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), values.alias("vector"), is_query.alias("query"))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions = common["size"] if common else 1
    rows = rows.filter(F.size("vector") == dimensions)

    @F.pandas_udf("binary")
    def unit(vectors: pd.Series) -> pd.Series:
        return vectors.map(_unit)

    distinct = reuse(rows.groupBy("vector").agg(F.min("key").alias("id")))
    vectors = reuse(distinct.select("id", unit("vector").alias("unit")))
    members = reuse(rows.join(distinct, "vector").select("key", "id", "query").distinct())
    # Of equal vectors, only the smallest keys can be in an answer: one more than
    # asked for, as a query is no neighbour of its own.  Keys are taken from
    # parts of a group first, so that a large one isn't sorted in one task.
    part = Window.partitionBy("id", F.pmod(F.xxhash64("key"), F.lit(1024))).orderBy("key")
    by_key = Window.partitionBy("id").orderBy("key")
    smallest = members.select("id", "key", F.row_number().over(part).alias("rank")).filter(
        F.col("rank") <= count + 1).withColumn("rank", F.row_number().over(by_key)).filter(F.col("rank") <= count + 1)

    queries = members.filter("query").select(F.col("key").alias("query_id"), F.col("id").alias("a"))
    wanted = queries.select(F.col("a").alias("id")).distinct()
    found = search(build_graph(vectors, dimensions, seed=seed), distinct, vectors, wanted, count)
    near = found.union(wanted.select(F.col("id").alias("a"), F.col("id").alias("b")))
    # Exact scores once for each pair of different vectors.
    exact = near.join(distinct.select(F.col("id").alias("a"), F.col("vector").alias("va")), "a").join(
        distinct.select(F.col("id").alias("b"), F.col("vector").alias("vb")), "b").select(
        "a", "b", cosine(F.col("va"), F.col("vb")).alias("score"))
    candidates = reuse(exact.join(smallest.select(F.col("id").alias("b"), "key"), "b").select("a", "key", "score"))
    best_first = Window.partitionBy("a").orderBy(F.desc("score"), "key")
    answers = reuse(candidates.withColumn("place", F.row_number().over(best_first)).filter(F.col("place") <= count + 1))
    in_order = Window.partitionBy("query_id").orderBy("place")
    return queries.join(answers, "a").filter("key != query_id").withColumn(
        "rank", F.row_number().over(in_order)).filter(F.col("rank") <= count).select(
        "query_id", "rank", F.col("key").alias(key), "score")
