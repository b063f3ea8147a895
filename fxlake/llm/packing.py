"""Pack tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut; everything shorter is packed by a
grouping genetic algorithm.  Its genes are whole sequences: a crossover takes
well-filled sequences of one packing into another, drops what they duplicate
and best-fits the documents this displaces.  Pieces are dealt into shards of
bounded size, and each shard evolves on several islands, which are separate
tasks that pass their best packing on between epochs.
"""

from __future__ import annotations

import base64
import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.text import present
from fxlake.session import reuse, ship_package

# How byte-level BPE splits a text before merging, and its one special token.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

CACHED_WORDS = 400_000
CACHED_LENGTH = 40

SHARD_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4


class WordIds(dict):
    """Token ids of a word after one space, as little-endian 32-bit integers.

    The split pattern always begins a token at a single space before another
    character, so ids of such words can be joined.  A word that is empty or
    begins with white space maps to None: its text is encoded whole.
    """

    def __init__(self, rank_file: bytes):
        import tiktoken

        super().__init__()
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens=SPECIAL_TOKENS)

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes | None:
        ids = self.encode(f" {word}") if word and not word[0].isspace() else None
        if len(word) <= CACHED_LENGTH and len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        first, *words = text.split(" ")
        ids = [self[word] for word in words]
        return self.encode(text) if None in ids else self.encode(first) + b"".join(ids)


def token_pieces(docs: DataFrame, rank_path: str, capacity: int, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize each whole text, append ``end_id`` and cut what is longer than
    ``capacity``: all pieces but the first are then exactly that long.

    Returns key, piece, start, length and ids_crc32 (of the little-endian
    unsigned 32-bit ids).  A null text is an empty one: a single end id.
    """
    ship_package(docs.sparkSession)
    with open(rank_path, "rb") as file:
        rank_file = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(rank_file.value)
        for batch in batches:
            rows = []
            for doc, content in zip(batch["key"], batch["content"], strict=True):
                ids = words.of_text(content) + end
                size = len(ids) // 4
                starts = [0, *range((size - 1) % capacity + 1, size, capacity)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], size], strict=True)):
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(key).cast("string").alias("key"), present(F.col(text)).alias("content"))
    return source.mapInPandas(cut, "key string, piece int, start long, length long, ids_crc32 long").select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), "piece", "start", "length", "ids_crc32")


def best_fit(bins: list[list[int]], loose: list[int], lengths: list[int], capacity: int) -> None:
    """Put each loose document, longest first, into the fullest bin with room
    for it, or into a new one."""
    rooms = sorted((capacity - sum(lengths[i] for i in members), b) for b, members in enumerate(bins))
    for i in sorted(loose, key=lambda i: (-lengths[i], i)):
        at = bisect_left(rooms, (lengths[i], -1))
        if at < len(rooms):
            room, b = rooms.pop(at)
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        if room > lengths[i]:
            insort(rooms, (room - lengths[i], b))


def fitness(bins: list[list[int]], lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, uneven filling, which leaves room that a
    later crossover can use."""
    return -len(bins), sum((sum(lengths[i] for i in members) / capacity) ** 2 for members in bins)


def crossover(giver: list[list[int]], taker: list[list[int]], lengths: list[int], capacity: int,
              rng: random.Random) -> list[list[int]]:
    """A child with about half of the giver's well-filled bins and those bins
    of the taker that share no document with them and aren't nearly empty."""
    fill = [sum(lengths[i] for i in members) for members in giver]
    well_filled = sorted(fill)[len(fill) // 2]
    child = [list(members) for members, size in zip(giver, fill, strict=True)
             if size >= well_filled and rng.random() < 0.5]
    placed = {i for members in child for i in members}
    loose = []
    for members in taker:
        rest = [i for i in members if i not in placed]
        if len(rest) < len(members) or sum(lengths[i] for i in members) < capacity * rng.random() * 0.9:
            loose += rest
        else:
            child.append(list(members))
    best_fit(child, loose, lengths, capacity)
    return child


def evolve(lengths: list[int], capacity: int, seeds: list[list[int]], rng: random.Random,
           generations: int = GENERATIONS) -> list[int]:
    """One island's epoch.  ``seeds`` are packings to start from (a bin number
    for each document); returns the best packing in that form."""
    population = []
    for seed in seeds:
        bins: dict[int, list[int]] = {}
        for i, b in enumerate(seed):
            bins.setdefault(b, []).append(i)
        population.append(list(bins.values()))
    documents = range(len(lengths))
    while len(population) < POPULATION:
        # Best fit of everything that a few random first choices leave.
        bins = [[i] for i in rng.sample(documents, len(lengths) // 8 if population else 0)]
        chosen = {members[0] for members in bins}
        best_fit(bins, [i for i in documents if i not in chosen], lengths, capacity)
        population.append(bins)
    fewest = -(-sum(lengths) // capacity)

    def rank(bins: list[list[int]]) -> tuple[int, float]:
        return fitness(bins, lengths, capacity)

    for _ in range(generations):
        population.sort(key=rank, reverse=True)
        if len(population[0]) == fewest:
            break  # no packing can do with less
        best, *others = population
        children = [crossover(*(pair if rng.random() < 0.5 else pair[::-1]), lengths, capacity, rng)
                    for pair in ((best, other) for other in others)]
        population = sorted(population + children, key=rank, reverse=True)[:POPULATION]
    packed = [0] * len(lengths)
    for b, members in enumerate(max(population, key=rank)):
        for i in members:
            packed[i] = b
    return packed


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Assign every piece (1 to ``capacity`` tokens) a sequence and a place in
    it, using as few sequences as the evolution finds.

    Adds sequence_id and offset; a sequence's pieces follow each other without
    gaps from 0.  Repeated rows are packed separately.  An empty table gives an
    empty result.  Columns named like the added ones are replaced.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = reuse(pieces.select(F.struct(*kept).alias("piece"), F.col(length).cast("int").alias("length"),
                               F.monotonically_increasing_id().alias("row")))
    short = rows.filter(F.col("length") < capacity)
    shards = max(1, -(-short.count() // SHARD_PIECES))
    dealt = short.groupBy(F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard")).agg(
        F.sort_array(F.collect_list(F.struct("row", "length", "piece"))).alias("members"))

    def epoch(number: int):
        def run(shard: pd.DataFrame) -> pd.DataFrame:
            state = shard.iloc[0]
            rng = random.Random(f"{state['shard']} {state['island']} {number}")
            seeds = [list(s) for s in (state["packed"], state["arrived"]) if s is not None]
            packed = evolve(list(map(int, state["lengths"])), capacity, seeds, rng)
            return pd.DataFrame({"shard": [state["shard"]], "island": [state["island"]],
                                 "lengths": [state["lengths"]], "packed": [packed]})
        return run

    schema = "shard long, island int, lengths array<int>, packed array<int>"
    ring = Window.partitionBy("shard").orderBy("island")
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nothing = F.lit(None).cast("array<int>")
    islands = dealt.select("shard", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                           F.col("members.length").alias("lengths"), nothing.alias("packed"),
                           nothing.alias("arrived"))
    for number in range(EPOCHS):
        islands = islands.groupBy("shard", "island").applyInPandas(epoch(number), schema)
        if number < EPOCHS - 1:  # the best packing moves on to the next island
            islands = islands.withColumn(
                "arrived", F.coalesce(F.lag("packed").over(ring), F.last("packed").over(whole)))
    best = islands.groupBy("shard").agg(
        F.min_by("packed", F.struct(F.array_max("packed"), "island")).alias("packed"))

    sequence = Window.partitionBy("shard", "bin").orderBy("row")
    packed = dealt.join(best, "shard").select("shard", F.explode(F.arrays_zip("members", "packed")).alias("m")).select(
        "shard", F.col("m.packed").alias("bin"), "m.members.*").select(
        "piece", F.first("row").over(sequence).alias("sequence_id"),
        (F.sum("length").over(sequence) - F.col("length")).alias("offset"))
    full = rows.filter(F.col("length") >= capacity).select(
        "piece", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return full.unionByName(packed).select("piece.*", "sequence_id", "offset")
