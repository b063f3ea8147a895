"""Passages that occur more than once in a corpus, by grouping hashes of words.

Think of the suffix tree over the words of all documents: a passage repeats if
its suffixes share a node that is deep enough.  No tree is built; hashes of
three lengths stand for its levels.  Prefixes of growing length split the suffixes into groups that shuffles
spread over the cluster, and only branches with several suffixes go on:

1. An anchor, the phrase with the least hash in a window, opens a branch.  Equal
   windows have the same anchor, so a branch with one suffix has no repeat
   below it.  About one word in fourteen begins an anchor.
2. Suffixes of a shared anchor are told apart by the whole stretch of words
   whose windows chose it.  If a stretch returns, all its windows repeat.
3. Different stretches of one anchor go down to single windows, the nodes at
   full depth; those with several suffixes repeat too.

Joined windows of a document are its maximal repeated spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.text import present, stored
from fxlake.session import ship_package

PHRASE = 10  # words of an anchor, where windows are long enough
CACHED_WORDS = 400_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of each word (UTF-8), remembered up to a number of words."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        value = xxh64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value

    def of_text(self, text: str) -> np.ndarray:
        words = split_words(text)
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def split_words(text: str) -> list[bytes]:
    # On bytes, split treats space and the controls 9 to 13 only as white space.
    return text.encode("utf-8", "surrogatepass").split()


def scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * FACTOR
    return values ^ (values >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words (at most all), joined from runs
    whose lengths are powers of two."""
    runs, size, done, covered = scramble(words), 1, None, 0
    while True:
        if length & size:
            done = runs if done is None else scramble(done[:len(runs) - covered] * FACTOR + runs[covered:])
            covered += size
        if covered == length:
            return done
        runs = scramble(runs[:-size] * FACTOR + runs[size:])
        size *= 2


def least_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of every ``width`` neighbours is, the first of equals."""
    at, size = np.arange(len(values)), 1
    while size * 2 <= width:
        left, right = at[:-size], at[size:]
        at = np.where(values[right] < values[left], right, left)
        size *= 2
    left, right = at[:len(values) - width + 1], at[width - size:]
    return np.where(values[right] < values[left], right, left)


def stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The windows of a document by the anchor they choose: for each anchor its
    hash, the first and last window, and a hash of all the words they cover."""
    phrase = min(PHRASE, (window + 1) // 2)
    phrases, windows = run_hashes(words, phrase), run_hashes(words, window)
    anchors = least_positions(phrases, window - phrase + 1)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], len(anchors)) - 1
    at = anchors[first]
    # The first and the last window overlap or touch: with their distance and the
    # anchor's place they stand for all words between them.
    layout = ((last - first) * (window + 1) + (at - first)).astype(np.uint64)
    whole = scramble(scramble(windows[first] * FACTOR + windows[last]) + layout)
    return phrases[at], first, last, whole


def packed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """place, a hash of key and text that names a row (rows equal in both are
    alike), the key, and the compressed text, which is shuffled more than once."""
    from zstandard import ZstdCompressor

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        compress = ZstdCompressor().compress
        return texts.map(lambda t: compress(t.encode("utf-8", "surrogatepass")))

    content = present(F.col(text))
    return docs.select(F.xxhash64(F.col(key), content).alias("place"), F.col(key).cast("string").alias("key"),
                       pack(content).alias("packed"))


def unpacked(packed: pd.Series) -> Iterator[str]:
    from zstandard import ZstdDecompressor

    decompress = ZstdDecompressor().decompress
    return (decompress(p).decode("utf-8", "surrogatepass") for p in packed)


def repeated_spans(docs: DataFrame, texts: DataFrame, window: int, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Spans of words covered by windows that also start anywhere else, be it in
    the same document.  ``texts`` are the ``packed_texts`` of ``docs``.

    Returns place and spans, an array of (start, stop) in words, stop exclusive;
    spans may overlap.  Documents without repeats are left out.
    """
    content = present(F.col(text))

    def branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            found = []
            for place, whole_text in batch.itertuples(index=False):
                words = known.of_text(whole_text)
                if len(words) >= window:
                    anchor, first, last, whole = stretches(words, window)
                    found.append((np.full(len(anchor), place), anchor.view(np.int64), first, last,
                                  whole.view(np.int64)))
            if found:
                columns = map(np.concatenate, zip(*found, strict=True))
                yield pd.DataFrame(dict(zip(("place", "anchor", "first", "last", "whole"), columns, strict=True)))

    suffixes = stored(docs.select(F.xxhash64(F.col(key), content), content).mapInPandas(
        branches, "place long, anchor long, first int, last int, whole long"), "suffixes")
    shared = stored(suffixes.groupBy("anchor").count().filter("count > 1").select("anchor"), "shared-anchors")
    open_suffixes = stored(suffixes.join(shared, "anchor"), "open-suffixes")
    one = F.struct("place", "first", "last")
    nodes = stored(open_suffixes.groupBy("anchor", "whole").agg(F.count("*").alias("suffixes"),
                                                                F.min(one).alias("one")), "nodes")
    again = nodes.filter("suffixes > 1").select("anchor", "whole")
    whole_spans = open_suffixes.join(again, ["anchor", "whole"]).select(
        "place", "first", (F.col("last") + window).alias("stop"))

    # One place of each stretch is enough to compare it with the others.
    parted = stored(nodes.groupBy("anchor").count().filter("count > 1").select("anchor"), "parted-anchors")
    compared = nodes.join(parted, "anchor").groupBy("one.place").agg(
        F.collect_list(F.struct("anchor", "one.first", "one.last")).alias("stretches"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for place, whole_text, wanted in zip(batch["place"], unpacked(batch["packed"]), batch["stretches"],
                                                 strict=True):
                hashes = run_hashes(known.of_text(whole_text), window).view(np.int64)
                anchor = np.array([s["anchor"] for s in wanted], dtype=np.int64)
                first = np.array([s["first"] for s in wanted])
                count = np.array([s["last"] for s in wanted]) + 1 - first
                at = np.repeat(first - np.append(0, count.cumsum()[:-1]), count) + np.arange(count.sum())
                yield pd.DataFrame({"place": place, "anchor": np.repeat(anchor, count), "first": at,
                                    "window": hashes[at]})

    leaves = stored(texts.join(compared, "place").select("place", "packed", "stretches").mapInPandas(
        windows, "place long, anchor long, first int, window long"), "leaves")
    deep = stored(leaves.groupBy("anchor", "window").count().filter("count > 1").select("anchor", "window"), "deep")
    window_spans = leaves.join(deep, ["anchor", "window"]).select(
        "place", "first", (F.col("first") + window).alias("stop"))
    return whole_spans.union(window_spans).groupBy("place").agg(
        F.collect_list(F.struct(F.col("first").alias("start"), "stop")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that lies in a window of ``window`` words whose sequence
    also starts anywhere else in the corpus.  All copies go, the first as well;
    windows are judged on the input, not on what is left.

    Returns one row per row of ``docs``: key, n_words, n_removed and kept_text,
    the words left, joined by one space.  A null text has no words.
    """
    ship_package(docs.sparkSession)
    texts = packed_texts(docs, key, text)
    joined = texts.join(repeated_spans(docs, texts, window, key, text), "place", "left").select(
        "key", "packed", "spans")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, content, repeats in zip(batch["key"], unpacked(batch["packed"]), batch["spans"], strict=True):
                words = kept = split_words(content)
                if repeats is not None:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, [s["start"] for s in repeats], 1)
                    np.add.at(edges, [s["stop"] for s in repeats], -1)
                    kept = [words[i] for i in np.flatnonzero(edges.cumsum()[:-1] == 0)]
                rows.append((name, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["key", "n_words", "n_removed", "kept_text"])

    return joined.mapInPandas(cut, "key string, n_words long, n_removed long, kept_text string").select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), "n_words", "n_removed", "kept_text")
