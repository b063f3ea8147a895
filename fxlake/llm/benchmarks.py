"""Find passages of benchmark items in documents by searching for many word
sequences at once (Wu-Manber).

The words of all items are cut into windows of a fixed number of words.  A
shift table says, for the last few words of a place in a document, how many
words can be skipped because no window can end before.  Where nothing can be
skipped, those words select a bucket of windows, and comparing the words
themselves confirms an occurrence.

Documents are read once and never shuffled.  The tables are broadcast, a block
of limited size at a time, so a benchmark of any size can be searched for.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.text import stored
from fxlake.session import reuse, ship_package

SUFFIX = 3  # words that look up the shift and the bucket
SLICE_BYTES = 1 << 22  # of a long text at once
PART_WORDS = 4096  # of a long item in one row
TABLE_BYTES = 1 << 25  # of items searched for at once

# Letters and digits stay, in lower case, and so does every byte beyond ASCII;
# all else separates words.
_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
_FOLDED = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())

SPANS = "array<struct<start:int,stop:int>>"
Span = tuple[int, int]


def word_slices(text: bytes, size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text (UTF-8), a slice at a time."""
    folded, start = text.translate(_FOLDED), 0
    while start < len(folded):
        stop = folded.find(b" ", start + size)
        stop = len(folded) if stop < 0 else stop
        yield folded[start:stop].split()
        start = stop


class WindowTables:
    """Shift table and buckets for windows of one length."""

    def __init__(self, length: int, suffix: int = SUFFIX):
        self.length, self.suffix = length, min(suffix, length)
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set[str]]] = {}

    def add(self, item: str, words: list[bytes]) -> None:
        """Enter every window of an item's words."""
        for stop in range(self.suffix, len(words) + 1):
            last = tuple(words[stop - self.suffix:stop])
            shift = max(self.length - stop, 0)
            self.shifts[last] = min(shift, self.shifts.get(last, shift))
            if not shift:
                windows = self.buckets.setdefault(last, {})
                windows.setdefault(tuple(words[stop - self.length:stop]), set()).add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Where windows end in ``words``, with the items that hold them."""
        stop, skip = self.length, self.length - self.suffix + 1
        while stop <= len(words):
            last = tuple(words[stop - self.suffix:stop])
            shift = self.shifts.get(last, skip)
            if not shift:
                items = self.buckets[last].get(tuple(words[stop - self.length:stop]))
                if items:
                    yield stop, items
            stop += shift or 1


def joined_spans(spans: Iterable[Span]) -> list[Span]:
    """Spans in order, with those that overlap or touch made one."""
    joined: list[Span] = []
    for start, stop in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(stop, joined[-1][1])
        else:
            joined.append((start, stop))
    return joined


def search_text(text: bytes, tables: list[WindowTables], size: int = SLICE_BYTES) -> tuple[int, list[Span], set[str]]:
    """Number of words, spans of words in occurrences, and the items found."""
    overlap = max((t.length for t in tables), default=1) - 1
    n_words, before, spans, items = 0, [], [], set()
    for fresh in word_slices(text, size):
        words = before + fresh
        first = n_words - len(before)
        for table in tables:
            for stop, found in table.search(words):
                start = first + stop - table.length
                if spans and spans[-1][0] <= start <= spans[-1][1]:
                    spans[-1] = spans[-1][0], max(first + stop, spans[-1][1])
                else:
                    spans.append((start, first + stop))
                items |= found
        n_words += len(fresh)
        before = words[len(words) - overlap:] if 0 < overlap < len(words) else words if overlap else []
    return n_words, joined_spans(spans), items


def item_parts(items: DataFrame, window: int, item: str, text: str, part_words: int = PART_WORDS) -> DataFrame:
    """The items' words, long items cut into parts that share all but one word of
    a window: item (its id as text), words (joined by spaces)."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for name, content in zip(batch["item"], batch["content"], strict=True):
                words = [w for piece in word_slices(content) for w in piece]
                parts += [(name, b" ".join(words[i:i + part_words + window - 1]))
                          for i in range(0, max(len(words) - window + 1, min(len(words), 1)), part_words)]
            yield pd.DataFrame(parts, columns=["item", "words"])

    named = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                         F.coalesce(F.col(text), F.lit("")).cast("binary").alias("content"))
    return named.mapInPandas(cut, "item string, words binary").distinct()


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Find every window of ``window`` consecutive words of ``items`` in whole
    documents; an item with fewer words is one window.

    Words are runs of letters, digits and characters beyond ASCII, compared with
    A to Z in lower case.  Returns one row per row of ``docs``: key, n_words,
    hits (spans of words inside occurrences, as (start, stop), stop exclusive)
    and items (ids of the items found, as text, in order).  A null text has no
    words; rows that share an item id are one item, and a null id is the empty
    text.  Without items nothing is found.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = reuse(item_parts(items, window, item, item_text))
    total = parts.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(-(-total // table_bytes), 1)
    found = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_content"), F.struct(
        F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("hits"),
        F.array().cast("array<string>").alias("items")).alias("_found"))
    for block in range(blocks):
        part = F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block
        by_length: dict[int, WindowTables] = {}
        for row in parts.filter(part).collect():  # about table_bytes
            words = bytes(row["words"]).split()
            length = min(len(words), window)
            by_length.setdefault(length, WindowTables(length)).add(row["item"], words)
        if block:  # let go of the tables before
            found = stored(found, "benchmark-hits")
        found = found.withColumn("_found", _searcher(spark.sparkContext.broadcast(list(by_length.values())))(
            "_content", "_found.hits", "_found.items"))
    return found.select(key, "_found.*")


def _searcher(tables):
    @F.pandas_udf(f"n_words long, hits {SPANS}, items array<string>")
    def search(texts: pd.Series, hits: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans, names in zip(texts, hits, items, strict=True):
            n_words, more, found = search_text(text, tables.value)
            spans = joined_spans([*((s["start"], s["stop"]) for s in spans), *more]) if len(spans) else more
            rows.append((n_words, [{"start": a, "stop": b} for a, b in spans],
                         sorted(found.union(names), key=lambda name: name.encode())))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return search
