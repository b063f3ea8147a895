"""Token counts by byte-pair merging, without producing token ids.

A text's count is its number of initial symbols minus the merges applied to
them.  The adjacent pair of the lowest rank merges first: a heap holds the
candidate pairs, a linked list the symbols that are left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.text import present
from fxlake.session import ship_package

SPACE_MARK = "▁"
_CHUNK = re.compile(" +[^ ]*")

# Chunks remembered by each Python worker, and the longest one that is.
CACHED_CHUNKS = 400_000
CACHED_LENGTH = 40


def load_ranks(model_path: str) -> dict[str, float]:
    """Merge rank of every ordinary piece of a sentencepiece model, read on the
    driver; the vocabulary file bounds its size."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    ranks = {model.id_to_piece(i).replace(SPACE_MARK, " "): -model.get_score(i)
             for i in range(model.vocab_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    if any(" " in piece.lstrip(" ") for piece in ranks):
        raise ValueError("a piece that spans words can't be counted word by word")
    return ranks


def count_symbols(text: str, ranks: dict[str, float]) -> int:
    """Symbols left of one chunk once no adjacent pair can merge; a character
    outside the vocabulary counts as its UTF-8 bytes."""
    size = len(text)
    count = size + sum(len(c.encode("utf-8", "surrogatepass")) - 1 for c in text if c not in ranks)
    # Symbols are [start, end) slices: ends[start] is a symbol's end (0: merged
    # away), before[start] the start of the symbol on its left.
    ends = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    heap = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := text[i:i + 2]) in ranks]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the pair's symbols has changed meanwhile
        count -= 1
        ends[start], ends[middle] = end, 0
        if end < size:
            before[end] = start
            if (rank := ranks.get(text[start:ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        left = before[start]
        if left >= 0 and (rank := ranks.get(text[left:end])) is not None:
            heappush(heap, (rank, left, end))
    return count


class ChunkCounts(dict):
    """Token count of a chunk (spaces, then other characters), kept for chunks
    that are likely to return.  No piece spans two chunks, so they add up."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        count = count_symbols(word if word[:1] == " " else f" {word}", self.ranks)
        if len(word) <= CACHED_LENGTH and len(self) < CACHED_CHUNKS:
            self[word] = count
        return count

    def of_text(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE_MARK, " ")
        words = text.split(" ")
        if "" in words:  # spaces in a row, at the start or at the end
            words = _CHUNK.findall(f" {text}")
            words = [w[1:] if w[1:2] not in ("", " ") else w for w in words]
        return sum(map(self.__getitem__, words))


def with_token_counts(docs: DataFrame, model_path: str, text: str = "text",
                      output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens that a sentencepiece BPE model (identity
    normalization, byte fallback) gives the whole text.

    Null and empty texts count 0.  Every other column is kept; one named like
    ``output`` is replaced.  No shuffle: each task counts its own rows.
    """
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(model_path))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = ChunkCounts(ranks.value)
        for texts in batches:
            yield texts.map(counts.of_text)

    return docs.withColumn(output, n_tokens(present(F.col(text))))
