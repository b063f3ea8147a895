"""Benchmark passages against a search of every window.  All texts are made up."""

import random
import re

from fxlake.llm import benchmarks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def search_all(text, items, window):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        theirs = words(item)
        size = min(window, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else ()
        for i in range(len(own) - size + 1 if size else 0):
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add("" if name is None else str(name))
    return len(own), hit, sorted(found, key=str.encode)


def made_up(seed=3):
    rng = random.Random(seed)
    some = ["a", "B", "c", "É", "é", "x1", "of", "THE", "ß"]
    items = [(i, " ".join(rng.choices(some, k=k))) for i, k in enumerate([0, 1, 2, 5, 9, 10, 11, 40, 300])]
    items += [(None, "only nameless words"), (9, None), (3, "of of of the the the of of of the the the")]
    texts = [None, "", "-- !", "x1", "é" * 50]
    for _ in range(150):
        _, passage = rng.choice(items[4:9])
        cut = passage.split(" ")[rng.randrange(3):]
        parts = [" ".join(rng.choices(["q", "r", *some[:rng.randrange(1, 9)]], k=rng.randrange(30))),
                 rng.choice([" ", ", ", "\n-", " ", ""]).join(cut[:rng.randrange(5, 60)])]
        texts.append(rng.choice([" ", "_", "é"]).join(parts * rng.randrange(1, 3)))
    return items, [*texts, "Only nameless WORDS", texts[-1]]


def test_passages_equal_a_full_search(spark):
    items, texts = made_up()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, hits int")
    table = spark.createDataFrame(items, "item_id long, text string")
    whole = [search_all(t, items, 10) for t in texts]
    assert sum(bool(hit) for _, hit, _ in whole) > 100
    for options in ({}, {"table_bytes": 400}):
        rows = {r.doc_id: r for r in benchmarks.find_items(docs, table, **options).collect()}
        for i, (n_words, hit, found) in enumerate(whole):
            spans = [range(s.start, s.stop) for s in rows[i].hits]
            assert (rows[i].n_words, rows[i]["items"]) == (n_words, found)
            assert sorted(w for span in spans for w in span) == sorted(hit)


def test_long_texts_are_read_in_slices():
    items, texts = made_up(4)
    tables = [benchmarks.WindowTables(10), benchmarks.WindowTables(2)]
    tables[0].add("long", words(items[8][1]) and [w.encode() for w in words(items[8][1])])
    tables[1].add("short", [b"q", b"r"])
    text = " ".join(filter(None, texts)).encode()
    whole = benchmarks.search_text(text, tables)
    assert whole[2] == {"long", "short"}
    for size in (1, 7, 100, 5000):
        assert benchmarks.search_text(text, tables, size) == whole


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    [row] = benchmarks.find_items(docs, none).collect()
    assert (row.n_words, row.hits, row["items"]) == (2, [], [])
    assert benchmarks.find_items(docs.limit(0), none).collect() == []
