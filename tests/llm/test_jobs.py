"""Values that the corpus jobs return, against plain Python over a small folder."""

import collections
import hashlib
import os
import re
import string
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash

from fxlake.llm import jobs
from tests.llm.test_benchmarks import search_all
from tests.llm.test_hard_negatives import all_pairs
from tests.llm.test_manifest import sha, tree

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def docs(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet").collect()


def by_doc(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_token_counts_and_limit(spark, small, docs):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = by_doc(jobs.document_token_counts(spark, small))
    for doc in docs:
        text, row = doc.text or "", found[doc.doc_id]
        count = len(model.encode(text))
        assert tuple(row)[1:4] == (len(text.encode()), count, count > 4096)


def test_sources_weigh_five_two_one(spark, small, docs):
    sizes = collections.Counter()
    for doc in docs:
        sizes[doc.source] += len(WORD.findall(doc.text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        rest = sum(w for s, w in weights.items() if s not in full)
        targets = full | {s: left * w / rest for s, w in weights.items() if s not in full}
        above = {s: 3 * sizes[s] for s in targets if s not in full and targets[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    found = by_doc(jobs.source_mixture(spark, small))
    for doc in docs:
        row = found[doc.doc_id]
        assert row.target == pytest.approx(targets[doc.source]) and row.source_size == sizes[doc.source]
        assert row.size == len(WORD.findall(doc.text or "")) and row.taken <= 3 * row.size


def test_personal_data_checksums(spark, small, docs):
    found = by_doc(jobs.personal_data_spans(spark, small))
    address = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    checked = 0
    for doc in docs:
        row = found[doc.doc_id]
        spans = [f"email:{m.start()}:{m.end()}" for m in address.finditer(doc.text or "")]
        assert row.n_email == len(spans) and set(spans) <= set(row.spans.split(","))
        if not row.n_ip + row.n_card + row.n_phone:
            assert row.base_sha256 == sha(",".join(spans))
            checked += bool(spans)
    assert checked


def test_kept_words(spark, small, docs):
    texts = {d.doc_id: WORD.findall(d.text or "") for d in docs}
    windows = collections.Counter(tuple(w[i:i + 35]) for w in texts.values() for i in range(len(w) - 34))
    found = by_doc(jobs.repeated_passages(spark, small))
    for key, words in texts.items():
        gone = {j for i in range(len(words) - 34) if windows[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert tuple(found[key])[1:4] == (len(words), len(gone), sha(kept))


def test_fingerprints(spark, small, docs):
    found = by_doc(jobs.near_copies(spark, small))
    for doc in docs:
        words = WORD.findall((doc.text or "").translate(LOWER))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], dtype=np.uint64)
        bits = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
        assert found[doc.doc_id].fingerprint == f"{bits:016x}"


def test_manifest_of_documents(spark, small, docs):
    def leaf(doc, text):
        values = [doc.doc_id, doc.source, doc.lang, doc.n_chars, text]
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    langs = collections.defaultdict(list)
    for doc in sorted(docs, key=lambda d: d.doc_id):
        langs[doc.lang].append(doc)
    names = sorted(langs, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: tree([leaf(d, d.text) for d in langs[n]]) for n in names}
    root, tops = tree([trees[n][0] for n in names])
    found = by_doc(jobs.dataset_manifest(spark, small))
    for name, top in zip(names, tops, strict=True):
        for doc, path in zip(langs[name], trees[name][1], strict=True):
            row, changed = found[doc.doc_id], zlib.crc32(str(doc.doc_id).encode()) % 3 == 0
            folded = leaf(doc, doc.text.translate(LOWER) if changed and doc.text is not None else doc.text)
            for before, after in path + top:
                folded = sha(before + folded + after)
            assert tuple(row) == (doc.doc_id, leaf(doc, doc.text), trees[name][0], root,
                                  sha("".join(b + a for b, a in path + top)), folded, folded == root)
    assert {r.verified for r in found.values()} == {True, False}


def test_benchmark_passages_of_documents(spark, small, docs):
    items = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    found = by_doc(jobs.benchmark_passages(spark, small))
    for doc in docs:
        n_words, hit, names = search_all(doc.text, items, 10)
        ids = hashlib.sha256(",".join(names).encode()).hexdigest()
        assert tuple(found[doc.doc_id])[1:] == (n_words, len(hit), len(names), ids, bool(hit))


def test_hard_negatives_of_embeddings(spark, small):
    rows = [(r.vec_id, [int(np.floor(256 * float(x))) for x in r.embedding],
             (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label)
            for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    expected = all_pairs(rows, {r[0] for r in rows if r[0] % 100 == 0})
    found = jobs.hard_negative_embeddings(spark, small)
    assert expected and sorted(map(tuple, found.collect())) == expected
    assert found.count() == len(expected)  # also where no column is read
