"""The manifest against a tree built in plain Python.  All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fxlake.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root of a list of digests and, for each of them, its siblings by level."""
    level, paths, owners = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        above, owned = [], []
        for i in range(0, len(level), 8):
            run = level[i:i + 8]
            for j in range(len(run)):
                for leaf in owners[i + j]:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
            above.append(sha("".join(run)))
            owned.append([leaf for own in owners[i:i + 8] for leaf in own])
        level, owners = above, owned
    return level[0], paths


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_a_plain_tree(spark, levels):
    groups = {None: 1, "": 9, "de": 700, "en": 64, "é": 8, **{f"x{i:02}": 2 for i in range(12)}}
    rows = [(1000 * g + i, name, sha(f"{name} {i}"), sha(f"{name} {i}" + "!" * (i % 5 == 3)))
            for g, (name, size) in enumerate(groups.items()) for i in range(size)]
    table = spark.createDataFrame(rows, "key long, group string, digest string, received string").repartition(7)
    found = {r.key: r for r in manifest.prove_rows(table, levels=levels).collect()}
    assert len(found) == len(rows)

    names = sorted(groups, key=lambda n: b"" if n is None else b"=" + n.encode())
    members = {n: sorted(r for r in rows if r[1] == n) for n in names}
    trees = {n: tree([r[2] for r in members[n]]) for n in names}
    root, tops = tree([trees[n][0] for n in names])
    for name, top in zip(names, tops, strict=True):
        subroot, paths = trees[name]
        for (key, _, digest, received), path in zip(members[name], paths, strict=True):
            row, folded = found[key], received
            for before, after in path + top:
                folded = sha(before + folded + after)
            assert (row.digest, row.subroot, row.root) == (digest, subroot, root)
            assert row.proof == "".join(b + a for b, a in path + top)
            assert row.folded_root == folded and row.verified == (digest == received)


def test_single_row_null_keys_and_no_rows(spark):
    schema = "key long, group string, digest string, received string"
    [one] = manifest.prove_rows(spark.createDataFrame([(1, None, "a", "a")], schema)).collect()
    assert (one.digest, one.subroot, one.root, one.proof, one.verified) == ("a", "a", "a", "", True)
    large = 2 ** 62 + 1
    rows = manifest.prove_rows(spark.createDataFrame(
        [(None, "x", "b", "b"), (large, "x", "a", "a"), (large, "x", "a", "a")], schema)).collect()
    assert [r.key for r in sorted(rows, key=lambda r: r.key or 0)] == [None, large, large]
    assert {r.root for r in rows} == {sha("baa")} and all(r.verified for r in rows)
    assert manifest.prove_rows(spark.createDataFrame([], schema)).collect() == []


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("é", None), ("é", ""), ("é-", None), (None, "é")], "a string, b string")
    found = [r[0] for r in rows.select(manifest.row_digest("a", F.col("b"))).collect()]
    assert found == [sha("2:é-"), sha("2:é0:"), sha("3:é--"), sha("-2:é")]
