"""Merkle manifests against a plain-Python tree on made-up rows."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from llm import merkle_manifest as merkle


LOW = -10**9  # stands for a null id, which comes first


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proved(leaves, fanout=16):
    """The root of ``leaves`` and each one's siblings, level by level."""
    proofs, under, level = [[] for _ in leaves], [[k] for k in range(len(leaves))], list(leaves)
    while len(level) > 1:
        runs = [range(k, min(k + fanout, len(level))) for k in range(0, len(level), fanout)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf] += [level[j] for j in run if j != k]
        under = [[leaf for k in run for leaf in under[k]] for run in runs]
        level = [digest(*[level[k] for k in run]) for run in runs]
    return level[0], ["".join(p) for p in proofs]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, source, leaf in rows:
        groups[source].append((LOW if doc_id is None else doc_id, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: proved([leaf for _, leaf in sorted(groups[s])]) for s in names}
    root, above = proved([trees[s][0] for s in names])
    return sorted((i, leaf, trees[s][0], root, digest(trees[s][1][k] + above[j]))
                  for j, s in enumerate(names) for k, (i, leaf) in enumerate(sorted(groups[s])))


def leaf(doc_id, source):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return digest(field(doc_id), field(source))


@pytest.mark.parametrize("local_levels, sizes", [
    (3, {"big": 4200, None: 17, "é": 1, "Z": 16, "": 256}), (1, {"big": 5000, "b": 257, "c": 3, "d": 4097}), (1, {k: 1 for k in "abcdefghijklmnopqr"})])
def test_manifest_is_the_plain_tree(spark, monkeypatch, local_levels, sizes):
    monkeypatch.setattr(merkle, "LOCAL_LEVELS", local_levels)
    rows = [(k * 3 - 5, s) for s, n in sizes.items() for k in range(n)] + [(None, "big"), (1, "big"), (1, "big")] * (local_levels == 3)
    df = spark.createDataFrame(rows, "doc_id long, source string").repartition(5)
    df = df.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("source"))).withColumn("root_of_evil", F.lit(1))
    got = merkle.manifest(df, "source", ["doc_id"]).withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted((LOW if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, digest(*[p.siblings for p in r.proof])) for r in got) == \
        expected([(i, s, leaf(i, s)) for i, s in rows])


def test_altered_row_misses_the_root(spark):
    df = spark.createDataFrame([(k, "s", "Text") for k in range(40)], "doc_id long, source string, text string")
    df = df.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    got = merkle.manifest(df, "source", ["doc_id"]).withColumn("other", merkle.row_digest(F.col("doc_id"), F.lower("text")))
    assert got.where(merkle.folded(F.col("other"), F.col("proof")) == F.col("root")).count() == 0
    assert merkle.manifest(df.limit(0), "source", ["doc_id"]).count() == 0
