"""Exact n-gram Jaccard self-join of documents, as groups of linked ones.

A document is the set of its distinct 5-word shingles.  Two link when their
sets' Jaccard similarity is at least ``PERCENT`` %.  The join has three parts.

Elimination.  A linked set shares at least ``PERCENT`` % of its shingles, so
every shingle's number of sets is counted, and a set with more unshared
shingles is out.  Ordinary documents end here.

Regions.  Of what is left, linked sets have one of their rarest shared shingles
in common (prefix filter).  Sets connected by those form a region.

Search.  A region's shingles are hashed into groups, and a set's counts per
group are a point.  The summed minima of two points' coordinates bound the
overlap from above, for a box of an R-tree as for a single point.  Pairs that
survive are counted exactly, unless already connected.  A region too large for
one task is cut into tiles, and every pair of tiles is searched.

Sets and shingles are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import words as W
from llm.components import connected_components
from llm.tables import documents, text_of, written

SHINGLE = 5
PERCENT = 80
SLICE = 2 << 20
BUCKET_BYTES = 8 << 20
TILE_SHINGLES = 4_000_000
GROUPS = 128
LEAF = 16
POSTINGS = "bucket int, slice long, doc_ids binary, doc_sets binary, set_ids binary, sizes binary, at binary, shingles binary"
SHARED = "slice long, doc_ids binary, doc_sets binary, set_ids binary, sizes binary, at binary, shingles binary, n_sets binary"
SETS = "set_id long, n_shingles long, doc_ids array<long>, shared binary, keys array<long>"


def needed(a, b, percent: int):
    """The smallest overlap at which sets of sizes a and b link."""
    return -(-percent * (a + b) // (100 + percent))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, text by text, and their numbers."""
    hashes, _, _, before = W.words(data, offsets, lower=True)
    n_words = np.diff(before)
    n = np.where(n_words >= SHINGLE, n_words - SHINGLE + 1, np.minimum(n_words, 1))
    first = np.cumsum(n) - n
    out = np.empty(int(n.sum()), dtype=np.uint64)
    full = np.repeat(n_words >= SHINGLE, n)
    text = np.repeat(np.arange(len(n)), n)
    at = before[text] + np.arange(len(out)) - first[text]
    out[full] = W.windows(hashes, SHINGLE)[at[full]] if full.any() else 0
    for width in range(1, SHINGLE):  # fewer words: all of them are one shingle
        short = np.flatnonzero(n_words == width)
        if len(short):
            out[first[short]] = W.windows(hashes, width)[before[short]]
    for begin, size in zip(first.tolist(), n.tolist()):
        out[begin:begin + size].sort()
    new = np.ones(len(out), dtype=bool)
    new[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
    return out[new], np.bincount(text[new], minlength=len(n))


def cut_binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` as one binary per stretch up to each of ``ends``."""
    offsets = np.append(0, ends).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def postings(rows: DataFrame, buckets: int) -> DataFrame:
    """Per slice of the input, a row that lists its documents and their sets,
    and a row per bucket with the shingles that fall there.  Equal sets of a
    slice are sent once.  A slice is named by its partition and its place there,
    so slices with equal rows stay apart."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, data, offsets in W.slices(batch["text"], SLICE):
                shingles, sizes = shingle_sets(data, offsets)
                ends = np.cumsum(sizes)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(shingles))])
                digests = W.mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
                set_ids, where, of = np.unique(digests, return_index=True, return_inverse=True)
                sent = np.zeros(len(sizes), dtype=bool)
                sent[where] = True
                sent = np.repeat(sent, sizes)
                at = np.repeat(of, sizes)[sent].astype(np.uint32)
                shingles = shingles[sent]
                doc_ids = ids[first:first + len(sizes)]
                name = int(W.mix(np.array([next(places)], dtype=np.uint64)).view(np.int64)[0])
                bucket = (shingles % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
                order = np.argsort(bucket, kind="stable")
                present, counts = np.unique(bucket, return_counts=True)
                upto, n = np.cumsum(counts), len(present)
                nothing = pa.nulls(n, pa.binary())
                one = lambda values: pa.array([values.tobytes()], pa.binary())
                head = [pa.array([name % buckets], pa.int32()), pa.array([name]), one(doc_ids), one(of.astype(np.uint32)),
                        one(set_ids), one(sizes[where].astype(np.uint32)), one(at[:0]), one(shingles[:0])]
                body = [pa.array(present.astype(np.int32)), pa.array(np.full(n, name)), nothing, nothing, nothing, nothing,
                        cut_binary(at[order], upto), cut_binary(shingles[order], upto)]
                names = ["bucket", "slice", "doc_ids", "doc_sets", "set_ids", "sizes", "at", "shingles"]
                yield pa.RecordBatch.from_arrays(head, names)
                yield pa.RecordBatch.from_arrays(body, names)

    return rows.mapInArrow(collect, POSTINGS)


def joined(column, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype=dtype)


def shared_shingles(table: pa.Table) -> pa.Table:
    """A bucket's postings without the shingles that only one set has."""
    shingles, at = joined(table["shingles"], np.uint64), joined(table["at"], np.uint32)
    row = np.repeat(np.arange(len(table)), [len(x) // 8 for x in table["shingles"].to_pylist()])
    _, which, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    n_sets = counts[which]
    kept = n_sets > 1
    ends = np.cumsum(np.bincount(row[kept], minlength=len(table)))
    columns = {name: table[name] for name in ("slice", "doc_ids", "doc_sets", "set_ids", "sizes")}
    return pa.table(columns | {"at": cut_binary(at[kept], ends), "shingles": cut_binary(shingles[kept], ends),
                               "n_sets": cut_binary(n_sets[kept].astype(np.uint32), ends)})


def slice_sets(percent: int):
    def collect(table: pa.Table) -> pa.Table:
        """A slice's sets: documents, and for those that can have links the
        shared shingles and the rarest of them."""
        head = table.filter(table["doc_ids"].is_valid())[:1]
        doc_ids, of = joined(head["doc_ids"], np.int64), joined(head["doc_sets"], np.uint32)
        set_ids, sizes = joined(head["set_ids"], np.int64), joined(head["sizes"], np.uint32).astype(np.int64)
        at, shingles, n_sets = (joined(table[c], t) for c, t in (("at", np.uint32), ("shingles", np.uint64), ("n_sets", np.uint32)))
        n_shared = np.bincount(at, minlength=len(sizes))
        possible = (100 * n_shared >= percent * sizes) & (sizes > 0)
        chosen = possible[at]
        at, shingles, n_sets = at[chosen], shingles[chosen], n_sets[chosen]
        order = np.lexsort((shingles, n_sets, at))
        ends = np.cumsum(np.where(possible, n_shared, 0))
        shared, keys = [None] * len(sizes), [None] * len(sizes)
        for k in np.flatnonzero(possible).tolist():
            own = shingles[order[ends[k] - n_shared[k]:ends[k]]]
            keys[k] = own[:n_shared[k] - -(-percent * sizes[k] // 100) + 1].view(np.int64)
            shared[k] = np.sort(own).tobytes()
        members = np.argsort(of, kind="stable")
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.bincount(of, minlength=len(sizes)))).astype(np.int32), doc_ids[members])
        return pa.table({"set_id": set_ids, "n_shingles": sizes, "doc_ids": lists, "shared": pa.array(shared, pa.binary()),
                         "keys": pa.array(keys, pa.list_(pa.int64()))})

    return collect


class CountTree:
    """An R-tree over sets' shingle counts per hash group, ordered by size.
    A box keeps the largest count per group and the smallest size.

    ``group`` names the connected sets.  A box also knows the smallest and
    largest name inside, so boxes of one group are passed over as a whole."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.levels = [(counts, sizes)]
        while len(counts) > LEAF:
            begin = np.arange(0, len(counts), LEAF)
            counts, sizes = np.maximum.reduceat(counts, begin), np.minimum.reduceat(sizes, begin)
            self.levels.append((counts, sizes))
        self.name(np.arange(len(self.levels[0][1])))

    def name(self, group: np.ndarray) -> None:
        self.group, low, high = group, group, group
        self.names = [(low, high)]
        for _ in self.levels[1:]:
            begin = np.arange(0, len(low), LEAF)
            low, high = np.minimum.reduceat(low, begin), np.maximum.reduceat(high, begin)
            self.names.append((low, high))

    def connect(self, groups: set[int]) -> None:
        """One group instead of these."""
        self.name(np.where(np.isin(self.group, list(groups)), min(groups), self.group))

    def partners(self, k: int, percent: int) -> np.ndarray:
        """Later sets, not connected with set k, whose bound on the overlap
        with it allows a link."""
        point, size, own = self.levels[0][0][k], self.levels[0][1][k], self.group[k]
        nodes = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            counts, sizes = self.levels[level]
            low, high = self.names[level]
            nodes = nodes[(low[nodes] != own) | (high[nodes] != own)]
            nodes = nodes[(nodes >= k // LEAF ** level) & (percent * sizes[nodes] <= 100 * size)]
            bound = np.minimum(counts[nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[bound >= needed(size, sizes[nodes], percent)]
            if level:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                nodes = nodes[nodes < len(self.levels[level - 1][0])]
        return nodes[nodes > k]


def link_sets(sizes: np.ndarray, shared: list[np.ndarray], percent: int) -> np.ndarray:
    """The group of every set, as the number of one of the group's sets.  Pairs
    that are already connected are not looked at."""
    order = np.lexsort(([int(s[0]) for s in shared], sizes))
    sizes, shared = sizes[order], [shared[k] for k in order]
    where = np.repeat(np.arange(len(sizes)), [len(s) for s in shared]) * GROUPS
    counts = np.bincount(where + (np.concatenate(shared) >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=len(sizes) * GROUPS)
    kind = np.uint16 if counts.max() < 1 << 16 else np.int64
    tree = CountTree(counts.reshape(-1, GROUPS).astype(kind), sizes)
    for k in range(len(sizes)):
        connected = {int(tree.group[k])}
        for other in tree.partners(k, percent).tolist():
            if tree.group[other] in connected:
                continue
            a, b = shared[k], shared[other]
            place = np.searchsorted(a, b)
            place[place == len(a)] = 0
            if np.count_nonzero(a[place] == b) >= needed(sizes[k], sizes[other], percent):
                connected.add(int(tree.group[other]))
        if len(connected) > 1:
            tree.connect(connected)
    out = np.empty(len(sizes), dtype=np.int64)
    out[order] = order[tree.group]
    return out


def region_edges(percent: int):
    def search(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        shared = [np.frombuffer(x, dtype=np.uint64) for x in table["shared"].to_pylist()]
        group = link_sets(table["n_shingles"].to_numpy(), shared, percent)
        linked = group != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})

    return search


def linked_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    The component is the smallest doc_id that links lead to, the row's own
    included.  Texts without words (also null) have no shingles and no links.
    Rows with equal ids are rows of their own; a null doc_id counts as the
    smallest and comes back as null."""
    missing = -(1 << 63)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(missing)).alias("doc_id"), text_of(docs).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = written(postings(rows, size // BUCKET_BYTES + 1).groupBy("bucket").applyInArrow(shared_shingles, SHARED)
                   .groupBy("slice").applyInArrow(slice_sets(percent), SETS), "similarity_join")
    possible = sets.where("shared is not null")
    keys = possible.select("set_id", F.explode("keys").alias("key")).distinct()
    nearest = keys.groupBy("key").agg(F.min("set_id").alias("b"))
    regions = connected_components(keys.join(nearest, "key").select(F.col("set_id").alias("a"), "b"))
    roots = regions.select(F.col("root").alias("node"), "root").distinct()
    placed = possible.select("set_id", "n_shingles", "shared").dropDuplicates(["set_id"]).join(
        regions.union(roots).withColumnRenamed("node", "set_id"), "set_id")
    tiles = placed.groupBy("root").agg(F.ceil(F.sum(F.octet_length("shared")) / (8 * TILE_SHINGLES)).alias("tiles"))
    tile = F.pmod(F.xxhash64("set_id"), F.col("tiles"))
    pairs = placed.join(tiles, "root").withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    edges = pairs.groupBy("root", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j")).applyInArrow(
        region_edges(percent), "a long, b long")
    linked = connected_components(edges).withColumnRenamed("node", "set_id")
    grouped = sets.select("set_id", "n_shingles", "doc_ids").join(linked, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    smallest = grouped.groupBy("root").agg(F.min(F.array_min("doc_ids")).alias("component_id"))
    result = grouped.join(smallest, "root").select(F.explode("doc_ids").alias("doc_id"), "n_shingles", "component_id")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select(F.nullif("doc_id", F.lit(missing)).alias("doc_id"), "n_shingles",
                         F.nullif(own, F.lit(missing)).alias("component_id"))


def drop_linked(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of linked documents, columns
    unchanged: the row with the group's smallest doc_id.  Texts without words
    all stay, as do further rows with that same doc_id."""
    groups = linked_documents(docs, percent)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    key = lambda c: F.coalesce(c.cast("string"), F.lit("")).alias("key")
    rows = docs.select(F.struct(*docs.columns).alias("row"), key(F.col("doc_id")))
    return rows.join(kept.select(key(F.col("doc_id"))).hint("shuffle_hash"), "key", "left_semi").select("row.*")


def linked_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return linked_documents(documents(spark, base_dir))
