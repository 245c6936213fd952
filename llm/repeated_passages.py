"""Removal of passages that repeat across or within documents.

A window is ``WINDOW`` consecutive words.  Every word covered by a window that
also starts earlier (in a smaller doc_id, or earlier in the same document) is
removed.

Windows are compared in buckets.  A window's bucket comes from its minimiser,
the smallest hash among its 3-word parts, which neighbouring windows mostly
share; such a run of windows travels to the bucket as one packed string of
fingerprints.  There, sorting brings equal windows together.  Two measures
keep buckets even.  Windows that repeat within a slice of the input are settled
on the spot, and only the earliest is sent.  Minimisers that a first pass finds
to be very frequent are not used: their windows are spread by fingerprint.

Fingerprints have 64 bits and are compared within a bucket only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import words as W
from llm.tables import documents, text_of

WINDOW = 20
PART = 3
BUCKET_WINDOWS = 2_000_000
RUNS = "route long, doc_id long, row_key long, start int, n int, prints binary"
REMOVED = "row_key long, start int, n int"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class Slice:
    """The windows of some whole texts: fingerprint, minimiser, text and
    start of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        hashes, _, _, before = W.words(data, offsets, lower=False)
        self.n_windows = np.maximum(np.diff(before) - WINDOW + 1, 0)
        self.text = np.repeat(np.arange(len(self.n_windows)), self.n_windows)
        self.start = np.arange(len(self.text)) - np.repeat(np.cumsum(self.n_windows) - self.n_windows, self.n_windows)
        at = before[self.text] + self.start
        if len(at):
            self.prints = W.windows(hashes, WINDOW)[at]
            self.minimiser = sliding_minimum(W.windows(hashes, PART), WINDOW - PART + 1)[at]
        else:
            self.prints = self.minimiser = np.empty(0, dtype=np.uint64)


def later_copies(prints: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """True for each window that has an equal one with a smaller (doc_id, start)."""
    order = np.lexsort((starts, doc_ids))
    order = order[np.argsort(prints[order], kind="stable")]
    new = np.ones(len(order), dtype=bool)
    new[1:] = prints[order][1:] != prints[order][:-1]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    out = np.empty(len(order), dtype=bool)
    out[order] = (doc_ids[order] != doc_ids[first]) | (starts[order] != starts[first])
    return out


def frequent_minimisers(rows: DataFrame) -> tuple[list[int], int]:
    """Minimisers whose windows would crowd a bucket, and the number of
    windows.  Each slice reports the at most 1,000 minimisers that hold a
    thousandth of its windows; at most 4 per bucket can be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in W.slices(batch["text"]):
                minimiser = Slice(data, offsets).minimiser
                values, n = np.unique(minimiser, return_counts=True)
                often = n * 1000 >= max(len(minimiser), 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(values[often].view(np.int64), 0)), pa.array(np.append(n[often], 0)),
                     pa.array(np.append(np.zeros(often.sum(), dtype=np.int64), len(minimiser)))], ["route", "n", "total"])

    counts = rows.select("text").mapInArrow(count, "route long, n long, total long").groupBy("route").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
    total = counts.agg(F.sum("total")).first()[0] or 0
    limit = max(min(total, BUCKET_WINDOWS) // 4, 1)
    return [r["route"] for r in counts.where(F.col("n") >= limit).select("route").collect()], total


def window_runs(rows: DataFrame, frequent: list[int]) -> DataFrame:
    """Packed runs of windows, and (without ``prints``) runs already known to
    repeat an earlier window.  Those need no comparison and are routed by their
    row, so the copies of a frequent passage do not meet in its bucket."""
    crowded = np.array(frequent, dtype=np.int64).view(np.uint64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch["doc_id"].to_numpy(), batch["row_key"].to_numpy()
            for first, data, offsets in W.slices(batch["text"]):
                w = Slice(data, offsets)
                if not len(w.prints):
                    continue
                doc_ids = ids[first + w.text]
                later = later_copies(w.prints, doc_ids, w.start)
                row_keys = keys[first + w.text]
                route = np.where(np.isin(w.minimiser, crowded), w.prints, w.minimiser)
                route = np.where(later, row_keys.view(np.uint64), route)
                cuts = np.ones(len(route), dtype=bool)
                cuts[1:] = (route[1:] != route[:-1]) | (w.text[1:] != w.text[:-1]) | (later[1:] != later[:-1])
                begin = np.flatnonzero(cuts)
                ends = np.append(begin, len(route)).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends * 8), pa.py_buffer(w.prints)])
                known = pa.array(later[begin])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(route[begin].view(np.int64)), pa.array(doc_ids[begin]), pa.array(row_keys[begin]),
                     pa.array(w.start[begin].astype(np.int32)), pa.array(np.diff(ends)),
                     pc.if_else(known, pa.scalar(None, pa.binary()), packed)],
                    ["route", "doc_id", "row_key", "start", "n", "prints"])

    return rows.mapInArrow(cut, RUNS)


def repeats_in_bucket(table: pa.Table) -> pa.Table:
    """Of a bucket's runs, the parts that repeat an earlier window."""
    known = table["prints"].is_null()
    done, runs = table.filter(known), table.filter(pc.invert(known))
    n = runs["n"].to_numpy()
    run = np.repeat(np.arange(len(n)), n)
    start = runs["start"].to_numpy()[run] + np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    prints = np.frombuffer(b"".join(runs["prints"].to_pylist()), dtype=np.uint64)
    later = np.flatnonzero(later_copies(prints, runs["doc_id"].to_numpy()[run], start))
    cuts = np.ones(len(later), dtype=bool)
    cuts[1:] = (np.diff(later) > 1) | (np.diff(run[later]) > 0)
    begin = np.flatnonzero(cuts)
    found = pa.table({"row_key": runs["row_key"].to_numpy()[run[later[begin]]], "start": start[later[begin]].astype(np.int32),
                      "n": np.diff(np.append(begin, len(later))).astype(np.int32)})
    return pa.concat_tables([done.select(["row_key", "start", "n"]), found])


def keep_first(text: str, removed: list[dict] | None) -> tuple[int, list[bytes]]:
    """The number of words and the words that stay."""
    words = text.encode().split()  # bytes split at exactly the six ASCII white-space characters
    if not removed:
        return len(words), words
    keep = np.ones(len(words), dtype=bool)
    for x in removed:
        keep[x["start"]:x["start"] + x["n"] + WINDOW - 1] = False
    return len(words), [words[k] for k in np.flatnonzero(keep)]


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined
    by one space, of every row.

    Null text has no words.  A null doc_id comes before all others.  Rows that
    repeat both doc_id and text are one place, so neither repeats the other."""
    text = text_of(docs)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                       F.xxhash64("doc_id", text).alias("row_key"), text.alias("text"))
    frequent, total = frequent_minimisers(rows)
    buckets = total // BUCKET_WINDOWS + 1
    runs = window_runs(rows, frequent).withColumn("bucket", F.pmod("route", F.lit(buckets * 8)).cast("int")).drop("route")
    repeats = (runs.groupBy("bucket")
               .applyInArrow(repeats_in_bucket, REMOVED).distinct()
               .groupBy("row_key").agg(F.collect_list(F.struct("start", "n")).alias("removed")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch["text"].to_pylist(), batch["removed"].to_pylist()
            done = [keep_first(t, r) for t, r in zip(texts, removed)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _ in done], pa.int64()), pa.array([n - len(k) for n, k in done], pa.int64()),
                 pa.array([b" ".join(k).decode() for _, k in done], pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    joined = rows.join(repeats.hint("shuffle_hash"), "row_key", "left").select("doc_id", "text", "removed")
    result = joined.mapInArrow(apply, "doc_id long, n_words long, n_removed long, kept string")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats, and the checksum of what stays."""
    return without_repeats(documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
