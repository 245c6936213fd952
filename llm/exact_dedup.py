"""Exact deduplication by merging sorted digest runs in a tree.

Every document becomes a digest entry.  Entries start in ``2 ** rounds``
runs, dealt by document id.  In each round the runs pair up and each pair is
merged: entries with equal digests become one, which keeps the largest
document id and the summed number of copies.  After the last round one
logical run is left, spread over the cluster by digest.  A group of copies,
however large, shrinks to one entry per run before it is shuffled again, so
no task ever holds it.

A digest is the text's SHA-256 together with its length in bytes and a second
64-bit hash; entries merge only when all three agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import documents, text_of, written

DIGEST = ["sha256", "n_bytes", "check"]


def with_digest(docs: DataFrame) -> DataFrame:
    text = text_of(docs)
    return docs.withColumns({
        "sha256": F.unhex(F.sha2(text, 256)), "n_bytes": F.octet_length(text), "check": F.xxhash64(text)})


def digest_entries(docs: DataFrame) -> DataFrame:
    """One entry per (digest, doc_id) with the number of rows that share both."""
    return with_digest(docs.select("doc_id", "text")).groupBy(*DIGEST, "doc_id").agg(F.count("*").alias("copies"))


def merge_runs(entries: DataFrame, rounds: int = 6, fan_in: int = 3) -> DataFrame:
    """Merge the entries' runs, ``2 ** fan_in`` at a time, into one.

    Returns one row per distinct text: the digest, the largest doc_id
    (``keep_id``), how many rows carry that id with this text
    (``keep_copies``) and the size of the group."""
    merged = entries.select(
        *DIGEST, F.struct("doc_id", "copies").alias("best"), F.col("copies").alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << rounds)).alias("run"))
    left = rounds
    while left > 0:
        step = min(fan_in, left)
        left -= step
        keys = [*DIGEST, F.shiftright("run", step).alias("run")] if left else DIGEST
        merged = merged.groupBy(*keys).agg(F.max("best").alias("best"), F.sum("size").alias("size"))
    return merged.select(*DIGEST, F.col("best.doc_id").alias("keep_id"), F.col("best.copies").alias("keep_copies"),
                         F.col("size").alias("group_size"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: the group of equal texts that it belongs to.

    Null text counts as empty.  Rows that repeat both text and doc_id are
    listed once each, and only one of them is ``kept``.  A null doc_id is
    smaller than any other."""
    entries = written(digest_entries(docs), "exact_dedup")
    groups = merge_runs(entries)
    rows = entries.join(groups, DIGEST).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    The row with the largest doc_id stays.  Where several rows repeat that
    doc_id and text, one of them stays."""
    keys = [*DIGEST, "id_key"]
    id_key = lambda c: F.coalesce(F.col(c), F.lit(-(1 << 63))).alias("id_key")
    keepers = merge_runs(digest_entries(docs)).select(*DIGEST, id_key("keep_id"))
    rows = with_digest(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"))
    rows = rows.select("row", *DIGEST, id_key("doc_id"))
    return rows.join(keepers, keys, "left_semi").dropDuplicates(keys).select("row.*")


def document_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of exact copies and whether it stays."""
    return copy_groups(documents(spark, base_dir))
