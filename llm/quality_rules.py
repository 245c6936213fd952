"""Quality rules as a ledger of failure bits.

Every document is measured once and every rule is evaluated once on the
measurements.  The ledger keeps the measurements and one bit per failed rule.
A policy is a named set of rules; applying one, or asking what a rule costs,
only combines bits, so policies can change without reading a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import documents, text_of

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals"]

# Rules in bit order: name -> true where a document fails.  New rules go to
# the end, so that stored bits keep their meaning.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "2 * n_marks > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of the filter: the rules whose failure rejects a document."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASIC = Policy("basic", ("too_few_words", "repeated_words"))
STRICT = Policy("strict", tuple(RULES))


def window_hashes(words: Column) -> Column:
    """A hash of every three consecutive words, in order."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of each document's whole text."""
    text = text_of(docs)
    df = docs.select("doc_id", text.alias("text"))
    df = df.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    df = df.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    df = df.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.length("text") - F.length(F.replace(F.col("text"), F.lit("!"), F.lit("")))).cast("long").alias("n_marks"),
        (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))).cast("long").alias("n_capitals"),
        window_hashes(F.col("words")).alias("windows"))
    # A window's hash is sorted with its position; equal neighbours are repeats,
    # and overlapping repeats count each word once.  Texts without any skip this.
    df = df.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    placed = F.col("placed")
    same = lambda x, i: F.coalesce(x["h"] == F.get(placed, i)["h"], F.lit(False))
    df = df.withColumn("repeats", F.sort_array(F.transform(
        F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])))
    covered = F.aggregate(
        "repeats", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda acc, at: F.struct((acc["n"] + at + 3 - F.greatest(acc["upto"], at)).alias("n"), (at + 3).alias("upto")),
        lambda acc: acc["n"])
    df = df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    # The one-row generator keeps later filters on the measurements from being
    # rewritten into the texts' expressions and evaluated again.
    return df.select("doc_id", F.inline(F.array(F.struct(*MEASUREMENTS))))


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements and ``failed``, one bit per rule of ``RULES``."""
    bits = sum((F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())), F.lit(0))
    return measure(docs).withColumn("failed", bits.cast("long"))


def passes(policy: Policy) -> Column:
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(entries: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that
    only it rejects (they would stay if the rule were dropped)."""
    masks = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in policy.rules])
    return (masks.select("bits", "n", F.inline(rules)).groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this")))


def drop_rejected(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """``docs`` without the rows that the policy rejects, columns unchanged.

    Each row is judged by its own text, so repeated ids need no care."""
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    return ledger(rows).where(passes(policy)).select("doc_id.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the
    strict policy."""
    entries = ledger(documents(spark, base_dir))
    base = F.col("failed").bitwiseAND(F.lit(BASIC.mask)) != 0
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base.alias("base_failed"), passes(STRICT).alias("kept"), "failed", "n_lines", "n_marks", "n_capitals")
