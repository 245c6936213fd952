"""Secret scanning with an incremental ledger of content-addressed blobs.

A row of the input is a version of a path; its text is a blob, addressed by
the text's SHA-256.  The ledger remembers which rules, in which version, have
scanned which blob and what they found.  A scan looks only at blob and rule
pairs that the ledger lacks, reads each such blob once however many paths
hold it, and joins the findings back to every path.

A finding is a span in code points, end exclusive.  Positions come from
splitting a text at a rule's matches: the pieces' lengths and the matches'
lengths add up to every start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import documents, text_of, written


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; one counts if ``group`` of it has at
    least ``least`` characters.  A changed rule gets a new ``version``."""

    name: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("forge", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)
RULES = BASE_RULES + MORE_RULES
STRETCH = 64
SCANNED = "array<string>"
FINDINGS = "array<struct<start:int,rule_no:int,rule:string,end:int>>"


def matches(text: Column, rule: Rule, number: int) -> Column:
    """The rule's findings in ``text``, in order.

    The pieces are added up in stretches of ``STRETCH``, since a growing array
    is copied at every step."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    sizes = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"), F.transform(found, F.length).alias("hit"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"))
    empty = F.coalesce(F.lit(None).cast(FINDINGS), F.array().cast(FINDINGS))
    after = lambda at, x: at + x["gap"] + F.coalesce(x["hit"], F.lit(0))

    def stretches(pieces: Column) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(STRETCH)), lambda k: F.slice(pieces, k, F.lit(STRETCH)))
        return F.transform(cut, lambda xs: F.struct(xs.alias("pieces"), F.aggregate(xs, F.lit(0), after).alias("length")))

    def starts(cut: Column) -> Column:
        none = F.coalesce(F.lit(None).cast("array<int>"), F.array().cast("array<int>"))
        return F.aggregate(cut, F.struct(F.lit(0).alias("at"), none.alias("all")), lambda acc, x: F.struct(
            (acc["at"] + x["length"]).alias("at"), F.concat(acc["all"], F.array(acc["at"])).alias("all")), lambda acc: acc["all"])

    def located(at: Column, pieces: Column) -> Column:
        return F.aggregate(
            pieces, F.struct(at.alias("at"), empty.alias("spans")),
            lambda acc, x: F.struct(
                after(acc["at"], x).alias("at"),
                F.when(x["part"] >= rule.least, F.concat(acc["spans"], F.array(F.struct(
                    (acc["at"] + x["gap"]).alias("start"), F.lit(number).alias("rule_no"), F.lit(rule.name).alias("rule"),
                    after(acc["at"], x).alias("end"))))).otherwise(acc["spans"]).alias("spans")),
            lambda acc: acc["spans"])

    # One-element arrays name a value, so that it is computed once.
    named = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    spans = named(named(sizes, stretches), lambda cut: F.flatten(F.zip_with(starts(cut), cut, lambda at, x: located(at, x["pieces"]))))
    return F.when(text.rlike(rule.pattern), spans).otherwise(empty)


def versions(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, its blob's address and the text (null: empty)."""
    return docs.select("doc_id", F.unhex(F.sha2(text_of(docs), 256)).alias("blob"), text_of(docs).alias("text"))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger entries (blob, scanned, findings) for what ``ledger`` lacks.

    Of a blob's rows the one with the smallest doc_id is read.  The ledger's
    rows for one blob add up, so entries are only ever appended."""
    history = versions(docs)
    first = history.groupBy("blob").agg(F.min(F.struct("doc_id")).alias("first"))
    if ledger is None:
        todo = first.withColumn("scanned", F.array().cast(SCANNED))
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("scanned"))
        todo = first.join(seen, "blob", "left").withColumn("scanned", F.coalesce("scanned", F.array().cast(SCANNED)))
    keys = F.array(*[F.lit(r.key) for r in rules])
    todo = todo.withColumn("missing", F.array_except(keys, "scanned")).where(F.size("missing") > 0)
    key = F.xxhash64("blob", "doc_id")
    todo = todo.select("blob", F.col("first.doc_id").alias("doc_id"), "missing").withColumn("key", key).drop("doc_id")
    unseen = history.withColumn("key", key).drop("doc_id").join(todo.hint("shuffle_hash"), ["key", "blob"])
    text, missing = F.col("text"), F.col("missing")
    findings = F.concat(*[
        F.when(F.array_contains(missing, r.key), matches(text, r, k)).otherwise(F.array().cast(FINDINGS))
        for k, r in enumerate(rules)])
    return unseen.select("blob", missing.alias("scanned"), F.array_sort(findings).alias("findings")).dropDuplicates(["blob"])


def findings_by_path(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the findings of its blob."""
    paths = versions(docs).select("doc_id", "blob")
    held = ledger.where(F.size("findings") > 0).groupBy("blob").agg(
        F.array_sort(F.flatten(F.collect_list("findings"))).alias("findings"))
    return paths.join(held, "blob", "left").select(
        "doc_id", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["rule"], x["start"], x["end"])), ",")


def number_found(rule: str) -> Column:
    return F.size(F.filter("findings", lambda x: x["rule"] == rule)).cast("long")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, scanned from an empty ledger.  Null text
    counts as empty; repeated rows are reported once each."""
    docs = documents(spark, base_dir)
    found = findings_by_path(docs, written(scan_unseen(docs), "secret_ledger"))
    base = F.filter("findings", lambda x: x["rule_no"] < len(BASE_RULES))
    return found.select("doc_id", *[number_found(r.name).alias(f"n_{r.name}") for r in BASE_RULES],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
