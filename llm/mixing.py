"""Mixing a corpus to target weights when domain membership is soft.

A naive Bayes classifier learns domains from labelled documents and gives every
document a posterior over them.  Projected gradient descent then finds
nonnegative rates, how often to use each document, whose expected tokens per
domain match the target weights by least squares.

A rate depends on the posterior alone.  Posteriors are rounded to steps of
1 / ``GRID``, so all documents fall into cells whose number is bounded by the
number of domains, and each gradient step is one aggregate over the cells.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import corpus_table, documents, text_of, written

log = logging.getLogger(__name__)

SPACE = r"[\x20\x09-\x0D]+"
FEATURES = 4096  # words are hashed into this many features
TRAINING_ROWS = 5000  # labelled documents that the classifier learns from
EVIDENCE_WORDS = 50  # a long text counts as so many words of evidence
GRID = 20
STEPS = 40
TOLERANCE = 1e-4

# Weights of the languages; documents like those labelled as poor get none.
TARGETS = {"de": 0.2, "en": 0.4, "es": 0.2, "fr": 0.2, "poor": 0.0}


def word_features(df: DataFrame, *keep: str) -> DataFrame:
    """A row per word with its feature; a text without words has one row of
    ``weight`` 0."""
    words = df.select(*keep, F.explode(F.split(F.lower("text"), SPACE)).alias("word"))
    return words.select(*keep, F.pmod(F.xxhash64("word"), F.lit(FEATURES)).alias("feature"), (F.col("word") != "").cast("int").alias("weight"))


def trained(docs: DataFrame, labelled: DataFrame, domains: list[str], rows: int = TRAINING_ROWS) -> tuple[DataFrame, list[float]]:
    """Log-likelihoods per feature (an array over ``domains``) and log priors,
    from the ``rows`` labelled documents whose ids hash lowest."""
    chosen = labelled.where(F.col("domain").isin(domains)).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", text_of(docs).alias("text")).join(F.broadcast(chosen), "doc_id")
    counts = written(word_features(texts, "domain").groupBy("feature", "domain").agg(F.sum("weight").alias("n")), "mixing_model")
    totals = dict(counts.groupBy("domain").agg(F.sum("n")).collect())
    seen = dict(chosen.groupBy("domain").count().collect())
    n_all = sum(seen.values())
    prior = [(seen.get(d, 0) + 1) / (n_all + len(domains)) for d in domains]
    one = [F.log((F.coalesce(F.sum(F.when(F.col("domain") == d, F.col("n"))), F.lit(0)) + 0.5) / F.lit((totals.get(d) or 0) + 0.5 * FEATURES))
           for d in domains]
    known = counts.join(counts.sparkSession.range(FEATURES).withColumnRenamed("id", "feature"), "feature", "right")
    return known.groupBy("feature").agg(*[c.alias(f"l{k}") for k, c in enumerate(one)]), [float(p) for p in prior]


def memberships(docs: DataFrame, model: DataFrame, prior: list[float]) -> DataFrame:
    """``doc_id``, ``n_words`` and the posterior in steps of 1 / ``GRID``.

    Rows that share a doc_id count as one document."""
    words = word_features(docs.select("doc_id", text_of(docs).alias("text")), "doc_id").join(F.broadcast(model), "feature")
    sums = words.groupBy("doc_id").agg(F.sum("weight").alias("n_words"), *[
        F.sum(F.col(f"l{k}") * F.col("weight")).alias(f"s{k}") for k in range(len(prior))])
    share = F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest("n_words", F.lit(1)))
    sums = sums.select("doc_id", "n_words", *[(F.col(f"s{k}") * share + F.log(F.lit(p))).alias(f"s{k}") for k, p in enumerate(prior)])
    top = F.greatest(*[F.col(f"s{k}") for k in range(len(prior))])
    sums = sums.select("doc_id", "n_words", *[F.exp(F.col(f"s{k}") - top).alias(f"e{k}") for k in range(len(prior))])
    total = sum((F.col(f"e{k}") for k in range(len(prior))), F.lit(0.0))
    # The likeliest domain (e = 1) keeps a step even among very many.
    steps = [F.greatest(F.round(GRID * F.col(f"e{k}") / total), (F.col(f"e{k}") == 1).cast("double")).cast("int") for k in range(len(prior))]
    return sums.select("doc_id", "n_words", F.array(*steps).alias("cell"))


def rate(errors: list[list[float]], least: Column) -> Column:
    """A cell's rate after the gradient steps with these scaled errors."""
    value = F.greatest(F.lit(1.0), least)
    steps = F.array(*[F.array(*map(F.lit, e)) for e in errors]) if errors else None
    if steps is None:
        return value
    pull = lambda e: F.aggregate(F.zip_with("share", e, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(steps, value, lambda r, e: F.greatest(least, r - pull(e)))


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] = TARGETS, keep_wanted: bool = False) -> DataFrame:
    """``doc_id``, ``n_words``, ``membership`` (domain -> share) and ``rate``.

    Rates keep the corpus's size in words.  With ``keep_wanted`` the corpus
    grows instead, so that documents that mostly belong to domains with a
    weight are used at least once.  ``labelled`` has ``doc_id`` and
    ``domain``; without labelled rows all documents share one posterior."""
    domains = sorted(targets)
    model, prior = trained(docs, labelled, domains)
    members = written(memberships(docs, model, prior), "mixing_members")
    total = F.aggregate("cell", F.lit(0), lambda a, x: a + x)
    cells = members.groupBy("cell").agg(F.sum("n_words").alias("n_words")).withColumn("share", F.transform("cell", lambda x: x / total))
    wanted = sum((F.get("share", F.lit(k)) for k, d in enumerate(domains) if targets[d] > 0), F.lit(0.0))
    cells = written(cells.withColumn("least", F.when(wanted >= 0.5, F.lit(float(keep_wanted))).otherwise(F.lit(0.0))), "mixing_cells")

    def tokens(errors: list[list[float]]) -> list[float]:
        used = cells.select("share", (F.col("n_words") * rate(errors, F.col("least"))).alias("n"))
        row = used.agg(*[F.sum(F.get("share", F.lit(k)) * F.col("n")) for k in range(len(domains))]).first()
        return [x or 0.0 for x in row]

    now = [x or 0.0 for x in cells.agg(*[F.sum(F.get("share", F.lit(k)) * F.col("n_words")) for k in range(len(domains))]).first()]
    weight = sum(targets.values())
    size = max([0.0, *(n * weight / targets[d] for n, d in zip(now, domains) if targets[d])]) if keep_wanted else sum(now)
    goal = [size * targets[d] / weight for d in domains]
    errors: list[list[float]] = []
    for _ in range(STEPS):
        error = [(n - g) / m if m else 0.0 for n, g, m in zip(tokens(errors), goal, now)]
        if errors and max(abs(a - b) for a, b in zip(error, errors[-1])) < TOLERANCE or max(map(abs, error)) < TOLERANCE:
            break
        errors.append(error)
    else:
        log.warning("after %s steps the domains still miss their targets by these shares: %s", STEPS, dict(zip(domains, error)))
    rated = cells.select("cell", "share", rate(errors, F.col("least")).alias("rate"))
    membership = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("share"))
    return members.join(F.broadcast(rated), "cell").select("doc_id", "n_words", membership.alias("membership"), "rate")


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Poor documents are one domain, the others belong to their language."""
    return labels.select("doc_id", "quality").join(docs.select("doc_id", "lang"), "doc_id").select(
        "doc_id", F.when(F.col("quality") == 0, "poor").otherwise(F.col("lang")).alias("domain"))


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``docs`` with every row repeated as its rate says, columns unchanged.

    The fraction of a rate is settled by a hash of the doc_id, so a rerun
    repeats the same rows.  Documents of wanted domains all stay."""
    rates = document_rates(docs, labelled_domains(docs, labels), targets, keep_wanted=True)
    key = lambda c: F.coalesce(c.cast("string"), F.lit("")).alias("key")
    chance = F.pmod(F.xxhash64("key", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    copies = rates.select(key(F.col("doc_id")), "rate").withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key(F.col("doc_id")))
    rows = rows.join(copies.where("copies > 0").hint("shuffle_hash"), "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mixing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use every document for the target language weights."""
    docs = documents(spark, base_dir)
    return document_rates(docs, labelled_domains(docs, corpus_table(spark, base_dir, "labels")))
