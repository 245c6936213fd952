"""License notices found by an exact set-similarity join with templates.

A text block holds a notice when at least ``THRESHOLD`` of the template's
distinct words occur in it.  Blocks are all runs of as many words as the template
has, within a line or, for wrapped notices, past line ends, and shorter lines.  The join is exact and reads few blocks closely: template words are ordered by their frequency in the whole
corpus, and a block can only reach the threshold if it has one of the
template's rarest words (prefix filter), enough distinct words (length
filter) and enough template words left from the first common one on
(positional filter).  What survives is counted.

Fixed phrases are reported as well, with the place of every occurrence.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import documents, text_of

THRESHOLD = 0.8
# Words are runs of ASCII letters, digits and all characters beyond ASCII.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
SEPARATORS = SEPARATOR + "+"

# Phrases whose consecutive words name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices as they commonly stand in files, by label.
TEMPLATES = {
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by": "licensed under creative commons attribution 4 0 international license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "gpl": "licensed under the gnu general public license version 3",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl": "subject to the terms of the mozilla public license version 2 0",
    "proprietary": "all rights reserved",
}


def word_count(parts: Column) -> Column:
    """Words in a text split at separators (the ends may be empty)."""
    edges = (F.get(parts, F.lit(0)) == "").cast("int") + (F.get(parts, F.size(parts) - 1) == "").cast("int")
    return F.greatest(F.size(parts) - edges, F.lit(0)).cast("long")


def phrase_pattern(phrase: str) -> str:
    """The phrase's words one after the other, ASCII letters in either case."""
    inner = SEPARATORS.join(phrase.split())
    return f"(?i:(?<=^|{SEPARATOR}){inner}(?={SEPARATOR}|\\z))"


def phrase_places(text: Column, n_words: Column, phrase: str, label: str) -> Column:
    """How often the phrase stands in the text, and the word numbers at which
    its first and last place start, counted in the text around the matches."""
    parts = F.split(text, phrase_pattern(phrase), -1)
    before, after = F.get(parts, F.lit(0)), F.get(parts, F.size(parts) - 1)
    return F.struct(
        F.lit(label).alias("label"), (F.size(parts) - 1).alias("n"),
        word_count(F.split(before, SEPARATORS)).alias("first"),
        (n_words - word_count(F.split(after, SEPARATORS)) - len(phrase.split())).alias("last"))


def holds_any(text: Column, parts: list[str]) -> Column:
    return reduce(or_, [F.contains(text, F.lit(p)) for p in parts])


def template_frequencies(docs: DataFrame, templates: dict[str, str]) -> dict[str, int]:
    """How often each template word occurs in the corpus.  The result has at
    most one row per template word."""
    vocabulary = sorted({w for t in templates.values() for w in t.split()})
    words = docs.select(F.explode(F.split(F.lower(text_of(docs)), SEPARATORS)).alias("word"))
    counts = dict(words.where(F.col("word").isin(vocabulary)).groupBy("word").count().collect())
    return {w: counts.get(w, 0) for w in vocabulary}


def notices(lowered: Column, templates: dict[str, str], frequency: dict[str, int], threshold: float) -> Column:
    """For each line that may hold a notice, and each line end that one may be
    wrapped at, the best matching labels and the share of their words found.

    A block is reduced to its template words in global frequency order, which
    is the order that the prefix and positional filters need."""
    strings = lambda xs: F.array(*[F.lit(x) for x in xs])
    order = sorted(frequency, key=lambda w: (frequency[w], w))
    plans = []
    for label, notice in templates.items():
        ranked = sorted(set(notice.split()), key=order.index)
        need = math.ceil(threshold * len(ranked))
        plans.append((label, ranked, need, ranked[:len(ranked) - need + 1], len(notice.split())))
    rare_words = sorted({w for _, _, _, prefix, _ in plans for w in prefix})
    least = min(need for _, _, need, _, _ in plans)
    reach = max(length for *_, length in plans) - 1

    def reduced(words: Column) -> Column:
        return F.array_intersect(strings(order), words)

    def possible(block: Column) -> Column:
        return (F.size(block) >= least) & F.arrays_overlap(block, strings(rare_words))

    def common(block: Column, ranked, need, prefix) -> Column:
        first = F.get(F.array_intersect(strings(prefix), block), F.lit(0))
        return F.when(F.size(block) - F.array_position(block, first) + 1 >= need,
                      F.size(F.array_intersect(block, strings(ranked)))).otherwise(F.lit(0))

    def in_line(line: Column) -> Column:
        """The most words of each template in one run of the line.  Only runs
        that start with a word of the template need a look."""
        def most(ranked, need, prefix, length) -> Column:
            whole = common(line["block"], ranked, need, prefix)
            starts = F.array_compact(F.transform(line["words"], lambda w, k: F.when(w.isin(ranked), k + 1)))
            runs = F.transform(starts, lambda at: common(reduced(F.slice(line["words"], at, F.lit(length))), ranked, need, prefix))
            return F.when((whole < need) | (F.size(line["words"]) <= length), whole).otherwise(F.array_max(runs))

        return F.array(*[most(ranked, need, prefix, length) for _, ranked, need, prefix, length in plans])

    def around_end(lines: Column, k: Column) -> Column:
        """The last words of line k and the first ones after it."""
        line = F.get(lines, k)
        n = F.least(F.size(line), F.lit(reach))
        after = F.flatten(F.transform(F.slice(lines, k + 2, F.lit(reach)), lambda x: F.slice(x, 1, reach)))
        words = F.concat(F.slice(line, F.size(line) - n + 1, n), F.slice(after, 1, reach))
        return F.struct(n.alias("n"), words.alias("words"), reduced(words).alias("block"))

    def wrapped(end: Column) -> Column:
        """The most words of each template in a run that starts before the
        line's end and goes on after it."""
        def most(ranked, need, prefix, length) -> Column:
            starts = F.sequence(F.greatest(F.lit(1), end["n"] - length + 2), end["n"])
            runs = F.transform(starts, lambda at: common(reduced(F.slice(end["words"], at, F.lit(length))), ranked, need, prefix))
            return F.when(common(end["block"], ranked, need, prefix) >= need, F.array_max(runs)).otherwise(F.lit(0))

        return F.array(*[most(ranked, need, prefix, length) if length > 1 else F.lit(0) for _, ranked, need, prefix, length in plans])

    def met(counts: Column) -> Column:
        shares = [(label, need, F.get(counts, F.lit(k)), len(ranked)) for k, (label, ranked, need, _, _) in enumerate(plans)]
        best = F.greatest(F.lit(0.0), *[F.when(n >= need, n / F.lit(size)).otherwise(F.lit(0.0)) for _, need, n, size in shares])
        return F.struct(F.array_compact(F.array(*[
            F.when((n >= need) & (n / F.lit(size) == best), F.lit(label)) for label, need, n, size in shares])).alias("labels"),
            best.alias("share"))

    def found(lines: Column) -> Column:
        ends = F.transform(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda _, k: around_end(lines, k))
        blocks = F.transform(lines, lambda words: F.struct(words.alias("words"), reduced(words).alias("block")))
        return F.transform(F.concat(
            F.transform(F.filter(blocks, lambda line: possible(line["block"])), in_line),
            F.transform(F.filter(ends, lambda end: possible(end["block"])), wrapped)), met)

    lines = F.transform(F.split(lowered, "\n"), lambda line: F.array_remove(F.split(line, SEPARATORS), ""))
    lines = F.filter(lines, lambda words: F.size(words) > 0)
    # A matching block has at least one of any so many words of its template;
    # the longest ones are looked for as plain substrings before lines are cut.
    sought = sorted({w for _, ranked, _, prefix, _ in plans for w in sorted(ranked, key=len)[-len(prefix):]})
    return F.when(holds_any(lowered, sought), F.get(F.transform(F.array(lines), found), F.lit(0)))


def scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES,
         threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: word count, phrase places and labels.

    Null text counts as empty: no words, no labels, score 0.  ``score`` is 1
    with a phrase, else the largest containment of a notice."""
    frequency = template_frequencies(docs, templates)
    df = docs.select("doc_id", text_of(docs).alias("text"))
    df = df.withColumns({"n_words": word_count(F.split("text", SEPARATORS)), "lowered": F.lower("text")})
    # Only texts that have a phrase's last word are searched for its places.
    named = holds_any(F.col("lowered"), sorted({p.split()[-1] for p in phrases}))
    places = F.when(named, F.filter(F.array(*[phrase_places(F.col("text"), F.col("n_words"), p, label)
                                              for p, label in phrases.items()]), lambda x: x["n"] > 0))
    df = df.withColumn("places", places).withColumn("met", notices(F.col("lowered"), templates, frequency, threshold))
    places = F.col("places")
    none = F.array().cast("array<string>")
    base = F.coalesce(F.transform(places, lambda x: x["label"]), none)
    labels = lambda xs: F.array_join(F.array_sort(F.array_distinct(xs)), ",")
    return df.select(
        "doc_id", "n_words",
        F.coalesce(F.aggregate(places, F.lit(0).cast("long"), lambda n, x: n + x["n"]), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.transform(places, lambda x: x["first"])).alias("first_word"),
        F.array_max(F.transform(places, lambda x: x["last"])).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.concat(base, F.coalesce(F.flatten(F.transform("met", lambda x: x["labels"])), none))).alias("labels"),
        F.when(F.size(base) > 0, F.lit(1.0)).otherwise(
            F.coalesce(F.array_max(F.transform("met", lambda x: x["share"])), F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan(documents(spark, base_dir))
