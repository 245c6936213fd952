"""Personal data found by weak supervision.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers;
those spans always count.  Looser patterns propose more spans, and three
labelers vote on every span, or abstain: its shape (regular expression), a
gazetteer of domain endings and country codes, and the words before it.
Expectation maximisation estimates how reliable each labeler is; the strict
spans are known to be true, and a labeler that abstains says nothing.  The
posteriors train a logistic classifier on votes and form, which decides about
the proposed spans.

Votes and form fit a small code, so training reads one count per code for the
whole corpus, at most ``CODES`` rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import documents, text_of, written

KINDS = ("email", "ip", "card", "phone")

# The quantifiers are possessive where giving back characters cannot help, so
# that long runs of digits or letters take linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
IP = re.compile(r"[0-9]++(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Proposals: phone numbers without a country code, addresses spelled out.
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])")
SPELLED_EMAIL = re.compile(
    r"(?<![\w.-])[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z]{2,24}){1,4}")

FOR_WORDS = frozenset("call card contact email fax ip mail mobile phone reach tel telephone visa write".split())
AGAINST_WORDS = frozenset("chapter figure invoice isbn issn no order page part row section serial table version".split())
# Generic endings of domains; every ending of two letters is a country's.
KNOWN_DOMAINS = frozenset("app biz cloud com coop dev edu example gov info int jobs mil mobi museum name net online org pro shop site store tech xyz".split())
# Country calling codes of one and two digits.
KNOWN_PREFIXES = frozenset(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
    "81 82 84 86 90 91 92 93 94 95 98".split())
CODES = 3 ** 3 * 4 * 4
THRESHOLD = 0.9
# Before any data, a labeler is taken to be right in four of five votes, as if
# seen in so many.
PRIOR_VOTES = 5.0
PRIOR_RIGHT = 0.8


def luhn(digits: str) -> bool:
    doubled = "0246813579"
    return (sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the strict patterns accept."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    for m in IP.finditer(text):
        if m[1] and all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def proposed_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Looser matches that touch no accepted span."""
    found = [(m.start(), 3, m.end()) for m in LOCAL_PHONE.finditer(text)]
    if "at" in text:
        found += [(m.start(), 0, m.end()) for m in SPELLED_EMAIL.finditer(text)]
    return [x for x in sorted(found) if not any(x[0] < b[2] and b[0] < x[2] for b in base)] if found else []


def code(text: str, start: int, kind: int, end: int) -> int:
    """The three labelers' votes (0 against, 1 abstains, 2 for), the kind and
    the number of separators, as one number."""
    span = text[start:end]
    before = re.findall(r"[a-z]+", text[max(0, start - 40):start].lower())[-4:]
    context = 2 if FOR_WORDS.intersection(before) else 0 if AGAINST_WORDS.intersection(before) else 1
    if kind == 0:
        ending = re.findall(r"[a-z0-9-]+", span.lower())[-1]
        known = 2 if ending in KNOWN_DOMAINS or re.fullmatch("[a-z]{2}", ending) else 0
        shape = 2 if "@" in span else 1
    else:
        digits = re.findall(r"[0-9]+", span)
        known = 2 if span[0] == "+" and (digits[0] in KNOWN_PREFIXES or digits[0][:2] in KNOWN_PREFIXES) else 1
        dated = re.fullmatch(r"(?:19|20)[0-9]{2}[ .-].*|.*[ .-](?:19|20)[0-9]{2}", span) is not None
        shape = 0 if kind == 3 and dated else 2 if kind != 3 or span[0] in "+(" else 1
    separators = min(3, len(re.findall(r"[^A-Za-z0-9]+", span)))
    return (((shape * 3 + known) * 3 + context) * 4 + kind) * 4 + separators


def candidates(docs: DataFrame) -> DataFrame:
    """Every document's accepted and proposed spans with their codes."""
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("code", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text in batch["text"]:
                text = text.as_py()
                base = base_spans(text)
                spans.append([(*x, True, code(text, *x)) for x in base] +
                             [(*x, False, code(text, *x)) for x in proposed_spans(text, base)])
            names = [f.name for f in span]
            values = pa.array([[dict(zip(names, x)) for x in row] for row in spans], pa.list_(span))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))
    return rows.mapInArrow(find, "doc_id long, spans array<struct<start:int,kind:int,end:int,base:boolean,code:int>>")


def votes(codes: np.ndarray) -> np.ndarray:
    return np.stack([codes // 144, codes // 48 % 3, codes // 16 % 3], axis=1)


def reliabilities(codes: np.ndarray, counts: np.ndarray, base: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over vote counts: each code's posterior of
    being personal data (1 where ``base``), and P(votes for | truth) per labeler."""
    seen = votes(codes)
    posterior = np.where(base, 1.0, np.clip(0.5 + (seen - 1).sum(axis=1) / 6, 0.05, 0.95))
    table = np.empty((2, 3))
    for _ in range(rounds):
        truth = np.stack([1 - posterior, posterior]) * counts
        yes, no = truth @ (seen == 2), truth @ (seen == 0)
        table = (yes + PRIOR_VOTES * np.array([[1 - PRIOR_RIGHT], [PRIOR_RIGHT]])) / (yes + no + PRIOR_VOTES)
        share = (truth[1, ~base].sum() + 1) / (counts[~base].sum() + 2)
        gain = (seen == 2) @ np.log(table[1] / table[0]) + (seen == 0) @ np.log((1 - table[1]) / (1 - table[0]))
        score = np.log(share / (1 - share)) + gain
        posterior = np.where(base, 1.0, 1 / (1 + np.exp(-np.clip(score, -500, 500))))
    return posterior, table


def features(codes: np.ndarray) -> np.ndarray:
    one_hot = [votes(codes)[:, k, None] == np.array([0, 2]) for k in range(3)]
    return np.hstack([*one_hot, (codes // 4 % 4)[:, None] == np.arange(4), (codes % 4)[:, None] == np.arange(4)]).astype(float)


def accepted_codes(codes: np.ndarray, counts: np.ndarray, base: np.ndarray, threshold: float = THRESHOLD) -> list[int]:
    """Codes of proposed spans that the classifier trained on the posteriors
    accepts.  More labelers must vote for such a span than against it.

    Strict and proposed spans weigh the same in training, however many there
    are of each."""
    if base.all():
        return []
    target, _ = reliabilities(codes, counts, base)
    weight = np.where(base, counts / max(counts[base].sum(), 1), counts / counts[~base].sum())
    x, weight = features(codes), weight / weight.sum()
    w = np.zeros(x.shape[1])
    for _ in range(5000):
        w -= 2.0 * (x.T @ (weight * (1 / (1 + np.exp(-x @ w)) - target)) + 1e-4 * w)
    sure = ~base & (1 / (1 + np.exp(-x @ w)) >= threshold) & ((votes(codes) - 1).sum(axis=1) > 0)
    return codes[sure].tolist()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its spans in order, ``base`` for those of
    the strict patterns.  Null text counts as empty."""
    found = written(candidates(docs), "personal_data")
    counted = (found.select(F.explode("spans").alias("s")).groupBy("s.code", "s.base").count()
               .orderBy("code", "base").collect())
    accepted = accepted_codes(*[np.array([r[c] for r in counted], dtype=t) for c, t in (("code", int), ("count", float), ("base", bool))])
    chosen = F.array(*map(F.lit, accepted)).cast("array<int>")
    return found.withColumn("spans", F.array_sort(F.filter("spans", lambda x: x["base"] | F.array_contains(chosen, x["code"]))))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, counted and listed by place."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    counted = lambda kind: F.size(F.filter("spans", lambda x: x["base"] & (x["kind"] == kind))).cast("long")
    found = find_personal_data(documents(spark, base_dir))
    return found.select("doc_id", *[counted(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
                        F.sha2(listed(F.filter("spans", lambda x: x["base"])), 256).alias("base_sha256"), listed("spans").alias("spans"))
