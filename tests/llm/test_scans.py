"""Secret, license and personal data scans against plain-Python readings."""

import random
import re

from llm import license_scan, personal_data, secret_scan

TEXTS = "doc_id long, text string"


def test_secrets_against_python(spark):
    """Made-up credentials, among them one text with thousands of findings."""
    rng = random.Random(3)
    parts = ["token = 'abc'", 'api_key: "Abcdef123"', "AKIA" + "Q" * 16, "AKIA" + "Q" * 15, "0f" * 12, "0f" * 11, "é\n", "PASSWORD=xxxxxx,", "passwd"]
    texts = [" ".join(rng.choices(parts, k=n)) for n in (1, 2, 5, 63, 64, 65, 129, 500, 20_000)] + ["", None]
    df = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    found = {r.doc_id: [tuple(x) for x in r.findings] for r in
             secret_scan.findings_by_path(df, secret_scan.scan_unseen(df).cache()).collect()}
    for k, text in enumerate(texts):
        want = []
        for n, rule in enumerate(secret_scan.RULES):
            for m in re.finditer(rule.pattern, text or ""):
                if len(m[rule.group]) >= rule.least:
                    want.append((m.start(), n, rule.name, m.end()))
        assert found[k] == sorted(want)


def test_scattered_words_are_no_notice(spark):
    scattered = "all of it was read by the one who had rights to the house and the garden and a table reserved"
    filler = " ".join(f"w{k}" for k in range(300))
    texts = {scattered: "", f"{filler} All rights reserved. {filler}": "proprietary", f"{scattered} all rights reserved": "proprietary",
             f"{filler} licensed under CC BY NC 4.0 {filler}": "cc-by-nc"}
    df = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    found = {r.doc_id: r.labels for r in license_scan.scan(df).collect()}
    assert [found[k] for k in range(len(texts))] == list(texts.values())


def test_proposed_personal_data(spark, monkeypatch):
    """Made-up addresses and numbers that no strict pattern accepts."""
    texts = ["write to jane.doe [at] example [dot] com today", "call (030) 555 0199 now", "see part 2019 555 0199 there", "a 1234 555 0199 b",
             "mail a.b@example.org or phone +49 170 1234567", "", None, "order no 555-123-4567"]
    df = spark.createDataFrame(list(enumerate(texts * 5)), TEXTS)

    def found():
        rows = personal_data.find_personal_data(df).collect()
        return {texts[r.doc_id % len(texts)][x.start:x.end] for r in rows for x in r.spans}

    strict = {"a.b@example.org", "+49 170 1234567"}
    assert found() == strict | {"jane.doe [at] example [dot] com", "(030) 555 0199"}
    monkeypatch.setattr(personal_data, "accepted_codes", lambda *_: [])
    assert found() == strict


def test_strict_personal_data_against_python():
    rng = random.Random(5)
    parts = ["a@b.de", "a@b", "@", "x.", "1.2.3.4", "1.2.3.456", "4111 1111 1111 1111", "4111-1111", "+49 (170) 12345", "+1", "7", ".", " ", "-", "é"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=12))
        want = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if all(int(x) <= 255 for x in m[0].split("."))]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = [int(x) for x in m[0] if x.isdigit()]
            total = sum(digits[-1::-2]) + sum(sum(divmod(2 * x, 10)) for x in digits[-2::-2])
            if 12 <= len(digits) <= 19 and total % 10 == 0:
                want.append((m.start(), 2, m.end()))
        want += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= sum(x.isdigit() for x in m[0]) <= 15]
        assert personal_data.base_spans(text) == sorted(want)
