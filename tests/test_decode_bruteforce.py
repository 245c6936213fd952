"""Quote and indicator decoding against a plain-Python reading of the same
rules, over every message of the log."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.test_ingest_bruteforce import PLAIN, strict
from tickwise.plans import analytics

ALLOWED = {"symbol", "timestamp", "open", "high", "low", "close", "volume", "dataType", "avgPrice", "totalVolume"}


def quote(text):
    body, ok = strict(text)
    if not ok or not isinstance(body, dict) or set(body) - ALLOWED:
        return None
    if any(f in body and body[f] is not None and not isinstance(body[f], str) for f in ("symbol", "timestamp", "dataType")):
        return None
    out = []
    for f in ("open", "high", "low", "close", "volume"):
        v = body.get(f)
        if v is None:
            out.append(0)
            continue
        if isinstance(v, bool) or not (isinstance(v, (int, float)) or (isinstance(v, str) and PLAIN.match(v))):
            return None
        if f == "volume":
            if isinstance(v, str) and re.match(r"^[+-]?[0-9]+$", v):
                x = int(v)
            else:
                x = float(v)
                if not math.isfinite(x):
                    return None
                x = int(x)
            if not -2**63 <= x < 2**63:
                return None
            out.append(x)
        else:
            x = float(v)
            if not math.isfinite(x):
                return None
            out.append(x)
    return (body.get("symbol"), body.get("timestamp"), *out, body.get("dataType"))


def indicator(text):
    body, ok = strict(text)
    if not ok or not isinstance(body, dict):
        return None
    sym, ts, ind, v = body.get("symbol"), body.get("timestamp"), body.get("indicator"), body.get("value")
    if not (isinstance(sym, str) and 1 <= len(sym) <= 10 and isinstance(ts, str) and isinstance(ind, str)
            and len(ind) <= 20):
        return None
    if isinstance(v, bool) or not (isinstance(v, (int, float)) or (isinstance(v, str) and PLAIN.match(v))):
        return None
    d = Decimal(str(v)) if not isinstance(v, str) else Decimal(v)
    if not d.is_finite():
        return None
    r = d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return (sym, ts, ind, r) if abs(r) < 1_000_000 else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoders_match_python_rules(spark, scale):
    folder = data_dir(scale)
    log = pd.read_parquet(f"{folder}/topic_log.parquet")
    quotes = log[log.topic == "stock-raw-data"]
    want = {(r.src_partition, r.src_offset): quote(r.value) for r in quotes.itertuples()}
    got = {}
    for r in analytics.quote_decode(spark, folder).collect():
        got[(r.src_partition, r.src_offset)] = (
            (r.symbol, r.timestamp, r.open, r.high, r.low, r.close, r.volume, r.data_type) if r.accepted else None)
        assert r.accepted == (r.reason is None)
    assert got == want
    ind = log[log.topic == "stock-indicators"]
    want = {(r.src_partition, r.src_offset): indicator(r.value) for r in ind.itertuples()}
    got = {(r.src_partition, r.src_offset): (r.symbol, r.timestamp, r.indicator_type, r.value) if r.accepted else None
           for r in analytics.indicator_decode(spark, folder).collect()}
    assert got == want
