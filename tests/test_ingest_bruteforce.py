"""The response jobs against a plain-Python reading of the same rules, over
the landed responses."""

import json
import math
import re

import pandas as pd
import pytest

from tests.conftest import data_dir
from tickwise.plans import collect

PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
INTEGER = re.compile(r"^[+-]?[0-9]+\Z")


def strict(text):
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def no_constants(_):
        raise ValueError("constant")

    try:
        return json.loads(text, object_pairs_hook=no_dupes, parse_constant=no_constants), True
    except (ValueError, TypeError):
        return None, False


def number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and PLAIN.match(v):
        x = float(v)
    else:
        return None
    return x if math.isfinite(x) else None


def volume(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if math.isfinite(v) else None
    if isinstance(v, str) and INTEGER.match(v):
        return int(v)
    return None


def triage(row):
    if row.http_status is None or pd.isna(row.http_status) or not 200 <= row.http_status <= 399:
        return None
    if row.body is None:
        return None
    body, ok = strict(row.body)
    if not ok or not isinstance(body, dict):
        return None
    key = {"quotes": "data", "rsi": "Technical Analysis: RSI"}.get(row.kind)
    if key is not None and key not in body:
        return None
    return body


def expected(folder):
    rows = pd.read_parquet(f"{folder}/provider_responses.parquet").drop_duplicates("response_id")
    status, accepted, rejected, latest = {}, {}, set(), {}
    for r in rows.itertuples():
        body = triage(r)
        status[r.response_id] = "ok" if body is not None else "rejected"
        if body is None:
            continue
        if r.kind == "quotes" and isinstance(body["data"], list):
            for pos, e in enumerate(body["data"]):
                fields = ("symbol", "timestamp", "open", "high", "low", "close", "volume")
                good = isinstance(e, dict) and all(f in e for f in fields) and isinstance(e["symbol"], str) \
                    and isinstance(e["timestamp"], str)
                prices = [number(e[f]) for f in ("open", "high", "low", "close")] if good else []
                vol = volume(e["volume"]) if good else None
                if good and None not in prices and vol is not None and -2**63 <= vol < 2**63:
                    accepted[(r.response_id, pos)] = (e["symbol"], e["timestamp"], *prices, vol)
                else:
                    rejected.add((r.response_id, pos))
        if r.kind == "rsi":
            series = body["Technical Analysis: RSI"]
            if isinstance(series, dict) and series:
                day, entry = next(iter(series.items()))
                value = number(entry.get("RSI")) if isinstance(entry, dict) else None
                if value is not None:
                    latest[r.response_id] = (r.request_symbol, day, value)
    return status, accepted, rejected, latest


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_response_jobs_match_python_rules(spark, scale):
    folder = data_dir(scale)
    status, accepted, rejected, latest = expected(folder)
    got_status = {r.response_id: r.status for r in collect.response_triage(spark, folder).collect()}
    assert got_status == status
    got_ok = {(r.response_id, r.pos): (r.symbol, r.timestamp, r.open, r.high, r.low, r.close, r.volume)
              for r in collect.quote_normalize(spark, folder).collect()}
    assert got_ok == accepted
    assert {(r.response_id, r.pos) for r in collect.quote_rejects(spark, folder).collect()} == rejected
    got_latest = {r.response_id: (r.symbol, r.day, r.rsi) for r in collect.latest_indicator(spark, folder).collect()}
    assert got_latest == latest
