"""Row-set comparison of a Spark result with an expected pandas frame."""

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def frames_equal(got: pd.DataFrame, expected: pd.DataFrame, key, rel: float = 1e-9):
    """Assert equal row sets, matching rows by ``key`` and floats within ``rel``."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g = {tuple(_norm(x) for x in r[:len(key)]): [_norm(x) for x in r] for r in got[list(key) + [c for c in got.columns if c not in key]].itertuples(index=False)}
    e = {tuple(_norm(x) for x in r[:len(key)]): [_norm(x) for x in r] for r in expected[list(key) + [c for c in expected.columns if c not in key]].itertuples(index=False)}
    assert len(g) == len(got), "duplicate keys in result"
    missing = set(e) - set(g)
    assert not missing, f"{len(missing)} keys missing, e.g. {sorted(missing, key=str)[:3]}"
    bad = [(k, g[k], e[k]) for k in e if not all(_close(a, b, rel) for a, b in zip(g[k], e[k]))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
