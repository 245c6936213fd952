"""Relative volume, return correlation and instants on small hand-made rows."""

import math
from datetime import date, timedelta

import pytest

from tests.helpers import ts
from tickwise.operators import instants, market


def test_relative_volume_looks_back_only(spark):
    volumes = [("2024-01-02T15:00:00", 100), ("2024-01-05T15:00:00", 300), ("2024-01-06T15:00:00", None),
               ("2024-01-08T15:00:00", 400), ("2024-01-08T15:10:00", 7)]
    summary = spark.createDataFrame([("A", ts(t), v) for t, v in volumes], "symbol string, window_start timestamp, total_volume long")
    got = market.relative_volume(summary).orderBy("window_start").collect()
    assert [(r.earlier_days, r.usual_volume, r.relative_volume) for r in got] == [
        (0, None, None), (1, 100.0, 3.0), (2, 200.0, None), (2, 200.0, 2.0), (0, None, None)]


@pytest.mark.parametrize("blocks", [1, 3])
def test_correlation_over_shared_days(spark, blocks):
    day = lambda k: date(2024, 1, 1) + timedelta(days=k)
    closes = {"A": {k: 10.0 + k % 3 for k in range(9)}, "a": {k: 70.0 + 7 * (k % 3) for k in range(9)},
              "GAP": {k: 1 / (10.0 + k % 3) for k in (0, 1, 5, 8)}, "FLAT": {k: 5.0 for k in range(9)},
              "ZERO": {k: 0.0 for k in range(9)}, "TWO": {0: 1.0, 1: 2.0}}
    rows = [(s, day(k), c) for s, series in closes.items() for k, c in series.items()]
    got = {(r.symbol_a, r.symbol_b): (r.returns, r.correlation) for r in market.return_correlation(
        spark.createDataFrame(rows, "symbol string, day date, close double"), blocks).collect()}
    assert set(got) == {("A", "FLAT"), ("A", "GAP"), ("A", "a"), ("FLAT", "GAP"), ("FLAT", "a"), ("GAP", "a")}
    assert got["A", "a"] == (8, pytest.approx(1.0))
    assert got["A", "GAP"] == (3, pytest.approx(-1.0))
    assert got["A", "FLAT"] == (8, None) and got["FLAT", "GAP"] == (3, None)
    assert not any(c is not None and math.isnan(c) for _, c in got.values())


def test_rows_of_one_instant_merge_whole(spark):
    rows = [("A", "2024-01-02 10:00:00", 1.0, "2024-01-02T10:00:05", 3), ("A", "2024-01-02T10:00:00Z", 2.0, "2024-01-02T10:00:04", 9),
            ("A", "2024-01-02T11:00:00+01:00", 3.0, None, None), ("B", "2024-01-02 10:00:00", 4.0, None, None),
            ("B", "2024-01-02T10:00:00", 5.0, None, None), ("B", "soon", 6.0, None, None)]
    raw = spark.createDataFrame(
        [(s, t, c, c, c, c, 1, "realtime", a and ts(a), a and 0, o) for s, t, c, a, o in rows],
        "symbol string, timestamp string, open_price double, high_price double, low_price double, close_price double, "
        "volume long, data_type string, arrival_ts timestamp, src_partition int, src_offset long")
    got = instants.merge_instants(instants.with_instants(raw)).orderBy("symbol").collect()
    assert [(r.symbol, r.timestamp, r.close_price, r.merged_rows) for r in got] == [
        ("A", "2024-01-02 10:00:00", 1.0, 3), ("B", "2024-01-02T10:00:00", 5.0, 2)]
