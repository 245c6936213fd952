"""MACD, RSI as of a window's end and quote versions against plain Python."""

from datetime import date, timedelta
from itertools import groupby

import pytest

from tests.conftest import data_dir
from tests.helpers import ts
from tickwise.operators import history
from tickwise.plans import analytics as A
from tickwise.sources import tables


def closes_frame(spark, series):
    rows = [(s, date(2024, 1, 1) + timedelta(days=3 * i), float(c)) for s, cs in series.items() for i, c in enumerate(cs)]
    return spark.createDataFrame(rows[::-1], "symbol string, day date, close double")


def python_average(values, n):
    out = [None] * len(values)
    for i in range(n - 1, len(values)):
        out[i] = sum(values[:n]) / n if i == n - 1 else out[i - 1] + 2 / (n + 1) * (values[i] - out[i - 1])
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rsi_as_of_matches_search(spark, scale):
    from tickwise.operators import decode
    folder = data_dir(scale)
    messages = sorted((r.arrival_ts, r.src_partition, r.src_offset, r.symbol, r.timestamp, r.value)
                      for r in decode.indicator_decode(tables.topic_log(spark, folder)).collect()
                      if r.accepted and r.indicator_type == "RSI")
    got = A.window_rsi_asof(spark, folder).collect()
    assert len(got) == A.window_metrics_frame(spark, folder).count()
    for r in got:
        known = [m for m in messages if m[3] == r.symbol and m[0] < r.window_start + timedelta(minutes=10)]
        assert (r.rsi_arrival_ts, r.rsi_day, r.rsi) == ((known[-1][0], *known[-1][4:]) if known else (None, None, None))


def test_going_back_is_a_new_version_and_hours_do_not_cut(spark):
    closes = [("09:59:58", 1.0), ("09:59:59", 2.0), ("10:00:00", 2.0), ("12:00:00", 2.0), ("12:00:00", 1.0)]
    quotes = spark.createDataFrame(
        [("A", "t", c, c, c, c, 5, "realtime", ts(f"2024-01-02T{a}"), 0, i) for i, (a, c) in enumerate(closes)],
        "symbol string, timestamp string, open double, high double, low double, close double, volume long, "
        "data_type string, arrival_ts timestamp, src_partition int, src_offset long")
    got = history.raw_quote_history(quotes).orderBy("version").collect()
    assert [(r.version, r.close_price, r.deliveries) for r in got] == [(1, 1.0, 1), (2, 2.0, 3), (3, 1.0, 1)]
    assert [r.valid_to for r in got] == [got[1].valid_from, got[2].valid_from, None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_runs_of_sorted_deliveries(spark, scale):
    folder = data_dir(scale)
    values = lambda r: (r.open, r.high, r.low, r.close, r.volume, r.data_type)
    quotes = sorted(A.quotes(spark, folder).collect(),
                    key=lambda r: (r.symbol, r.timestamp, r.arrival_ts, r.src_partition, r.src_offset))
    want = []
    for key, deliveries in groupby(quotes, key=lambda r: (r.symbol, r.timestamp)):
        runs = [list(run) for _, run in groupby(deliveries, key=values)]
        ends = [run[0].arrival_ts for run in runs[1:]] + [None]
        want += [(*key, i, *values(run[0]), run[0].arrival_ts, end, len(run)) for i, (run, end) in enumerate(zip(runs, ends), 1)]
    got = sorted(map(tuple, A.raw_quote_history(spark, folder).collect()), key=lambda r: r[:3])
    assert got == want
