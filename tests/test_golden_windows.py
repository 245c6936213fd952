"""Arrival windows, labels, label collisions, overflow and upserts on a
hand-built log."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import log_frame, quote_value, ts
from tickwise import schemas
from tickwise.functions.numeric import wrap_int32
from tickwise.operators import decode, latest, upsert, windows

D = "2024-01-02"
# (offset, symbol, timestamp, close, volume, arrival)
QUOTES = [
    (0, "AAA", "09:30:00", 10, 100, "09:31:00"),
    (1, "AAA", "09:29:00", 20, 200, "09:32:00"),
    (2, "BBB", "09:30:00", 50, 5, "09:33:00"),
    (3, "AAA", "09:30:00", 30, 300, "09:39:59.999"),
    (4, "AAA", "09:39:00", 40, 400, "09:40:00"),
    (5, "BBB", "09:30:00", 70, 7, "09:45:00"),
    (6, "CCC", "09:50:00", 1, 2000000000, "09:51:00"),
    (7, "CCC", "09:51:00", 2, 2000000000, "09:52:00"),
]


@pytest.fixture
def quotes(spark):
    rows = [("stock-raw-data", 0, o, f"{D}T{a}", quote_value(s, f"{D} {t}", c, v)) for o, s, t, c, v, a in QUOTES]
    return decode.valid_quotes(log_frame(spark, rows))


def test_window_metrics_keep_every_window(quotes):
    got = {(r.symbol, r.window_start.strftime("%H:%M")): (r.timestamp, r.avg_price, r.total_volume)
           for r in windows.window_metrics(quotes).collect()}
    assert got == {
        ("AAA", "09:30"): (f"{D} 09:30:00", 20.0, 600),
        ("AAA", "09:40"): (f"{D} 09:39:00", 40.0, 400),
        ("BBB", "09:30"): (f"{D} 09:30:00", 50.0, 5),
        ("BBB", "09:40"): (f"{D} 09:30:00", 70.0, 7),
        ("CCC", "09:50"): (f"{D} 09:50:00", 1.5, 4000000000),
    }


def test_summary_keeps_latest_window_per_label(quotes):
    got = {(r.symbol, r.timestamp): (r.avg_price, r.total_volume) for r in windows.symbol_window_summary(quotes).collect()}
    assert got == {("AAA", f"{D} 09:30:00"): (20.0, 600), ("AAA", f"{D} 09:39:00"): (40.0, 400),
                   ("BBB", f"{D} 09:30:00"): (70.0, 7), ("CCC", f"{D} 09:50:00"): (1.5, 4000000000)}


def test_label_audit_flags_superseded_and_non_minimum(quotes):
    rows = {(r.symbol, r.window_start.strftime("%H:%M")): (r.label_is_min, r.superseded)
            for r in windows.window_label_audit(quotes).collect()}
    assert rows[("AAA", "09:30")] == (False, False)
    assert rows[("BBB", "09:30")] == (True, True)
    assert rows[("BBB", "09:40")] == (True, False)


def test_volume_wraps_like_a_32_bit_sum(spark):
    df = spark.createDataFrame([(4000000000,), (-2147483649,), (5,)], "v bigint")
    assert [r[0] for r in df.select(wrap_int32(F.col("v"))).collect()] == [-294967296, 2147483647, 5]


def test_latest_per_key_is_last_arrival(quotes):
    got = {(r.symbol, r.timestamp): r.src_offset for r in latest.latest_per_key(quotes).collect()}
    assert sorted(got.values()) == [1, 3, 4, 5, 6, 7]


def _analytics(spark, rows):
    return spark.createDataFrame(rows, schemas.STOCK_ANALYTICS)


@pytest.mark.parametrize("before,write,after", [
    (None, ("avg", 20.0), (20.0, 0)),
    (None, ("vol", 600), (0.0, 600)),
    ((20.0, 0), ("vol", 600), (20.0, 600)),
    ((20.0, 600), ("avg", 25.0), (25.0, 600)),
    ((20.0, 600), ("vol", 7), (20.0, 7)),
])
def test_partial_upserts(spark, before, write, after):
    current = _analytics(spark, [("AAA", "t", "10m", *before)] if before else [])
    kind, value = write
    if kind == "avg":
        new = spark.createDataFrame([("AAA", "t", value)], "symbol string, timestamp string, avg_price double")
        out = upsert.avg_price_upsert(current, new)
    else:
        new = spark.createDataFrame([("AAA", "t", value)], "symbol string, timestamp string, total_volume bigint")
        out = upsert.volume_upsert(current, new)
    rows = out.collect()
    assert [(r.avg_price, r.total_volume) for r in rows] == [after]


def test_metric_upserts_commute_and_match_merge(spark, quotes):
    current = _analytics(spark, [("AAA", f"{D} 09:30:00", "10m", 1.0, 1), ("ZZZ", "x", "10m", 3.0, 4)])
    s = windows.symbol_window_summary(quotes)
    a_then_v = upsert.volume_upsert(upsert.avg_price_upsert(current, s), s)
    v_then_a = upsert.avg_price_upsert(upsert.volume_upsert(current, s), s)
    merged = upsert.analytics_merge(current, s, s)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(a_then_v) == key(v_then_a) == key(merged)
    assert ("ZZZ", "x", "10m", 3.0, 4) in key(merged)


def test_raw_upsert_is_idempotent_and_replaces_all_values(spark, quotes):
    current = spark.createDataFrame([("AAA", f"{D} 09:30:00", 1.0, 1.0, 1.0, 1.0, 1, "old"),
                                     ("QQQ", "k", 2.0, 2.0, 2.0, 2.0, 2, "realtime")], schemas.STOCK_RAW_DATA)
    updates = quotes.select("symbol", "timestamp", F.col("open").alias("open_price"),
                            F.col("high").alias("high_price"), F.col("low").alias("low_price"),
                            F.col("close").alias("close_price"), "volume", "data_type",
                            "arrival_ts", "src_partition", "src_offset")
    once = upsert.raw_quote_upsert(current, updates)
    twice = upsert.raw_quote_upsert(once, updates)
    rows = {(r.symbol, r.timestamp): tuple(r)[2:] for r in once.collect()}
    assert rows[("AAA", f"{D} 09:30:00")] == (30.0, 30.0, 30.0, 30.0, 300, "realtime")
    assert rows[("QQQ", "k")] == (2.0, 2.0, 2.0, 2.0, 2, "realtime")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert len(rows) == 7
