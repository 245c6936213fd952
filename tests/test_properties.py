"""Properties: results do not depend on input partitioning, upserts are
idempotent and window volumes add up to the input's."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import log_frame, quote_value
from tickwise.operators import decode, upsert, windows

SYMBOLS = st.sampled_from(["AAA", "BBB", "C.D"])
ROW = st.tuples(SYMBOLS, st.integers(0, 59), st.integers(1, 500), st.integers(0, 10**10),
                st.integers(0, 3), st.integers(0, 7200))


def frame(spark, rows):
    data = []
    for i, (sym, minute, close, volume, part, delay) in enumerate(rows):
        arrival = f"2024-01-02T10:{(minute + delay // 60) % 60:02d}:{delay % 60:02d}"
        data.append(("stock-raw-data", part, i, arrival, quote_value(sym, f"2024-01-02 09:{minute:02d}:00", close, volume)))
    return decode.valid_quotes(log_frame(spark, data))


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=60))
def test_windows_do_not_depend_on_partitioning(spark, rows):
    q = frame(spark, rows)
    one = sorted(map(tuple, windows.window_metrics(q.repartition(1)).collect()))
    many = sorted(map(tuple, windows.window_metrics(q.repartition(7, "src_offset")).collect()))
    assert one == many
    total = sum(r.total_volume for r in windows.window_metrics(q).collect())
    assert total == sum(r[3] for r in rows)


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_raw_upsert_is_idempotent(spark, rows):
    q = frame(spark, rows).select(
        "symbol", "timestamp", F.col("open").alias("open_price"), F.col("high").alias("high_price"),
        F.col("low").alias("low_price"), F.col("close").alias("close_price"), "volume", "data_type",
        "arrival_ts", "src_partition", "src_offset")
    empty = spark.createDataFrame([], "symbol string, timestamp string, open_price double, high_price double, "
                                      "low_price double, close_price double, volume bigint, data_type string")
    once = upsert.raw_quote_upsert(empty, q)
    twice = upsert.raw_quote_upsert(once, q)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == len({(r[0], r[1]) for r in rows})


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, min_size=2, max_size=40), st.integers(1, 39))
def test_ordered_upsert_ignores_batch_order_and_repeats(spark, rows, cut):
    q = frame(spark, rows).select(
        "symbol", "timestamp", F.col("open").alias("open_price"), F.col("high").alias("high_price"),
        F.col("low").alias("low_price"), F.col("close").alias("close_price"), "volume", "data_type",
        "arrival_ts", "src_partition", "src_offset")
    empty = spark.createDataFrame([], "symbol string, timestamp string, open_price double, high_price double, "
                                      "low_price double, close_price double, volume bigint, data_type string, "
                                      "arrival_ts timestamp, src_partition int, src_offset bigint")
    first = q.filter(F.col("src_offset") < cut)
    second = q.filter(F.col("src_offset") >= cut)
    whole = upsert.raw_quote_upsert_ordered(empty, q)
    forward = upsert.raw_quote_upsert_ordered(upsert.raw_quote_upsert_ordered(empty, first), second)
    backward = upsert.raw_quote_upsert_ordered(upsert.raw_quote_upsert_ordered(empty, second), first)
    repeated = upsert.raw_quote_upsert_ordered(forward, second)
    key = lambda df: sorted(map(tuple, df.collect()))
    assert key(whole) == key(forward) == key(backward) == key(repeated)
