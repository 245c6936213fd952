"""Streams equal batch however the log is cut into micro-batches, across a
restart, and when run again over the same input."""

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.helpers import land_log, responses_frame
from tickwise.operators import decode, latest, windows
from tickwise.plans import streams
from tickwise.sources import stream as S
from tickwise.sources import tables
from tickwise.streaming import jobs


def write_chunks(folder, table, n, start=0):
    """Write ``table`` as ``n`` files, rows dealt out of arrival order."""
    rows = table.num_rows
    order = sorted(range(rows), key=lambda i: (i * 7919) % rows)
    for k in range(n):
        part = table.take(order[k::n])
        pq.write_table(part, os.path.join(folder, f"log-{start + k:03d}.parquet"))
        os.utime(os.path.join(folder, f"log-{start + k:03d}.parquet"), (1_000_000 + start + k,) * 2)


@pytest.fixture(scope="module")
def log_table():
    return pq.read_table(os.path.join(data_dir("sf0.01"), "topic_log.parquet"))


def batch_raw(spark):
    q = decode.valid_quotes(tables.topic_log(spark, data_dir("sf0.01")))
    lk = latest.latest_per_key(q)
    return sorted((r.symbol, r.timestamp, r.close, r.volume) for r in lk.collect())


def stream_raw(spark, root):
    return sorted((r.symbol, r.timestamp, r.close_price, r.volume)
                  for r in jobs.read_raw_table(spark, f"{root}/raw").collect())


def test_raw_stream_equals_batch_with_restart_and_repeat(spark, scratch, log_table):
    src = os.path.join(scratch, "log")
    os.makedirs(src)
    half = log_table.num_rows // 2
    write_chunks(src, log_table.slice(0, half), 3)
    log = S.file_log_stream(spark, src, max_files_per_trigger=1)
    jobs.persist_raw_quotes(spark, log, f"{scratch}/raw", f"{scratch}/ck", f"{scratch}/q")
    write_chunks(src, log_table.slice(half), 3, start=3)
    jobs.persist_raw_quotes(spark, S.file_log_stream(spark, src, max_files_per_trigger=1),
                            f"{scratch}/raw", f"{scratch}/ck", f"{scratch}/q")
    expected = batch_raw(spark)
    assert stream_raw(spark, scratch) == expected
    report = jobs.persist_raw_quotes(spark, S.file_log_stream(spark, src), f"{scratch}/raw", f"{scratch}/ck",
                                     f"{scratch}/q")
    assert report["input_rows"] == 0
    assert stream_raw(spark, scratch) == expected
    quarantined = spark.read.parquet(f"{scratch}/q").count()
    checked = decode.with_constraints(decode.decode_quotes(tables.topic_log(spark, data_dir("sf0.01"))))
    assert quarantined == checked.filter("not (accepted and valid)").count()


def test_window_stream_equals_batch(spark, scratch, log_table):
    src = os.path.join(scratch, "log")
    os.makedirs(src)
    write_chunks(src, log_table, 4)
    report = jobs.persist_window_analytics(spark, S.file_log_stream(spark, src, max_files_per_trigger=1),
                                           f"{scratch}/wm", f"{scratch}/an", f"{scratch}/ck")
    assert report["rows_dropped_by_watermark"] == 0 and report["batches"] >= 4
    q = decode.valid_quotes(tables.topic_log(spark, data_dir("sf0.01")))
    key = lambda rows: sorted((r.symbol, r.window_start, r.timestamp, round(r.avg_price, 9), r.total_volume) for r in rows)
    assert key(jobs.read_window_metrics(spark, f"{scratch}/wm").collect()) == key(windows.window_metrics(q).collect())
    key2 = lambda rows: sorted((r.symbol, r.timestamp, round(r.avg_price, 9), r.total_volume) for r in rows)
    assert key2(jobs.read_analytics(spark, f"{scratch}/an").collect()) == key2(windows.symbol_window_summary(q).collect())


def test_indicator_stream_equals_batch_store(spark, scratch, log_table):
    from tickwise.plans import persist
    src = os.path.join(scratch, "log")
    os.makedirs(src)
    write_chunks(src, log_table, 3)
    initial = tables.stock_indicators(spark, data_dir("sf0.01"))
    jobs.persist_indicators(spark, S.file_log_stream(spark, src, max_files_per_trigger=1), f"{scratch}/ind",
                            f"{scratch}/ck", f"{scratch}/q", initial=initial)
    streamed = jobs.read_indicators(spark, f"{scratch}/ind").collect()
    batch = persist.indicator_store(spark, data_dir("sf0.01")).collect()
    key = lambda rows: sorted((r.symbol, r.timestamp, r.indicator_type, r.value) for r in rows)
    assert key(streamed) == key(batch)
    assert len({r.id for r in streamed}) == len(streamed)
    before = {(r.symbol, r.timestamp, r.indicator_type): (r.id, r.created_at) for r in initial.collect()}
    for r in streamed:
        k = (r.symbol, r.timestamp, r.indicator_type)
        if k in before:
            assert (r.id, r.created_at) == before[k]
        else:
            assert r.created_at is not None and r.id not in {v[0] for v in before.values()}


def test_date_partitioned_window_stream_equals_batch(spark, scratch, log_table):
    from tickwise.operators import upsert
    src = os.path.join(scratch, "log")
    os.makedirs(src)
    write_chunks(src, log_table, 4)
    initial = tables.stock_analytics(spark, data_dir("sf0.01"))
    jobs.persist_window_analytics_by_date(spark, S.file_log_stream(spark, src, max_files_per_trigger=1),
                                          f"{scratch}/out", f"{scratch}/ck", initial_analytics=initial)
    q = decode.valid_quotes(tables.topic_log(spark, data_dir("sf0.01")))
    key = lambda rows: sorted((r.symbol, r.window_start, r.timestamp, round(r.avg_price, 9), r.total_volume) for r in rows)
    assert key(jobs.read_window_metrics_by_date(spark, f"{scratch}/out").collect()) == key(windows.window_metrics(q).collect())
    expected = upsert.analytics_replace(initial, windows.symbol_window_summary(q))
    key2 = lambda rows: sorted((r.symbol, r.timestamp, r.window_size, round(r.avg_price, 9), r.total_volume) for r in rows)
    assert key2(jobs.read_analytics_by_date(spark, f"{scratch}/out").collect()) == key2(expected.collect())


def test_collector_stream_equals_batch(spark, scratch):
    from tickwise.plans import persist
    responses = pq.read_table(os.path.join(data_dir("sf0.01"), "provider_responses.parquet"))
    src = os.path.join(scratch, "responses")
    os.makedirs(src)
    write_chunks(src, responses, 3)
    stream = S.response_stream(spark, src, max_files_per_trigger=1)
    report = jobs.collect_quotes_stream(spark, stream, f"{scratch}/out", f"{scratch}/ck")
    assert report["batches"] >= 3
    got = spark.read.parquet(f"{scratch}/out").filter("lane = 'stock-raw-data'")
    want = persist.collect_quotes_to_topic(spark, data_dir("sf0.01"))
    key = lambda rows: sorted((r.response_id, r.pos, r.symbol, r.close, r.volume) for r in rows)
    assert key(got.collect()) == key(want.collect())


def test_batches_without_valid_quotes_change_nothing(spark, scratch, log_table):
    import pyarrow as pa
    src = os.path.join(scratch, "log")
    os.makedirs(src)
    write_chunks(src, log_table, 2)
    # made-up broken messages, landed as a micro-batch of their own
    junk = pa.table({"topic": ["stock-raw-data"] * 2, "src_partition": pa.array([99, 99], pa.int32()),
                     "src_offset": pa.array([0, 1], pa.int64()),
                     "arrival_ts": pa.array([0, 1], pa.timestamp("us", tz="UTC")),
                     "value": ['{"symbol": "AAA", "close": NaN}', "not json"]})
    pq.write_table(junk, os.path.join(src, "log-999.parquet"))
    os.utime(os.path.join(src, "log-999.parquet"), (2_000_000,) * 2)
    log = lambda: S.file_log_stream(spark, src, max_files_per_trigger=1)
    jobs.persist_raw_quotes_by_date(spark, log(), f"{scratch}/raw", f"{scratch}/ck1")
    jobs.persist_window_analytics_by_date(spark, log(), f"{scratch}/win", f"{scratch}/ck2")
    jobs.persist_window_analytics(spark, log(), f"{scratch}/wm", f"{scratch}/an", f"{scratch}/ck3")
    assert spark.read.parquet(f"{scratch}/raw/quarantine/batch_id=2").count() == 2
    q = decode.valid_quotes(tables.topic_log(spark, data_dir("sf0.01")))
    n_keys = latest.latest_per_key(q).count()
    assert spark.read.parquet(f"{scratch}/raw/table").count() == n_keys
    n_windows = windows.window_metrics(q).count()
    assert jobs.read_window_metrics_by_date(spark, f"{scratch}/win").count() == n_windows
    assert jobs.read_window_metrics(spark, f"{scratch}/wm").count() == n_windows


def test_table_stored_as_a_folder_of_files(spark, scratch):
    rows = [("stock-raw-data", 0, n, f"2024-01-02T09:3{n}:00", f"message {n}") for n in range(8)]  # made up
    land_log(spark, [*rows, ("stock-indicators", 0, 8, "2024-01-02T09:40:00", "left out")], scratch)
    got = streams.quote_stream_source(spark, scratch).collect()
    assert sorted((r.src_offset, r.value, r.src_partition) for r in got) == [(n, f"message {n}", 0) for n in range(8)]


def test_responses_stored_as_a_folder_of_files(spark, scratch):
    responses_frame(spark, [(n, "rsi", "AAA", 200, "{}") for n in range(4)]).repartition(2).write.parquet(f"{scratch}/provider_responses.parquet")
    stream = S.response_stream(spark, S.landed_files(scratch, "provider_responses"))
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(f"{scratch}/out")
    assert jobs.run_to_end(query)["input_rows"] == 4
