"""One reading of the log feeds both tables: equal to the batch jobs however
the log is cut, after a restart and after a repeated micro-batch."""

import os
from collections import defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.helpers import land_log, quote_value, ts
from tests.test_streaming import write_chunks
from tickwise import schemas
from tickwise.operators import windows
from tickwise.plans import analytics, persist, streams
from tickwise.sources import stream as S
from tickwise.sources import tables
from tickwise.streaming import fanout, jobs


def expected(spark, folder):
    """Per window: deliveries, inserted and updated keys, by plain Python."""
    held = {(r.symbol, r.timestamp) for r in tables.stock_raw_data(spark, folder).collect()}
    quotes = windows.tumbling_window(analytics.quotes(spark, folder)).collect()
    found, last = defaultdict(lambda: [0, 0, 0]), {}
    for r in sorted(quotes, key=lambda r: (r.arrival_ts, r.src_partition, r.src_offset)):
        found[r.symbol, r.window_start][0] += 1
        last[r.symbol, r.timestamp] = r.window_start
    for (symbol, timestamp), window in last.items():
        found[symbol, window][2 if (symbol, timestamp) in held else 1] += 1
    return {k: tuple(v) for k, v in found.items()}


@pytest.mark.parametrize("files", [1, 4])
def test_one_reading_feeds_both_tables(spark, scratch, files, monkeypatch):
    folder, source = data_dir("sf0.001"), os.path.join(scratch, "log")
    os.makedirs(source)
    write_chunks(source, pq.read_table(os.path.join(folder, "topic_log.parquet")), files)
    run = lambda: fanout.fan_out_once(spark, S.file_log_stream(spark, source, max_files_per_trigger=1), scratch,
                                      tables.stock_raw_data(spark, folder), tables.stock_analytics(spark, folder))
    if files > 1:  # stop after the second file's raw quotes are written; its batch is then repeated
        merge, calls = fanout.merged_parts, []

        def stop(parts):
            calls.append(1)
            if len(calls) == 2:
                raise RuntimeError("stopped")
            return merge(parts)

        monkeypatch.setattr(fanout, "merged_parts", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
        monkeypatch.setattr(fanout, "merged_parts", merge)
    run()
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    near = lambda df: sorted((r.symbol, r.timestamp, round(r.avg_price, 6), r.total_volume) for r in df.collect())
    assert rows(jobs.read_raw_table(spark, f"{scratch}/stock_raw_data")) == rows(persist.merged_raw_table(spark, folder))
    assert near(jobs.read_analytics(spark, f"{scratch}/stock_analytics")) == near(persist.analytics_merge(spark, folder))
    effects = fanout.window_effects(spark, scratch).collect()
    assert {(r.symbol, r.window_start): (r.quotes, r.raw_inserted, r.raw_updated) for r in effects} == expected(spark, folder)
    audit = {(r.symbol, r.window_start): not r.superseded for r in windows.window_label_audit(analytics.quotes(spark, folder)).collect()}
    assert {(r.symbol, r.window_start): r.label_kept for r in effects} == audit


def test_table_stored_as_a_folder_of_files(spark, scratch):
    quote = lambda n, arrival, minute: ("stock-raw-data", 0, n, arrival, quote_value("AAA", f"2024-01-02 09:{minute}:00", 2.0, 5))
    land_log(spark, [quote(0, "2024-01-02T09:31:00", 30), quote(1, "2024-01-02T09:32:00", 31), quote(2, "2024-01-02T09:41:00", 30)], scratch)
    stored = [("AAA", "2024-01-02 09:31:00", 1.0, 1.0, 1.0, 1.0, 1, "realtime")]
    columns = "symbol string, timestamp string, open_price double, high_price double, low_price double, close_price double, volume long, data_type string"
    spark.createDataFrame(stored, columns).write.parquet(f"{scratch}/stock_raw_data.parquet")
    spark.createDataFrame([], schemas.STOCK_ANALYTICS).write.parquet(f"{scratch}/stock_analytics.parquet")
    effects = streams.stream_fanout(spark, scratch).collect()
    assert sorted((r.window_start.astimezone(timezone.utc), r.quotes, r.total_volume, r.raw_inserted, r.raw_updated, r.label_kept) for r in effects) == [
        (ts("2024-01-02T09:30:00"), 2, 10, 0, 1, False), (ts("2024-01-02T09:40:00"), 1, 5, 1, 0, True)]
