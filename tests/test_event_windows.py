"""Event-time windows with a closing delay: the same rows however the log is
cut, against a plain-Python reading."""

import os
from collections import defaultdict
from datetime import timedelta, timezone

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.helpers import land_log, log_frame, quote_value, ts
from tickwise.functions.time import parse_instant
from tickwise.operators import decode
from tickwise.plans import streams
from tickwise.sources import stream as S
from tickwise.sources import tables
from tickwise.streaming import event_windows


def expected(spark, folder):
    quotes = decode.valid_quotes(tables.read_table(spark, folder, "topic_log"))
    found = defaultdict(lambda: [[], 0])
    for r in quotes.withColumn("event_ts", parse_instant(quotes.timestamp)).collect():
        if r.event_ts is not None:
            instant = r.event_ts.astimezone(timezone.utc)
            start = instant - timedelta(minutes=instant.minute % 10, seconds=instant.second, microseconds=instant.microsecond)
            window = found[r.symbol, start]
            if r.arrival_ts.astimezone(timezone.utc) >= start + timedelta(minutes=20):
                window[1] += 1
            else:
                window[0].append((r.arrival_ts, r.src_partition, r.src_offset, r.timestamp, r.close, r.volume))
    rows = {}
    for key, (quotes, late) in found.items():
        n, total = len(quotes), sum(q[5] for q in quotes)
        rows[key] = (n, min(quotes)[3] if n else None, round(sum(q[4] for q in quotes) / n, 6) if n else None,
                     total if n and abs(total) < 2**63 else None, late)
    return rows


def kept(spark, root):
    return {(r.symbol, r.window_start.astimezone(timezone.utc)): (
        r.quotes, r.timestamp, None if r.avg_price is None else round(r.avg_price, 6), r.total_volume, r.late_quotes)
        for r in event_windows.read_event_windows(spark, root).collect()}


@pytest.mark.parametrize("files", [1, 5])
def test_cut_log_and_restart(spark, scratch, files):
    source = os.path.join(scratch, "log")
    os.makedirs(source)
    log = pq.read_table(os.path.join(data_dir("sf0.001"), "topic_log.parquet")).sort_by("arrival_ts")
    size, late, state = -(-log.num_rows // files), 0, []
    for k in range(files):
        pq.write_table(log.slice(k * size, size), f"{source}/log-{k}.parquet")
        if k % 2 == 0 or k == files - 1:  # some runs find two new files
            report = event_windows.keep_event_windows(spark, S.file_log_stream(spark, source, max_files_per_trigger=1), scratch)
            late += report["late_quotes"]
            state.append(report["state_rows"])
            assert report["rows_dropped_by_watermark"] == 0
    want = expected(spark, data_dir("sf0.001"))
    assert kept(spark, scratch) == want
    assert late == sum(w[4] for w in want.values()) > 0
    assert max(state) < len(want) / 10  # what is left at the end of a run belongs to the last hour


def test_closing_edge_and_future_quotes(spark, scratch):
    quote = lambda n, arrival, timestamp, volume=1: ("stock-raw-data", 0, n, arrival, quote_value("AAA", timestamp, 2.0, volume))
    rows = [quote(0, "2024-01-02T09:09:00", "2099-01-01 00:00:00"), quote(1, "2024-01-02T09:19:59", "2024-01-02 09:00:00", 2**62),
            quote(2, "2024-01-02T09:19:59.5", "2024-01-02 09:05:00", 2**62), quote(3, "2024-01-02T09:20:00", "2024-01-02 09:09:59"),
            quote(4, "2024-01-02T09:21:00", "n/a")]
    log_frame(spark, rows).coalesce(1).write.parquet(f"{scratch}/log")
    event_windows.keep_event_windows(spark, S.file_log_stream(spark, f"{scratch}/log"), scratch)
    assert kept(spark, scratch) == {("AAA", ts("2024-01-02T09:00:00")): (2, "2024-01-02 09:00:00", 2.0, None, 1),
                                    ("AAA", ts("2099-01-01T00:00:00")): (1, "2099-01-01 00:00:00", 2.0, 1, 0)}


def test_table_stored_as_a_folder_of_files(spark, scratch):
    quote = lambda n, arrival: ("stock-raw-data", 0, n, arrival, quote_value("AAA", "2024-01-02 09:00:00", 2.0, 5))
    land_log(spark, [quote(0, "2024-01-02T09:01:00"), quote(1, "2024-01-02T09:02:00"), quote(2, "2024-01-02T09:30:00")], scratch)
    rows = streams.stream_window_analytics_watermarked(spark, scratch).collect()
    assert [(r.symbol, r.quotes, r.avg_price, r.total_volume, r.late_quotes) for r in rows] == [("AAA", 2, 2.0, 10, 1)]
