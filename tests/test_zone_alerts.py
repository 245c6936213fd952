"""Zone alerts: the same rows however the log is cut, against plain Python."""

import json
import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.helpers import land_log
from tickwise.operators import decode
from tickwise.plans import streams
from tickwise.sources import stream as S
from tickwise.sources import tables
from tickwise.streaming import zone_alerts


def expected(spark, folder):
    decoded = decode.indicator_decode(tables.read_table(spark, folder, "topic_log")).collect()
    zones, alerts = {}, set()
    for r in sorted((r for r in decoded if r.accepted and r.indicator_type == "RSI"), key=lambda r: (r.arrival_ts, r.src_partition, r.src_offset)):
        zone = "overbought" if r.value >= 70 else "oversold" if r.value <= 30 else "neutral"
        before = zones.get(r.symbol, "neutral")
        if zone != before:
            alerts.add((r.src_partition, r.src_offset, r.arrival_ts, r.symbol, r.timestamp, r.value, zone, before))
        zones[r.symbol] = zone
    return alerts


@pytest.mark.parametrize("files", [1, 4])
def test_cut_log_and_restart(spark, scratch, files):
    source = os.path.join(scratch, "log")
    os.makedirs(source)
    log = pq.read_table(os.path.join(data_dir("sf0.001"), "topic_log.parquet")).sort_by(
        [("arrival_ts", "ascending"), ("src_partition", "ascending"), ("src_offset", "ascending")])
    size = -(-log.num_rows // files)
    for k in range(files):
        pq.write_table(log.slice(k * size, size), f"{source}/log-{k}.parquet")
        if k % 2 == 0 or k == files - 1:  # some runs find two new files
            zone_alerts.raise_zone_alerts(spark, S.file_log_stream(spark, source, max_files_per_trigger=1), scratch)
    rows = zone_alerts.read_alerts(spark, scratch).collect()
    want = expected(spark, data_dir("sf0.001"))
    assert want and len(rows) == len(want) and set(map(tuple, rows)) == want


def test_table_stored_as_a_folder_of_files(spark, scratch):
    message = lambda value: json.dumps({"symbol": "AAA", "timestamp": "2024-01-02", "indicator": "RSI", "value": value, "dataType": "indicator"})
    land_log(spark, [("stock-indicators", 0, n, f"2024-01-02T09:3{n}:00", message(v)) for n, v in enumerate([50, 71, 75, 20, 40])], scratch)
    alerts = streams.rsi_zone_alerts(spark, scratch).collect()
    assert sorted((r.src_offset, r.zone, r.previous_zone) for r in alerts) == [
        (1, "overbought", "neutral"), (3, "oversold", "overbought"), (4, "neutral", "oversold")]
