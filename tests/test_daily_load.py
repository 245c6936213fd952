"""Day-by-day loads against one whole upsert, with repeats and an interruption."""

import datetime

import pytest

from tests.conftest import data_dir
from tickwise.operators import windows
from tickwise.plans import analytics, daily_load, persist
from tickwise.sources import tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def ledger_rows(spark, root):
    return sorted(map(tuple, daily_load.read_ledger(spark, root).collect()))


@pytest.fixture
def inputs(spark):
    folder = data_dir("sf0.001")
    return folder, tables.topic_log(spark, folder), tables.stock_raw_data(spark, folder)


def plain_ledger(spark, folder):
    table = {(r.symbol, r.timestamp): tuple(r)[2:] for r in tables.stock_raw_data(spark, folder).collect()}
    days = {}
    for r in sorted(persist.raw_updates(spark, folder).collect(), key=lambda r: (r.arrival_ts, r.src_partition, r.src_offset)):
        day = days.setdefault(r.arrival_ts.astimezone(datetime.timezone.utc).date(), [0, {}])
        day[0] += 1
        day[1][r.symbol, r.timestamp] = tuple(r)[2:8]
    out = []
    for day, (quotes, keys) in days.items():
        new = sum(k not in table for k in keys)
        changed = sum(k in table and table[k] != v for k, v in keys.items())
        out.append((day, quotes, new, changed, len(keys) - new - changed))
        table.update(keys)
    return out


def test_loads_in_parts_equal_one_upsert(spark, scratch, inputs):
    folder, log, initial = inputs
    daily_load.load_days(spark, log, scratch, initial, through=datetime.date(2025, 2, 14))
    first = ledger_rows(spark, scratch)
    assert first and max(r[0] for r in first) <= datetime.date(2025, 2, 14)
    for _ in range(2):  # the second run finds nothing new
        daily_load.load_days(spark, log, scratch, initial)
        ledger = ledger_rows(spark, scratch)
        assert [r[:5] for r in ledger] == plain_ledger(spark, folder) and ledger[:len(first)] == first
        assert rows(daily_load.read_raw(spark, scratch)) == rows(persist.merged_raw_table(spark, folder))
        stored = daily_load.read_windows(spark, scratch)
        assert stored.count() == sum(r[5] for r in ledger)
        assert rows(stored.drop("avg_price")) == rows(windows.window_metrics(analytics.quotes(spark, folder)).drop("avg_price"))


def test_load_that_stopped_half_way(spark, scratch, inputs, monkeypatch):
    folder, log, initial = inputs
    replace = daily_load._replace_days

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(daily_load, "_replace_days", stop)  # the raw table is written by then
    with pytest.raises(RuntimeError, match="stopped"):
        daily_load.load_days(spark, log, scratch, initial)
    monkeypatch.setattr(daily_load, "_replace_days", replace)
    daily_load.load_days(spark, log, scratch, initial)
    assert [r[:5] for r in ledger_rows(spark, scratch)] == plain_ledger(spark, folder)
    assert rows(daily_load.read_raw(spark, scratch)) == rows(persist.merged_raw_table(spark, folder))
