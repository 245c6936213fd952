"""Batch jobs against their reference SQL on the landed tables."""

import pytest

from tests.compare import frames_equal
from tests.conftest import data_dir, duck
from tickwise.plans import analytics as A
from tickwise.plans import persist as W
from tickwise.plans import reference_sql as R
from tickwise.plans import reports as P

CASES = [
    ("window_avg_price", A.window_avg_price, R.WINDOW_AVG_PRICE, ["symbol", "window_start"]),
    ("window_total_volume", A.window_total_volume, R.WINDOW_TOTAL_VOLUME, ["symbol", "window_start"]),
    ("window_first_label", A.window_first_label, R.WINDOW_FIRST_LABEL, ["symbol", "window_start"]),
    ("volume_overflow_windows", A.volume_overflow_windows, R.VOLUME_OVERFLOW_WINDOWS, ["symbol", "window_start"]),
    ("latest_per_key", A.latest_per_key, R.LATEST_PER_KEY, ["symbol", "timestamp"]),
    ("latest_quote_per_symbol", A.latest_quote_per_symbol, R.LATEST_QUOTE_PER_SYMBOL, ["symbol"]),
    ("daily_symbol_activity", P.daily_symbol_activity, R.DAILY_SYMBOL_ACTIVITY, ["symbol", "arrival_day"]),
    ("partition_offsets", P.partition_offsets, R.PARTITION_OFFSETS, ["topic", "src_partition"]),
    ("duplicate_delivery_report", P.duplicate_delivery_report, R.DUPLICATE_DELIVERY_REPORT, ["symbol"]),
    ("symbol_coverage", P.symbol_coverage, R.SYMBOL_COVERAGE, ["symbol"]),
    ("raw_table_reconcile", P.raw_table_reconcile, R.RAW_TABLE_RECONCILE, ["symbol", "timestamp"]),
    ("reject_summary", P.reject_summary, R.REJECT_SUMMARY, ["arrival_day"]),
    ("indicator_latest_per_symbol", A.indicator_latest_per_symbol, R.INDICATOR_LATEST_PER_SYMBOL,
     ["symbol", "indicator_type"]),
    ("analytics_reconcile", P.analytics_reconcile, R.ANALYTICS_RECONCILE, ["symbol", "timestamp", "window_size"]),
    ("tumbling_window", A.tumbling_window, R.TUMBLING_WINDOW, ["src_partition", "src_offset"]),
    ("window_label_audit", A.window_label_audit, R.WINDOW_LABEL_AUDIT, ["symbol", "window_start"]),
    ("watchlist_window_summary", P.watchlist_window_summary, R.WATCHLIST_WINDOW_SUMMARY, ["symbol", "timestamp"]),
    ("symbol_watchlist", P.symbol_watchlist, R.SYMBOL_WATCHLIST, ["src_partition", "src_offset"]),
    ("analytics_label_resolve", W.analytics_label_resolve, R.ANALYTICS_LABEL_RESOLVE,
     ["symbol", "timestamp", "window_size"]),
    ("avg_price_upsert", W.avg_price_upsert, R.AVG_PRICE_UPSERT, ["symbol", "timestamp", "window_size"]),
    ("volume_upsert", W.volume_upsert, R.VOLUME_UPSERT, ["symbol", "timestamp", "window_size"]),
    ("analytics_merge", W.analytics_merge, R.ANALYTICS_MERGE, ["symbol", "timestamp", "window_size"]),
    ("raw_quote_upsert", W.raw_quote_upsert, R.RAW_QUOTE_UPSERT, ["symbol", "timestamp"]),
    ("event_time_window_summary", A.event_time_window_summary, R.EVENT_TIME_WINDOW_SUMMARY, ["symbol", "window_start"]),
    ("daily_close", A.daily_close, R.DAILY_CLOSE, ["symbol", "day"]),
    ("rsi", A.rsi, R.RSI, ["symbol", "day"]),
    ("latest_computed_rsi", A.latest_computed_rsi, R.LATEST_COMPUTED_RSI, ["symbol"]),
    ("late_arrival_profile", P.late_arrival_profile, R.LATE_ARRIVAL_PROFILE, ["symbol"]),
    ("timestamp_spelling_conflicts", P.timestamp_spelling_conflicts, R.TIMESTAMP_SPELLING_CONFLICTS,
     ["symbol", "instant"]),
    ("daily_ohlcv_bars", A.daily_ohlcv_bars, R.DAILY_OHLCV_BARS, ["symbol", "day"]),
    ("feed_breadth_approx", A.feed_breadth_approx, R.FEED_BREADTH, ["window_start"]),
    ("indicator_gap_report", A.indicator_gap_report, R.INDICATOR_GAP_REPORT, ["symbol", "day"]),
    ("relative_volume", A.relative_volume, R.RELATIVE_VOLUME, ["symbol", "window_start"]),
    ("return_correlation", A.return_correlation, R.RETURN_CORRELATION, ["symbol_a", "symbol_b"]),
    ("raw_quote_instant_merge", W.raw_quote_instant_merge, R.RAW_QUOTE_INSTANT_MERGE, ["symbol", "quote_ts"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, key, scale):
    folder = data_dir(scale)
    got = job(spark, folder).toPandas()
    expected = duck(folder).execute(sql).fetchdf()
    frames_equal(got, expected[list(got.columns)], key)
