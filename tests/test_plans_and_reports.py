"""Plan shape of the batch jobs, and the reports not covered by reference SQL."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.operators import decode, watchlist, windows
from tickwise.plans import analytics, collect, reports
from tickwise.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
BATCH_JOBS = [analytics.symbol_window_summary, analytics.latest_per_key, analytics.rsi, analytics.daily_ohlcv_bars,
              analytics.rsi_agreement, analytics.event_time_window_summary, collect.quote_normalize,
              collect.latest_indicator, collect.missing_requested_symbols, reports.duplicate_delivery_report,
              reports.symbol_coverage, reports.unknown_field_report, reports.late_arrival_profile]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plans(spark, job):
    plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_window_aggregate_shuffles_once(spark):
    q = decode.valid_quotes(tables.read_table(spark, data_dir("sf0.01"), "topic_log"))
    plan = windows.window_metrics(q)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(symbol") == 1
    assert "partial_min_by" in plan and "partial_avg" in plan and "partial_try_sum" in plan


def test_scan_prunes_columns_and_pushes_topic_filter(spark):
    plan = analytics.quote_decode(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,stock-raw-data)]" in plan
    plan = reports.partition_offsets(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "value" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_feed_breadth_within_error_bound(spark):
    folder = data_dir("sf0.01")
    q = analytics.quotes(spark, folder)
    exact = {r.window_start: r.n for r in windows.tumbling_window(q).groupBy("window_start")
             .agg(F.countDistinct("symbol").alias("n")).collect()}
    approx = {r.window_start: r.approx_symbols for r in analytics.feed_breadth_approx(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[w] - exact[w]) <= 0.1 * exact[w] for w in exact)


def test_rsi_agreement_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    log = tables.topic_log(spark, folder)
    provider = decode.indicator_decode(log).filter("accepted and indicator_type = 'RSI'").toPandas()
    provider = provider.sort_values(["arrival_ts", "src_partition", "src_offset"]).groupby(
        ["symbol", "timestamp"], as_index=False).tail(1)
    computed = analytics.rsi(spark, folder).toPandas()
    computed["timestamp"] = pd.to_datetime(computed["day"]).dt.strftime("%Y-%m-%d")
    want = provider.merge(computed, on=["symbol", "timestamp"])
    got = analytics.rsi_agreement(spark, folder).toPandas()
    assert len(got) == len(want) > 0
    merged = got.merge(want, on=["symbol", "day"])
    assert len(merged) == len(got)
    assert ((merged["provider_rsi"] - merged["value"].astype(float)).abs() < 1e-9).all()
    assert ((merged["abs_diff"] - (merged["provider_rsi"] - merged["rsi"]).abs()).abs() < 1e-9).all()


def test_watchlist_filter_same_with_and_without_broadcast(spark):
    folder = data_dir("sf0.01")
    q = analytics.quotes(spark, folder)
    symbols = watchlist.active_symbols(tables.watchlist(spark, folder))
    threshold, found = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), []
    try:
        for limit, join in ((threshold, "BroadcastHashJoin"), ("-1", "SortMergeJoin")):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            kept = watchlist.restrict_to_symbols(q, symbols)
            assert join in kept._jdf.queryExecution().executedPlan().toString()
            found.append(sorted((r.src_partition, r.src_offset) for r in kept.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found[0] == found[1] != []
