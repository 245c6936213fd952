"""Streaming jobs run to completion over the retained log.

Each job starts a fresh checkpoint and fresh tables in its own run folder
under the shared checkpoint root, runs with ``availableNow`` (consume what
the log holds, then stop) and returns the resulting table.  Pointed at a
live Kafka source with a processing-time trigger, the same functions keep
the tables current.
"""

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import run_folder
from tickwise.sources import stream as S
from tickwise.sources import tables
from tickwise.streaming import event_windows, fanout, jobs, zone_alerts


def quote_stream_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote-topic messages as read by the stream, from the earliest offset."""
    root = run_folder(spark, "quote_stream")
    jobs.quote_stream_source(S.landed_log_stream(spark, base_dir), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select("value", "arrival_ts", "src_partition", "src_offset")


def raw_quote_persist(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock_raw_data kept current from the quote stream, starting from the
    stored table."""
    root = run_folder(spark, "raw_quote_persist")
    jobs.persist_raw_quotes(spark, S.landed_log_stream(spark, base_dir), f"{root}/stock_raw_data",
                            f"{root}/checkpoint", f"{root}/quarantine", initial=tables.stock_raw_data(spark, base_dir))
    return jobs.read_raw_table(spark, f"{root}/stock_raw_data")


def _windows(spark: SparkSession, base_dir: str, initial: DataFrame | None):
    root = run_folder(spark, "window_analytics")
    jobs.persist_window_analytics(spark, S.landed_log_stream(spark, base_dir), f"{root}/window_metrics",
                                  f"{root}/stock_analytics", f"{root}/checkpoint", initial_analytics=initial)
    return root


def window_analytics_persist(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock_analytics kept current from the quote stream."""
    root = _windows(spark, base_dir, tables.stock_analytics(spark, base_dir))
    return jobs.read_analytics(spark, f"{root}/stock_analytics")


def stream_window_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-window results maintained by the streaming aggregation, as stored
    in window_metrics after the retained log has streamed through."""
    root = _windows(spark, base_dir, None)
    return jobs.read_window_metrics(spark, f"{root}/window_metrics")


def stream_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the raw quote table and the analytics from the whole retained
    log into empty tables with fresh checkpoints; both queries run at once
    off the same log and stop when it is consumed."""
    root = run_folder(spark, "replay")
    jobs.fan_out(spark, S.landed_log_stream(spark, base_dir), root)
    return jobs.read_raw_table(spark, f"{root}/stock_raw_data")


def indicator_persist(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock_indicators kept current from the indicator stream."""
    root = run_folder(spark, "indicator_persist")
    jobs.persist_indicators(spark, S.landed_log_stream(spark, base_dir), f"{root}/stock_indicators",
                            f"{root}/checkpoint", f"{root}/quarantine",
                            initial=tables.stock_indicators(spark, base_dir))
    return jobs.read_indicators(spark, f"{root}/stock_indicators")


def rsi_response_persist(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock_indicators kept current from the stream of landed RSI responses."""
    root = run_folder(spark, "rsi_response_persist")
    jobs.persist_rsi_responses(spark, S.response_stream(spark, S.landed_files(base_dir, "provider_responses")),
                               f"{root}/stock_indicators", f"{root}/checkpoint", f"{root}/quarantine", initial=tables.stock_indicators(spark, base_dir))
    return jobs.read_indicators(spark, f"{root}/stock_indicators")


def stream_window_analytics_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows of the quote's own time, closed after a fixed delay, with the
    number of quotes that came too late."""
    root = run_folder(spark, "event_windows")
    event_windows.keep_event_windows(spark, S.landed_log_stream(spark, base_dir), root)
    return event_windows.read_event_windows(spark, root)


def stream_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each window brought to the raw table and to the window results,
    both fed from one reading of the quote stream."""
    root = run_folder(spark, "fanout")
    fanout.fan_out_once(spark, S.landed_log_stream(spark, base_dir), root, initial_raw=tables.stock_raw_data(spark, base_dir),
                        initial_analytics=tables.stock_analytics(spark, base_dir))
    return fanout.window_effects(spark, root)


def rsi_zone_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert each time a symbol's RSI becomes overbought or oversold or
    returns to normal, raised from the indicator stream."""
    root = run_folder(spark, "zone_alerts")
    zone_alerts.raise_zone_alerts(spark, S.landed_log_stream(spark, base_dir), root)
    return zone_alerts.read_alerts(spark, root)
