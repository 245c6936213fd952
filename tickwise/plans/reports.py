"""Report jobs: monitoring the feed and reconciling the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import config as C
from tickwise.functions import json as J
from tickwise.operators import decode, latest, reports, watchlist, windows
from tickwise.plans.analytics import quotes
from tickwise.sources import tables


def partition_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and partition: messages, offset and arrival ranges, gaps."""
    return reports.partition_offsets(tables.topic_log(spark, base_dir))


def daily_symbol_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and arrival day: deliveries, mean close, volume, last close."""
    return reports.daily_symbol_activity(quotes(spark, base_dir))


def unknown_field_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields outside the quote message schema, with message counts."""
    log = tables.topic_log(spark, base_dir).filter(F.col("topic") == C.QUOTE_TOPIC)
    parsed = J.strict_json(log, "value", "_v")
    objects = J.settle(parsed.select("arrival_ts", J.object_keys(F.col("_v")).alias("keys")))
    return reports.unknown_field_report(objects.filter(F.col("keys").isNotNull()))


def raw_table_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored raw table against the last-arriving quote per key."""
    return reports.raw_table_reconcile(tables.stock_raw_data(spark, base_dir),
                                       latest.latest_per_key(quotes(spark, base_dir)))


def symbol_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol listed or quoted: listing, deliveries, first and last arrival."""
    return reports.symbol_coverage(tables.watchlist(spark, base_dir), quotes(spark, base_dir))


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: quote messages arrived, accepted and rejected."""
    decoded = decode.decode_quotes(tables.topic_log(spark, base_dir))
    valid = decode.satisfies_rules(F.col("symbol"), F.col("timestamp"), F.col("data_type"))
    return reports.reject_summary(decoded.withColumn("valid", valid))


def analytics_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored analytics table against window results recomputed from the log."""
    return reports.analytics_reconcile(tables.stock_analytics(spark, base_dir),
                                       windows.symbol_window_summary(quotes(spark, base_dir)))


def timestamp_spelling_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instants stored under several timestamp spellings."""
    return reports.timestamp_spelling_conflicts(latest.latest_per_key(quotes(spark, base_dir)))


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: deliveries, distinct message texts, distinct keys."""
    return reports.duplicate_delivery_report(quotes(spark, base_dir, keep_value=True))


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: quotes, quotes later than one window, worst lag."""
    return reports.late_arrival_profile(quotes(spark, base_dir))


def symbol_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted quote messages of active watchlist symbols."""
    accepted = decode.quote_decode(tables.topic_log(spark, base_dir)).filter("accepted")
    symbols = watchlist.active_symbols(tables.watchlist(spark, base_dir))
    return (watchlist.restrict_to_symbols(accepted, symbols)
            .select("src_partition", "src_offset", "symbol", "timestamp", "close", "volume"))


def watchlist_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The window summary of active watchlist symbols; quotes are filtered
    before aggregating, which is equivalent because windows never mix
    symbols and saves aggregating the rest."""
    symbols = watchlist.active_symbols(tables.watchlist(spark, base_dir))
    return windows.symbol_window_summary(watchlist.restrict_to_symbols(quotes(spark, base_dir), symbols))
