"""Batch jobs over the message log: decoding, windows, latest values.

Each job takes a SparkSession and the folder holding the landed tables and
returns a DataFrame; nothing is collected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.numeric import fits_int32, wrap_int32
from tickwise.operators import bars, decode, history, indicators, latest, market, windows
from tickwise.sources import tables


def quotes(spark: SparkSession, base_dir: str, keep_value: bool = False) -> DataFrame:
    """Valid quotes of the log: decoded, accepted and within the table rules."""
    return decode.valid_quotes(tables.topic_log(spark, base_dir), keep_value=keep_value)


def quote_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quote-topic message typed, or rejected with a reason."""
    return decode.quote_decode(tables.topic_log(spark, base_dir))


def constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table's not-null and length rules applied to accepted quotes."""
    return decode.constraint_check(decode.quote_decode(tables.topic_log(spark, base_dir)))


def raw_quote_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted quotes under the raw table's column names."""
    return decode.raw_quote_project(decode.quote_decode(tables.topic_log(spark, base_dir)))


def indicator_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every indicator-topic message typed to a four-decimal value, or rejected."""
    return decode.indicator_decode(tables.topic_log(spark, base_dir))


def tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid quote's epoch-aligned 10-minute arrival window."""
    return (windows.tumbling_window(quotes(spark, base_dir))
            .select("src_partition", "src_offset", "symbol", "window_start", "window_end"))


def window_avg_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and arrival window: first-arrival label and mean close."""
    return windows.window_avg_price(quotes(spark, base_dir))


def window_total_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and arrival window: first-arrival label and 64-bit volume sum."""
    return windows.window_total_volume(quotes(spark, base_dir))


def window_first_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and arrival window: the first-arriving quote's timestamp text."""
    return windows.window_first_label(quotes(spark, base_dir))


def window_metrics_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every arrival window of every symbol, keyed by window start."""
    return windows.window_metrics(quotes(spark, base_dir))


def symbol_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and label: mean close and total volume of the latest window with that label."""
    return windows.symbol_window_summary(quotes(spark, base_dir))


def analytics_label_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label-keyed analytics rows derived from every window."""
    return windows.resolve_labels(window_metrics_frame(spark, base_dir))


def event_time_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and 10-minute window of the quote's own time: count, mean close, volume."""
    return windows.event_time_window_summary(quotes(spark, base_dir))


def feed_breadth_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct symbols quoted per arrival window."""
    return windows.feed_breadth_approx(quotes(spark, base_dir))


def window_label_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window: whether its label is the smallest timestamp and whether a later window reuses it."""
    return windows.window_label_audit(quotes(spark, base_dir))


def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last-arriving valid quote per (symbol, timestamp)."""
    return latest.latest_per_key(quotes(spark, base_dir))


def latest_quote_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's most recently arrived valid quote."""
    return latest.latest_quote_per_symbol(quotes(spark, base_dir))


def daily_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last close per symbol and UTC day of the quote's own time."""
    return indicators.daily_close(quotes(spark, base_dir))


def rsi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wilder 14-period RSI per symbol and day."""
    return indicators.rsi(daily_close(spark, base_dir))


def latest_computed_rsi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's RSI on its latest day with a value."""
    return indicators.latest_computed_rsi(rsi(spark, base_dir))


def rsi_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The provider's RSI values against RSI computed from quotes."""
    provider = indicators.latest_provider_indicators(decode.indicator_decode(tables.topic_log(spark, base_dir)))
    return indicators.rsi_agreement(provider, rsi(spark, base_dir))


def indicator_latest_per_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest stored indicator value per symbol and type."""
    return indicators.indicator_latest_per_symbol(tables.stock_indicators(spark, base_dir))


def volume_overflow_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows whose volume does not fit 32 bits, with the wrapped value."""
    m = window_metrics_frame(spark, base_dir)
    return (m.filter(~fits_int32(F.col("total_volume")))
            .select("symbol", "window_start", "timestamp", "total_volume",
                    wrap_int32(F.col("total_volume")).alias("wrapped_volume")))


def daily_ohlcv_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily open/high/low/close/volume bars per symbol, each key once."""
    return bars.daily_ohlcv_bars(latest.latest_per_key(quotes(spark, base_dir)))


def indicator_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Computed RSI days with no stored RSI value."""
    return indicators.indicator_gaps(rsi(spark, base_dir), tables.stock_indicators(spark, base_dir))


def macd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily MACD and signal line per symbol."""
    return indicators.macd(daily_close(spark, base_dir))


def window_rsi_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each arrival window's mean price and the provider RSI known at its end."""
    decoded = decode.indicator_decode(tables.topic_log(spark, base_dir))
    return indicators.window_rsi_asof(window_metrics_frame(spark, base_dir), decoded)


def raw_quote_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each raw quote and when it was current."""
    return history.raw_quote_history(quotes(spark, base_dir))


def relative_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each window's volume against what is usual for the symbol at that time of day."""
    return market.relative_volume(event_time_window_summary(spark, base_dir))


def return_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of daily returns for every pair of symbols."""
    return market.return_correlation(daily_close(spark, base_dir))
