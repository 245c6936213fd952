"""Tumbling-window analytics over quotes.

Windows follow arrival time: epoch-aligned 10-minute intervals of
``arrival_ts``, start inclusive, end exclusive.  Every delivery counts,
repeats included.  A window is labelled with the timestamp text of its
first-arriving quote (arrival_ts, src_partition, src_offset), which is
neither the window start nor the smallest timestamp.

Both metrics and the label come from one aggregate, so Catalyst plans one
partial aggregate per input partition, one exchange on (symbol,
window_start) and one final aggregate.  A hot symbol is spread over its
windows, and the partial aggregate collapses each window's rows before the
shuffle, so no task ever holds a whole symbol.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import config as C
from tickwise.functions.time import arrival_order, parse_instant


def tumbling_window(df: DataFrame, time_col: str = "arrival_ts", duration: str = C.WINDOW_DURATION) -> DataFrame:
    """Add ``window_start`` and ``window_end``: the epoch-aligned tumbling
    window of ``time_col`` (start inclusive, end exclusive)."""
    w = F.window(time_col, duration)
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)


def first_label() -> Column:
    """Timestamp text of the first quote in arrival order."""
    return F.min_by("timestamp", arrival_order())


def partial_results() -> list[Column]:
    """Aggregates of some of a window's quotes that can be merged with those
    of the others: ``quotes``, the ``first`` arrival with its timestamp text,
    and the sums of ``close`` and ``volume``."""
    first = F.struct("arrival_ts", "src_partition", "src_offset", "timestamp")
    return [F.count(F.lit(1)).alias("quotes"), F.min(first).alias("first"), F.sum("close").alias("close"),
            F.sum(F.col("volume").cast("decimal(20,0)")).cast("decimal(38,0)").alias("volume")]


def window_metrics(quotes: DataFrame, time_col: str = "arrival_ts", duration: str = C.WINDOW_DURATION,
                   size_label: str = C.WINDOW_SIZE_LABEL) -> DataFrame:
    """One row per (symbol, window_start) having quotes: first-arrival label,
    unweighted mean close, 64-bit total volume.  Windows that share a label
    are all kept, keyed by their start."""
    return (tumbling_window(quotes, time_col, duration)
            .groupBy("symbol", "window_start")
            .agg(first_label().alias("timestamp"),
                 F.avg("close").alias("avg_price"),
                 F.try_sum("volume").alias("total_volume"))
            .select("symbol", "window_start", F.lit(size_label).alias("window_size"),
                    "timestamp", "avg_price", "total_volume"))


def window_avg_price(quotes: DataFrame) -> DataFrame:
    return (tumbling_window(quotes).groupBy("symbol", "window_start")
            .agg(first_label().alias("timestamp"), F.avg("close").alias("avg_price")))


def window_total_volume(quotes: DataFrame) -> DataFrame:
    return (tumbling_window(quotes).groupBy("symbol", "window_start")
            .agg(first_label().alias("timestamp"), F.try_sum("volume").alias("total_volume")))


def window_first_label(quotes: DataFrame) -> DataFrame:
    return tumbling_window(quotes).groupBy("symbol", "window_start").agg(first_label().alias("timestamp"))


def resolve_labels(metrics: DataFrame) -> DataFrame:
    """Label-keyed analytics rows: per (symbol, timestamp, window_size) keep
    the window with the latest start, as successive upserts by label leave
    it.  Input is window_metrics; output has one row per label."""
    latest = F.max_by(F.struct("avg_price", "total_volume"), F.col("window_start"))
    return (metrics.groupBy("symbol", "timestamp", "window_size")
            .agg(latest.alias("m"))
            .select("symbol", "timestamp", "window_size", "m.avg_price", "m.total_volume"))


def symbol_window_summary(quotes: DataFrame) -> DataFrame:
    """Per symbol and arrival window, mean close and total volume labelled
    by the first arrival; one row per label (the latest window wins)."""
    return resolve_labels(window_metrics(quotes))


def event_time_window_summary(quotes: DataFrame, duration: str = C.WINDOW_DURATION,
                              size_label: str = C.WINDOW_SIZE_LABEL) -> DataFrame:
    """Windows of the quote's own parsed time instead of arrival time, so a
    replay gives the same rows whenever messages arrive.  Quotes whose
    timestamp does not parse are left out."""
    timed = quotes.withColumn("event_ts", parse_instant(F.col("timestamp"))).filter(F.col("event_ts").isNotNull())
    return (tumbling_window(timed, "event_ts", duration)
            .groupBy("symbol", "window_start")
            .agg(F.count(F.lit(1)).alias("quotes"), F.avg("close").alias("avg_price"),
                 F.try_sum("volume").alias("total_volume"))
            .select("symbol", "window_start", F.lit(size_label).alias("window_size"),
                    "quotes", "avg_price", "total_volume"))


def feed_breadth_approx(quotes: DataFrame, sketch: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per arrival window, the number of distinct symbols quoted.

    By default the count is exact, in two hash aggregates: one row per
    (window, symbol), deduplicated map-side, then a count per window.  That
    shuffles at most one row per symbol and window, the size of
    window_metrics.  With ``sketch`` a HyperLogLog++ estimate is used
    instead, which ships one sketch per window and input partition; its
    error is relative, so a window with only a handful of symbols can be off
    by one (a single register collision), which is why it is not the
    default."""
    windowed = tumbling_window(quotes)
    if sketch:
        return windowed.groupBy("window_start").agg(
            F.approx_count_distinct("symbol", rsd).cast("double").alias("approx_symbols"))
    pairs = windowed.select("window_start", "symbol").distinct()
    return pairs.groupBy("window_start").agg(F.count(F.lit(1)).cast("double").alias("approx_symbols"))


def window_label_audit(quotes: DataFrame) -> DataFrame:
    """Per arrival window: its label, the smallest timestamp text, whether
    they agree, and whether a later window of the symbol reuses the label
    (so the label-keyed table keeps that one instead)."""
    per_window = (tumbling_window(quotes).groupBy("symbol", "window_start")
                  .agg(first_label().alias("timestamp"), F.min("timestamp").alias("min_timestamp")))
    same_label = Window.partitionBy("symbol", "timestamp")
    return per_window.select(
        "symbol", "window_start", "timestamp", "min_timestamp",
        (F.col("timestamp") == F.col("min_timestamp")).alias("label_is_min"),
        (F.max("window_start").over(same_label) > F.col("window_start")).alias("superseded"))
