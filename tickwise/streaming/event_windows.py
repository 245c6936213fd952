"""Windows of the quote's own time that close after a fixed delay.

A quote is late when it arrives a delay or more after its window's end.  That
depends on the quote alone, so it counts the same whichever batch brings it,
and a late quote is counted rather than dropped.

The stream keeps one partial result per window and ten minutes of arrival, and
a watermark on the arrival time lets go of it once those ten minutes are over.
State is therefore bounded by what arrives within the allowed lag, even if a
quote carries a date far in the future or past.  Each micro-batch writes the
partial results that it changed to its own folder, so a repeated batch replaces
itself; readers take the newest of each and add them up.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import config as C
from tickwise.functions.time import parse_instant
from tickwise.operators import decode, windows
from tickwise.streaming.jobs import run_to_end, start

CLOSING_DELAY = "10 minutes"
PART = ("symbol string, window_start timestamp, late boolean, slot timestamp, quotes bigint, first struct<"
        "arrival_ts: timestamp, src_partition: int, src_offset: bigint, timestamp: string>, close double, volume decimal(38,0)")


def with_lateness(quotes: DataFrame, delay: str = CLOSING_DELAY, duration: str = C.WINDOW_DURATION) -> DataFrame:
    """Add the start of each quote's window and whether the quote is ``late``.
    Quotes whose timestamp does not parse are left out."""
    timed = quotes.withColumn("event_ts", parse_instant(F.col("timestamp"))).filter(F.col("event_ts").isNotNull())
    length = F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {duration}"))
    begin = F.unix_micros("event_ts")
    timed = timed.withColumn("window_start", F.timestamp_micros(begin - F.pmod(begin, length)))
    closed = F.col("window_start") + F.expr(f"INTERVAL {duration}") + F.expr(f"INTERVAL {delay}")
    return timed.withColumn("late", F.col("arrival_ts") >= closed)


def partial_windows(quotes: DataFrame, duration: str = C.WINDOW_DURATION) -> DataFrame:
    """Partial results per window and stretch of arrival."""
    slots = quotes.groupBy("symbol", "window_start", "late", F.window("arrival_ts", duration).alias("slot"))
    return slots.agg(*windows.partial_results()).withColumn("slot", F.col("slot.start"))


def merged_windows(parts: DataFrame, size_label: str = C.WINDOW_SIZE_LABEL) -> DataFrame:
    """One row per symbol and window: results of the quotes in time, and how
    many came late."""
    in_time = ~F.col("late")
    merged = parts.groupBy("symbol", "window_start").agg(
        F.coalesce(F.sum(F.when(in_time, F.col("quotes"))), F.lit(0)).alias("quotes"),
        F.min(F.when(in_time, F.col("first"))).alias("first"), F.sum(F.when(in_time, F.col("close"))).alias("close"),
        F.sum(F.when(in_time, F.col("volume"))).alias("volume"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("quotes"))), F.lit(0)).alias("late_quotes"))
    return merged.select(
        "symbol", "window_start", F.lit(size_label).alias("window_size"), F.col("first.timestamp").alias("timestamp"), "quotes",
        F.try_divide("close", "quotes").alias("avg_price"), F.col("volume").try_cast("bigint").alias("total_volume"), "late_quotes")


def keep_event_windows(spark: SparkSession, stream: DataFrame, root: str, delay: str = CLOSING_DELAY,
                       arrival_lag: str = "1 hour", available_now: bool = True, wait: bool = True):
    """Keep the windows under ``root`` current from the quote topic.

    ``arrival_lag`` is how far the log may be from arrival order between two
    micro-batches; only messages further back are dropped, and reported.
    Returns the run's totals with its ``late_quotes``, or the running query
    when ``wait`` is false.  The checkpoint lies under ``root``."""
    quotes = with_lateness(decode.valid_quotes(stream), delay).withWatermark("arrival_ts", arrival_lag)
    counted = quotes.observe("lateness", F.count_if("late").alias("late_quotes"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/parts/batch_id={batch_id}")

    query = start(partial_windows(counted), apply, f"{root}/checkpoint", output_mode="update", available_now=available_now)
    return run_to_end(query) if wait else query


def read_event_windows(spark: SparkSession, root: str) -> DataFrame:
    parts = spark.read.schema(f"{PART}, batch_id bigint").parquet(f"{root}/parts")
    key = ["symbol", "window_start", "late", "slot"]
    newest = parts.groupBy(*key).agg(F.max_by(F.struct("quotes", "first", "close", "volume"), "batch_id").alias("p"))
    return merged_windows(newest.select(*key, "p.*"))
