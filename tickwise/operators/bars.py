"""Daily OHLCV bars per symbol, from the raw table's view of quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.time import parse_instant, utc_date


def daily_ohlcv_bars(latest_quotes: DataFrame) -> DataFrame:
    """Per symbol and UTC day of the quote's own time, over the last-arriving
    quote of each (symbol, timestamp) key, so re-deliveries count once:
    open of the earliest instant, highest high, lowest low, close of the
    latest instant (ties by arrival, as for the RSI's daily close), summed
    volume and the number of keys.  Keys whose timestamp does not parse are
    left out.  All aggregates are combinable, so a hot symbol's day is
    reduced map-side."""
    timed = (latest_quotes.withColumn("instant", parse_instant(F.col("timestamp")))
             .filter(F.col("instant").isNotNull()))
    order = F.struct("instant", "arrival_ts", "src_partition", "src_offset")
    return (timed.groupBy("symbol", utc_date(F.col("instant")).alias("day"))
            .agg(F.min_by("open", order).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", order).alias("close"), F.try_sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("quotes")))
