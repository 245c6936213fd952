"""Last-write-wins reductions: the net effect of successive upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.time import arrival_order

QUOTE_VALUES = ["open", "high", "low", "close", "volume", "data_type"]


def latest_per_key(quotes: DataFrame) -> DataFrame:
    """One row per (symbol, timestamp), exact text, holding the values and
    arrival position of the quote last in arrival order.  The aggregate is
    partial before the shuffle, so repeated deliveries of a key collapse
    map-side."""
    last = F.max_by(F.struct(*QUOTE_VALUES, "arrival_ts", "src_partition", "src_offset"), arrival_order())
    return (quotes.groupBy("symbol", "timestamp").agg(last.alias("q"))
            .select("symbol", "timestamp", *[F.col("q." + c).alias(c) for c in QUOTE_VALUES],
                    "q.arrival_ts", "q.src_partition", "q.src_offset"))


def latest_quote_per_symbol(quotes: DataFrame) -> DataFrame:
    """Each symbol's most recently arrived valid quote: a current price
    board.  Late quotes count by arrival, so a stale quote arriving last is
    shown.  Combinable, so the hot symbol is reduced map-side."""
    last = F.max_by(F.struct("timestamp", "close", "volume", "arrival_ts"), arrival_order())
    return (quotes.groupBy("symbol").agg(last.alias("q"))
            .select("symbol", "q.timestamp", "q.close", "q.volume", "q.arrival_ts"))
