"""The raw quote table keyed by real instants instead of timestamp text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.time import parse_instant
from tickwise.operators.upsert import RAW_VALUES


def with_instants(raw: DataFrame) -> DataFrame:
    """Raw rows with ``quote_ts``, null where the timestamp does not parse."""
    return raw.withColumn("quote_ts", parse_instant(F.col("timestamp")))


def merge_instants(raw: DataFrame) -> DataFrame:
    """One whole row per symbol and instant, and how many became it.

    ``raw`` rows carry the position of their key's last delivery, null where
    there was none.  The row delivered last stays; without any delivery it is
    the one with the greatest timestamp text."""
    position = F.struct("arrival_ts", "src_partition", "src_offset", "timestamp")  # nulls sort first
    last = F.max_by(F.struct("timestamp", *RAW_VALUES), position)
    return (raw.where("quote_ts is not null").groupBy("symbol", "quote_ts")
            .agg(last.alias("r"), F.count(F.lit(1)).alias("merged_rows"))
            .select("symbol", "quote_ts", "r.*", "merged_rows"))
