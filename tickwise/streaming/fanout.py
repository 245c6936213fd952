"""The raw quote table and the window results from one reading of the log.

One streaming query decodes each message once.  Every micro-batch upserts its
quotes into the raw table and writes partial window results (count, first
arrival, sums) to a folder of its own; the windows that it touched are then put
together from all their partial results and upserted.  Partial results are
filed by window date, so a batch reads only the dates it lands on, and a
repeated batch replaces its own.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise import config as C
from tickwise.functions.time import utc_date
from tickwise.operators import decode, windows
from tickwise.sinks import partitioned
from tickwise.sinks.store import VersionedTable
from tickwise.streaming import jobs

PARTS = ("symbol string, window_start timestamp, quotes bigint, first struct<arrival_ts: timestamp, src_partition: int, "
         "src_offset: bigint, timestamp: string>, close double, volume decimal(38,0), window_date date, batch_id bigint")
WINDOW = ["symbol", "window_start"]


def _parts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PARTS).parquet(f"{root}/window_parts")


def merged_parts(parts: DataFrame) -> DataFrame:
    """window_metrics rows, and their number of ``quotes``, from partial results."""
    merged = parts.groupBy(*WINDOW).agg(F.sum("quotes").alias("quotes"), F.min("first").alias("first"),
                                        F.sum("close").alias("close"), F.sum("volume").alias("volume"))
    return merged.select(*WINDOW, F.lit(C.WINDOW_SIZE_LABEL).alias("window_size"), F.col("first.timestamp").alias("timestamp"),
                         "quotes", (F.col("close") / F.col("quotes")).alias("avg_price"), F.col("volume").try_cast("bigint").alias("total_volume"))


def fan_out_once(spark: SparkSession, stream: DataFrame, root: str, initial_raw: DataFrame | None = None,
                 initial_analytics: DataFrame | None = None, available_now: bool = True, wait: bool = True):
    """Keep stock_raw_data, window_metrics and stock_analytics under ``root``
    current with one query, whose checkpoint lies there too.  Returns the
    progress totals, or the running query when ``wait`` is false."""
    checkpoint = f"{root}/checkpoint"
    write_raw = jobs.raw_quote_writer(spark, f"{root}/stock_raw_data", checkpoint, f"{root}/quarantine", initial_raw)
    write_windows = jobs.window_writer(spark, f"{root}/window_metrics", f"{root}/stock_analytics", checkpoint, initial_analytics)

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = decode.with_constraints(decode.decode_quotes(batch)).persist()
        try:
            write_raw(checked, batch_id)
            quotes = windows.tumbling_window(checked.filter(F.col("accepted") & F.col("valid")))
            parts = quotes.groupBy(*WINDOW).agg(*windows.partial_results()).withColumns(
                {"window_date": utc_date(F.col("window_start")), "batch_id": F.lit(batch_id).cast("bigint")})
            (parts.write.mode("overwrite").partitionBy("window_date", "batch_id")
             .option("partitionOverwriteMode", "dynamic").parquet(f"{root}/window_parts"))
            own = _parts(spark, root).filter(F.col("batch_id") == batch_id)
            dates = partitioned.touched_values(own, "window_date")
            if dates:
                known = _parts(spark, root).filter(partitioned.within("window_date", dates))
                write_windows(merged_parts(known.join(own.select(*WINDOW), WINDOW, "left_semi")).drop("quotes"), batch_id)
        finally:
            checked.unpersist()

    query = jobs.start(stream.filter(F.col("topic") == C.QUOTE_TOPIC), apply, checkpoint, available_now=available_now)
    return jobs.run_to_end(query) if wait else query


def window_effects(spark: SparkSession, root: str) -> DataFrame:
    """What each window brought to both tables: its results, the raw keys that
    it was the last to insert or update, and whether its label still stands
    for it in stock_analytics."""
    table = VersionedTable(spark, f"{root}/stock_raw_data")
    held = table.read(before=1).select(*C.RAW_KEY, F.lit(True).alias("held"))
    last = table.read().filter(F.col("arrival_ts").isNotNull()).join(held, list(C.RAW_KEY), "left")
    keys = windows.tumbling_window(last.select("symbol", "arrival_ts", "held")).groupBy(*WINDOW).agg(
        F.count_if(F.col("held").isNull()).alias("raw_inserted"), F.count_if("held").alias("raw_updated"))
    latest = F.max("window_start").over(Window.partitionBy("symbol", "timestamp"))
    results = merged_parts(_parts(spark, root)).withColumn("label_kept", F.col("window_start") == latest)
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return results.join(keys, WINDOW, "left").select(
        *WINDOW, "timestamp", "quotes", "avg_price", "total_volume", none("raw_inserted"), none("raw_updated"), "label_kept")
