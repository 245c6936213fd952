"""Alerts from the indicator stream when a symbol's RSI changes its zone.

The zone of every symbol is kept between micro-batches as one table version per
batch, and each batch writes its alerts to a folder of its own.  A repeated batch
starts from the zones before it and replaces what it wrote.

Messages of one symbol must come in arrival order from batch to batch, as they
do where a symbol keeps to one partition of the topic.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise import config as C
from tickwise.functions.time import arrival_order
from tickwise.operators import decode
from tickwise.sinks.store import VersionedTable
from tickwise.streaming.jobs import run_to_end, start

OVERBOUGHT, OVERSOLD = 70, 30
ALERTS = ("src_partition int, src_offset bigint, arrival_ts timestamp, symbol string, timestamp string, value decimal(10,4), "
          "zone string, previous_zone string")


def zone(value: Column) -> Column:
    return F.when(value >= OVERBOUGHT, "overbought").when(value <= OVERSOLD, "oversold").otherwise("neutral")


def zone_changes(messages: DataFrame, known: DataFrame) -> DataFrame:
    """Messages whose zone differs from that of the symbol's message before, or
    from its ``known`` zone; a symbol starts as neutral.

    Each hour of a symbol is first reduced to its changes, so that a busy symbol
    is spread over its hours and little is left to put in one order."""
    hour = Window.partitionBy("symbol", F.date_trunc("hour", "arrival_ts")).orderBy(arrival_order())
    turns = (messages.withColumn("zone", zone(F.col("value"))).withColumn("before", F.lag("zone").over(hour))
             .filter(F.col("before").isNull() | (F.col("before") != F.col("zone"))))
    before = F.lag("zone").over(Window.partitionBy("symbol").orderBy(arrival_order()))
    held = known.select("symbol", F.col("zone").alias("held"))
    return (turns.withColumn("before", before).join(held, "symbol", "left")
            .withColumn("previous_zone", F.coalesce("before", "held", F.lit("neutral")))
            .filter(F.col("zone") != F.col("previous_zone")).select(*[c.split()[0] for c in ALERTS.split(", ")]))


def raise_zone_alerts(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True, wait: bool = True):
    """Write alerts under ``root``, where the checkpoint lies too.  Returns the
    run's totals, or the running query when ``wait`` is false."""
    zones = VersionedTable(spark, f"{root}/zones")

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        known = zones.read(before=version) if batch_id else spark.createDataFrame([], "symbol string, zone string")
        messages = decode.indicator_decode(batch).filter(F.col("accepted") & (F.col("indicator_type") == C.RSI_INDICATOR)).persist()
        try:
            zone_changes(messages, known).write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")
            newest = messages.groupBy("symbol").agg(F.max_by(zone(F.col("value")), arrival_order()).alias("newest"))
            zones.write(known.join(newest, "symbol", "full_outer").select("symbol", F.coalesce("newest", "zone").alias("zone")), version=version)
        finally:
            messages.unpersist()

    query = start(stream.filter(F.col("topic") == C.INDICATOR_TOPIC), apply, f"{root}/checkpoint", available_now=available_now)
    return run_to_end(query) if wait else query


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts").drop("batch_id")
