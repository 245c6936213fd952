"""Loading the quote log day by day into lasting tables.

A load takes the UTC dates of arrival that no earlier load covered, upserts
their quotes into the raw table and their arrival windows into window_metrics,
and records per day how many keys it inserted, changed or left alone.  All
pending days are worked out together, as if loaded one after the other.

The ledger says which days are done, so it is written last.  What a load is
about to change is written down first; a load that stops half-way is finished
from there by the next one, with the counts it would have had.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise import config as C
from tickwise import schemas
from tickwise.functions.time import arrival_order, utc_date
from tickwise.operators import decode, windows
from tickwise.operators.upsert import RAW_VALUES, raw_rows
from tickwise.session import run_folder
from tickwise.sinks import partitioned
from tickwise.sinks.store import complete, has_marker, put_marker
from tickwise.sources import tables

LEDGER = "load_day date, quotes bigint, inserted_keys bigint, changed_keys bigint, unchanged_keys bigint, windows bigint"
ARRIVAL = ["arrival_ts", "src_partition", "src_offset"]


def day_changes(quotes: DataFrame, current: DataFrame) -> DataFrame:
    """Per arrival day and (symbol, timestamp): the row that the day leaves,
    its number of deliveries, and the ``outcome`` against what stood before
    (``current`` for a key's first day, else its previous day's row)."""
    last = F.max_by(F.struct(*RAW_VALUES, *ARRIVAL), arrival_order())
    days = raw_rows(quotes).groupBy(utc_date(F.col("arrival_ts")).alias("load_day"), *C.RAW_KEY).agg(
        last.alias("row"), F.count(F.lit(1)).alias("quotes"))
    values = lambda prefix: F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in RAW_VALUES])
    stored = current.select(*C.RAW_KEY, values("").alias("stored"))
    before = F.lag(values("row.")).over(Window.partitionBy(*C.RAW_KEY).orderBy("load_day"))
    compared = days.join(stored, list(C.RAW_KEY), "left").withColumn("before", F.coalesce(before, "stored"))
    outcome = (F.when(F.col("before").isNull(), F.lit("inserted"))
                .when(F.col("before") == values("row."), F.lit("unchanged")).otherwise(F.lit("changed")))
    return compared.select("load_day", *C.RAW_KEY, "row.*", "quotes", outcome.alias("outcome"))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(f"{root}/ledger").select(*[c.split()[0] for c in LEDGER.split(", ")])


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    return partitioned.read(spark, f"{root}/stock_raw_data").select(*[f.name for f in schemas.STOCK_RAW_DATA.fields])


def read_windows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.WINDOW_METRICS).parquet(f"{root}/window_metrics").select(
        *[f.name for f in schemas.WINDOW_METRICS.fields])


def _replace_days(rows: DataFrame, path: str, column: str) -> None:
    rows.write.mode("overwrite").partitionBy(column).option("partitionOverwriteMode", "dynamic").parquet(path)


def _apply(spark: SparkSession, root: str, staged: str) -> None:
    changes, metrics = spark.read.parquet(f"{staged}/changes"), spark.read.parquet(f"{staged}/windows")
    partitioned.upsert(spark, f"{root}/stock_raw_data", changes.select(*C.RAW_KEY, *RAW_VALUES, *ARRIVAL), f"{staged}/raw")
    _replace_days(metrics, f"{root}/window_metrics", "load_day")
    count = lambda outcome: F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_keys")
    ledger = changes.groupBy("load_day").agg(F.sum("quotes").alias("quotes"), *map(count, ("inserted", "changed", "unchanged")))
    _replace_days(ledger.join(metrics.groupBy("load_day").agg(F.count(F.lit(1)).alias("windows")), "load_day").coalesce(1),
                  f"{root}/ledger", "load_day")
    put_marker(spark, f"{staged}/changes", partitioned.APPLIED)


def load_days(spark: SparkSession, log: DataFrame, root: str, initial: DataFrame, through: datetime.date | None = None) -> None:
    """Load the days of ``log`` that the ledger under ``root`` lacks, up to
    ``through``.  ``initial`` is the raw table before the first load.

    A day counts as loaded whole: leave the running day out with ``through``."""
    partitioned.create_if_absent(spark, f"{root}/stock_raw_data", initial)
    if not complete(spark, f"{root}/ledger"):
        spark.createDataFrame([], LEDGER).write.mode("overwrite").partitionBy("load_day").parquet(f"{root}/ledger")
    last_day = lambda: read_ledger(spark, root).agg(F.max("load_day")).first()[0]
    staged = f"{root}/loads/after={last_day()}"
    if complete(spark, f"{staged}/changes") and not has_marker(spark, f"{staged}/changes", partitioned.APPLIED):
        _apply(spark, root, staged)
    done = last_day()
    staged = f"{root}/loads/after={done}"
    midnight = lambda day: F.lit(datetime.datetime(day.year, day.month, day.day, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=1))
    if done is not None:
        log = log.filter(F.col("arrival_ts") >= midnight(done))
    if through is not None:
        log = log.filter(F.col("arrival_ts") < midnight(through))
    quotes = decode.valid_quotes(log).persist()
    try:
        dates = partitioned.touched_values(quotes.select(partitioned.quote_date(F.col("timestamp")).alias("quote_date")), "quote_date")
        if not dates:
            return
        current = partitioned.read(spark, f"{root}/stock_raw_data").filter(partitioned.within("quote_date", dates))
        metrics = windows.window_metrics(quotes).withColumn("load_day", utc_date(F.col("window_start")))
        metrics.write.mode("overwrite").parquet(f"{staged}/windows")
        day_changes(quotes, current).write.mode("overwrite").parquet(f"{staged}/changes")
    finally:
        quotes.unpersist()
    _apply(spark, root, staged)


def daily_load_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each day of the log inserted, changed or left alone."""
    root = run_folder(spark, "daily_load")
    load_days(spark, tables.topic_log(spark, base_dir), root, tables.stock_raw_data(spark, base_dir))
    return read_ledger(spark, root)
