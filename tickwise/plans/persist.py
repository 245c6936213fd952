"""Batch jobs that upsert the result tables or publish messages.

Jobs that write take their output folder from ``session.run_folder``, under
the shared checkpoint root, and return the written rows read back, so what
they return is what a reader of the table or topic sees.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import config as C
from tickwise import schemas
from tickwise.functions.time import parse_instant, utc_date
from tickwise.operators import decode, indicators, ingest, instants, upsert, windows
from tickwise.plans.analytics import quotes
from tickwise.session import checkpoint_root, run_folder
from tickwise.sinks import partitioned, topic
from tickwise.sinks.store import VersionedTable
from tickwise.sources import tables

def raw_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid quotes as raw-table rows with their arrival position."""
    return upsert.raw_rows(quotes(spark, base_dir))


def merged_raw_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock_raw_data with the log's valid quotes upserted (not written)."""
    return upsert.raw_quote_upsert(tables.stock_raw_data(spark, base_dir), raw_updates(spark, base_dir))


def raw_quote_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock_raw_data after upserting the log's valid quotes, written as a
    new table version (never over the files it read)."""
    table = VersionedTable(spark, run_folder(spark, "stock_raw_data"))
    path = table.write(merged_raw_table(spark, base_dir), version=1)
    return spark.read.schema(schemas.STOCK_RAW_DATA).parquet(path)


def summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label-keyed window results of the log."""
    return windows.symbol_window_summary(quotes(spark, base_dir))


def avg_price_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock_analytics after applying the window averages alone."""
    return upsert.avg_price_upsert(tables.stock_analytics(spark, base_dir), summary(spark, base_dir))


def volume_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock_analytics after applying the window volumes alone."""
    return upsert.volume_upsert(tables.stock_analytics(spark, base_dir), summary(spark, base_dir))


def analytics_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both metric upserts at once.  The averages and volumes come from the
    same window aggregate, so every key carries both and the merge is one
    join that replaces both metrics (``upsert.analytics_merge`` handles two
    separately produced sets)."""
    return upsert.analytics_replace(tables.stock_analytics(spark, base_dir), summary(spark, base_dir))


def window_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every arrival window, upserted into a window_metrics table keyed by
    (symbol, window_start, window_size), read back."""
    table = VersionedTable(spark, run_folder(spark, "window_metrics"))
    empty = spark.createDataFrame([], schemas.WINDOW_METRICS)
    table.create_if_absent(empty)
    merged = upsert.window_metrics_upsert(table.read(), windows.window_metrics(quotes(spark, base_dir)))
    path = table.write(merged)
    return spark.read.schema(schemas.WINDOW_METRICS).parquet(path)


def analytics_label_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label-keyed analytics table materialized from window_metrics.
    Each version is derived whole from the current window_metrics, so a
    label that no window carries any more is dropped from it."""
    metrics = window_metrics(spark, base_dir)
    table = VersionedTable(spark, run_folder(spark, "stock_analytics"))
    path = table.write(windows.resolve_labels(metrics))
    return spark.read.schema(schemas.STOCK_ANALYTICS).parquet(path)


def message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages appended to the quarantine table, which grows by one
    ``run_id`` partition per run; returns this run's rows."""
    root = f"{checkpoint_root(spark)}/tickwise/message_quarantine"
    run_id = uuid.uuid4().hex[:12]
    rejected = decode.message_quarantine(tables.topic_log(spark, base_dir))
    rows = rejected.withColumn("run_id", F.lit(run_id))
    rows.write.mode("append").partitionBy("run_id").parquet(root)
    return (_read_part(spark, root, rows.schema, "run_id", run_id)
            .select("topic", "src_partition", "src_offset", "arrival_ts", "value", "reason"))


PARTITIONED_RAW = T.StructType(schemas.STOCK_RAW_DATA.fields + [T.StructField("quote_date", T.DateType())])


def raw_quote_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged raw table written as one folder per quote date (null
    included), each file sorted by symbol.  A range partition on (date,
    symbol) balances the write, so a busy date is split over tasks instead
    of landing in one."""
    merged = merged_raw_table(spark, base_dir).withColumn(
        "quote_date", utc_date(parse_instant(F.col("timestamp"))))
    laid_out = merged.repartitionByRange("quote_date", "symbol")
    table = VersionedTable(spark, run_folder(spark, "stock_raw_data_by_date"))
    path = table.write(laid_out, version=1, partition_by=["quote_date"], sort_within=["quote_date", "symbol"])
    return spark.read.schema(PARTITIONED_RAW).parquet(path).select(*[f.name for f in PARTITIONED_RAW.fields])


def _indicator_upsert(spark: SparkSession, current: DataFrame, updates: DataFrame) -> DataFrame:
    top = current.agg(F.max("id")).first()[0]
    return upsert.indicator_upsert(current, updates, (top or 0) + 1)


def indicator_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock_indicators after upserting the log's accepted indicator values."""
    decoded = decode.indicator_decode(tables.topic_log(spark, base_dir)).filter("accepted")
    updates = upsert.latest_indicator_updates(decoded)
    return _indicator_upsert(spark, tables.stock_indicators(spark, base_dir), updates)


def rsi_indicator_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock_indicators after storing the RSI series computed from quotes."""
    rsi_rows = indicators.rsi(indicators.daily_close(quotes(spark, base_dir)))
    return _indicator_upsert(spark, tables.stock_indicators(spark, base_dir), indicators.rsi_as_indicators(rsi_rows))


def rsi_history_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock_indicators with the gaps filled from the whole RSI series of the
    landed responses, written as a new version and read back."""
    current = tables.stock_indicators(spark, base_dir)
    top = current.agg(F.max("id")).first()[0]
    filled = upsert.insert_missing_indicators(current, ingest.rsi_series(tables.provider_responses(spark, base_dir)), (top or 0) + 1)
    path = VersionedTable(spark, run_folder(spark, "stock_indicators")).write(filled)
    return spark.read.schema(schemas.STOCK_INDICATORS).parquet(path)


def _read_part(spark: SparkSession, folder: str, schema: T.StructType | str, column: str, value: str) -> DataFrame:
    """One partition of a written folder; no rows when nothing fell into it."""
    return spark.read.schema(schema).parquet(folder).filter(F.col(column) == value)


def message_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote and indicator messages from the landed responses, written to
    the log's files split by topic and read back."""
    responses = tables.provider_responses(spark, base_dir)
    messages = ingest.message_publish(ingest.quote_normalize(ingest.quote_elements(responses)),
                                      ingest.indicator_project(ingest.latest_indicator(responses)))
    folder = topic.publish_files(messages, run_folder(spark, "topics"))
    cols = ["response_id", "pos", "topic", "msg_key", "value"]
    return spark.read.schema(messages.schema).parquet(folder).select(*cols)


def analytics_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window results published to the analytics topic as JSON text."""
    rows = summary(spark, base_dir)
    value = F.to_json(F.struct("symbol", "timestamp", F.col("window_size").alias("windowSize"),
                               F.col("avg_price").alias("avgPrice"), F.col("total_volume").alias("totalVolume")))
    messages = rows.select(F.lit(C.ANALYTICS_TOPIC).alias("topic"), "symbol", "timestamp", "window_size",
                           "avg_price", "total_volume", F.col("symbol").alias("msg_key"), value.alias("value"))
    folder = topic.publish_files(messages, run_folder(spark, "topics"))
    return spark.read.schema(messages.schema).parquet(folder).select(
        "topic", "symbol", "timestamp", "window_size", "avg_price", "total_volume", "value")


# What the collector's jobs read back of the lanes they write.
COLLECTED_QUOTES = (
    "response_id bigint, pos int, symbol string, timestamp string, open double, high double, low double, "
    "close double, volume bigint, data_type string, lane string")
COLLECTED_RSI = (
    "response_id bigint, symbol string, timestamp string, indicator string, value double, data_type string, lane string")


def collect_quotes(responses: DataFrame, folder: str) -> str:
    """The collector's quote path: landed bulk-quote responses to quote
    messages.  One pass over the responses, and one write split by lane,
    holds the published messages (lane ``stock-raw-data``) and everything
    set aside (lane ``rejected``: failed responses with the provider's
    reason, refused elements with symbol, reason and payload)."""
    responses = responses.filter(F.col("kind") == "quotes")
    triaged = ingest.triage(ingest.one_landing(responses)).withColumnRenamed("reason", "response_reason")
    rows = ingest.explode_quote_responses(triaged, keep_rejected=True, carry=["response_reason", "body"])
    classified = ingest.classify_elements(rows, carry=["status", "response_reason", "body"])
    failed = F.col("status") != "ok"
    accepted = ~failed & F.col("reason").isNull()
    lanes = classified.select(
        F.when(accepted, F.lit(C.QUOTE_TOPIC)).otherwise(F.lit("rejected")).alias("lane"),
        "response_id", "pos",
        F.when(accepted, F.col("symbol")).when(~failed, F.coalesce("symbol", F.lit("unknown"))).alias("symbol"),
        *[F.when(accepted, F.col(c)).alias(c) for c in ["timestamp", *C.QUOTE_PRICE_FIELDS, "volume"]],
        F.when(accepted, F.lit(C.REALTIME_TAG)).alias("data_type"),
        F.when(accepted, ingest.quote_message_value(classified.withColumn("data_type", F.lit(C.REALTIME_TAG))))
         .alias("value"),
        F.when(failed, F.col("response_reason")).otherwise(F.col("reason")).alias("reason"),
        F.when(failed, F.col("body")).when(~accepted, F.col("payload")).alias("payload"))
    lanes.write.mode("overwrite").partitionBy("lane").parquet(folder)
    return folder


def collect_quotes_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote messages published by the collector, read back from its lane."""
    folder = collect_quotes(tables.provider_responses(spark, base_dir), run_folder(spark, "collector"))
    return (_read_part(spark, folder, COLLECTED_QUOTES, "lane", C.QUOTE_TOPIC)
            .select("response_id", "pos", F.lit(C.QUOTE_TOPIC).alias("topic"), "symbol", "timestamp",
                    *C.QUOTE_PRICE_FIELDS, "volume", "data_type"))


def collect_rsi(responses: DataFrame, folder: str) -> str:
    """The collector's indicator path: one indicator message per ok RSI
    response from its first series entry (lane ``stock-indicators``);
    failed responses are set aside with the provider's note as reason (lane
    ``rejected``).  One pass, one write split by lane."""
    responses = responses.filter(F.col("kind") == "rsi")
    rows = ingest.first_rsi_entry(ingest.triage(ingest.one_landing(responses)))
    failed = F.col("status") != "ok"
    lane = F.when(failed, F.lit("rejected")).when(F.col("rsi").isNotNull(), F.lit(C.INDICATOR_TOPIC))
    messages = rows.select(
        lane.alias("lane"), "response_id", F.col("request_symbol").alias("symbol"), F.col("day").alias("timestamp"),
        F.lit(C.RSI_INDICATOR).alias("indicator"), F.col("rsi").alias("value"),
        F.lit(C.INDICATOR_TAG).alias("data_type"), "reason", F.when(failed, F.col("body")).alias("payload"))
    messages = messages.filter(F.col("lane").isNotNull()).withColumn(
        "message", F.when(F.col("lane") == C.INDICATOR_TOPIC, ingest.indicator_message_value(messages)))
    messages.write.mode("overwrite").partitionBy("lane").parquet(folder)
    return folder


def collect_rsi_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator messages published by the collector, read back from its lane."""
    folder = collect_rsi(tables.provider_responses(spark, base_dir), run_folder(spark, "collector"))
    return (_read_part(spark, folder, COLLECTED_RSI, "lane", C.INDICATOR_TOPIC)
            .select("response_id", F.lit(C.INDICATOR_TOPIC).alias("topic"), "symbol", "timestamp", "indicator",
                    "value", "data_type"))


def raw_quote_date_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock_raw_data kept partitioned by quote date and upserted date by
    date: the stored table is laid out once, then the log's valid quotes
    rewrite only the dates they touch.  Returns the table with quote_date."""
    root = run_folder(spark, "stock_raw_data_by_date")
    table = f"{root}/table"
    partitioned.create_if_absent(spark, table, tables.stock_raw_data(spark, base_dir))
    partitioned.upsert(spark, table, raw_updates(spark, base_dir), f"{root}/staging")
    return partitioned.read(spark, table).select(*[f.name for f in PARTITIONED_RAW.fields])


def raw_quote_instant_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upserted raw table moved to one row per symbol and instant.  Rows
    whose timestamp does not parse go to ``undated``, a table of their own
    beside the result."""
    root = run_folder(spark, "stock_raw_data_by_instant")
    stored = tables.stock_raw_data(spark, base_dir).select(
        "*", F.lit(None).cast("timestamp").alias("arrival_ts"), F.lit(None).cast("int").alias("src_partition"),
        F.lit(None).cast("bigint").alias("src_offset"))
    merged = instants.with_instants(upsert.raw_quote_upsert_ordered(stored, raw_updates(spark, base_dir)))
    staged = spark.read.schema(merged.schema).parquet(VersionedTable(spark, f"{root}/staging").write(merged))
    VersionedTable(spark, f"{root}/undated").write(staged.where("quote_ts is null").select(*schemas.STOCK_RAW_DATA.names))
    result = instants.merge_instants(staged)
    return spark.read.schema(result.schema).parquet(VersionedTable(spark, f"{root}/quotes").write(result))
