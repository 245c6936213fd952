"""Monitoring and reconciliation reports over quotes, the log and the tables.

Every per-symbol report is a combinable aggregate (count, sum, min, max,
max_by), so the partial aggregate before the shuffle reduces a hot symbol to
one row per input partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import config as C
from tickwise.functions.numeric import relative_close
from tickwise.functions.time import arrival_order, parse_instant, seconds_between, utc_date


def partition_offsets(log: DataFrame) -> DataFrame:
    """Per topic and partition: message count, offset and arrival ranges,
    and the number of offsets missing inside the range."""
    return (log.groupBy("topic", "src_partition")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("src_offset").alias("min_offset"),
                 F.max("src_offset").alias("max_offset"), F.min("arrival_ts").alias("first_arrival"),
                 F.max("arrival_ts").alias("last_arrival"))
            .withColumn("gaps", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")))


def daily_symbol_activity(quotes: DataFrame) -> DataFrame:
    """Per symbol and UTC arrival day: deliveries, mean close, total volume
    and the close of the last arrival."""
    return (quotes.groupBy("symbol", utc_date(F.col("arrival_ts")).alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("deliveries"), F.avg("close").alias("avg_close"),
                 F.try_sum("volume").alias("total_volume"), F.max_by("close", arrival_order()).alias("last_close")))


def unknown_field_report(decoded: DataFrame, parsed_keys_col: str = "keys") -> DataFrame:
    """Per field outside the quote message schema: messages carrying it and
    the first arrival.  ``decoded`` holds one row per strict-JSON quote
    message with its top-level keys."""
    expected = F.array(*[F.lit(x) for x in C.QUOTE_MESSAGE_FIELDS])
    return (decoded.select("arrival_ts", F.explode(F.array_except(F.col(parsed_keys_col), expected)).alias("field"))
            .groupBy("field").agg(F.count(F.lit(1)).alias("messages"), F.min("arrival_ts").alias("first_arrival")))


def raw_table_reconcile(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored raw rows against the last-arriving quote per key in the log:
    'only_stored', 'only_log', 'same' (all six values equal) or 'changed'."""
    s = stored.alias("s")
    lg = latest.alias("l")
    joined = s.join(lg, (F.col("s.symbol") == F.col("l.symbol")) & (F.col("s.timestamp") == F.col("l.timestamp")),
                    "full_outer")
    in_s, in_l = F.col("s.symbol").isNotNull(), F.col("l.symbol").isNotNull()
    same = (F.col("s.open_price").eqNullSafe(F.col("l.open")) & F.col("s.high_price").eqNullSafe(F.col("l.high"))
            & F.col("s.low_price").eqNullSafe(F.col("l.low")) & F.col("s.close_price").eqNullSafe(F.col("l.close"))
            & F.col("s.volume").eqNullSafe(F.col("l.volume")) & F.col("s.data_type").eqNullSafe(F.col("l.data_type")))
    status = (F.when(~in_l, F.lit("only_stored")).when(~in_s, F.lit("only_log"))
               .when(same, F.lit("same")).otherwise(F.lit("changed")))
    return joined.select(F.coalesce("s.symbol", "l.symbol").alias("symbol"),
                         F.coalesce("s.timestamp", "l.timestamp").alias("timestamp"),
                         F.col("s.close_price").alias("stored_close"), F.col("s.volume").alias("stored_volume"),
                         F.col("l.close").alias("log_close"), F.col("l.volume").alias("log_volume"),
                         status.alias("status"))


def symbol_coverage(watchlist: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per symbol listed or quoted: listing, activity, deliveries and the
    first and last arrival.  Quotes are reduced to one row per symbol
    before the join, so the join is as small as the symbol universe."""
    activity = (quotes.groupBy("symbol")
                .agg(F.count(F.lit(1)).alias("deliveries"), F.min("arrival_ts").alias("first_arrival"),
                     F.max("arrival_ts").alias("last_arrival")))
    listed = watchlist.select("symbol", "active", F.lit(True).alias("on_watchlist"))
    joined = listed.join(activity, "symbol", "full_outer")
    return joined.select("symbol", F.coalesce("on_watchlist", F.lit(False)).alias("on_watchlist"), "active",
                         F.coalesce("deliveries", F.lit(0).cast("bigint")).alias("deliveries"),
                         "first_arrival", "last_arrival")


def reject_summary(decoded_checked: DataFrame) -> DataFrame:
    """Per UTC arrival day of quote messages: arrived, accepted, rejected."""
    ok = (F.col("accepted") & F.coalesce(F.col("valid"), F.lit(False))).cast("bigint")
    return (decoded_checked.groupBy(utc_date(F.col("arrival_ts")).alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(ok).alias("accepted"))
            .withColumn("rejected", F.col("messages") - F.col("accepted")))


def analytics_reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored analytics against window results recomputed from the log:
    'only_stored', 'only_new', 'same' (volumes equal, prices within relative
    1e-9) or 'changed'."""
    key = ["symbol", "timestamp", "window_size"]
    s = stored.alias("s")
    n = recomputed.alias("n")
    joined = s.join(n, [F.col(f"s.{k}") == F.col(f"n.{k}") for k in key], "full_outer")
    in_s, in_n = F.col("s.symbol").isNotNull(), F.col("n.symbol").isNotNull()
    same = ((F.col("s.total_volume") == F.col("n.total_volume"))
            & relative_close(F.col("s.avg_price"), F.col("n.avg_price")))
    status = (F.when(~in_n, F.lit("only_stored")).when(~in_s, F.lit("only_new"))
               .when(same, F.lit("same")).otherwise(F.lit("changed")))
    return joined.select(*[F.coalesce(f"s.{k}", f"n.{k}").alias(k) for k in key],
                         F.col("s.avg_price").alias("stored_avg_price"),
                         F.col("s.total_volume").alias("stored_total_volume"),
                         F.col("n.avg_price").alias("new_avg_price"),
                         F.col("n.total_volume").alias("new_total_volume"), status.alias("status"))


def timestamp_spelling_conflicts(latest: DataFrame) -> DataFrame:
    """Instants stored under two or more timestamp spellings of one symbol.
    Groups are (symbol, instant), holding one element per spelling."""
    keyed = latest.select("symbol", "timestamp", parse_instant(F.col("timestamp")).alias("instant"))
    return (keyed.filter(F.col("instant").isNotNull())
            .groupBy("symbol", "instant")
            .agg(F.array_sort(F.collect_set("timestamp")).alias("spellings"))
            .withColumn("n_spellings", F.size("spellings"))
            .filter(F.col("n_spellings") >= 2))


def duplicate_delivery_report(quotes_with_value: DataFrame) -> DataFrame:
    """Per symbol: deliveries, distinct message texts, distinct timestamp
    texts.  A message text fixes its timestamp, so the counts come from one
    chain of exact hash aggregates: per (symbol, timestamp, text), then per
    (symbol, timestamp), then per symbol.  Each step is partial before its shuffle,
    and a hot symbol is spread over its distinct texts, never one task."""
    per_value = quotes_with_value.groupBy("symbol", "timestamp", "value").agg(F.count(F.lit(1)).alias("n"))
    per_key = (per_value.groupBy("symbol", "timestamp")
               .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("texts")))
    return (per_key.groupBy("symbol")
            .agg(F.sum("n").cast("bigint").alias("deliveries"), F.sum("texts").cast("bigint").alias("distinct_values"),
                 F.count(F.lit(1)).alias("distinct_keys")))


def late_arrival_profile(quotes: DataFrame, threshold_seconds: int = C.LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Per symbol: parsed quotes, those arriving more than the threshold
    after their own time, and the largest lag in seconds."""
    timed = quotes.withColumn("instant", parse_instant(F.col("timestamp"))).filter(F.col("instant").isNotNull())
    lag = seconds_between(F.col("arrival_ts"), F.col("instant"))
    return (timed.withColumn("lag", lag).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.sum((F.col("lag") > threshold_seconds).cast("bigint")).alias("late_quotes"),
                 F.max("lag").alias("max_lag_seconds")))
