"""Declared schemas of the landed inputs and the result tables."""

from pyspark.sql import types as T

TOPIC_LOG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

PROVIDER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("request_symbol", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
])

WATCHLIST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

STOCK_RAW_DATA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("data_type", T.StringType()),
])

STOCK_ANALYTICS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("window_size", T.StringType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("total_volume", T.LongType()),
])

STOCK_INDICATORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("indicator_type", T.StringType()),
    T.StructField("value", T.DecimalType(10, 4)),
    T.StructField("created_at", T.TimestampType()),
])

WINDOW_METRICS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_size", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("total_volume", T.LongType()),
])

# Name -> schema of every table this package reads by name.
TABLES = {
    "topic_log": TOPIC_LOG,
    "provider_responses": PROVIDER_RESPONSES,
    "watchlist": WATCHLIST,
    "stock_raw_data": STOCK_RAW_DATA,
    "stock_analytics": STOCK_ANALYTICS,
    "stock_indicators": STOCK_INDICATORS,
    "window_metrics": WINDOW_METRICS,
}

# SQL DDL for the relational result tables (volumes widened to 64 bits).
RAW_TABLE_DDL = """CREATE TABLE {table} (
  symbol VARCHAR(10) NOT NULL,
  timestamp TEXT NOT NULL,
  open_price DOUBLE PRECISION NOT NULL,
  high_price DOUBLE PRECISION NOT NULL,
  low_price DOUBLE PRECISION NOT NULL,
  close_price DOUBLE PRECISION NOT NULL,
  volume BIGINT NOT NULL,
  data_type VARCHAR(20) NOT NULL,
  PRIMARY KEY (symbol, timestamp)
)"""

ANALYTICS_TABLE_DDL = """CREATE TABLE {table} (
  symbol VARCHAR(10) NOT NULL,
  timestamp TEXT NOT NULL,
  window_size VARCHAR(10) NOT NULL,
  avg_price DOUBLE PRECISION DEFAULT 0 NOT NULL,
  total_volume BIGINT DEFAULT 0 NOT NULL,
  PRIMARY KEY (symbol, timestamp, window_size)
)"""

INDICATORS_TABLE_DDL = """CREATE TABLE {table} (
  id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY,
  symbol VARCHAR(10) NOT NULL,
  timestamp TEXT NOT NULL,
  indicator_type VARCHAR(20) NOT NULL,
  value DECIMAL(10,4) NOT NULL,
  created_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP,
  UNIQUE (symbol, timestamp, indicator_type)
)"""
