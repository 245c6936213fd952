"""Batch reads of the landed tables, typed by their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema.

    The parquet scan is a plain ``spark.read.parquet``; the casts are no-ops
    for files written with the declared types, so projection and filter
    pushdown reach the scan.
    """
    return conform(spark.read.parquet(table_path(base_dir, name)), schemas.TABLES[name])


def spread(spark: SparkSession, df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` if the session sets
    ``spark.tickwise.spreadScans`` and the scan yields fewer partitions than
    the session's shuffle partitions.

    JSON parsing dominates the log jobs; a file written as one row group is
    read by one task, which leaves the parse on one core.  The setting is for
    such small tables on one machine and is off by default.  Hashing on a deterministic key keeps recomputed
    partitions identical."""
    if spark.conf.get("spark.tickwise.spreadScans", "false") != "true":
        return df
    target = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def topic_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(spark, read_table(spark, base_dir, "topic_log"), "src_partition", "src_offset")


def provider_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed responses, partitioned on response_id when spread, which is
    also the key their de-duplication shuffles on."""
    return spread(spark, read_table(spark, base_dir, "provider_responses"), "response_id")


def watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "watchlist")


def stock_raw_data(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stock_raw_data")


def stock_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stock_analytics")


def stock_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stock_indicators")
