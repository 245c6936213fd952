"""The message log as a stream.

With a Kafka connector, messages come from the brokers from the earliest
retained offset, and Kafka's (topic, partition, offset, timestamp) become
(topic, src_partition, src_offset, arrival_ts).  Offline, the log is a
folder of parquet files with those columns, read by the file stream source,
which likewise starts with every file present and records its progress in
the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas


def file_log_stream(spark: SparkSession, folder: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None, spread_to: int | None = None) -> DataFrame:
    """The log from parquet files.  ``spread_to`` hash-partitions each
    micro-batch on the message position, for logs written as few large
    files whose batches would otherwise be decoded by one task each."""
    reader = spark.readStream.schema(schemas.TOPIC_LOG)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(folder).select(*[f.name for f in schemas.TOPIC_LOG.fields])
    return df.repartition(spread_to, "src_partition", "src_offset") if spread_to else df


def kafka_log_stream(spark: SparkSession, bootstrap_servers: str, topics, options: dict | None = None) -> DataFrame:
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("value"))


def landed_files(base_dir: str, table: str) -> str:
    """A pattern for the landed files of ``table``, or for folders that hold
    them.  (A filter on file names would pass over the files in a folder.)"""
    return f"{base_dir.rstrip('/')}/{table}*.parquet"


def landed_log_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None,
                      spread_to: int | None = None) -> DataFrame:
    """The ``topic_log`` table of a folder of landed tables, as a stream.  Like
    batch reads, it takes a table stored as one file or as a folder of files, and
    is spread over the shuffle partitions if the session sets
    ``spark.tickwise.spreadScans``."""
    if spread_to is None and spark.conf.get("spark.tickwise.spreadScans", "false") == "true":
        spread_to = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return file_log_stream(spark, landed_files(base_dir, "topic_log"), max_files_per_trigger=max_files_per_trigger,
                           spread_to=spread_to)


def response_stream(spark: SparkSession, folder: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed provider responses as a stream of files, typed by the declared
    schema; every landed row is kept as it is."""
    reader = spark.readStream.schema(schemas.PROVIDER_RESPONSES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*[f.name for f in schemas.PROVIDER_RESPONSES.fields])
