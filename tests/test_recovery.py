"""Tables survive new checkpoints, interrupted replacements and empty inputs."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from tests.helpers import log_frame, quote_value, responses_frame
from tickwise import schemas
from tickwise.functions import json as J
from tickwise.operators import decode, windows
from tickwise.plans import persist
from tickwise.sinks import partitioned
from tickwise.sources import stream
from tickwise.streaming import jobs

TOPIC = "stock-raw-data"


def land(spark, folder, name, rows):
    log_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def files(spark, folder, name):
    return stream.file_log_stream(spark, f"{folder}/{name}")


def test_new_checkpoint_keeps_stored_quotes(spark, scratch):
    land(spark, scratch, "a", [(TOPIC, 0, 1, "2025-01-06T10:00:00", quote_value("AA", "t1", 1.0, 1))])
    land(spark, scratch, "b", [(TOPIC, 0, 2, "2025-01-06T11:00:00", quote_value("BB", "t1", 2.0, 1))])
    for k, name in enumerate(["a", "b", "a"]):
        jobs.persist_raw_quotes(spark, files(spark, scratch, name), f"{scratch}/table", f"{scratch}/cp{k}", f"{scratch}/q{k}")
    rows = jobs.read_raw_table(spark, f"{scratch}/table").select("symbol", "close_price").collect()
    assert sorted(map(tuple, rows)) == [("AA", 1.0), ("BB", 2.0)]


def test_interrupted_replacement_is_completed(spark, scratch):
    table, staging = f"{scratch}/table", f"{scratch}/staging"
    partitioned.create_if_absent(spark, table, spark.createDataFrame(
        [("AA", "2025-01-06 10:00:00", 1.0, 1.0, 1.0, 1.0, 1, "realtime")], schemas.STOCK_RAW_DATA))

    def update(symbol):
        return spark.createDataFrame([(symbol, "2025-01-06 10:00:00", 2.0, 2.0, 2.0, 2.0, 1, "realtime")], schemas.STOCK_RAW_DATA)

    partitioned.upsert(spark, table, update("BB"), staging)
    # A stop after the date folder was deleted and before the staged one came in.
    os.remove(f"{staging}/{partitioned.APPLIED}")
    (day,) = glob.glob(f"{table}/quote_date=2025-01-06")
    shutil.move(day, f"{scratch}/lost")
    partitioned.upsert(spark, table, update("CC"), staging)
    assert {r.symbol for r in partitioned.read(spark, table).collect()} == {"AA", "BB", "CC"}


def test_jobs_return_no_rows_when_nothing_is_published(spark, scratch):
    responses_frame(spark, [(1, "quotes", "AA", 200, '{"data": []}')]).write.parquet(f"{scratch}/provider_responses.parquet")
    log_frame(spark, [(TOPIC, 0, 1, "2025-01-06T10:00:00", quote_value("AA", "2025-01-06 10:00:00", 1.0, 1))]).write.parquet(
        f"{scratch}/topic_log.parquet")
    for job in (persist.message_publish, persist.collect_quotes_to_topic, persist.collect_rsi_to_topic, persist.message_quarantine):
        assert job(spark, scratch).collect() == []
    assert persist.analytics_publish(spark, scratch).count() == 1


def test_number_texts_are_read_exactly(spark):
    texts = ["9007199254740993.5", "12\n", "-.5", "7.9", "1e2"]
    df = spark.createDataFrame([(t,) for t in texts], "_f_s string").withColumns(
        {"_f": F.try_parse_json(F.lit("null")), "_f_k": F.lit("STRING")})
    assert [r[0] for r in df.select(J.staged_long_truncated("_f")).collect()] == [9007199254740993, None, 0, 7, 100]


def test_late_quotes_are_reported_over_many_batches(spark, scratch):
    stamps = ["2025-01-06T10:00:00", "2025-01-06T14:00:00", "2025-01-06T14:01:00", "2025-01-06T09:00:00"]
    for k, at in enumerate(stamps):
        land(spark, f"{scratch}/log", f"f{k}", [(TOPIC, 0, k, at, quote_value("AA", at, 1.0, 1))])
    source = stream.file_log_stream(spark, f"{scratch}/log/*", max_files_per_trigger=1)
    before = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        report = jobs.persist_window_analytics(spark, source, f"{scratch}/m", f"{scratch}/a", f"{scratch}/cp", watermark="1 hour")
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", before)
    assert report["input_rows"] == 4 and report["rows_dropped_by_watermark"] == 1


def test_overflowing_window_leaves_the_others(spark):
    at = "2025-01-06T10:00:00"
    rows = [(TOPIC, 0, k, at, quote_value(symbol, f"t{k}", 1.0, volume))
            for k, (symbol, volume) in enumerate([("AA", 9 * 10**18), ("AA", 9 * 10**18), ("BB", 5)])]
    totals = windows.window_total_volume(decode.valid_quotes(log_frame(spark, rows)))
    assert {r.symbol: r.total_volume for r in totals.collect()} == {"AA": None, "BB": 5}
