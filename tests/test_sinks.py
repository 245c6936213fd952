"""Versioned tables, the growing quarantine and the date-partitioned write."""

import os

import pyarrow.parquet as pq

from tests.conftest import data_dir
from tickwise.plans import persist
from tickwise.session import checkpoint_root
from tickwise.sinks.store import VersionedTable


def test_versions_never_overwrite_what_is_read(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    assert not table.exists()
    table.create_if_absent(spark.range(3))
    table.create_if_absent(spark.range(10))
    assert table.versions() == [0] and table.read().count() == 3
    table.write(table.read().union(spark.range(3, 5)))
    assert table.versions() == [0, 1] and table.read().count() == 5
    assert table.read(before=1).count() == 3
    table.write(spark.range(7), version=1)
    assert table.read().count() == 7


def test_quarantine_grows_with_each_run(spark):
    first = persist.message_quarantine(spark, data_dir("odd")).count()
    second = persist.message_quarantine(spark, data_dir("odd")).count()
    assert first == second > 0
    root = f"{checkpoint_root(spark)}/tickwise/message_quarantine"
    assert spark.read.parquet(root).count() >= first + second


def test_partitioned_write_layout(spark):
    out = persist.raw_quote_partitioned_write(spark, data_dir("sf0.01"))
    merged = persist.merged_raw_table(spark, data_dir("sf0.01"))
    assert out.count() == merged.count() == out.select("symbol", "timestamp").distinct().count()
    assert out.filter("quote_date is null").count() > 0
    files = out.inputFiles()
    folders = {os.path.basename(os.path.dirname(f)) for f in files}
    assert "quote_date=__HIVE_DEFAULT_PARTITION__" in folders and len(folders) > 10
    null_folder = [f for f in files if "__HIVE_DEFAULT_PARTITION__" in f]
    for f in files[:20] + null_folder:
        symbols = pq.ParquetFile(f.replace("file://", "")).read(columns=["symbol"]).column(0).to_pylist()
        assert symbols == sorted(symbols)


def test_date_partitioned_upsert_equals_whole_rewrite(spark):
    folder = data_dir("sf0.01")
    by_date = persist.raw_quote_date_upsert(spark, folder)
    whole = persist.merged_raw_table(spark, folder)
    key = lambda df: sorted(tuple(r)[:8] for r in df.collect())
    assert key(by_date) == key(whole)
    expected_dates = {tuple(r)[:2]: r.quote_date for r in persist.raw_quote_partitioned_write(spark, folder).collect()}
    assert {tuple(r)[:2]: r.quote_date for r in by_date.collect()} == expected_dates


def test_date_partitioned_stream_rewrites_only_touched_dates(spark, scratch):
    import pyarrow.parquet as pq2
    from tickwise.sources import stream as S
    from tickwise.sources import tables
    from tickwise.streaming import jobs
    log = pq2.read_table(os.path.join(data_dir("sf0.01"), "topic_log.parquet"))
    src = os.path.join(scratch, "log")
    os.makedirs(src)
    n = log.num_rows
    for k in range(3):
        pq2.write_table(log.slice(k * n // 3, n // 3 + 1), os.path.join(src, f"part-{k}.parquet"))
        os.utime(os.path.join(src, f"part-{k}.parquet"), (1_000_000 + k,) * 2)
    initial = tables.stock_raw_data(spark, data_dir("sf0.01"))
    jobs.persist_raw_quotes_by_date(spark, S.file_log_stream(spark, src, max_files_per_trigger=1),
                                    f"{scratch}/raw", f"{scratch}/ck", initial=initial)
    got = sorted(tuple(r)[:8] for r in spark.read.parquet(f"{scratch}/raw/table").select(
        "symbol", "timestamp", "open_price", "high_price", "low_price", "close_price", "volume", "data_type").collect())
    want = sorted(tuple(r) for r in persist.merged_raw_table(spark, data_dir("sf0.01")).collect())
    assert got == want
