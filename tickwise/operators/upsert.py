"""Keyed upserts expressed as joins.

Each function returns the whole table after the upsert.  Updates are first
reduced to one row per key (the last in arrival order); the reduced side is
already hash-partitioned on the key, so the full outer join with the current
table shuffles the current table once and the updates not again.  Applying
the same updates twice gives the same table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import config as C
from tickwise.functions.time import arrival_order

RAW_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume", "data_type"]


def _present(prefix: str) -> Column:
    return F.col(f"{prefix}._present").isNotNull()


def _flagged(df: DataFrame, alias: str) -> DataFrame:
    return df.withColumn("_present", F.lit(True)).alias(alias)


def _key_cols(key) -> list:
    return [F.coalesce(F.col(f"new.{k}"), F.col(f"old.{k}")).alias(k) for k in key]


def _join(current: DataFrame, updates: DataFrame, key) -> DataFrame:
    cond = [F.col(f"old.{k}") == F.col(f"new.{k}") for k in key]
    return _flagged(current, "old").join(_flagged(updates, "new"), cond, "full_outer")


def raw_rows(quotes: DataFrame) -> DataFrame:
    """Decoded quotes under the raw table's names, with their arrival position."""
    prices = [F.col(c).alias(f"{c}_price") for c in C.QUOTE_PRICE_FIELDS]
    return quotes.select(*C.RAW_KEY, *prices, "volume", "data_type", "arrival_ts", "src_partition", "src_offset")


def latest_raw_updates(updates: DataFrame) -> DataFrame:
    """Last update per (symbol, timestamp) in arrival order; ``updates`` are
    raw-table rows carrying arrival_ts, src_partition and src_offset."""
    last = F.max_by(F.struct(*RAW_VALUES, "arrival_ts", "src_partition", "src_offset"), arrival_order())
    return (updates.groupBy(*C.RAW_KEY).agg(last.alias("u"))
            .select(*C.RAW_KEY, *[F.col("u." + c).alias(c) for c in RAW_VALUES],
                    "u.arrival_ts", "u.src_partition", "u.src_offset"))


def raw_quote_upsert(current: DataFrame, updates: DataFrame) -> DataFrame:
    """stock_raw_data after upserting ``updates``: new keys are inserted; on a
    key conflict the last-arriving update replaces all six value columns;
    rows without an update stay as they are."""
    latest = latest_raw_updates(updates).drop("arrival_ts", "src_partition", "src_offset")
    joined = _join(current.select(*C.RAW_KEY, *RAW_VALUES), latest, C.RAW_KEY)
    take_new = _present("new")
    return joined.select(*_key_cols(C.RAW_KEY),
                         *[F.when(take_new, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
                           for c in RAW_VALUES])


def raw_quote_upsert_ordered(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Like ``raw_quote_upsert`` for a table that stores each row's arrival
    position: a row is replaced only by a later-arriving quote, so
    micro-batches applied out of order, or twice, give the same table.  Rows
    without a stored position (loaded before tracking) count as earliest."""
    latest = latest_raw_updates(updates)
    joined = _join(current, latest, C.RAW_KEY)
    newer = _present("new") & (
        ~_present("old") | F.col("old.arrival_ts").isNull()
        | (F.struct("new.arrival_ts", "new.src_partition", "new.src_offset")
           >= F.struct("old.arrival_ts", "old.src_partition", "old.src_offset")))
    carried = RAW_VALUES + ["arrival_ts", "src_partition", "src_offset"]
    return joined.select(*_key_cols(C.RAW_KEY),
                         *[F.when(newer, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
                           for c in carried])


def _metric_upsert(current: DataFrame, updates: DataFrame, metric: str, other: str,
                   size_label: str) -> DataFrame:
    new = updates.select("symbol", "timestamp", F.lit(size_label).alias("window_size"), metric)
    joined = _join(current.select(*C.ANALYTICS_KEY, "avg_price", "total_volume"), new, C.ANALYTICS_KEY)
    zero = F.lit(0).cast("double" if other == "avg_price" else "bigint")
    return joined.select(
        *_key_cols(C.ANALYTICS_KEY),
        *[(F.when(_present("new"), F.col(f"new.{metric}")).otherwise(F.col(f"old.{metric}")) if c == metric
           else F.when(_present("old"), F.col(f"old.{other}")).otherwise(zero)).alias(c)
          for c in ("avg_price", "total_volume")])


def avg_price_upsert(current: DataFrame, averages: DataFrame, size_label: str = C.WINDOW_SIZE_LABEL) -> DataFrame:
    """Insert (symbol, timestamp, avg_price) with volume 0, or on conflict
    change only avg_price."""
    return _metric_upsert(current, averages, "avg_price", "total_volume", size_label)


def volume_upsert(current: DataFrame, volumes: DataFrame, size_label: str = C.WINDOW_SIZE_LABEL) -> DataFrame:
    """Insert (symbol, timestamp, total_volume) with price 0, or on conflict
    replace (not add to) total_volume only."""
    return _metric_upsert(current, volumes, "total_volume", "avg_price", size_label)


def analytics_merge(current: DataFrame, averages: DataFrame, volumes: DataFrame,
                    size_label: str = C.WINDOW_SIZE_LABEL) -> DataFrame:
    """Apply both metric upserts at once; the order does not matter.  Keys
    given by only one side read 0 on the other unless the row existed."""
    avg_side = averages.select("symbol", "timestamp", "avg_price")
    vol_side = volumes.select("symbol", "timestamp", "total_volume")
    both = (avg_side.alias("a").join(vol_side.alias("v"), ["symbol", "timestamp"], "full_outer")
            .select("symbol", "timestamp", F.lit(size_label).alias("window_size"), "avg_price", "total_volume"))
    joined = _join(current.select(*C.ANALYTICS_KEY, "avg_price", "total_volume"), both, C.ANALYTICS_KEY)
    return joined.select(
        *_key_cols(C.ANALYTICS_KEY),
        F.coalesce(F.col("new.avg_price"), F.col("old.avg_price"), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.col("new.total_volume"), F.col("old.total_volume"), F.lit(0).cast("bigint")).alias("total_volume"))


def analytics_replace(current: DataFrame, results: DataFrame) -> DataFrame:
    """Replace both metrics of every key in ``results`` (label-keyed window
    results); other rows stay unchanged."""
    joined = _join(current.select(*C.ANALYTICS_KEY, "avg_price", "total_volume"),
                   results.select(*C.ANALYTICS_KEY, "avg_price", "total_volume"), C.ANALYTICS_KEY)
    take_new = _present("new")
    return joined.select(*_key_cols(C.ANALYTICS_KEY),
                         *[F.when(take_new, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
                           for c in ("avg_price", "total_volume")])


def window_metrics_upsert(current: DataFrame, windows: DataFrame) -> DataFrame:
    """Upsert window results keyed by (symbol, window_start, window_size)."""
    cols = ["timestamp", "avg_price", "total_volume"]
    joined = _join(current.select(*C.WINDOW_METRICS_KEY, *cols), windows.select(*C.WINDOW_METRICS_KEY, *cols),
                   C.WINDOW_METRICS_KEY)
    take_new = _present("new")
    return joined.select(
        F.coalesce("new.symbol", "old.symbol").alias("symbol"),
        F.coalesce("new.window_start", "old.window_start").alias("window_start"),
        F.coalesce("new.window_size", "old.window_size").alias("window_size"),
        *[F.when(take_new, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in cols])


def latest_indicator_updates(updates: DataFrame) -> DataFrame:
    """Last value per (symbol, timestamp, indicator_type) in arrival order."""
    last = F.max_by(F.col("value"), arrival_order())
    return updates.groupBy(*C.INDICATOR_KEY).agg(last.alias("value"))


def indicator_upsert(current: DataFrame, updates: DataFrame, first_new_id: int) -> DataFrame:
    """stock_indicators after upserting (symbol, timestamp, indicator_type,
    value) rows, one per key.  Existing keys keep id and created_at and take
    the new value; new keys get ids from ``first_new_id`` upward (unique, not
    dense) and created_at at write time; untouched rows stay as they are.

    Ids come from ``monotonically_increasing_id`` after a sort within each
    partition, so they are unique across partitions and stable when a task
    is recomputed."""
    joined = _join(current.select("id", *C.INDICATOR_KEY, "value", "created_at"),
                   updates.select(*C.INDICATOR_KEY, "value"), C.INDICATOR_KEY)
    merged = joined.select(
        *_key_cols(C.INDICATOR_KEY),
        F.col("old.id").alias("id"),
        F.when(_present("new"), F.col("new.value")).otherwise(F.col("old.value")).cast("decimal(10,4)").alias("value"),
        F.when(_present("old"), F.col("old.created_at")).otherwise(F.current_timestamp()).alias("created_at"),
        _present("old").alias("_existed"),
    )
    new_id = F.lit(first_new_id) + F.monotonically_increasing_id()
    return (merged.sortWithinPartitions(*C.INDICATOR_KEY)
            .select(F.when(F.col("_existed"), F.col("id")).otherwise(new_id).alias("id"),
                    *C.INDICATOR_KEY, "value", "created_at"))


def insert_missing_indicators(current: DataFrame, values: DataFrame, first_new_id: int) -> DataFrame:
    """stock_indicators with a row for every key of ``values`` that it lacks.

    ``values`` are (symbol, timestamp, indicator_type, value) rows with the
    place of the response they came in.  A key takes its value from the
    response landed last, there from its last entry.  Existing rows stay as
    they are."""
    last = F.max_by("value", F.struct("arrival_ts", "src_partition", "src_offset", "response_id", "pos"))
    missing = values.groupBy(*C.INDICATOR_KEY).agg(last.alias("value")).join(current, list(C.INDICATOR_KEY), "left_anti")
    new_id = F.lit(first_new_id) + F.monotonically_increasing_id()
    return current.unionByName(missing.sortWithinPartitions(*C.INDICATOR_KEY).select(
        new_id.alias("id"), *C.INDICATOR_KEY, "value", F.current_timestamp().alias("created_at")))
