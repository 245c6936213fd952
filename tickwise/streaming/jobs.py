"""Structured Streaming jobs over the message log.

Each job decodes micro-batches with the same operators as the batch jobs and
keeps its tables with ``foreachBatch`` upserts into ``VersionedTable``s.
A batch repeated after a failure rewrites its own version from the same
input, and every other batch writes above the newest version: restarts, also
from a new checkpoint, neither lose nor re-apply messages.

Raw quotes carry their arrival position in the table and a row is only
replaced by a later-arriving quote, so the result does not depend on how
messages are cut into micro-batches.  Window analytics use a streaming
aggregation in update mode: every micro-batch emits the full current values
of the windows it touched, which are upserted by (symbol, window_start,
window_size); the label-keyed analytics table is re-derived from them.

The ``*_by_date`` variants keep the same tables partitioned by date and
rewrite only the dates a micro-batch lands on, for live feeds where a batch
is small next to the tables.  ``fan_out`` runs the raw and window queries
side by side off one log; ``collect_quotes_stream`` runs the collector on
landed responses as they arrive.
"""

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import config as C
from tickwise import schemas
from tickwise.functions.time import arrival_order, utc_date
from tickwise.operators import decode, ingest, upsert, windows
from tickwise.plans.persist import collect_quotes
from tickwise.sinks import partitioned
from tickwise.sinks.store import VersionedTable, complete

log = logging.getLogger(__name__)

RAW_COLUMNS = [f.name for f in schemas.STOCK_RAW_DATA.fields]
ARRIVAL = ["arrival_ts", "src_partition", "src_offset"]


def run_to_end(query) -> dict:
    """Wait for an available-now query and report its progress totals, sums
    of observed counts included, and how many rows of state are left.  Spark
    keeps the latest updates only, so they are gathered while it runs."""
    updates = {}
    running = True
    while running:
        running = not query.awaitTermination(1)
        updates.update({(p["batchId"], p["timestamp"]): p for p in query.recentProgress})
    progress = list(updates.values())
    dropped = sum(op.get("numRowsDroppedByWatermark", 0) for p in progress for op in p.get("stateOperators", []))
    rows = sum(p.get("numInputRows", 0) for p in progress)
    if dropped:
        log.warning("%s rows dropped by the watermark", dropped)
    totals = {"input_rows": rows, "rows_dropped_by_watermark": dropped, "batches": len(progress),
              "state_rows": sum(op.get("numRowsTotal", 0) for op in query.lastProgress["stateOperators"]) if progress else 0}
    for p in progress:
        for observed in (p.get("observedMetrics") or {}).values():
            for name, value in observed.asDict().items():
                totals[name] = totals.get(name, 0) + (value or 0)
    return totals


def _batch_name(checkpoint: str, batch_id: int) -> str:
    return f"{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}-{batch_id}"


def start(stream: DataFrame, apply, checkpoint: str, output_mode: str = "append", available_now: bool = True):
    writer = (stream.writeStream.foreachBatch(apply).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="200 milliseconds")
    return writer.start()


def quote_stream_source(stream: DataFrame, sink_folder: str, checkpoint: str) -> dict:
    """Copy quote-topic messages (value, arrival position) to a parquet
    folder with the exactly-once file sink; a restart resumes from the
    checkpoint."""
    quotes = stream.filter(F.col("topic") == C.QUOTE_TOPIC).select("value", *ARRIVAL)
    query = (quotes.writeStream.format("parquet").option("path", sink_folder)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run_to_end(query)


def _quarantine(rejects: DataFrame, folder: str, batch_id: int) -> None:
    """Rejected messages of one micro-batch; rewriting a repeated batch's
    folder keeps the quarantine free of doubles."""
    rejects.select("topic", "src_partition", "src_offset", "arrival_ts", "value", "reason") \
        .write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def raw_quote_writer(spark: SparkSession, table_root: str, checkpoint: str, quarantine_root: str, initial: DataFrame | None = None):
    """A function that upserts one micro-batch of decoded and checked quotes
    into the raw table (created here if absent) and sets the others aside."""
    table = VersionedTable(spark, table_root)
    seed = initial if initial is not None else spark.createDataFrame([], schemas.STOCK_RAW_DATA)
    table.create_if_absent(seed.select(*RAW_COLUMNS, F.lit(None).cast("timestamp").alias("arrival_ts"),
                                       F.lit(None).cast("int").alias("src_partition"),
                                       F.lit(None).cast("bigint").alias("src_offset")))

    def write(checked: DataFrame, batch_id: int) -> None:
        rejected = checked.withColumn("reason", F.coalesce(
            F.col("reason"), F.concat(F.lit("constraint: "), F.array_join("violations", ","))))
        _quarantine(rejected.filter(~(F.col("accepted") & F.col("valid"))), quarantine_root, batch_id)
        updates = upsert.raw_rows(checked.filter(F.col("accepted") & F.col("valid")))
        name = _batch_name(checkpoint, batch_id)
        version = table.version_for(name)
        table.write_batch(upsert.raw_quote_upsert_ordered(table.read(before=version), updates), version, name)

    return write


def persist_raw_quotes(spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str,
                       quarantine_root: str, initial: DataFrame | None = None, available_now: bool = True,
                       wait: bool = True):
    """Keep the raw quote table current from the quote topic.  Returns the
    progress totals, or the running query when ``wait`` is false."""
    write = raw_quote_writer(spark, table_root, checkpoint, quarantine_root, initial)

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = decode.with_constraints(decode.decode_quotes(batch)).persist()
        try:
            write(checked, batch_id)
        finally:
            checked.unpersist()

    query = start(stream.filter(F.col("topic") == C.QUOTE_TOPIC), apply, checkpoint, available_now=available_now)
    return run_to_end(query) if wait else query


def persist_raw_quotes_by_date(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                               initial: DataFrame | None = None, available_now: bool = True, wait: bool = True):
    """Like ``persist_raw_quotes`` for a raw table partitioned by quote date
    (``sinks.partitioned``): each micro-batch rewrites only the dates it
    touches, so a batch costs what it changes, not the table's size."""
    table = f"{root}/table"
    seed = initial if initial is not None else spark.createDataFrame([], schemas.STOCK_RAW_DATA)
    partitioned.create_if_absent(spark, table, seed)

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = decode.with_constraints(decode.decode_quotes(batch)).persist()
        try:
            rejected = checked.withColumn("reason", F.coalesce(
                F.col("reason"), F.concat(F.lit("constraint: "), F.array_join("violations", ","))))
            _quarantine(rejected.filter(~(F.col("accepted") & F.col("valid"))), f"{root}/quarantine", batch_id)
            updates = checked.filter(F.col("accepted") & F.col("valid")).select(
                "symbol", "timestamp", F.col("open").alias("open_price"), F.col("high").alias("high_price"),
                F.col("low").alias("low_price"), F.col("close").alias("close_price"), "volume", "data_type", *ARRIVAL)
            partitioned.upsert(spark, table, updates, f"{root}/staging/batch_id={batch_id}")
        finally:
            checked.unpersist()

    query = start(stream.filter(F.col("topic") == C.QUOTE_TOPIC), apply, checkpoint, available_now=available_now)
    return run_to_end(query) if wait else query


def read_raw_table(spark: SparkSession, table_root: str) -> DataFrame:
    return VersionedTable(spark, table_root).read().select(*RAW_COLUMNS)


def window_stream(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming per-(symbol, arrival window) results in update mode."""
    quotes = decode.valid_quotes(stream)
    if watermark:
        quotes = quotes.withWatermark("arrival_ts", watermark)
    w = F.window("arrival_ts", C.WINDOW_DURATION)
    return (quotes.groupBy("symbol", w.alias("w"))
            .agg(windows.first_label().alias("timestamp"), F.avg("close").alias("avg_price"),
                 F.try_sum("volume").alias("total_volume"))
            .select("symbol", F.col("w.start").alias("window_start"),
                    F.lit(C.WINDOW_SIZE_LABEL).alias("window_size"), "timestamp", "avg_price", "total_volume"))


def window_writer(spark: SparkSession, metrics_root: str, analytics_root: str, checkpoint: str, initial: DataFrame | None = None):
    """A function that upserts one micro-batch's window results, each with its
    full current values, into window_metrics and stock_analytics."""
    metrics = VersionedTable(spark, metrics_root)
    analytics = VersionedTable(spark, analytics_root)
    metrics.create_if_absent(spark.createDataFrame([], schemas.WINDOW_METRICS))
    seed = initial if initial is not None else spark.createDataFrame([], schemas.STOCK_ANALYTICS)
    analytics.create_if_absent(seed.select(*[f.name for f in schemas.STOCK_ANALYTICS.fields]))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            name = _batch_name(checkpoint, batch_id)
            version = metrics.version_for(name)
            path = metrics.write_batch(upsert.window_metrics_upsert(metrics.read(before=version), batch), version, name)
            labels = windows.resolve_labels(spark.read.parquet(path))
            analytics.write_batch(upsert.analytics_replace(analytics.read(before=1), labels), analytics.version_for(name), name)
        finally:
            batch.unpersist()

    return write


def persist_window_analytics(spark: SparkSession, stream: DataFrame, metrics_root: str, analytics_root: str,
                             checkpoint: str, initial_analytics: DataFrame | None = None,
                             watermark: str | None = None, available_now: bool = True, wait: bool = True):
    """Keep window_metrics (every window, by start) and stock_analytics (one
    row per label, latest window wins, both metrics written together) current.
    Without ``watermark`` no quote is ever dropped and window state is kept
    for the life of the query; with one, state is bounded and the rows it
    drops are reported."""
    write = window_writer(spark, metrics_root, analytics_root, checkpoint, initial_analytics)
    query = start(window_stream(stream, watermark), write, checkpoint, output_mode="update", available_now=available_now)
    return run_to_end(query) if wait else query


def fan_out(spark: SparkSession, stream: DataFrame, root: str, initial_raw: DataFrame | None = None,
            initial_analytics: DataFrame | None = None, available_now: bool = True) -> dict:
    """Feed the raw table and the window analytics from one decoded log with
    two concurrent queries, each with its own checkpoint under ``root``."""
    raw = persist_raw_quotes(spark, stream, f"{root}/stock_raw_data", f"{root}/raw_checkpoint",
                             f"{root}/quarantine", initial=initial_raw, available_now=available_now, wait=False)
    win = persist_window_analytics(spark, stream, f"{root}/window_metrics", f"{root}/stock_analytics",
                                   f"{root}/window_checkpoint", initial_analytics=initial_analytics,
                                   available_now=available_now, wait=False)
    try:
        return {"raw": run_to_end(raw), "windows": run_to_end(win)}
    finally:  # if one fails, the other must not run on alone
        for query in (raw, win):
            query.stop()


def read_window_metrics(spark: SparkSession, metrics_root: str) -> DataFrame:
    return VersionedTable(spark, metrics_root).read().select(*[f.name for f in schemas.WINDOW_METRICS.fields])


def read_analytics(spark: SparkSession, analytics_root: str) -> DataFrame:
    return VersionedTable(spark, analytics_root).read().select(*[f.name for f in schemas.STOCK_ANALYTICS.fields])


INDICATOR_COLUMNS = [f.name for f in schemas.STOCK_INDICATORS.fields]


def persist_indicators(spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str,
                       quarantine_root: str, initial: DataFrame | None = None, available_now: bool = True) -> dict:
    """Keep stock_indicators current from the indicator topic: one value per
    (symbol, timestamp, indicator_type) from the last-arriving message;
    existing keys keep id and created_at, new keys get fresh ids."""
    table = VersionedTable(spark, table_root)
    seed = initial if initial is not None else spark.createDataFrame([], schemas.STOCK_INDICATORS)
    table.create_if_absent(seed.select(*INDICATOR_COLUMNS, F.lit(None).cast("timestamp").alias("arrival_ts"),
                                       F.lit(None).cast("int").alias("src_partition"),
                                       F.lit(None).cast("bigint").alias("src_offset")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        decoded = decode.decode_indicators(batch).persist()
        try:
            _quarantine(decoded.filter(~F.col("accepted")), quarantine_root, batch_id)
            last = F.max_by(F.struct(F.col("value_dec").alias("value"), *ARRIVAL), arrival_order())
            updates = (decoded.filter("accepted").groupBy(*C.INDICATOR_KEY).agg(last.alias("u"))
                       .select(*C.INDICATOR_KEY, "u.value", "u.arrival_ts", "u.src_partition", "u.src_offset"))
            name = _batch_name(checkpoint, batch_id)
            version = table.version_for(name)
            table.write_batch(_ordered_indicator_upsert(table.read(before=version), updates), version, name)
        finally:
            decoded.unpersist()

    return run_to_end(start(stream.filter(F.col("topic") == C.INDICATOR_TOPIC), apply, checkpoint,
                       available_now=available_now))


def _ordered_indicator_upsert(current: DataFrame, updates: DataFrame, position: tuple = tuple(ARRIVAL)) -> DataFrame:
    """Indicator upsert that takes a value only from a later ``position``."""
    top = current.agg(F.max("id")).first()[0]
    cond = [F.col(f"old.{k}") == F.col(f"new.{k}") for k in C.INDICATOR_KEY]
    joined = current.withColumn("_p", F.lit(True)).alias("old").join(
        updates.withColumn("_p", F.lit(True)).alias("new"), cond, "full_outer")
    has_old, has_new = F.col("old._p").isNotNull(), F.col("new._p").isNotNull()
    newer = has_new & (~has_old | F.col("old.arrival_ts").isNull()
                       | (F.struct(*[f"new.{c}" for c in position]) >= F.struct(*[f"old.{c}" for c in position])))
    merged = joined.select(
        *[F.coalesce(f"new.{k}", f"old.{k}").alias(k) for k in C.INDICATOR_KEY],
        F.col("old.id").alias("id"), has_old.alias("_existed"),
        F.when(newer, F.col("new.value")).otherwise(F.col("old.value")).cast("decimal(10,4)").alias("value"),
        F.when(has_old, F.col("old.created_at")).otherwise(F.current_timestamp()).alias("created_at"),
        *[F.when(newer, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in position])
    new_id = F.lit((top or 0) + 1) + F.monotonically_increasing_id()
    return (merged.sortWithinPartitions(*C.INDICATOR_KEY)
            .select(F.when(F.col("_existed"), F.col("id")).otherwise(new_id).alias("id"),
                    *C.INDICATOR_KEY, "value", "created_at", *position))


LANDING = (*ARRIVAL, "response_id")


def persist_rsi_responses(spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str,
                          quarantine_root: str, initial: DataFrame | None = None, available_now: bool = True,
                          wait: bool = True):
    """Keep stock_indicators current straight from landed RSI responses: each
    response's first series entry, rounded from its digits as written.

    A value is replaced only by that of a response landed later.  Copies of a
    response are identical and land at one place, so they change nothing,
    whichever batch brings them.  Failed responses go to the quarantine with
    the provider's note as reason."""
    table = VersionedTable(spark, table_root)
    seed = initial if initial is not None else spark.createDataFrame([], schemas.STOCK_INDICATORS)
    places = {"arrival_ts": "timestamp", "src_partition": "int", "src_offset": "bigint", "response_id": "bigint"}
    table.create_if_absent(seed.select(*INDICATOR_COLUMNS, *[F.lit(None).cast(places[c]).alias(c) for c in LANDING]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        entries = ingest.first_rsi_entry(ingest.triage(ingest.one_landing(batch))).persist()
        try:
            entries.filter(F.col("status") != "ok").select("response_id", "request_symbol", *ARRIVAL, "body", "reason") \
                .write.mode("overwrite").parquet(f"{quarantine_root}/batch_id={batch_id}")
            last = F.max_by(F.struct("value", *LANDING), F.struct(*LANDING))
            updates = (ingest.storable_rsi(entries.filter((F.col("status") == "ok") & F.col("rsi").isNotNull()), "day", "rsi_rounded")
                       .groupBy(*C.INDICATOR_KEY).agg(last.alias("u")).select(*C.INDICATOR_KEY, "u.*"))
            name = _batch_name(checkpoint, batch_id)
            version = table.version_for(name)
            table.write_batch(_ordered_indicator_upsert(table.read(before=version), updates, LANDING), version, name)
        finally:
            entries.unpersist()

    query = start(stream.filter(F.col("kind") == "rsi"), apply, checkpoint, available_now=available_now)
    return run_to_end(query) if wait else query


def read_indicators(spark: SparkSession, table_root: str) -> DataFrame:
    return VersionedTable(spark, table_root).read().select(*INDICATOR_COLUMNS)


WINDOW_COLUMNS = [f.name for f in schemas.WINDOW_METRICS.fields]
ANALYTICS_COLUMNS = [f.name for f in schemas.STOCK_ANALYTICS.fields]
LABEL = ["symbol", "timestamp"]


def _label_date(df: DataFrame) -> DataFrame:
    return df.withColumn("label_date", partitioned.quote_date(F.col("timestamp")))


def persist_window_analytics_by_date(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                                     initial_analytics: DataFrame | None = None, watermark: str | None = None,
                                     available_now: bool = True, wait: bool = True):
    """Like ``persist_window_analytics`` with tables that a micro-batch
    rewrites only where it lands.

    window_metrics is partitioned by the UTC date of window_start; arrival
    windows of a live batch fall on the current date or two, so a batch
    rewrites those.  stock_analytics is partitioned by the date of its label;
    a batch recomputes only the (symbol, label) pairs it affects (the new
    labels of its windows and the labels they had before) from the windows
    carrying them, restores a pre-existing row where no window carries a
    pair any more, and keeps a superseded label as a row with ``live`` false
    so a partition never has to be emptied.  Readers take live rows
    (``read_analytics_by_date``).  The affected pairs of each attempt of a
    batch are appended under ``root/affected`` before the windows change, so
    a batch repeated after a failure still recomputes every pair it touched.
    """
    wm_path, an_path, seed_path = f"{root}/window_metrics", f"{root}/stock_analytics", f"{root}/seed"
    wm_schema = T.StructType(schemas.WINDOW_METRICS.fields + [T.StructField("window_date", T.DateType())])
    if not complete(spark, wm_path):
        spark.createDataFrame([], wm_schema).write.mode("overwrite").partitionBy("window_date").parquet(wm_path)
    if not complete(spark, seed_path):
        seed = initial_analytics if initial_analytics is not None else spark.createDataFrame([], schemas.STOCK_ANALYTICS)
        seed = _label_date(seed.select(*ANALYTICS_COLUMNS)).withColumn("live", F.lit(True))
        seed.write.mode("overwrite").partitionBy("label_date").parquet(seed_path)
        seed.write.mode("overwrite").partitionBy("label_date").parquet(an_path)
    an_schema = T.StructType(schemas.STOCK_ANALYTICS.fields + [T.StructField("live", T.BooleanType()),
                                                              T.StructField("label_date", T.DateType())])

    def read_windows():
        return spark.read.schema(wm_schema).parquet(wm_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("window_date", utc_date(F.col("window_start"))).persist()
        staged_windows, staged_labels = (f"{root}/staging/{part}/batch_id={batch_id}" for part in ("windows", "analytics"))
        try:
            partitioned.finish_interrupted(spark, wm_path, staged_windows, wm_schema, "window_date", "symbol")
            partitioned.finish_interrupted(spark, an_path, staged_labels, an_schema, "label_date", "symbol")
            dates = partitioned.touched_values(rows, "window_date")
            if dates == []:
                return
            current = read_windows().filter(partitioned.within("window_date", dates))
            before = current.join(rows.select(*C.WINDOW_METRICS_KEY), list(C.WINDOW_METRICS_KEY), "left_semi")
            affected_root = f"{root}/affected/batch_id={batch_id}"
            before.select(*LABEL).union(rows.select(*LABEL)).distinct().write.mode("overwrite").parquet(
                f"{affected_root}/attempt={uuid.uuid4().hex[:12]}")
            merged = upsert.window_metrics_upsert(current.drop("window_date"), rows.drop("window_date"))
            partitioned.replace_partitions(spark, merged.withColumn("window_date", utc_date(F.col("window_start"))),
                                           wm_path, staged_windows, "window_date", "symbol")
            affected = spark.read.schema("symbol string, timestamp string").parquet(affected_root).distinct()
            resolved = windows.resolve_labels(read_windows().join(affected, LABEL, "left_semi"))
            restored = (spark.read.schema(an_schema).parquet(seed_path).join(affected, LABEL, "left_semi")
                        .join(resolved.select(*LABEL), LABEL, "left_anti").select(*ANALYTICS_COLUMNS))
            fresh = resolved.select(*ANALYTICS_COLUMNS).unionByName(restored).withColumn("live", F.lit(True))
            gone = (affected.join(fresh.select(*LABEL), LABEL, "left_anti")
                    .select(*LABEL, F.lit(C.WINDOW_SIZE_LABEL).alias("window_size"),
                            F.lit(None).cast("double").alias("avg_price"), F.lit(None).cast("bigint").alias("total_volume"),
                            F.lit(False).alias("live")))
            new_rows = _label_date(fresh.unionByName(gone))
            label_dates = partitioned.touched_values(new_rows, "label_date")
            kept = (spark.read.schema(an_schema).parquet(an_path)
                    .filter(partitioned.within("label_date", label_dates))
                    .join(affected, LABEL, "left_anti"))
            partitioned.replace_partitions(spark, kept.unionByName(new_rows.select(*kept.columns)), an_path,
                                           staged_labels, "label_date", "symbol")
        finally:
            rows.unpersist()

    query = start(window_stream(stream, watermark), apply, checkpoint, output_mode="update",
                   available_now=available_now)
    return run_to_end(query) if wait else query


def read_window_metrics_by_date(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.WINDOW_METRICS).parquet(f"{root}/window_metrics").select(*WINDOW_COLUMNS)


def read_analytics_by_date(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType(schemas.STOCK_ANALYTICS.fields + [T.StructField("live", T.BooleanType())])
    return spark.read.schema(schema).parquet(f"{root}/stock_analytics").filter(F.col("live")).select(*ANALYTICS_COLUMNS)


def collect_quotes_stream(spark: SparkSession, responses: DataFrame, folder: str, checkpoint: str,
                          copy_delay: str | None = None, available_now: bool = True, wait: bool = True):
    """Run the collector's quote path on landed responses as they arrive;
    each batch writes its lanes (published messages and set-aside rows) to
    ``folder/batch_id=N``.  Copies of a response are dropped across
    micro-batches by a streaming de-duplication on response_id, whose state
    (one id per response, hash-partitioned) is kept for the life of the
    query, so no response is lost however late its file lands.  With
    ``copy_delay`` the state is bounded by a watermark on arrival_ts
    instead, and rows later than the delay are dropped (and reported)."""
    if copy_delay:
        unique = responses.withWatermark("arrival_ts", copy_delay).dropDuplicatesWithinWatermark(["response_id"])
    else:
        unique = responses.dropDuplicates(["response_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        collect_quotes(batch, f"{folder}/batch_id={batch_id}")

    query = start(unique, apply, checkpoint, available_now=available_now)
    return run_to_end(query) if wait else query
