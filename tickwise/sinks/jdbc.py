"""Upserting the result tables into a relational database.

Spark's JDBC writer only inserts, so an upsert is staged: one update
per key is written to a staging table in batches (``batchsize`` rows per
statement batch, retried by Spark's task retries), then one statement
merges the staging table into the target.  Both steps are idempotent: the
staging table is overwritten and the merge sets every value column from the
staged row, so a retried or repeated write leaves the same rows.

Connection settings (URL, user, password, driver) come from the caller.  With a
function ``connect`` that opens a DB-API connection on a worker, rows are staged
through it instead: a batch goes out when it is full or has waited long enough,
and only a failed batch is sent again.  A repeated task may stage a row twice;
merging takes distinct rows.
"""

import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import config as C
from tickwise import schemas
from tickwise.operators.upsert import RAW_VALUES, latest_indicator_updates, latest_raw_updates

BATCH_ROWS = 1000
MAX_RETRIES = 5
LONGEST_WAIT = 0.2
RESULT_TABLES = {"stock_raw_data": schemas.RAW_TABLE_DDL, "stock_analytics": schemas.ANALYTICS_TABLE_DDL,
                 "stock_indicators": schemas.INDICATORS_TABLE_DDL}


def merge_statement(url: str, target: str, staging: str, key=C.RAW_KEY, values=RAW_VALUES) -> str:
    """The single statement that merges ``staging`` into ``target``.  Columns
    outside ``key`` and ``values`` keep what they hold, or their defaults."""
    cols = [*key, *values]
    if url.startswith("jdbc:postgresql:"):
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in values)
        return (f"INSERT INTO {target} ({', '.join(cols)}) SELECT DISTINCT {', '.join(cols)} FROM {staging} "
                f"ON CONFLICT ({', '.join(key)}) DO UPDATE SET {updates}")
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    sets = ", ".join(f"{c} = s.{c}" for c in values)
    return (f"MERGE INTO {target} t USING (SELECT DISTINCT {', '.join(cols)} FROM {staging}) s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")


def _connect(spark: SparkSession, url: str, properties: dict):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k not in ("driver", "batchsize"):
            props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def create_table_if_absent(spark: SparkSession, url: str, table: str, properties: dict,
                           ddl: str = schemas.RAW_TABLE_DDL) -> None:
    """Create ``table`` by ``ddl``, the raw quote table's unless given,
    unless the database already has it."""
    conn = _connect(spark, url, properties)
    try:
        meta = conn.getMetaData()
        names = {table, table.upper(), table.lower()}
        if any(meta.getTables(None, None, n, None).next() for n in names):
            return
        conn.createStatement().executeUpdate(ddl.format(table=table))
    finally:
        conn.close()


def create_result_tables(spark: SparkSession, url: str, properties: dict) -> None:
    """Create the three result tables where absent; others stay as they are."""
    for table, ddl in RESULT_TABLES.items():
        create_table_if_absent(spark, url, table, properties, ddl)


def batches(rows: Iterable, size: int = BATCH_ROWS, wait: float = LONGEST_WAIT, clock: Callable[[], float] = time.monotonic) -> Iterable[list]:
    """Cut ``rows`` into lists of ``size``, or fewer once the first row of a list
    has waited for ``wait`` seconds when another one comes."""
    batch, since = [], 0.0
    for row in rows:
        if not batch:
            since = clock()
        batch.append(row)
        if len(batch) >= size or clock() - since >= wait:
            yield batch
            batch = []
    if batch:
        yield batch


def insert_rows(rows: Iterable, connect: Callable, statement: str, size: int = BATCH_ROWS, retries: int = MAX_RETRIES,
                pause: Callable[[float], None] = time.sleep) -> None:
    """Insert ``rows`` with one transaction per batch.  A failed batch is rolled
    back with its connection and sent again on a new one, up to ``retries`` times."""
    connection = None
    try:
        for batch in batches(rows, size):
            for attempt in range(retries + 1):
                try:
                    connection = connection or connect()
                    connection.cursor().executemany(statement, [tuple(row) for row in batch])
                    connection.commit()
                    break
                except Exception:
                    if connection is not None:
                        connection.close()
                        connection = None
                    if attempt == retries:
                        raise
                    pause(min(2 ** attempt * 0.2, 5.0))
    finally:
        if connection is not None:
            connection.close()


def _execute(spark: SparkSession, url: str, properties: dict, sql: str) -> None:
    conn = _connect(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        conn.commit()
    finally:
        conn.close()


def upsert_raw_quotes(spark: SparkSession, updates: DataFrame, url: str, target: str, staging: str,
                      properties: dict, batch_rows: int = BATCH_ROWS, retries: int = MAX_RETRIES,
                      connect: Callable | None = None, marker: str = "%s") -> None:
    """Upsert the last of the raw-table ``updates`` (with arrival columns)
    per key into ``target``."""
    _upsert(spark, latest_raw_updates(updates), url, target, staging, properties, C.RAW_KEY, RAW_VALUES,
            schemas.RAW_TABLE_DDL, batch_rows, retries, connect, marker)


def upsert_window_metric(spark: SparkSession, rows: DataFrame, metric: str, url: str, target: str, staging: str,
                         properties: dict, size_label: str = C.WINDOW_SIZE_LABEL,
                         batch_rows: int = BATCH_ROWS, retries: int = MAX_RETRIES,
                         connect: Callable | None = None, marker: str = "%s") -> None:
    """Upsert ``metric`` (avg_price or total_volume) of label-keyed window
    results, one row per (symbol, timestamp).  The other metric stays as it
    is, or 0 in a new row."""
    _upsert(spark, rows.withColumn("window_size", F.lit(size_label)), url, target, staging, properties,
            C.ANALYTICS_KEY, [metric], schemas.ANALYTICS_TABLE_DDL, batch_rows, retries, connect, marker)


def upsert_window_results(spark: SparkSession, rows: DataFrame, url: str, staging: str, properties: dict,
                          size_label: str = C.WINDOW_SIZE_LABEL, batch_rows: int = BATCH_ROWS, retries: int = MAX_RETRIES,
                          connect: Callable | None = None, marker: str = "%s") -> None:
    """Upsert both metrics of label-keyed window results into stock_analytics in
    one statement, after creating the result tables that are absent."""
    create_result_tables(spark, url, properties)
    _upsert(spark, rows.withColumn("window_size", F.lit(size_label)), url, "stock_analytics", staging, properties,
            C.ANALYTICS_KEY, ["avg_price", "total_volume"], schemas.ANALYTICS_TABLE_DDL, batch_rows, retries, connect, marker)


def upsert_indicators(spark: SparkSession, updates: DataFrame, url: str, target: str, staging: str,
                      properties: dict, batch_rows: int = BATCH_ROWS, retries: int = MAX_RETRIES,
                      connect: Callable | None = None, marker: str = "%s") -> None:
    """Upsert the last of the indicator ``updates`` (with arrival columns)
    per key.  Existing rows keep their id and creation time."""
    _upsert(spark, latest_indicator_updates(updates), url, target, staging, properties,
            C.INDICATOR_KEY, ["value"], schemas.INDICATORS_TABLE_DDL, batch_rows, retries, connect, marker)


def _upsert(spark: SparkSession, rows: DataFrame, url: str, target: str, staging: str, properties: dict,
            key, values, ddl: str, batch_rows: int, retries: int, connect: Callable | None, marker: str) -> None:
    """Stage ``rows``, one per key, with ``batch_rows`` rows per batch, then merge
    in one statement; the merge is retried up to ``retries`` times.  ``marker``
    stands for a value in the statements of ``connect``'s connections."""
    create_table_if_absent(spark, url, target, properties, ddl)
    props = {**properties, "batchsize": str(batch_rows)}
    columns = [*key, *values]
    rows = rows.select(*columns)
    staged = rows if connect is None else rows.limit(0)
    staged.write.mode("overwrite").option("truncate", "true").jdbc(url, staging, properties=props)
    if connect is not None:
        insert = f"INSERT INTO {staging} ({', '.join(columns)}) VALUES ({', '.join([marker] * len(columns))})"
        rows.foreachPartition(lambda part: insert_rows(part, connect, insert, batch_rows, retries))
    sql = merge_statement(url, target, staging, key, values)
    for attempt in range(retries + 1):
        try:
            _execute(spark, url, properties, sql)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(min(2 ** attempt * 0.2, 5.0))


def read_table(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)
