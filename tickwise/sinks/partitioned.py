"""The raw quote table partitioned by quote date, upserted date by date.

A whole-table rewrite per upsert grows with the table.  Quotes arrive for
recent days (late ones up to a few days back), so an update touches few
quote dates.  This layout keeps one folder per quote date (NULL for
timestamps that do not parse) and rewrites only the touched ones:

1. the touched dates' current rows are read with partition pruning and
   merged with the updates (last arrival wins; rows store their arrival
   position, so applying a batch twice or out of order changes nothing);
2. the merged rows are written to a staging folder under the shared
   checkpoint root, which cuts the lineage to the folders about to change;
3. the staged rows replace exactly their dates with a dynamic partition
   overwrite.

Step 3 replaces date folders one by one, so a reader may briefly see some
touched dates old and others new; every row is always either its old or its
new version.  A run that stops during step 3 leaves a complete staging
folder without the ``_APPLIED`` marker; the next upsert with that folder
first repeats the replacement from it, so no stored row is lost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import config as C
from tickwise import schemas
from tickwise.functions.time import parse_instant, utc_date
from tickwise.operators.upsert import RAW_VALUES, raw_quote_upsert_ordered
from tickwise.sinks.store import complete, has_marker, put_marker

ARRIVAL = ["arrival_ts", "src_partition", "src_offset"]
COLUMNS = [*C.RAW_KEY, *RAW_VALUES, *ARRIVAL, "quote_date"]
LAYOUT = T.StructType(schemas.STOCK_RAW_DATA.fields + [
    T.StructField("arrival_ts", T.TimestampType()), T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()), T.StructField("quote_date", T.DateType())])

# Marks a staging folder whose rows have all reached the table.
APPLIED = "_APPLIED"


def quote_date(timestamp):
    return utc_date(parse_instant(timestamp))


def _with_layout(df: DataFrame) -> DataFrame:
    for c, t in (("arrival_ts", "timestamp"), ("src_partition", "int"), ("src_offset", "bigint")):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    return df.withColumn("quote_date", quote_date(F.col("timestamp"))).select(*COLUMNS)


def create_if_absent(spark: SparkSession, path: str, initial: DataFrame) -> None:
    """Lay out ``initial`` (raw-table rows) by quote date unless the table exists."""
    if not complete(spark, path):
        (_with_layout(initial).repartitionByRange("quote_date", "symbol")
         .sortWithinPartitions("quote_date", "symbol")
         .write.mode("overwrite").partitionBy("quote_date").parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LAYOUT).parquet(path).select(*COLUMNS)


def touched_values(df: DataFrame, col: str) -> list:
    """The distinct dates in a partition column of ``df``; their number is
    bounded by the calendar."""
    return [r[0] for r in df.select(col).distinct().collect()]


def within(col: str, values) -> F.Column:
    """Partition filter for a list of values that may include NULL; pruned
    by Spark when ``col`` is a partition column."""
    known = [v for v in values if v is not None]
    keep = F.col(col).isin(known) if known else F.lit(False)
    return keep | F.col(col).isNull() if len(known) < len(values) else keep


def swap_in(spark: SparkSession, path: str, staging: str, schema: T.StructType, date_col: str, sort_col: str) -> None:
    """Replace the table's partitions with the staged ones and mark them applied."""
    rows = spark.read.schema(schema).parquet(staging)
    (rows.repartitionByRange(date_col, sort_col).sortWithinPartitions(date_col, sort_col)
     .write.mode("overwrite").partitionBy(date_col).option("partitionOverwriteMode", "dynamic").parquet(path))
    put_marker(spark, staging, APPLIED)


def finish_interrupted(spark: SparkSession, path: str, staging: str, schema: T.StructType, date_col: str, sort_col: str) -> None:
    """Complete a replacement that stopped after its rows had been staged."""
    if complete(spark, staging) and not has_marker(spark, staging, APPLIED):
        swap_in(spark, path, staging, schema, date_col, sort_col)


def replace_partitions(spark: SparkSession, merged: DataFrame, path: str, staging: str, date_col: str,
                       sort_col: str) -> None:
    """Stage ``merged`` (rows of whole partitions) in the shared folder, then
    overwrite exactly its partitions of the table at ``path``."""
    (merged.repartitionByRange(date_col, sort_col).sortWithinPartitions(date_col, sort_col)
     .write.mode("overwrite").partitionBy(date_col).parquet(staging))
    swap_in(spark, path, staging, merged.schema, date_col, sort_col)


def upsert(spark: SparkSession, path: str, updates: DataFrame, staging: str) -> None:
    """Upsert raw-table ``updates`` (with arrival position) into the table
    at ``path``, rewriting only the quote dates they touch."""
    finish_interrupted(spark, path, staging, LAYOUT, "quote_date", "symbol")
    updates = _with_layout(updates)
    dates = touched_values(updates, "quote_date")
    if dates == []:
        return
    current = read(spark, path).filter(within("quote_date", dates))
    merged = raw_quote_upsert_ordered(current.drop("quote_date"), updates.drop("quote_date"))
    replace_partitions(spark, _with_layout(merged), path, staging, "quote_date", "symbol")
