"""Every version a raw quote has had, and when it was current."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.time import arrival_order
from tickwise.operators.latest import QUOTE_VALUES


def _merge_runs(runs: DataFrame, *within: str) -> DataFrame:
    """Neighbouring runs with equal ``values`` become one, per ``within`` and
    in order of ``first``; ``run`` numbers the result from 1."""
    ordered = Window.partitionBy(*within).orderBy("first")
    starts = ~F.lag("values").over(ordered).eqNullSafe(F.col("values"))
    numbered = runs.withColumn("starts", starts.cast("int")).withColumn(
        "run", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy(*within, "run")
            .agg(F.min_by("values", "first").alias("values"), F.min("first").alias("first"),
                 F.sum("deliveries").alias("deliveries")))


def raw_quote_history(quotes: DataFrame) -> DataFrame:
    """One row per version of each (symbol, timestamp), exact text.  A
    delivery starts a version when any value differs from the delivery before
    it in arrival order; going back to earlier values is a new version.

    Deliveries are merged within each hour of arrival first, so a key that is
    delivered over and over is spread over its hours, and only its changes
    meet in one task."""
    key = ["symbol", "timestamp"]
    deliveries = quotes.select(*key, F.date_trunc("hour", "arrival_ts").alias("hour"), arrival_order().alias("first"),
                               F.struct(*QUOTE_VALUES).alias("values"), F.lit(1).cast("bigint").alias("deliveries"))
    versions = _merge_runs(_merge_runs(deliveries, *key, "hour").drop("run"), *key)
    valid_to = F.lead("first.arrival_ts").over(Window.partitionBy(*key).orderBy("run"))
    prices = [F.col(f"values.{c}").alias(f"{c}_price") for c in ("open", "high", "low", "close")]
    return versions.select(*key, F.col("run").cast("int").alias("version"), *prices, "values.volume", "values.data_type",
                           F.col("first.arrival_ts").alias("valid_from"), valid_to.alias("valid_to"), "deliveries")
