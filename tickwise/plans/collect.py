"""Batch jobs over landed provider responses: the collector's work on Spark."""

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import ingest
from tickwise.sources import tables


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed provider responses, typed."""
    return tables.provider_responses(spark, base_dir)


def response_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed response row as it is, typed by the declared schema."""
    return responses(spark, base_dir)


def response_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per response: ok, or rejected with a reason."""
    return ingest.response_triage(responses(spark, base_dir))


def quote_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each element of the ok bulk-quote responses' data arrays, as JSON text."""
    return ingest.quote_explode(responses(spark, base_dir))


def quote_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quote elements that normalise, typed and tagged realtime."""
    return ingest.quote_normalize(ingest.quote_elements(responses(spark, base_dir)))


def quote_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quote elements that do not normalise, with symbol, reason and payload."""
    return ingest.quote_rejects(ingest.quote_elements(responses(spark, base_dir)))


def latest_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first series entry of each ok RSI response."""
    return ingest.latest_indicator(responses(spark, base_dir))


def indicator_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator messages built from the first RSI entries."""
    return ingest.indicator_project(ingest.latest_indicator(responses(spark, base_dir)))


def missing_requested_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested symbols that an ok bulk-quote response did not return."""
    return ingest.missing_requested_symbols(responses(spark, base_dir))


def response_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kind and landing day: landed rows, responses, ok and rejected."""
    return ingest.response_error_summary(responses(spark, base_dir))
