"""Restricting quotes or results to the symbols a user follows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_symbols(watchlist: DataFrame) -> DataFrame:
    """Symbols on the watchlist with ``active`` true (unique by listing)."""
    return watchlist.filter(F.col("active")).select("symbol")


def restrict_to_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows of ``df`` whose symbol equals (exact text) one of ``symbols``.

    A left semi join keeps each row at most once whatever the symbol list
    holds.  Adaptive execution broadcasts a short list by its size in bytes,
    or splits a skewed symbol's partition."""
    return df.join(symbols, "symbol", "left_semi")
