"""tickwise: market-quote ingestion and analytics on Spark.

The package turns a message log of quote and indicator messages, and the
quote provider's landed HTTP responses, into typed quotes, windowed price and
volume analytics, RSI indicator series, and upserted result tables.  Every
operator is a ``DataFrame -> DataFrame`` function shared by batch and
Structured Streaming jobs; reading and writing happen at the edges
(``sources``, ``sinks``, ``plans``, ``streaming``).
"""

__all__ = ["config", "schemas"]
