"""Sinks: versioned parquet tables, message-log publishing, JDBC upserts."""
