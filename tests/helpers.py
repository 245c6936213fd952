"""Builders for small hand-made inputs."""

import json
from datetime import datetime, timezone

from tickwise import schemas


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def quote_value(symbol, timestamp, close, volume, **extra) -> str:
    body = {"symbol": symbol, "timestamp": timestamp, "open": close, "high": close, "low": close,
            "close": close, "volume": volume, "dataType": "realtime"}
    body.update(extra)
    return json.dumps(body)


def log_frame(spark, rows):
    """rows: (topic, src_partition, src_offset, arrival text, value)."""
    data = [(t, p, o, ts(a), v) for t, p, o, a, v in rows]
    return spark.createDataFrame(data, schemas.TOPIC_LOG)


def responses_frame(spark, rows):
    """rows: (response_id, kind, request_symbol, http_status, body)."""
    data = [(rid, kind, req, status, body, ts("2024-01-02T09:30:00"), 0, rid) for rid, kind, req, status, body in rows]
    return spark.createDataFrame(data, schemas.PROVIDER_RESPONSES)


def land_log(spark, rows, base_dir: str) -> None:
    """The ``topic_log`` table as a folder of two files; rows as in ``log_frame``."""
    log_frame(spark, rows).repartition(2, "src_offset").write.parquet(f"{base_dir}/topic_log.parquet")
