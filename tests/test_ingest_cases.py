"""Provider responses: triage, element normalisation and the first RSI
entry.  Bodies are made up for the test."""

import json

from tests.helpers import responses_frame

VALID = {"symbol": "AAA", "timestamp": "2024-01-02 09:30:00", "open": "10.0", "high": "11.0", "low": "9.5",
         "close": "10.5", "volume": "100"}


def body(*elements):
    return json.dumps({"endpoint": "bulk quotes", "data": list(elements)})


def test_collector_lanes_account_for_everything(spark, scratch):
    from tickwise.plans import persist
    elements = [VALID, None, {**VALID, "close": "n/a"}, {**VALID, "symbol": "BBB"}]
    rows = [(1, "quotes", "AAA,BBB", 200, body(*elements)), (1, "quotes", "AAA,BBB", 200, body(*elements)),
            (2, "quotes", "AAA", 429, json.dumps({"message": "slow down"})), (3, "quotes", "AAA", 200, body()),
            (4, "rsi", "AAA", 200, '{"Technical Analysis: RSI": {"2024-01-03": {"RSI": "55.1"}}}'),
            (5, "rsi", "AAA", 200, '{"Note": "limit"}')]
    folder = persist.collect_quotes(responses_frame(spark, rows), f"{scratch}/q")
    quotes = spark.read.parquet(f"{folder}/lane=stock-raw-data").collect()
    rejected = spark.read.parquet(f"{folder}/lane=rejected").collect()
    assert sorted((r.response_id, r.pos) for r in quotes) == [(1, 0), (1, 3)]
    assert {json.loads(r.value)["symbol"] for r in quotes} == {"AAA", "BBB"}
    assert sorted((r.response_id, r.pos) for r in rejected) == [(1, 1), (1, 2), (2, None)]
    assert all(r.reason for r in rejected)
    folder = persist.collect_rsi(responses_frame(spark, rows), f"{scratch}/r")
    msgs = spark.read.parquet(f"{folder}/lane=stock-indicators").collect()
    assert [(m.response_id, json.loads(m.message)["value"]) for m in msgs] == [(4, 55.1)]
    assert [(r.response_id, r.reason) for r in spark.read.parquet(f"{folder}/lane=rejected").collect()] == [(5, "limit")]
