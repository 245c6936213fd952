"""Malformed quote and indicator messages: every message is either accepted
or rejected with a reason.  The message texts are made up for the test."""

import json

from tests.helpers import log_frame
from tickwise.operators import decode

GOOD = '{"symbol": "AAA", "timestamp": "2024-01-02 09:30:00", "open": 1.5, "high": 2, "low": 1, "close": 1.75, "volume": 100, "dataType": "realtime"}'

CASES = {
    "good": (GOOD, True, {"close": 1.75, "volume": 100}),
    "close_absent": (GOOD.replace('"close": 1.75, ', ""), True, {"close": 0.0}),
    "close_null": (GOOD.replace('"close": 1.75', '"close": null'), True, {"close": 0.0}),
    "quoted_close": (GOOD.replace('"close": 1.75', '"close": "1.5"'), True, {"close": 1.5}),
    "fraction_volume": (GOOD.replace('"volume": 100', '"volume": 7.9'), True, {"volume": 7}),
    "quoted_fraction_volume": (GOOD.replace('"volume": 100', '"volume": "7.9"'), True, {"volume": 7}),
    "big_volume": (GOOD.replace('"volume": 100', '"volume": 3000000000'), True, {"volume": 3000000000}),
    "quoted_exponent_volume": (GOOD.replace('"volume": 100', '"volume": "9007199254740993e0"'), True, {"volume": 9007199254740993}),
    "tolerated_fields": (GOOD[:-1] + ', "avgPrice": 0.0, "totalVolume": 0}', True, {}),
    "lower_case_symbol": (GOOD.replace('"AAA"', '"aaa"'), True, {"symbol": "aaa"}),
    "unknown_field": (GOOD[:-1] + ', "venue": "X"}', False, {}),
    "bare_nan": (GOOD.replace('"close": 1.75', '"close": NaN'), False, {}),
    "truncated": (GOOD[:40], False, {}),
    "trailing_text": (GOOD + " extra", False, {}),
    "trailing_object": (GOOD + ' {"a": 1}', False, {}),
    "single_quotes": (GOOD.replace('"', "'"), False, {}),
    "suffix_number": (GOOD.replace('"close": 1.75', '"close": "1d"'), False, {}),
    "underscore_number": (GOOD.replace('"close": 1.75', '"close": "1_000"'), False, {}),
    "bool_price": (GOOD.replace('"close": 1.75', '"close": true'), False, {}),
    "numeric_symbol": (GOOD.replace('"AAA"', "5"), False, {}),
    "huge_number": (GOOD.replace('"close": 1.75', '"close": 1e400'), False, {}),
    "array": ("[1, 2]", False, {}),
}


def test_every_quote_message_is_accepted_or_rejected(spark):
    names = list(CASES)
    rows = [("stock-raw-data", 0, i, "2024-01-02T09:31:00", CASES[n][0]) for i, n in enumerate(names)]
    out = {r.src_offset: r for r in decode.quote_decode(log_frame(spark, rows)).collect()}
    assert len(out) == len(names)
    for i, name in enumerate(names):
        _, accepted, values = CASES[name]
        row = out[i]
        assert row.accepted is accepted, name
        if accepted:
            assert row.reason is None
            for k, v in values.items():
                assert getattr(row, k) == v, (name, k)
        else:
            assert row.reason, name
            assert row.symbol is None and row.close is None, name


def test_constraints_list_violations_in_order(spark):
    rows = [("stock-raw-data", 0, 0, "2024-01-02T09:31:00", json.dumps({"symbol": "ABCDEFGHIJK", "close": 1})),
            ("stock-raw-data", 0, 1, "2024-01-02T09:31:00", GOOD),
            ("stock-raw-data", 0, 2, "2024-01-02T09:31:00", json.dumps({"symbol": "", "timestamp": "t", "dataType": "x" * 21}))]
    checked = {r.src_offset: (list(r.violations), r.valid)
               for r in decode.constraint_check(decode.quote_decode(log_frame(spark, rows))).collect()}
    assert checked == {0: (["symbol", "timestamp", "data_type"], False), 1: ([], True),
                       2: (["symbol", "data_type"], False)}


def test_indicator_values_round_half_away_from_zero(spark):
    def msg(value):
        return json.dumps({"symbol": "AAA", "timestamp": "2024-01-03", "indicator": "RSI", "value": value, "dataType": "indicator"})
    vals = [55.12345, "55.12345", 1000000.0, "NaN", None, -0.00005, 999999.99994,
            "0.00004999999999999999999", "999999.99994999999999999999", "4.9999e-5", 5e-5, 7, ".5", "-5.", "1e400"]
    rows = [("stock-indicators", 0, i, "2024-01-03T10:00:00", msg(v)) for i, v in enumerate(vals)]
    out = {r.src_offset: r for r in decode.indicator_decode(log_frame(spark, rows)).collect()}
    assert str(out[0].value) == "55.1235" and str(out[1].value) == "55.1235"
    assert not out[2].accepted and not out[3].accepted and not out[4].accepted
    assert str(out[5].value) == "-0.0001"
    assert str(out[6].value) == "999999.9999"
    assert [f"{out[i].value}" for i in range(7, 14)] == ["0.0000", "999999.9999", "0.0000", "0.0001", "7.0000", "0.5000", "-5.0000"]
    assert not out[14].accepted


def test_quarantine_accounts_for_every_rejected_message(spark):
    rows = [("stock-raw-data", 0, i, "2024-01-02T09:31:00", CASES[n][0]) for i, n in enumerate(CASES)]
    rows.append(("stock-indicators", 1, 0, "2024-01-02T09:31:00", "{not json"))
    q = decode.message_quarantine(log_frame(spark, rows)).collect()
    rejected = sum(1 for n in CASES if not CASES[n][1]) + 1
    assert len(q) == rejected and all(r.reason for r in q)
