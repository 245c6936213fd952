"""Daily bars against a pandas brute force over the decoded quotes."""

import pandas as pd

from tests.conftest import data_dir
from tickwise.plans import analytics as A


def test_bars_match_brute_force_and_daily_close(spark):
    folder = data_dir("sf0.01")
    q = A.quotes(spark, folder).toPandas()
    q["instant"] = pd.to_datetime(q["timestamp"].str.replace("T", " "), format="mixed", utc=True, errors="coerce")
    q = q[q["timestamp"].str.match(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")]
    q = q.sort_values(["arrival_ts", "src_partition", "src_offset"])
    last = q.groupby(["symbol", "timestamp"], as_index=False).tail(1).copy()
    last["day"] = last["instant"].dt.date
    last = last.sort_values(["instant", "arrival_ts", "src_partition", "src_offset"])
    g = last.groupby(["symbol", "day"])
    want = pd.DataFrame({"open": g["open"].first(), "high": g["high"].max(), "low": g["low"].min(),
                         "close": g["close"].last(), "volume": g["volume"].sum(), "quotes": g.size()})
    got = A.daily_ohlcv_bars(spark, folder).toPandas().set_index(["symbol", "day"]).sort_index()
    want = want.sort_index()
    assert len(got) == len(want)
    assert (got.index == want.index).all()
    for c in ["open", "high", "low", "close", "volume", "quotes"]:
        assert (got[c].astype(float) - want[c].astype(float)).abs().max() < 1e-9, c
    closes = A.daily_close(spark, folder).toPandas().set_index(["symbol", "day"]).sort_index()
    assert (closes["close"] - got["close"]).abs().max() < 1e-9
